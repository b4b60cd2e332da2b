"""Relational databases over JDBC: parallel range reads and replacing loads.

A range-partitioned read splits a numeric column into ``num_partitions`` ranges. Rows whose
column is NULL, or outside the chosen bounds, must still be read exactly once, so the first
and last ranges are open-ended and NULLs get their own predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses that cover every row exactly once: open-ended first and last ranges and a
    separate ``IS NULL`` clause."""
    if num_partitions < 1 or upper < lower:
        raise ValueError("need num_partitions >= 1 and upper >= lower")
    step = max((upper - lower) // num_partitions, 1)
    cuts = [lower + step * i for i in range(1, num_partitions) if lower + step * i < upper]
    preds = []
    prev = None
    for cut in cuts:
        preds.append(f"{column} < {cut}" if prev is None else f"{column} >= {prev} AND {column} < {cut}")
        prev = cut
    preds.append(f"{column} >= {prev}" if prev is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              num_partitions: int = 1, schema_ddl: str | None = None) -> DataFrame:
    """Read ``table``; with a partition column and bounds, in parallel ranges plus NULLs.

    ``schema_ddl`` (``customSchema``) declares column types instead of taking the database's."""
    props = dict(properties or {})
    if schema_ddl:
        props["customSchema"] = schema_ddl
    if partition_column and bounds:
        preds = range_predicates(partition_column, bounds[0], bounds[1], num_partitions)
        return spark.read.jdbc(url, table, predicates=preds, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite", truncate: bool = True) -> None:
    """Load ``df`` into ``table``, replacing previous contents (truncate keeps the table's
    definition and grants)."""
    props = dict(properties or {})
    if mode == "overwrite" and truncate:
        props["truncate"] = "true"
    df.write.jdbc(url, table, mode=mode, properties=props)
