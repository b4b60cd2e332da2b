"""Lake tables: Parquet read with declared schemas, and partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casepulse import schemas
from casepulse.sources.snapshots import SnapshotTable


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with a declared schema.

    Filters and column selections applied later reach the Parquet scan (pushed filters and a
    pruned read schema), so callers select only what they need.
    """
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` (one of ``schemas.TABLES``) from a folder of Parquet tables."""
    return scan_table(spark, table_path(tables_dir, name), schemas.TABLES[name])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Store a result as a Parquet lake table, optionally partitioned. The default mode never
    replaces existing data (``append`` adds to it); tables that are rewritten on every run are
    kept as versions with ``sources.snapshots.SnapshotTable``.

    For a partitioned table, rows are rebalanced on the partition columns: adaptive execution
    groups each value's rows into few tasks (few files per partition value) yet splits a value
    too large for one task, so a month holding most of the data is still written in parallel.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> DataFrame:
    """Write a report as CSV with a header row and no index column; it replaces the previous
    report at ``path`` for every reader (a new committed version; nothing is deleted). Returns
    the report read back as text."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    store = SnapshotTable(df.sparkSession, path, text.schema, fmt="csv")
    store.write(text)
    return store.read()
