"""Shared plumbing for jobs: reading the inputs and the report output schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datetime import date

from casepulse.session import use_utc
from casepulse.sources.parts import PartTable
from casepulse.sources.snapshots import SnapshotTable
from casepulse.sources.tables import read_table


def inputs(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables with their declared schemas, in a UTC session."""
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


DERIVATION_REPORT = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("nps", T.DoubleType()),
    T.StructField("month", T.DateType()),
])

TEAM_REPORT = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("nps", T.DoubleType()),
    T.StructField("month", T.DateType()),
])

STORED_REPORTS = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("group_value", T.StringType()),
    T.StructField("nps", T.DoubleType()),
    T.StructField("month", T.DateType()),
])


def of_day(log_lines: DataFrame, samples: DataFrame, day: str | None) -> tuple[DataFrame, DataFrame]:
    """The lines and samples of one UTC day (``YYYY-MM-DD``; all without one), by predicates that reach the
    scan. Every timestamp form of a line starts with its UTC date."""
    if day is None:
        return log_lines, samples
    start = F.lit(day).cast("timestamp")
    return (log_lines.where(F.col("line").startswith(day)),
            samples.where((F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY"))))


def store_days(spark: SparkSession, path: str, rows: DataFrame, day: str | None) -> DataFrame:
    """Store alerts by the ``day`` they describe and return the table.

    A run over all history replaces the table, a run for one day replaces that day and writes nothing else, so
    whatever runs wrote it, a day is stored once."""
    table = PartTable(spark, path, rows.schema, "day")
    if day is None:
        table.write(rows)
    else:
        wanted = date.fromisoformat(day)
        table.replace(rows.where(F.col("day") == F.lit(wanted)), [wanted])
    return table.read()


def store_run(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Store the output rows of a run over the whole input (alerts, quarantined records) and return the
    table. Running again supersedes the earlier rows; nothing is overwritten."""
    table = SnapshotTable(spark, path, rows.schema)
    table.write(rows)
    return table.read()
