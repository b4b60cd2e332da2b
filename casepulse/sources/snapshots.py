"""Append-only versioned storage: every write lands in a new folder and is then committed.

Replacing files in place is unsafe when a job can stop half-way or a reader is active, and a
job must never delete what an earlier run wrote. Here each write goes to a folder no one has
used, and a row appended to a small commit log afterwards makes it visible. A stopped write is
never seen; a retried write (same version or batch) simply commits a newer folder, and readers
take the newest commit. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casepulse.session import path_exists

COMMITS_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Values come back as they were written, outer spaces, quotes and line breaks included.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def _fresh(base: str, version: int) -> str:
    return f"{base}/v{version:012d}-{uuid.uuid4().hex[:12]}"


def _commit(spark: SparkSession, log: str, version: int, path: str) -> None:
    (spark.range(1)
     .select(F.lit(version).cast("long").alias("version"), F.lit(path).alias("path"),
             F.current_timestamp().alias("committed_at"))
     .write.mode("append").parquet(log))


def _committed(spark: SparkSession, log: str) -> DataFrame:
    """The newest commit of every version in a commit log."""
    if not path_exists(spark, log):
        return spark.createDataFrame([], COMMITS_SCHEMA)
    commits = spark.read.schema(COMMITS_SCHEMA).parquet(log)
    newest = Window.partitionBy("version").orderBy(F.desc("committed_at"), F.desc("path"))
    return (commits.withColumn("_r", F.row_number().over(newest))
            .where(F.col("_r") == 1).drop("_r"))


class SnapshotTable:
    """A table stored as immutable versions under ``path`` (optionally partitioned; Parquet, or
    CSV with a header for reports read by people). Writing again replaces the table for every
    reader, without deleting the earlier version."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []
        self.fmt = fmt

    @property
    def _commits(self) -> str:
        return f"{self.path}/commits"

    def _current(self, version: int | None = None):
        commits = _committed(self.spark, self._commits)
        if version is not None:
            commits = commits.where(F.col("version") == version)
        return commits.orderBy(F.desc("version")).select("version", "path").first()

    def latest_version(self) -> int | None:
        """Newest committed version, or None before the first commit (a tiny read)."""
        row = self._current()
        return None if row is None else row["version"]

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` to a fresh folder and commit it as ``version`` (by default the one after
        the last, whatever the clocks of the writers say).
        Committing a version again (a retried batch) supersedes the earlier commit."""
        if version is None:
            version = (self.latest_version() or 0) + 1
        target = _fresh(f"{self.path}/versions", version)
        data = df.select(*[f.name for f in self.schema.fields])
        writer_df = data.hint("rebalance", *self.partition_by) if self.partition_by else data
        writer = writer_df.write.mode("errorifexists").format(self.fmt)
        if self.fmt == "csv":
            writer = writer.options(**CSV_OPTIONS)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(target)
        _commit(self.spark, self._commits, version, target)
        return version

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or newest committed version; None when nothing is committed."""
        row = self._current(version)
        if row is None:
            return None
        reader = self.spark.read.schema(self.schema).format(self.fmt)
        if self.fmt == "csv":
            reader = reader.options(**CSV_OPTIONS, multiLine=True)
        return reader.load(row["path"])

    def location(self, version: int | None = None) -> str | None:
        """Folder holding the given or newest committed version."""
        row = self._current(version)
        return None if row is None else row["path"]
