"""Raw log files: one row per physical line, tagged with its file and 1-based line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_blocks(spark: SparkSession, path: str, names_in_folders: bool = False) -> DataFrame:
    """Read text log files as ``(file_name, block, at, line)``; only a line feed ends a line.

    ``block`` is where the part of the file that the row's task read begins, and ``at`` rises by one from line to
    line within a block, so positions in a file follow from counts per block without sorting lines.
    ``file_name`` is the file's path, or with ``names_in_folders`` what its folder ``file_name=...`` says."""
    name = F.col("_metadata.file_path")
    reader = spark.read.option("lineSep", "\n")
    if names_in_folders:
        name, reader = F.col("file_name"), reader.schema("value string, file_name string")
    return reader.text(path).select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                                    F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read text log files as ``(line_id, file_name, line_no, line)``.

    Large files are split into blocks read by different tasks, so a line's number is the count
    of lines in the file's earlier blocks (a per-block count, tiny) plus its position within its
    block.
    ``line_id`` is unique across the files read.
    """
    lines = read_log_blocks(spark, path)
    blocks = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("at").alias("_first"))
    earlier = (Window.partitionBy("file_name").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("file_name", "block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.join(offsets, ["file_name", "block"])
    line_no = (F.col("_before") + F.col("at") - F.col("_first") + 1).cast("int")
    return numbered.select(F.xxhash64("file_name", line_no).alias("line_id"), "file_name",
                           line_no.alias("line_no"), "line")
