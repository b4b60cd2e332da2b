"""Ordered passes within a key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in one task. Here rows
are first cut into segments of the ordering (for example one hour of event time); windows run
per ``(key, segment)``, and each segment's first row takes its predecessor from a per-segment
summary (one row per key and segment, built by an aggregate that combines map-side). The
summary is ordered per key, but it is tiny: its size is the number of segments, not of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_segment(ts: str, seconds: int = 3600) -> Column:
    """Segment number of a timestamp: ``seconds``-long, epoch-aligned slices."""
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000))


def with_previous(df: DataFrame, keys: list[str], order: list[str], segment: Column,
                  carry: list[str], prefix: str = "prev_", sparse: bool = False) -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``carry``: the value on the previous row of the
    same ``keys`` in ``order``; and ``has_previous``. ``segment`` must not decrease along
    ``order`` within a key. Keys must be non-NULL.

    ``sparse`` says that most segments hold only a row or two, so that a summary would be nearly
    as long as the rows. See ``_with_previous_of_sparse``."""
    if sparse:
        return _with_previous_of_sparse(df, keys, order, segment, carry, prefix)
    rows = df.withColumn("_seg", segment)
    in_seg = Window.partitionBy(*keys, "_seg").orderBy(*order)
    rows = rows.select("*", *[F.lag(c).over(in_seg).alias(f"_lag_{c}") for c in carry],
                       (F.row_number().over(in_seg) == 1).alias("_first"))
    last = (rows.groupBy(*keys, "_seg")
            .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")))
    by_seg = Window.partitionBy(*keys).orderBy("_seg")
    bounds = last.select(*keys, "_seg", F.lag("_last").over(by_seg).alias("_before"))
    joined = rows.join(bounds, [*keys, "_seg"])
    prev = [F.when(F.col("_first"), F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
            for c in carry]
    has_prev = (~F.col("_first") | F.col("_before").isNotNull()).alias("has_previous")
    return joined.select(*df.columns, *prev, has_prev)


def _with_previous_of_sparse(df: DataFrame, keys: list[str], order: list[str], segment: Column,
                             carry: list[str], prefix: str) -> DataFrame:
    """``with_previous`` without a summary to join: the rows go through a second window, in which the
    first rows of a key's segments meet, each with the last values of its segment. So a hot key
    brings one row per segment there; its other rows stay spread over the segments."""
    rows = df.withColumn("_seg", segment)
    for c in [*keys, "_seg"]:
        rows = rows.where(F.col(c).isNotNull())
    in_seg = Window.partitionBy(*keys, "_seg").orderBy(*order)
    whole_seg = in_seg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.lag(F.lit(True)).over(in_seg).isNull()
    passed = [F.when(first, F.last(c).over(whole_seg)).otherwise(F.lag(c).over(in_seg)).alias(f"_pass_{c}") for c in carry]
    rows = rows.select("*", first.alias("_first"), *passed)
    firsts = Window.partitionBy(*keys, F.when(~F.col("_first"), F.col("_seg"))).orderBy("_seg")
    prev = [F.when(F.col("_first"), F.lag(f"_pass_{c}").over(firsts)).otherwise(F.col(f"_pass_{c}")).alias(prefix + c)
            for c in carry]
    has_prev = (~F.col("_first") | F.lag(F.lit(True)).over(firsts).isNotNull()).alias("has_previous")
    return rows.select(*df.columns, *prev, has_prev)


def with_running_max(df: DataFrame, keys: list[str], order: list[str], segment: Column,
                     value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest non-NULL ``value`` on this or any earlier row of the key."""
    rows = df.withColumn("_seg", segment)
    in_seg = (Window.partitionBy(*keys, "_seg").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_run", F.max(value).over(in_seg))
    seg_max = rows.groupBy(*keys, "_seg").agg(F.max(value).alias("_m"))
    earlier = (Window.partitionBy(*keys).orderBy("_seg")
               .rowsBetween(Window.unboundedPreceding, -1))
    bounds = seg_max.select(*keys, "_seg", F.max("_m").over(earlier).alias("_before"))
    return (rows.join(bounds, [*keys, "_seg"])
            .select(*df.columns, F.greatest("_run", "_before").alias(name)))
