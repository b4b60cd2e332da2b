"""Distributed statistics: exact percentiles without gathering a group in one task."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepulse.session import ensure_checkpoint_dir


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], right_keys: list[str] | None = None):
    """Join condition equating ``keys`` with NULL equal to NULL (still an equi-join)."""
    right_keys = right_keys or keys
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[r]) for k, r in zip(keys, right_keys)])


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps: dict[str, float],
                      count_name: str = "n", accuracy: int = 10_000,
                      margin: float | None = None) -> DataFrame:
    """Exact lower percentiles per group of ``keys``.

    Returns ``keys + [count_name] + list(ps)``: the count of non-NULL values and, for each
    ``name: p``, the smallest value ``v`` such that at least ``p`` of the values are ``<= v``.

    A group may be far too large for one task, so the exact value is found in two passes: a
    mergeable quantile sketch (``percentile_approx``, rank error at most ``1/accuracy``)
    brackets each answer; then only the values inside the bracket, collapsed to
    ``(value, count)``, are ranked, after one row that counts everything below the bracket.
    A bracket holds about ``8/accuracy`` of its group (``margin``, default ``4/accuracy``, on
    each side of ``p``). Should a bracket ever miss the answer, that group and percentile are
    ranked in full, so the result is exact either way.
    """
    if not keys:
        raise ValueError("exact_percentiles needs at least one grouping key")
    eps = 4.0 / accuracy if margin is None else margin
    names = list(ps)
    gk = [f"_g{i}" for i in range(len(keys))]
    tk = [f"_t{i}" for i in range(len(keys))]
    vals = df.where(F.col(value).isNotNull()).select(
        *[F.col(k).alias(g) for k, g in zip(keys, gk)], F.col(value).cast("double").alias("_v"))
    # The values are read twice below; materialise them once on reliable storage so the
    # upstream plan (scans, joins, windows) runs once and lineage stays short.
    ensure_checkpoint_dir(df.sparkSession)
    vals = vals.checkpoint(eager=True)

    bounds = [max(ps[n] - eps, 0.0) for n in names] + [min(ps[n] + eps, 1.0) for n in names]
    sketch = vals.groupBy(*gk).agg(F.count(F.lit(1)).alias("_n"),
                                   F.percentile_approx("_v", bounds, accuracy).alias("_b"))
    per_p = []
    for i, name in enumerate(names):
        frac = Fraction(str(ps[name]))
        # rank of the answer: ceil(p * n) in integer arithmetic, at least 1
        k = F.floor((F.col("_n") * frac.numerator + (frac.denominator - 1)) / frac.denominator)
        per_p.append(F.struct(F.lit(name).alias("_p"), F.greatest(k, F.lit(1)).cast("long").alias("_k"),
                              F.col("_b")[i].alias("_lo"), F.col("_b")[i + len(names)].alias("_hi")))
    target = (sketch.select(*[F.col(g).alias(t) for g, t in zip(gk, tk)], "_n",
                            F.explode(F.array(*per_p)).alias("_t"))
              .select(*tk, "_n", "_t.*"))
    # Values above the bracket are dropped; values below it collapse into one NULL-valued row.
    marked = (vals.join(target, null_safe_on(vals, target, gk, tk))
              .where(F.col("_v") <= F.col("_hi"))
              .select(*gk, "_n", "_p", "_k",
                      F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_vv")))
    counted = marked.groupBy(*gk, "_n", "_p", "_k", "_vv").agg(F.count(F.lit(1)).alias("_c"))
    running = (Window.partitionBy(*gk, "_p").orderBy(F.asc_nulls_first("_vv"))
               .rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("_rank", F.sum("_c").over(running))
    found = (ranked.where(F.col("_vv").isNotNull() & (F.col("_rank") >= F.col("_k")))
             .groupBy(*gk, "_n", "_p", "_k").agg(F.min("_vv").alias("_ans"),
                                          F.min(F.col("_rank") - F.col("_c")).alias("_before")))
    # The bracket holds the answer when the values below it number fewer than k and some
    # value inside reaches rank k; anything else is ranked in full below.
    answered = found.where(F.col("_before") < F.col("_k"))
    hit = answered.select(*[F.col(g).alias(f"_h{i}") for i, g in enumerate(gk)], F.col("_p").alias("_hp"))
    missed = target.join(hit, null_safe_on(target, hit, tk, [f"_h{i}" for i in range(len(gk))])
                         & (target["_p"] == hit["_hp"]), "left_anti").checkpoint(eager=True)
    if missed.limit(1).count() > 0:
        full = (vals.join(missed, null_safe_on(vals, missed, gk, tk))
                .select(*gk, "_n", "_p", "_k", "_v"))
        order = Window.partitionBy(*gk, "_p").orderBy("_v")
        rescued = (full.withColumn("_r", F.row_number().over(order))
                   .where(F.col("_r") == F.col("_k"))
                   .select(*gk, "_n", "_p", F.col("_v").alias("_ans")))
        answers = answered.select(*gk, "_n", "_p", "_ans").unionByName(rescued)
    else:
        answers = answered.select(*gk, "_n", "_p", "_ans")
    return (answers.groupBy(*gk, "_n").pivot("_p", names).agg(F.min("_ans"))
            .select(*[F.col(g).alias(k) for g, k in zip(gk, keys)], F.col("_n").alias(count_name), *names))
