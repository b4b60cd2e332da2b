"""Alarms defined by a table of rules, each choosing its series, period, lookback and limit."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepulse.operators.joins import broadcast_if_bounded

RULES_SCHEMA = ("rule string, namespace string, metric string, instance_id string, period_seconds long, "
                "lookback_seconds long, `limit` double")


@dataclass(frozen=True)
class AlarmRule:
    """Alarm while the newest average over ``period_seconds`` within the last ``lookback_seconds`` is strictly
    above ``limit``. Without an ``instance_id`` the rule watches every instance that reports the metric."""

    rule: str
    namespace: str
    metric: str
    instance_id: str | None
    period_seconds: int
    lookback_seconds: int
    limit: float


DEFAULT_RULES = [
    AlarmRule("cpu", "hosts", "cpu_usage", None, 300, 600, 70.0),
    AlarmRule("memory", "hosts", "memory_usage", "i-09e3779b97f4a7c15", 3600, 86_400, 70.0),
]


def rules_table(spark: SparkSession, rules: list[AlarmRule]) -> DataFrame:
    return spark.createDataFrame([astuple(r) for r in rules], RULES_SCHEMA)


def alarm_states(samples: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """The state of every watched series: ``(rule, namespace, instance_id, metric, state, window_start, average)``.

    ``state`` is 'alarm' or 'ok' by the newest epoch-aligned bucket with data in ``[as_of - lookback, as_of)``, and
    'no_data' without one. A named instance is watched even if it never reported.

    Rules are data: all of them are checked in one pass over the samples, however many there are, and a sample
    in no lookback only tells that its instance exists. The metrics that rules name restrict the scan; rules go
    to the samples while they are few, and samples are averaged per bucket before the shuffle."""
    end = F.unix_micros(F.lit(as_of).cast("timestamp"))
    names = [r["metric"] for r in rules.select("metric").distinct().collect()]
    watched = rules.withColumnRenamed("instance_id", "wanted")
    at, period = F.unix_micros("ts"), F.col("period_seconds") * 1_000_000
    counts = F.col("value").isNotNull() & (at < end) & (at >= end - F.col("lookback_seconds") * 1_000_000)
    buckets = (samples.where(F.col("metric").isin(names))
               .join(broadcast_if_bounded(watched), ["namespace", "metric"])
               .where(F.col("wanted").isNull() | (F.col("wanted") == F.col("instance_id")))
               .groupBy("rule", "namespace", "instance_id", "metric", "limit",
                        F.when(counts, F.timestamp_micros(at - F.pmod(at, period))).alias("window_start"))
               .agg(F.try_divide(F.sum("value").cast("double"), F.count("value")).alias("average")))
    named = (rules.where(F.col("instance_id").isNotNull())
             .select("rule", "namespace", "instance_id", "metric", "limit",
                     F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("double").alias("average")))
    newest = F.max_by(F.struct("window_start", "average"), "window_start")
    states = (buckets.unionByName(named).groupBy("rule", "namespace", "instance_id", "metric", "limit")
              .agg(newest.alias("newest")))
    state = F.when(F.col("newest").isNull(), "no_data").when(F.col("newest.average") > F.col("limit"), "alarm").otherwise("ok")
    return states.select("rule", "namespace", "instance_id", "metric", state.alias("state"), "newest.window_start", "newest.average")
