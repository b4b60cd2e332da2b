"""Metric time series: five-minute averages, latest values, thresholds, gauges, episodes,
gaps, anomalies and arrival delays.

Buckets are 300-second windows aligned to the epoch; a sample at ``ts`` falls in
``[start, start + 300 s)``. Averages sum the decimal values, then divide once as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepulse.functions.logtext import leading_timestamp, mentions_error
from casepulse.operators.ordered import time_segment, with_previous

SERIES = ["namespace", "instance_id", "metric"]
HOST = ["namespace", "instance_id"]
PERIOD_SECONDS = 300
CPU = "cpu_usage"
# Gauges reported per instance, and the alert limit (strictly above) per metric.
GAUGES = ["cpu_usage", "memory_usage", "disk_usage"]
DEFAULT_LIMITS = {"cpu_usage": 70}

METRIC_ALERT_MESSAGE = "%s on %s/%s averaged %.2f over 5 minutes from %s, above the limit of %s"


def bucket_start(ts="ts", period_seconds: int = PERIOD_SECONDS) -> Column:
    """Start of the epoch-aligned bucket holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    period_us = period_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / period_us) * period_us)


def select_series(samples: DataFrame, namespace: str | None = None, metric: str | None = None,
                  instance_id: str | None = None) -> DataFrame:
    """Samples of the series matching the given names (exact comparison)."""
    cond = F.lit(True)
    for col, val in (("namespace", namespace), ("metric", metric), ("instance_id", instance_id)):
        if val is not None:
            cond = cond & (F.col(col) == val)
    return samples.where(cond)


def filter_lookback(samples: DataFrame, as_of, lookback_seconds: int = 600) -> DataFrame:
    """Samples with ``ts`` in ``[as_of - lookback, as_of)``."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(secs=F.lit(lookback_seconds))
    return samples.where((F.col("ts") >= start) & (F.col("ts") < end))


def filter_threshold(samples: DataFrame, limits: dict[str, float] = None, value: str = "value") -> DataFrame:
    """Rows whose metric has a limit and whose value is strictly above it."""
    limits = DEFAULT_LIMITS if limits is None else limits
    cond = F.lit(False)
    for name, limit in limits.items():
        cond = cond | ((F.col("metric") == name) & (F.col(value) > F.lit(limit)))
    return samples.where(cond)


def _average(value="value") -> Column:
    return (F.sum(value).cast("double") / F.count(value).cast("double"))


def metric_average(samples: DataFrame, series: list[str] = SERIES,
                   period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per series and bucket holding any row: non-NULL sample count, average, min and max."""
    return (samples.groupBy(*series, bucket_start("ts", period_seconds).alias("window_start"))
            .agg(F.count("value").alias("samples"),
                 F.try_divide(F.sum("value").cast("double"), F.count("value").cast("double")).alias("average"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def latest_datapoint(averages: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """The newest bucket of each series (an aggregate, so it combines map-side)."""
    newest = F.max_by(F.struct(*[c for c in averages.columns if c not in series]), "window_start")
    return averages.groupBy(*series).agg(newest.alias("_n")).select(*series, "_n.*")


def latest_metric_average(samples: DataFrame) -> DataFrame:
    """The newest bucket with a non-NULL value of every series, its average and count."""
    avgs = metric_average(samples.where(F.col("value").isNotNull()))
    return latest_datapoint(avgs.select(*SERIES, "window_start", "average", "samples"))


def metric_alerts(samples: DataFrame, as_of, limits: dict[str, float] = None,
                  period_seconds: int = PERIOD_SECONDS, lookback_seconds: int = 600) -> DataFrame:
    """One alert per series whose newest average within the lookback is above its limit.

    Only the newest bucket is tested; a series without data in the lookback gives no row."""
    limits = DEFAULT_LIMITS if limits is None else limits
    recent = filter_lookback(
        samples.where(F.col("metric").isin(list(limits)) & F.col("value").isNotNull()),
        as_of, lookback_seconds)
    newest = latest_datapoint(metric_average(recent, SERIES, period_seconds)
                              .select(*SERIES, "window_start", "average"))
    over = filter_threshold(newest, limits, value="average")
    limit_col = F.coalesce(*[F.when(F.col("metric") == m, F.lit(str(v))) for m, v in limits.items()])
    return over.select(
        "namespace", "instance_id", "metric", "window_start", "average",
        F.format_string(METRIC_ALERT_MESSAGE, F.col("metric"), F.col("namespace"),
                        F.col("instance_id"), F.col("average"),
                        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"), limit_col).alias("message"))


def breach_buckets(samples: DataFrame, metric: str = CPU, limit: float = 70) -> DataFrame:
    """(namespace, instance_id, window_start, average) of buckets averaging above ``limit``."""
    avgs = (metric_average(samples.where((F.col("metric") == metric) & F.col("value").isNotNull()), HOST)
            .select(*HOST, "window_start", "average"))
    return avgs.where(F.col("average") > limit)


def gauge_values(samples: DataFrame, gauges: list[str] = GAUGES) -> DataFrame:
    """Current value per (namespace, instance_id, metric): latest ts, then latest sample id."""
    return (samples.where(F.col("metric").isin(gauges) & F.col("value").isNotNull())
            .groupBy(*SERIES)
            .agg(F.max_by("value", F.struct("ts", "sample_id")).alias("value")))


def gauge_snapshot(samples: DataFrame, gauges: list[str] = GAUGES) -> DataFrame:
    """One row per instance, one column per gauge (NULL when it has no value)."""
    return (gauge_values(samples, gauges)
            .groupBy(*HOST).pivot("metric", gauges).agg(F.first("value")))


def metrics_report(snapshot: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Gauge columns as ``(metric, value)`` rows, dropping missing values."""
    return (snapshot.unpivot(keys, metrics, "metric", "value")
            .where(F.col("value").isNotNull()))


def sustained_breaches(samples: DataFrame, metric: str = CPU, limit: float = 70,
                       min_buckets: int = 3, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Runs of at least ``min_buckets`` consecutive breach buckets per instance.

    Consecutive breach buckets have bucket numbers that rise with their row number, so
    ``bucket_number - row_number`` is constant along a run (gaps and islands)."""
    b = breach_buckets(samples, metric, limit)
    idx = F.floor(F.unix_seconds("window_start") / period_seconds)
    run = idx - F.row_number().over(Window.partitionBy(*HOST).orderBy("window_start"))
    return (b.withColumn("_run", run)
            .groupBy(*HOST, "_run")
            .agg(F.min("window_start").alias("episode_start"),
                 F.max("window_start").alias("_last"),
                 F.count(F.lit(1)).cast("int").alias("buckets"),
                 F.max("average").alias("peak_average"))
            .where(F.col("buckets") >= min_buckets)
            .select(*HOST, "episode_start",
                    (F.col("_last") + F.make_dt_interval(secs=F.lit(period_seconds))).alias("episode_end"),
                    "buckets", "peak_average"))


def data_gaps(samples: DataFrame, max_quiet_seconds: int = 900) -> DataFrame:
    """Silences longer than ``max_quiet_seconds`` between consecutive reports of a series.

    The ordered pass runs per series and hour, so one very busy series is spread over tasks."""
    times = samples.select(*SERIES, "ts").distinct()
    ordered = with_previous(times, SERIES, ["ts"], time_segment("ts"), ["ts"])
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1e6
    return (ordered.select(*SERIES, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"))
            .where(F.col("gap_start").isNotNull())
            .withColumn("gap_seconds", gap)
            .where(F.col("gap_seconds") > max_quiet_seconds))


def zscore_anomalies(samples: DataFrame, metric: str = CPU, history: int = 12,
                     threshold: float = 3.0) -> DataFrame:
    """Buckets whose average is more than ``threshold`` population standard deviations away
    from the mean of the series' ``history`` preceding buckets."""
    avgs = (metric_average(samples.where((F.col("metric") == metric) & F.col("value").isNotNull()), HOST)
            .select(*HOST, "window_start", "average"))
    w = Window.partitionBy(*HOST).orderBy("window_start").rowsBetween(-history, -1)
    scored = avgs.select("*", F.count("average").over(w).alias("_k"),
                         F.avg("average").over(w).alias("baseline_mean"),
                         F.stddev_pop("average").over(w).alias("baseline_std"))
    scored = scored.where((F.col("_k") == history) & (F.col("baseline_std") > 0))
    z = (F.col("average") - F.col("baseline_mean")) / F.col("baseline_std")
    return (scored.withColumn("z", z).where(F.abs("z") > threshold)
            .select(*HOST, "window_start", "average", "baseline_mean", "baseline_std", "z"))


def late_samples(samples: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per instance and UTC day of measurement: samples, samples received more than
    ``late_seconds`` late, and the largest delay in seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (samples.groupBy(*HOST, F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count_if(delay_us > late_seconds * 1_000_000).alias("late_samples"),
                 (F.max(delay_us) / 1e6).alias("max_delay_seconds")))


def approx_daily_percentiles(samples: DataFrame, metric: str = CPU, accuracy: int = 1000) -> DataFrame:
    """Daily p50, p95 and p99 per instance from a mergeable quantile sketch (rank error
    ``1/accuracy``), with the exact sample count."""
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.95, 0.99], accuracy)
    return (samples.where((F.col("metric") == metric) & F.col("value").isNotNull())
            .groupBy(*HOST, F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select(*HOST, "day", "samples", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def log_alerts_per_day(log_lines: DataFrame) -> DataFrame:
    """Lines mentioning 'Error' with a leading timestamp, per UTC day of it."""
    ts = leading_timestamp("line")
    return (log_lines.where(mentions_error("line")).select(F.to_date(ts).alias("day"))
            .where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("log_alerts")))


def breach_buckets_per_day(samples: DataFrame, metric: str = CPU, limit: float = 70) -> DataFrame:
    """Breach buckets per UTC day of the bucket start."""
    return (breach_buckets(samples, metric, limit)
            .groupBy(F.to_date("window_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("metric_alerts")))


def system_alerts(log_lines: DataFrame, samples: DataFrame) -> DataFrame:
    """One summary row per day that had log or metric problems, counting each kind."""
    logs = log_alerts_per_day(log_lines)
    metrics = breach_buckets_per_day(samples)
    return (logs.join(metrics, "day", "full_outer")
            .select("day", F.coalesce("log_alerts", F.lit(0)).alias("log_alerts"),
                    F.coalesce("metric_alerts", F.lit(0)).alias("metric_alerts"))
            .withColumn("total", F.col("log_alerts") + F.col("metric_alerts"))
            .where(F.col("total") > 0))


def disk_full_forecast(samples: DataFrame, metric: str = "disk_usage", least_growth: float = 0.001) -> DataFrame:
    """Days until each instance's disk is full, from the straight line that fits its usage best (least squares).

    Returns ``(namespace, instance_id, last_ts, growth_per_day, days_to_full)`` for instances with samples at two
    or more times. Values outside 0 to 100 are faults and ignored. ``days_to_full`` is 0 where the latest sample
    is 100, else NULL below ``least_growth`` points a day, else the days from ``last_ts`` until the line reaches
    100, at least 0.

    Times are measured from the instance's latest sample, so they are small exact numbers, the line's value
    there is its intercept, and the result does not depend on the date. Both passes are aggregates that combine
    before the shuffle."""
    used = samples.where((F.col("metric") == metric) & F.col("value").between(0, 100)).select(*HOST, "ts", "value")
    latest = (used.groupBy(*HOST)
              .agg(F.min("ts").alias("first_ts"), F.max(F.struct("ts", "value")).alias("last"))
              .where(F.col("first_ts") < F.col("last.ts"))
              .select(*HOST, F.col("last.ts").alias("last_ts"), (F.col("last.value") == 100).alias("is_full")))
    days = (F.unix_micros("ts") - F.unix_micros("last_ts")) / (86_400 * 1_000_000)
    usage = F.col("value").cast("double")
    line = (used.join(latest, HOST).withColumn("_days", days)
            .groupBy(*HOST, "last_ts", "is_full")
            .agg(F.regr_slope(usage, F.col("_days")).alias("growth_per_day"),
                 F.regr_intercept(usage, F.col("_days")).alias("_now")))
    to_full = F.greatest((100 - F.col("_now")) / F.col("growth_per_day"), F.lit(0.0))
    return line.select(*HOST, "last_ts", "growth_per_day",
                       F.when(F.col("is_full"), 0.0).when(F.col("growth_per_day") >= least_growth, to_full).alias("days_to_full"))
