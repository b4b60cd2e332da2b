"""Monitoring jobs over log lines, metric samples and scheduler history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepulse.operators import alarms, logs, metrics, scheduler
from casepulse.plans.common import inputs, of_day, store_days, store_run
from casepulse.session import new_job_dir, use_utc
from casepulse.sources.logs import read_log_blocks
from casepulse.sources.tables import write_csv_report

# Defaults of the scheduled checks: the moment a metric check looks back from.
DEFAULT_AS_OF = "2025-12-31 12:00:00"


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines as structured records: time, level, service and message."""
    (log_lines,) = inputs(spark, tables_dir, "log_lines")
    return logs.parse_log_lines(log_lines)


def log_error_alerts(spark: SparkSession, tables_dir: str, alerts_path: str | None = None) -> DataFrame:
    """One alert per log line mentioning 'Error'; appended to the alerts table and read back."""
    (log_lines,) = inputs(spark, tables_dir, "log_lines")
    return store_run(spark, alerts_path or new_job_dir(spark, "log_alerts"), logs.log_alerts(log_lines))


def raw_log_file_scan(spark: SparkSession, logs_dir: str, names_in_folders: bool = False) -> DataFrame:
    """How much each raw log file below ``logs_dir`` holds, over what time, and where its errors begin. With
    ``names_in_folders`` a file is named by its folder ``file_name=...`` instead of its path."""
    use_utc(spark)
    return logs.scan_log_files(read_log_blocks(spark, logs_dir, names_in_folders))


def error_lines_by_service_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines, ERROR-level lines and 'Error' mentions per service and hour."""
    (log_lines,) = inputs(spark, tables_dir, "log_lines")
    return logs.error_lines_by_service_hour(log_lines)


def log_error_signatures_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top five ERROR signatures, digit runs masked so repeats group together."""
    (log_lines,) = inputs(spark, tables_dir, "log_lines")
    return logs.top_error_signatures(log_lines).orderBy("day", "rank")


def log_multiline_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-line events (tracebacks) reassembled onto the line that starts them."""
    (log_lines,) = inputs(spark, tables_dir, "log_lines")
    return logs.multiline_events(log_lines)


def metric_average_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute averages, counts, minimum and maximum of every metric series."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return metrics.metric_average(samples)


def latest_metric_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest five-minute average of every metric series."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return metrics.latest_metric_average(samples)


def metric_threshold_alerts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                            namespace: str | None = None, instance_id: str | None = None,
                            metric: str = metrics.CPU, limit: float = 70, period_seconds: int = 300,
                            lookback_seconds: int = 600) -> DataFrame:
    """Series of ``metric`` (by default every CPU series; or those of one namespace or instance) whose newest
    average, over ``period_seconds``, in the ``lookback_seconds`` before ``as_of`` is over ``limit``."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    for column, wanted in (("namespace", namespace), ("instance_id", instance_id)):
        if wanted is not None:
            samples = samples.where(F.col(column) == wanted)
    return metrics.metric_alerts(samples, as_of, {metric: limit if isinstance(limit, int) else float(limit)},
                                 int(period_seconds), int(lookback_seconds))


def metric_alarm_states(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                        rules_path: str | None = None) -> DataFrame:
    """Current state of every series that the alarm rules watch. ``rules_path`` names a file or folder of JSON
    lines with the fields of ``alarms.AlarmRule``; without it the two default rules apply."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    rules = (spark.read.schema(alarms.RULES_SCHEMA).json(rules_path) if rules_path
             else alarms.rules_table(spark, alarms.DEFAULT_RULES))
    return alarms.alarm_states(samples, rules, as_of)


def disk_full_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until each instance's disk is full, if its usage keeps growing as it did."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return metrics.disk_full_forecast(samples)


def metric_threshold_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual CPU samples strictly above the 70 percent limit."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return (metrics.filter_threshold(samples)
            .select("sample_id", "ts", "namespace", "instance_id", "metric", "value"))


def gauge_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of each gauge per instance (latest sample wins)."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return metrics.gauge_snapshot(samples)


def metrics_report_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Current gauges written as a CSV report (header, two decimals), replacing the previous
    report; returned as the CSV read back as text."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    report = metrics.gauge_values(samples).select(
        "namespace", "instance_id", "metric", F.col("value").cast("string").alias("value"))
    return write_csv_report(report, out_path or new_job_dir(spark, "metrics_report"))


def metric_sustained_breach_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of at least fifteen minutes with CPU averaging above 70 percent."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return metrics.sustained_breaches(samples)


def metric_data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than fifteen minutes in each metric series."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return metrics.data_gaps(samples)


def metric_rolling_zscore_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU five-minute averages more than three standard deviations from the last hour."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return metrics.zscore_anomalies(samples)


def late_metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples received more than ten minutes late, per instance and day."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return metrics.late_samples(samples)


def approx_metric_percentiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile CPU per instance."""
    (samples,) = inputs(spark, tables_dir, "metric_samples")
    return metrics.approx_daily_percentiles(samples)


def system_alert_summary(spark: SparkSession, tables_dir: str, day: str | None = None,
                         alerts_path: str | None = None) -> DataFrame:
    """Daily summary alerts of log and metric problems, written to the alerts table.

    With ``day`` (``YYYY-MM-DD``) only that day is summarised, as a scheduled daily run does."""
    log_lines, samples = inputs(spark, tables_dir, "log_lines", "metric_samples")
    summary = metrics.system_alerts(*of_day(log_lines, samples, day))
    stored = store_days(spark, alerts_path or new_job_dir(spark, "system_alerts"), summary, day)
    return stored.orderBy("day")


def stage_failure_alerts(spark: SparkSession, tables_dir: str, alerts_path: str | None = None) -> DataFrame:
    """Stage runs that failed on their last allowed attempt, written to the alerts table."""
    (task_runs,) = inputs(spark, tables_dir, "task_runs")
    return store_run(spark, alerts_path or new_job_dir(spark, "stage_alerts"),
                        scheduler.stage_failure_alerts(task_runs))


def failed_attempt_log_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the application logs reported while each failed stage attempt ran."""
    task_runs, log_lines = inputs(spark, tables_dir, "task_runs", "log_lines")
    return scheduler.failed_attempt_logs(task_runs, log_lines)


def stage_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipeline stage: runs, retried, recovered and finally failed runs."""
    (task_runs,) = inputs(spark, tables_dir, "task_runs")
    return scheduler.stage_retry_summary(task_runs)


def daily_run_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per daily pipeline run from its stages' final attempts."""
    (task_runs,) = inputs(spark, tables_dir, "task_runs")
    return scheduler.daily_run_outcome(task_runs)


def stage_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 95th percentile duration of successful attempts per stage."""
    (task_runs,) = inputs(spark, tables_dir, "task_runs")
    return scheduler.stage_duration_percentiles(task_runs)


def ops_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily health row combining log errors, CPU breaches and failed stage runs."""
    log_lines, samples, task_runs = inputs(spark, tables_dir, "log_lines", "metric_samples", "task_runs")
    parts = [
        metrics.log_alerts_per_day(log_lines).withColumnRenamed("log_alerts", "error_mentions"),
        metrics.breach_buckets_per_day(samples).withColumnRenamed("metric_alerts", "cpu_breach_buckets"),
        scheduler.failed_stage_runs_per_day(task_runs),
    ]
    joined = reduce(lambda a, b: a.join(b, "day", "full_outer"), parts)
    cols = ["error_mentions", "cpu_breach_buckets", "failed_stage_runs"]
    out = joined.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])
    return out.where(sum(F.col(c) for c in cols) > 0).orderBy("day")


def stage_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaks of two or more consecutive days on which a pipeline stage finally failed."""
    (task_runs,) = inputs(spark, tables_dir, "task_runs")
    return scheduler.failure_streaks(task_runs).orderBy("pipeline", "stage", "start_date")
