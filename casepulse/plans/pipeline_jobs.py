"""End-to-end jobs: the daily ETL, the daily monitoring run, report refresh and SQL steps."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casepulse.operators import logs, metrics, quality, refresh
from casepulse.plans.common import STORED_REPORTS, inputs, of_day, store_days, store_run
from casepulse.plans.monitoring_jobs import DEFAULT_AS_OF
from casepulse.plans.stream_jobs import land_new_records
from casepulse.session import new_job_dir
from casepulse.sources import topic
from casepulse.sources.parts import PartTable
from casepulse.sources.snapshots import SnapshotTable
from casepulse.sources.tables import write_csv_report


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run a user's SQL step over named tables (temporary views of this session)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


# A SQL transformation step as analysts write them: chained common table expressions and a subquery. Per
# month and site: escalations, and how they compare with the average site of that month.
SITE_ESCALATION_STEP = """
WITH desks AS (
    SELECT DISTINCT representative, site FROM representatives WHERE site IS NOT NULL
), monthly AS (
    SELECT trunc(i.int_date, 'MM') AS month, d.site,
           count(*) AS interactions,
           count_if(i.interaction_type = 'escalation') AS escalations
    FROM interactions i JOIN desks d ON trim(i.representative) = d.representative
    WHERE i.int_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.month, m.site, m.interactions, m.escalations,
       m.escalations - (SELECT avg(o.escalations) FROM monthly o WHERE o.month = m.month) AS above_average
FROM monthly m
"""


def run_sql_step(spark: SparkSession, tables_dir: str, text: str = SITE_ESCALATION_STEP) -> DataFrame:
    """Run a SQL step (by default ``SITE_ESCALATION_STEP``) over interactions, representatives and
    surveys."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return run_sql(spark, text, {"interactions": interactions, "representatives": reps, "surveys": surveys})


def nps_report_refresh(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                       months: list | None = None) -> DataFrame:
    """Refresh the stored derivation and team reports, wholly or for ``months``.

    Without a store path this runs the monthly schedule on a fresh store: a full load, then a
    refresh of the two latest report months, and returns the stored reports read back."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    store = PartTable(spark, store_path or new_job_dir(spark, "nps_reports"), STORED_REPORTS, "month")
    if months is not None:
        months = [date.fromisoformat(m) if isinstance(m, str) else m for m in months]
    if store_path is None and months is None:
        refresh.refresh_reports(store, refresh.combined_reports(interactions, reps, surveys))
        latest = (store.read().where(F.col("month").isNotNull())
                  .select("month").distinct().orderBy(F.desc("month")).limit(2))
        months = [r["month"] for r in latest.collect()]
    # A month-scoped refresh only reads the surveys of those months.
    if months is not None:
        surveys = refresh.surveys_in_months(surveys, months)
        interactions = refresh.interactions_of(interactions, surveys)
    out = refresh.refresh_reports(store, refresh.combined_reports(interactions, reps, surveys), months)
    return out.select("report", "month", "group_value", "nps")


REVISIONS = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("group_value", T.StringType()), T.StructField("old_nps", T.DoubleType()),
    T.StructField("new_nps", T.DoubleType()), T.StructField("refresh", T.LongType()),
])


def nps_late_data_revisions(spark: SparkSession, tables_dir: str, since: str = "2025-12-01 00:00:00",
                            store_path: str | None = None) -> DataFrame:
    """Refresh the stored NPS reports for the months that data arriving from ``since`` on can have changed, and
    list every published figure that changed. The list of each refresh stays stored beside the reports."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    base = store_path or new_job_dir(spark, "nps_revisions")
    return refresh.revise_reports(PartTable(spark, f"{base}/reports", STORED_REPORTS, "month"),
                                  PartTable(spark, f"{base}/revisions", REVISIONS, "refresh"),
                                  interactions, reps, surveys, since)


def support_etl_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily data path: decode new topic records, merge them with the tables, clean, compute
    both monthly reports and load them as lake tables. Returns the loaded reports.

    Run daily with the same ``out_dir``, it decodes only the records that arrived since the day before; earlier
    ones are read from the landed table.

    The reports are computed from the cleaned tables: rows without a case id or date go to
    the quarantine and representative codes are trimmed, so the numbers can differ from the
    reports over the raw tables (which keep the raw tables' NOT IN and exact-match rules)."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    base = out_dir or new_job_dir(spark, "support_etl")
    decoded = land_new_records(spark, f"{base}/topics", tables_dir).read().withColumnRenamed("broker_ts", "timestamp")
    all_inter = interactions.unionByName(topic.topic_interactions(decoded).select(*interactions.columns))
    all_surv = surveys.unionByName(topic.topic_surveys(decoded).select(*surveys.columns))
    clean_inter, bad_inter = quality.split_rejects(quality.clean_interactions(all_inter))
    clean_surv, bad_surv = quality.split_rejects(quality.clean_surveys(all_surv))
    store_run(spark, f"{base}/interactions_quarantine", bad_inter)
    store_run(spark, f"{base}/surveys_quarantine", bad_surv)
    reports = refresh.combined_reports(clean_inter.drop("reject_reason"), reps,
                                       clean_surv.drop("reject_reason", "score_valid"))
    store = SnapshotTable(spark, f"{base}/nps_reports", STORED_REPORTS, ["month"])
    store.write(reports)
    return store.read().select("report", "month", "group_value", "nps")


def monitoring_daily(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                     out_dir: str | None = None, day: str | None = None) -> DataFrame:
    """The daily monitoring run: log alerts, metric alerts, the summary alert and the gauge CSV
    report. Returns every alert raised, log, metric and summary, in one alerts layout.

    With ``day`` (``YYYY-MM-DD``) the run covers that UTC day only, as its scheduled run would:
    log alerts and the summary of that day, and the metric check at the end of the day."""
    log_lines, samples = inputs(spark, tables_dir, "log_lines", "metric_samples")
    base = out_dir or new_job_dir(spark, "monitoring")
    day_lines, day_samples = of_day(log_lines, samples, day)
    log_alerts = logs.log_alerts(day_lines).select("ts", "kind", "source", "subject", "message")
    summary_rows = metrics.system_alerts(day_lines, day_samples)
    if day is not None:
        as_of = (date.fromisoformat(day) + timedelta(days=1)).isoformat() + " 00:00:00"
    metric_alerts = metrics.metric_alerts(samples, as_of).select(
        F.col("window_start").alias("ts"), F.lit("metric").alias("kind"),
        F.concat_ws("/", "namespace", "instance_id").alias("source"),
        F.format_string("CPU above limit on %s", F.col("instance_id")).alias("subject"), "message")
    summary = summary_rows.select(
        F.col("day").cast("timestamp").alias("ts"), F.lit("system").alias("kind"),
        F.lit("monitoring").alias("source"),
        F.format_string("Problems on %s", F.col("day").cast("string")).alias("subject"),
        F.format_string("%d log alerts and %d metric alerts", "log_alerts", "metric_alerts").alias("message"))
    alerts = log_alerts.unionByName(metric_alerts).unionByName(summary)
    stored = store_days(spark, f"{base}/alerts", alerts.withColumn("day", F.to_date("ts")), day).drop("day")
    report = metrics.gauge_values(samples).select(
        "namespace", "instance_id", "metric", F.col("value").cast("string").alias("value"))
    write_csv_report(report, f"{base}/metrics_report")
    return stored
