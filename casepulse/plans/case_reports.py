"""Case analytics and extra NPS views as jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepulse.operators import cases, nps, nps_views
from casepulse.plans.common import inputs
from casepulse.session import new_job_dir
from casepulse.sources.snapshots import SnapshotTable


def nps_by_channel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly NPS per survey channel."""
    (surveys,) = inputs(spark, tables_dir, "surveys")
    return nps.sort_report(
        nps_views.nps_by_channel(surveys)
        .select("month", "channel", "promoters", "detractors", "surveys", "nps"), ["month", "channel"])


def nps_by_derivation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NPS by number of hand-overs of the case: '0', '1', '2', '3+'."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    return nps_views.nps_by_derivation_count(interactions, surveys).orderBy("bucket")


def nps_rolling_3_month_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team NPS pooled with the two preceding calendar months."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return nps.sort_report(nps_views.nps_rolling_3_month_by_team(interactions, reps, surveys),
                           ["month", "team"])


def nps_month_over_month_change_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team NPS with the previous calendar month's NPS and the change."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return nps.sort_report(nps_views.nps_month_over_month_change_by_team(interactions, reps, surveys),
                           ["month", "team"])


def team_nps_rank_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams ranked by NPS within each month."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return nps.sort_report(nps_views.team_nps_rank_monthly(interactions, reps, surveys),
                           ["month", "rank", "team"])


def team_monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly team NPS, attributed cases and the handed-over share of them."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return nps.sort_report(nps_views.team_monthly_scorecard(interactions, reps, surveys),
                           ["month", "team"])


def top_detractor_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's ten representatives whose last-handled cases drew the most detractors."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    return nps_views.top_detractor_representatives(interactions, surveys).orderBy("month", "rank")


def survey_response_rate_by_team_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cases with a survey, per month of last interaction and last team."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return nps.sort_report(nps_views.survey_response_rate(interactions, reps, surveys), ["month", "team"])


def survey_response_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey month: median hours from the case's last interaction to the answer."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    return cases.survey_response_lag(interactions, surveys).orderBy("month")


def case_resolution_time_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile case duration per last team and closing month."""
    interactions, reps = inputs(spark, tables_dir, "interactions", "representatives")
    return nps.sort_report(cases.case_resolution_time(interactions, reps), ["month", "team"])


def surveys_derived_after_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: surveys counted as derived only because the hand-over came later."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    return cases.surveys_derived_after_answer(interactions, surveys).orderBy("month")


def stalled_handovers(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01 00:00:00",
                      wait_hours: float = 24) -> DataFrame:
    """Hand-overs after which the customer waited more than a day for the case's next interaction."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return cases.stalled_handovers(interactions, as_of, int(float(wait_hours) * cases.SECONDS_PER_HOUR))


def case_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, closed, reopened and still open cases at the end of every day."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return cases.case_backlog_daily(interactions).orderBy("day")


def case_summary_table(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One summary row per case, stored as a lake table and returned read back."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    summary = cases.case_summary(interactions, surveys)
    store = SnapshotTable(spark, out_path or new_job_dir(spark, "case_summary"), summary.schema)
    store.write(summary)
    return store.read()


def repeat_contact_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases reopened after more than seven quiet days."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return cases.repeat_contacts(interactions)


def handover_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-over counts between representatives."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return cases.handover_transitions(interactions)


def representative_daily_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct interactions and cases per representative and day."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return cases.representative_daily_workload(interactions)


def ingestion_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrival lag of interaction events."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return cases.ingestion_lag(interactions).orderBy("day")


def duplicate_survey_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with several survey rows: exact repeats against genuine repeat surveys."""
    (surveys,) = inputs(spark, tables_dir, "surveys")
    return cases.duplicate_survey_report(surveys)


def nps_months_to_refresh(spark: SparkSession, tables_dir: str,
                          since: str = "2025-12-01 00:00:00") -> DataFrame:
    """Report months touched by interactions ingested at or after ``since`` (UTC)."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    return cases.months_to_refresh(interactions, surveys, F.lit(since).cast("timestamp")).orderBy("month")


def approx_distinct_cases_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active cases per month."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return cases.approx_distinct_cases_per_month(interactions).orderBy("month")


def survey_comment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment term frequencies per score class."""
    (surveys,) = inputs(spark, tables_dir, "surveys")
    return cases.comment_terms(surveys)


def nps_by_site_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly NPS per site of the representatives who last handled each surveyed case."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return nps.sort_report(
        nps.nps_by_attribute(interactions, reps, surveys, "site")
        .select("month", "site", "promoters", "detractors", "surveys", "nps"), ["month", "site"])


def escalation_rate_by_team_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cases escalated at least once, per month of last interaction and last team."""
    interactions, reps = inputs(spark, tables_dir, "interactions", "representatives")
    return nps.sort_report(nps_views.escalation_rate(interactions, reps), ["month", "team"])


def first_contact_resolution_by_team_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of closed cases resolved by one representative without hand-over, per last team
    and month of the latest interaction."""
    interactions, reps = inputs(spark, tables_dir, "interactions", "representatives")
    return nps.sort_report(nps_views.first_contact_resolution(interactions, reps), ["month", "team"])
