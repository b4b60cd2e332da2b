"""The monthly NPS report jobs and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepulse.operators import nps
from casepulse.plans.common import DERIVATION_REPORT, TEAM_REPORT, inputs
from casepulse.session import new_job_dir
from casepulse.sources.snapshots import SnapshotTable


def nps_by_derivation(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Monthly NPS of handed-over against never handed-over cases; the main entry job.

    Stores the report partitioned by month (at ``out_path`` or a fresh folder under the shared
    root; a rerun commits a new version) and returns it read back, sorted by month (NULL last)
    and category.
    """
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    report = nps.nps_by_derivation(interactions, surveys).select("month", "category", "nps")
    store = SnapshotTable(spark, out_path or new_job_dir(spark, "nps_by_derivation"), DERIVATION_REPORT, ["month"])
    store.write(report)
    stored = store.read()
    return nps.sort_report(stored.select("month", "category", "nps"), ["month", "category"])


def nps_by_team(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Monthly NPS per team of the representatives who last handled each surveyed case.

    Stores the report partitioned by month and returns it read back, sorted by month and team.
    """
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    report = nps.nps_by_team(interactions, reps, surveys).select("month", "team", "nps")
    store = SnapshotTable(spark, out_path or new_job_dir(spark, "nps_by_team"), TEAM_REPORT, ["month"])
    store.write(report)
    stored = store.read()
    return nps.sort_report(stored.select("month", "team", "nps"), ["month", "team"])


def nps_by_derivation_last_interaction_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derivation report with each survey in the month of its case's latest interaction."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    return nps.sort_report(
        nps.nps_by_derivation(interactions, surveys, month_from="last_interaction")
        .select("month", "category", "promoters", "detractors", "surveys", "nps"),
        ["month", "category"])


def nps_by_team_last_interaction_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team report with each survey in the month of its case's latest interaction."""
    interactions, reps, surveys = inputs(spark, tables_dir, "interactions", "representatives", "surveys")
    return nps.sort_report(
        nps.nps_by_team(interactions, reps, surveys, month_from="last_interaction")
        .select("month", "team", "promoters", "detractors", "surveys", "nps"),
        ["month", "team"])


def nps_by_derivation_plain_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derivation report where NULL case ids among hand-overs do not empty the
    non-derived cohort (a plain anti join instead of ``NOT IN``)."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    return nps.sort_report(
        nps.nps_by_derivation(interactions, surveys, null_aware=False)
        .select("month", "category", "promoters", "detractors", "surveys", "nps"),
        ["month", "category"])


def nps_derivation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promoter, detractor and survey counts behind the derivation report."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    report = nps.nps_by_derivation(interactions, surveys)
    return nps.sort_report(
        report.select("month", "category", "promoters", "detractors",
                      (F.col("surveys") - F.col("promoters") - F.col("detractors"))
                      .alias("passives_or_invalid"),
                      "surveys"),
        ["month", "category"])


def derived_case_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases handed over at least once, with hand-over count and first and last dates."""
    (interactions,) = inputs(spark, tables_dir, "interactions")
    return nps.derived_cases(interactions)


def case_last_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's latest-interaction representatives and teams, ties kept, with weights."""
    interactions, reps = inputs(spark, tables_dir, "interactions", "representatives")
    return nps.case_teams(interactions, reps)


def nps_by_representative_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly NPS per representative who last handled each surveyed case."""
    interactions, surveys = inputs(spark, tables_dir, "interactions", "surveys")
    return nps.sort_report(
        nps.nps_by_representative(interactions, surveys)
        .select("month", "representative", "promoters", "detractors", "surveys", "nps"),
        ["month", "representative"])
