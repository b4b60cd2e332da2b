"""Further NPS views: by channel, by hand-over count, smoothed, ranked and scorecards.

Team views reuse the monthly team counts of ``nps.nps_by_team`` (latest-interaction
attribution, ties fanned out), so every team view agrees with the team report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepulse.functions.scores import is_detractor, month_of, nps_value
from casepulse.operators.nps import (
    DERIVATION, case_teams, last_interactions, nps_by_team, survey_counts, surveys_by_case_month,
    weighted_counts, with_nps,
)


def _month_index(month="month"):
    """Months since year 0, so calendar neighbours differ by exactly 1."""
    return F.year(month) * 12 + F.month(month)


def nps_by_channel(surveys: DataFrame) -> DataFrame:
    """Monthly NPS per survey channel over all surveys."""
    return with_nps(survey_counts(surveys.withColumn("month", month_of("int_date")),
                                  ["month", "channel"]))


def nps_by_derivation_count(interactions: DataFrame, surveys: DataFrame,
                            kind: str = DERIVATION) -> DataFrame:
    """NPS by how many distinct hand-overs a case had: '0', '1', '2' or '3+', all months."""
    handovers = (interactions.where(F.col("case_id").isNotNull())
                 .groupBy("case_id")
                 .agg(F.count_distinct(F.when(F.col("interaction_type") == kind,
                                              F.col("interaction_id"))).alias("_h")))
    bucket = F.when(F.col("_h") >= 3, "3+").otherwise(F.col("_h").cast("string"))
    per_case = survey_counts(surveys.where(F.col("case_id").isNotNull()), ["case_id"])
    joined = per_case.join(handovers.select("case_id", bucket.alias("bucket")), "case_id")
    return (with_nps(weighted_counts(joined, ["bucket"]))
            .select("bucket", "surveys", "promoters", "detractors", "nps"))


def team_month_counts(interactions, representatives, surveys) -> DataFrame:
    """Monthly team counts (promoters, detractors, surveys) without the NULL month."""
    return (nps_by_team(interactions, representatives, surveys)
            .where(F.col("month").isNotNull()))


def nps_rolling_3_month_by_team(interactions, representatives, surveys) -> DataFrame:
    """Team NPS pooled over each month and the two calendar months before it."""
    counts = team_month_counts(interactions, representatives, surveys)
    w = Window.partitionBy("team").orderBy(_month_index()).rangeBetween(-2, 0)
    pooled = counts.select(
        "month", "team",
        F.sum("promoters").over(w).alias("p3"),
        F.sum("detractors").over(w).alias("d3"),
        F.sum("surveys").over(w).alias("surveys_3m"))
    return pooled.select("month", "team", "surveys_3m",
                         nps_value("p3", "d3", "surveys_3m").alias("nps_3m"))


def nps_month_over_month_change_by_team(interactions, representatives, surveys) -> DataFrame:
    """Each team's NPS, its NPS in the calendar month just before, and the change."""
    counts = team_month_counts(interactions, representatives, surveys)
    prev = Window.partitionBy("team").orderBy(_month_index()).rangeBetween(-1, -1)
    out = counts.select("month", "team", "nps", F.max("nps").over(prev).alias("previous_nps"))
    return out.withColumn("change", F.col("nps") - F.col("previous_nps"))


def team_nps_rank_monthly(interactions, representatives, surveys) -> DataFrame:
    """Teams ranked by NPS within each month, ties sharing a rank (1, 1, 3)."""
    counts = team_month_counts(interactions, representatives, surveys)
    w = Window.partitionBy("month").orderBy(F.col("nps").desc())
    return counts.select("month", "team", "nps", "surveys", F.rank().over(w).cast("int").alias("rank"))


def team_monthly_scorecard(interactions, representatives, surveys,
                           kind: str = DERIVATION) -> DataFrame:
    """Per month and team: weighted surveys, NPS, distinct attributed cases and the share of
    those cases that were ever handed over."""
    teams = (case_teams(interactions, representatives)
             .groupBy("case_id", "team").agg(F.sum("weight").alias("weight")))
    derived = (interactions.where(F.col("case_id").isNotNull())
               .groupBy("case_id")
               .agg(F.coalesce(F.bool_or(F.col("interaction_type") == kind), F.lit(False))
                    .alias("derived")))
    per_case = surveys_by_case_month(surveys.where(F.col("int_date").isNotNull()))
    # one row per (case, month, team): counting rows counts distinct cases
    joined = per_case.join(teams, "case_id").join(derived, "case_id", "left")
    w = F.col("weight")
    report = (joined.groupBy("month", "team")
              .agg(F.sum(F.col("promoters") * w).alias("promoters"),
                   F.sum(F.col("detractors") * w).alias("detractors"),
                   F.sum(F.col("surveys") * w).cast("long").alias("surveys"),
                   F.count(F.lit(1)).alias("cases"),
                   F.count_if(F.coalesce(F.col("derived"), F.lit(False))).alias("_derived_cases")))
    return report.select("month", "team", "surveys", nps_value().alias("nps"), "cases",
                         (F.col("_derived_cases") / F.col("cases")).alias("derived_share"))


def top_detractor_representatives(interactions, surveys, top: int = 10) -> DataFrame:
    """Each month's ``top`` representatives whose last-handled cases drew the most detractor
    surveys (ties broken by surveys, then representative)."""
    per_rep = (last_interactions(interactions).where(F.col("representative").isNotNull())
               .groupBy("case_id", "representative").agg(F.count(F.lit(1)).alias("weight")))
    per_case = (surveys.where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull())
                .groupBy("case_id", month_of("int_date").alias("month"))
                .agg(F.sum(is_detractor()).alias("det"), F.count(F.lit(1)).alias("n")))
    counts = (per_case.join(per_rep, "case_id")
              .groupBy("month", "representative")
              .agg(F.sum(F.col("det") * F.col("weight")).cast("long").alias("detractors"),
                   F.sum(F.col("n") * F.col("weight")).cast("long").alias("surveys")))
    w = Window.partitionBy("month").orderBy(F.col("detractors").desc(), F.col("surveys").desc(),
                                            F.col("representative").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("month", "rank", "representative", "detractors", "surveys"))


def survey_response_rate(interactions, representatives, surveys) -> DataFrame:
    """Share of cases, by month of last interaction and last team, with at least one survey."""
    teams = (case_teams(interactions, representatives)
             .select("case_id", "team", month_of("last_date").alias("month")).distinct())
    surveyed = (surveys.where(F.col("case_id").isNotNull())
                .select("case_id").distinct().withColumn("_surveyed", F.lit(1)))
    return (teams.join(surveyed, "case_id", "left")
            .groupBy("month", "team")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.count("_surveyed").alias("surveyed_cases"))
            .withColumn("response_rate", F.col("surveyed_cases") / F.col("cases")))


# The interaction type that marks an escalation (exact text).
ESCALATION = "escalation"


def escalation_rate(interactions: DataFrame, representatives: DataFrame,
                    kind: str = ESCALATION) -> DataFrame:
    """Share of cases escalated at least once, by month of the case's latest interaction and
    each distinct team of its latest interactions (ties kept, NULL team a group)."""
    teams = (case_teams(interactions, representatives)
             .select("case_id", "team", month_of("last_date").alias("month")).distinct())
    escalated = (interactions.where(F.col("case_id").isNotNull())
                 .groupBy("case_id")
                 .agg(F.coalesce(F.bool_or(F.col("interaction_type") == kind), F.lit(False))
                      .alias("_escalated")))
    return (teams.join(escalated, "case_id")
            .groupBy("month", "team")
            .agg(F.count(F.lit(1)).alias("cases"), F.count_if("_escalated").alias("escalated_cases"))
            .withColumn("escalation_rate", F.col("escalated_cases") / F.col("cases")))


# The interaction type that closes a case (exact text).
CLOSURE = "closure"


def first_contact_resolution(interactions: DataFrame, representatives: DataFrame,
                             closure: str = CLOSURE, kind: str = DERIVATION) -> DataFrame:
    """Among closed cases (some interaction of type ``closure``), the share resolved by one
    representative without a hand-over, by month of the latest interaction and each last team
    (ties kept, NULL team a group). Representatives count as stored; NULL codes are ignored."""
    teams = (case_teams(interactions, representatives)
             .select("case_id", "team", month_of("last_date").alias("month")).distinct())
    per_case = (interactions.where(F.col("case_id").isNotNull())
                .groupBy("case_id")
                .agg(F.coalesce(F.bool_or(F.col("interaction_type") == closure), F.lit(False)).alias("_closed"),
                     F.coalesce(F.bool_or(F.col("interaction_type") == kind), F.lit(False)).alias("_handed"),
                     F.count_distinct("representative").alias("_reps"))
                .where(F.col("_closed")))
    single = ~F.col("_handed") & (F.col("_reps") <= 1)
    return (teams.join(per_case, "case_id")
            .groupBy("month", "team")
            .agg(F.count(F.lit(1)).alias("closed_cases"), F.count_if(single).alias("first_contact_cases"))
            .withColumn("first_contact_rate", F.col("first_contact_cases") / F.col("closed_cases")))
