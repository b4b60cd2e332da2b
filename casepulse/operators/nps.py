"""Net Promoter Score of support cases: cohorts, last-touch team attribution and reports.

Semantics kept on purpose (they change the numbers):

- A case is *derived* (handed over) if any of its interactions has type exactly
  ``'rep_derivation'``, whenever it happened relative to the survey.
- The non-derived cohort follows SQL ``NOT IN``: one hand-over with a NULL case id empties it.
- Every survey row counts in the denominator; NULL and out-of-range scores count as neither
  promoter nor detractor.
- Team attribution keeps ties: every interaction at a case's latest date counts, once per
  matching representatives row.

Plan shape, chosen for very large and skewed inputs: interactions are reduced to one row per
case (partial aggregation before the shuffle) before any join; surveys are reduced to one row
per case and month before the join; latest interactions use a rank filter that Spark runs as a
partial top-1 before the shuffle, so a case with a huge history never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepulse.functions.scores import is_detractor, is_promoter, month_of, nps_value
from casepulse.operators.joins import broadcast_if_bounded

# The interaction type that marks a hand-over to another representative (exact text).
DERIVATION = "rep_derivation"
DERIVED, NON_DERIVED = "derived", "non_derived"

COUNT_COLUMNS = ["promoters", "detractors", "surveys"]


# ---------------------------------------------------------------- projections and filters

def filter_derivations(interactions: DataFrame, kind: str = DERIVATION) -> DataFrame:
    """Interactions of exactly type ``kind`` (case and spaces matter)."""
    return interactions.where(F.col("interaction_type") == kind)


def label_cohort(df: DataFrame, category: str) -> DataFrame:
    """Add the constant cohort label ``category``."""
    return df.withColumn("category", F.lit(category))


def sort_report(df: DataFrame, by: list[str]) -> DataFrame:
    """Sort a report by its keys, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in by])


def union_cohorts(*dfs: DataFrame) -> DataFrame:
    """Concatenate cohort results by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------- case-level reductions

def derived_cases(interactions: DataFrame, kind: str = DERIVATION) -> DataFrame:
    """Cases with at least one hand-over: ``(case_id, derivations, first_derivation,
    last_derivation)``. A NULL case id forms its own row when it has hand-overs."""
    return (filter_derivations(interactions, kind)
            .groupBy("case_id")
            .agg(F.count(F.lit(1)).alias("derivations"),
                 F.min("int_date").alias("first_derivation"),
                 F.max("int_date").alias("last_derivation")))


def has_null_case_derivation(interactions: DataFrame, kind: str = DERIVATION) -> Column:
    """Scalar subquery: is there a hand-over whose case id is NULL? (SQL ``NOT IN`` guard).

    The filter on ``case_id IS NULL`` reaches the Parquet scan, where row groups without NULLs
    are skipped from their statistics.
    """
    return filter_derivations(interactions.where(F.col("case_id").isNull()), kind).exists()


def case_cohorts(interactions: DataFrame, null_aware: bool = True,
                 kind: str = DERIVATION) -> DataFrame:
    """One row per non-NULL case: ``(case_id, category, last_date)``.

    One pass over interactions computes, per case, whether any row is a hand-over and the
    latest interaction date. With ``null_aware`` the non-derived cohort is empty when a
    hand-over has a NULL case id (SQL ``NOT IN``); without it, it is a plain anti join.
    """
    per_case = (interactions
                .where(F.col("case_id").isNotNull())
                .groupBy("case_id")
                .agg(F.coalesce(F.bool_or(F.col("interaction_type") == kind), F.lit(False))
                     .alias("derived"),
                     F.max("int_date").alias("last_date")))
    allow_non_derived = ~has_null_case_derivation(interactions, kind) if null_aware else F.lit(True)
    category = F.when(F.col("derived"), F.lit(DERIVED)).when(allow_non_derived, F.lit(NON_DERIVED))
    return (per_case
            .select("case_id", category.alias("category"), "last_date")
            .where(F.col("category").isNotNull()))


def non_derived_cases(interactions: DataFrame, null_aware: bool = True,
                      kind: str = DERIVATION) -> DataFrame:
    """Distinct non-NULL cases never handed over, under ``NOT IN`` rules when ``null_aware``."""
    return (case_cohorts(interactions, null_aware, kind)
            .where(F.col("category") == NON_DERIVED).select("case_id"))


def last_interactions(interactions: DataFrame) -> DataFrame:
    """Every interaction at its case's latest non-NULL date, ties and repeats kept.

    ``rank() == 1`` over the case is planned as a partial group limit before the shuffle and a
    final one after it, so only each task's local latest rows cross the network.
    """
    latest_first = Window.partitionBy("case_id").orderBy(F.col("int_date").desc())
    return (interactions
            .where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull())
            .select("case_id", "int_date", "representative")
            .withColumn("_rank", F.rank().over(latest_first))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def last_interaction_date(interactions: DataFrame) -> DataFrame:
    """Latest non-NULL interaction date per non-NULL case: ``(case_id, last_date)``."""
    return (interactions
            .where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull())
            .groupBy("case_id").agg(F.max("int_date").alias("last_date")))


def case_attribution(interactions: DataFrame, representatives: DataFrame, dims: list[str],
                     max_broadcast_rows: int | None = None) -> DataFrame:
    """Attribute each case to representatives attributes ``dims`` (team, site, ...) of its
    latest interactions, ties kept.

    Returns ``(case_id, representative, *dims, last_date, weight)``: one row per distinct
    combination, ``weight`` = tied latest rows times matching representatives rows, i.e. how
    often a survey of the case counts for it. Representatives match exactly; unknown or NULL
    codes drop. The representatives dimension is broadcast when its size is proven small.
    """
    last = last_interactions(interactions)
    per_rep = (last.groupBy("case_id", "representative")
               .agg(F.count(F.lit(1)).alias("ties"), F.max("int_date").alias("last_date")))
    reps = representatives.select("representative", *dims)
    reps = broadcast_if_bounded(reps, max_broadcast_rows) if max_broadcast_rows else broadcast_if_bounded(reps)
    return (per_rep.join(reps, "representative")
            .groupBy("case_id", "representative", *dims)
            .agg(F.sum("ties").alias("weight"), F.max("last_date").alias("last_date"))
            .select("case_id", "representative", *dims, "last_date", "weight"))


def case_teams(interactions: DataFrame, representatives: DataFrame,
               max_broadcast_rows: int | None = None) -> DataFrame:
    """Each case's latest-interaction teams: ``(case_id, representative, team, last_date,
    weight)``, ties kept (see ``case_attribution``)."""
    return case_attribution(interactions, representatives, ["team"], max_broadcast_rows)


def surveys_for_cases(surveys: DataFrame, cases: DataFrame) -> DataFrame:
    """A cohort's surveys: those whose case is in ``cases`` (a semi join; repeats kept)."""
    return surveys.join(cases.select("case_id"), "case_id", "left_semi")


def surveys_with_team(surveys: DataFrame, teams: DataFrame) -> DataFrame:
    """Surveys attributed to teams (many-to-many: a survey appears once per attribution row)."""
    return surveys.join(teams, "case_id")


# ---------------------------------------------------------------- survey counts

def classify_scores(surveys: DataFrame) -> DataFrame:
    """Add 0/1 ``promoter`` and ``detractor`` flags."""
    return surveys.withColumn("promoter", is_promoter()).withColumn("detractor", is_detractor())


def survey_counts(surveys: DataFrame, by: list) -> DataFrame:
    """``promoters``, ``detractors`` and ``surveys`` (every row) per group ``by``."""
    return (surveys.groupBy(*by)
            .agg(F.sum(is_promoter()).cast("long").alias("promoters"),
                 F.sum(is_detractor()).cast("long").alias("detractors"),
                 F.count(F.lit(1)).alias("surveys")))


def nps_counts(surveys: DataFrame, by: list) -> DataFrame:
    """Promoters, detractors and surveys per ``by`` (for example month, or month and team)."""
    return survey_counts(surveys, by)


def surveys_by_case_month(surveys: DataFrame) -> DataFrame:
    """Survey counts per (case, survey month), the compact form joined to case attributes."""
    return survey_counts(surveys.where(F.col("case_id").isNotNull())
                         .withColumn("month", month_of("int_date")), ["case_id", "month"])


def weighted_counts(df: DataFrame, by: list, weight: str | None = None) -> DataFrame:
    """Sum count columns per ``by``, each multiplied by ``weight`` when given."""
    w = F.col(weight) if weight else F.lit(1)
    return (df.groupBy(*by)
            .agg(*[F.sum(F.col(c) * w).cast("long").alias(c) for c in COUNT_COLUMNS]))


def with_nps(df: DataFrame) -> DataFrame:
    return df.withColumn("nps", nps_value())


# ---------------------------------------------------------------- the two monthly reports

def nps_by_derivation(interactions: DataFrame, surveys: DataFrame, month_from: str = "survey",
                      null_aware: bool = True) -> DataFrame:
    """Monthly NPS of derived against non-derived cases.

    Returns ``(month, category, promoters, detractors, surveys, nps)``. ``month_from`` is
    ``"survey"`` (the survey's month) or ``"last_interaction"`` (the month of the case's latest
    interaction). Surveys of cases without interactions are in neither cohort.
    """
    cohorts = case_cohorts(interactions, null_aware)
    if month_from == "survey":
        joined = surveys_by_case_month(surveys).join(cohorts.select("case_id", "category"), "case_id")
    elif month_from == "last_interaction":
        per_case = survey_counts(surveys.where(F.col("case_id").isNotNull()), ["case_id"])
        joined = per_case.join(
            cohorts.select("case_id", "category", month_of("last_date").alias("month")), "case_id")
    else:
        raise ValueError(f"month_from must be 'survey' or 'last_interaction', not {month_from!r}")
    return with_nps(weighted_counts(joined, ["month", "category"]))


def nps_by_team(interactions: DataFrame, representatives: DataFrame, surveys: DataFrame,
                month_from: str = "survey") -> DataFrame:
    """Monthly NPS per team of the representatives who last handled each surveyed case.

    Returns ``(month, team, promoters, detractors, surveys, nps)``; counts are weighted by the
    case's attribution weight, so ties fan out. NULL month and NULL team are groups.
    """
    teams = (case_teams(interactions, representatives)
             .groupBy("case_id", "team")
             .agg(F.sum("weight").alias("weight"), F.max("last_date").alias("last_date")))
    if month_from == "survey":
        joined = surveys_by_case_month(surveys).join(teams.select("case_id", "team", "weight"), "case_id")
    elif month_from == "last_interaction":
        per_case = survey_counts(surveys.where(F.col("case_id").isNotNull()), ["case_id"])
        joined = per_case.join(
            teams.select("case_id", "team", "weight", month_of("last_date").alias("month")), "case_id")
    else:
        raise ValueError(f"month_from must be 'survey' or 'last_interaction', not {month_from!r}")
    return with_nps(weighted_counts(joined, ["month", "team"], weight="weight"))


def nps_by_attribute(interactions: DataFrame, representatives: DataFrame, surveys: DataFrame,
                     dim: str) -> DataFrame:
    """Monthly NPS per value of representatives column ``dim`` (for example ``site``) of the
    case's latest interactions, ties fanned out like the team report."""
    attributed = (case_attribution(interactions, representatives, [dim])
                  .groupBy("case_id", dim).agg(F.sum("weight").alias("weight")))
    joined = surveys_by_case_month(surveys).join(attributed, "case_id")
    return with_nps(weighted_counts(joined, ["month", dim], weight="weight"))


def nps_by_representative(interactions: DataFrame, surveys: DataFrame) -> DataFrame:
    """Monthly NPS per representative of the case's latest interactions (no team lookup).

    Returns ``(month, representative, promoters, detractors, surveys, nps)``, ties fanned out,
    NULL and unknown representative codes kept as stored.
    """
    per_rep = (last_interactions(interactions)
               .groupBy("case_id", "representative").agg(F.count(F.lit(1)).alias("weight")))
    joined = surveys_by_case_month(surveys).join(per_rep, "case_id")
    return with_nps(weighted_counts(joined, ["month", "representative"], weight="weight"))
