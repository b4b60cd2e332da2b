"""Data quality: cleaning before load, input checks, report consistency and dimension
conflicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepulse.functions.scores import is_valid_score, month_of
from casepulse.operators.joins import broadcast_if_bounded
from casepulse.operators.nps import case_attribution, last_interactions
from casepulse.operators.stats import null_safe_on

# Leading and trailing white space (spaces, tabs, line breaks).
EDGE_SPACE = r"^\s+|\s+$"


def trim_to_null(c: str):
    """Strip surrounding white space; an empty result becomes NULL. Inner text is unchanged."""
    stripped = F.regexp_replace(F.col(c), EDGE_SPACE, "")
    return F.nullif(stripped, F.lit(""))


def reject_reason(required: list[str]):
    """'missing_<col>' for the first NULL required column, else NULL."""
    out = None
    for c in reversed(required):
        out = F.when(F.col(c).isNull(), F.lit(f"missing_{c}")).otherwise(out) if out is not None \
            else F.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
    return out


def clean_records(df: DataFrame, text_columns: list[str], required: list[str]) -> DataFrame:
    """Trim text columns (blank to NULL) and add ``reject_reason`` for missing required fields.

    No row is dropped or merged: rows with a reason form the quarantine, the rest the clean
    table."""
    cleaned = df.select(*[trim_to_null(c).alias(c) if c in text_columns else F.col(c)
                          for c in df.columns])
    return cleaned.withColumn("reject_reason", reject_reason(required))


def clean_interactions(interactions: DataFrame) -> DataFrame:
    return clean_records(interactions, ["interaction_type", "representative", "channel"],
                         ["case_id", "int_date"])


def clean_surveys(surveys: DataFrame) -> DataFrame:
    out = clean_records(surveys, ["channel", "comment"], ["case_id", "int_date"])
    return out.select(*surveys.columns, is_valid_score().alias("score_valid"), "reject_reason")


def split_rejects(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of a frame with ``reject_reason``."""
    return (cleaned.where(F.col("reject_reason").isNull()),
            cleaned.where(F.col("reject_reason").isNotNull()))


CHECKS = ["empty_tables", "null_case_ids", "null_dates", "invalid_scores",
          "surveys_without_interactions", "interactions_with_unknown_representative",
          "duplicate_representatives", "cases_with_tied_last_interaction"]


def nps_input_checks(interactions: DataFrame, representatives: DataFrame,
                     surveys: DataFrame) -> DataFrame:
    """Eight checks that the NPS inputs are present and fit: ``(check_name, violations)``.

    Each input contributes one partial row of counts from a single pass (one aggregate per
    table, plus the anti joins, the per-representative count and the tie count); the partial
    rows are summed and unpivoted into one row per check."""
    def part(df, **counts):
        return df.agg(*[F.coalesce(v, F.lit(0)).cast("long").alias(k) for k, v in counts.items()])

    def empty(df):
        return (F.count(F.lit(1)) == 0).cast("long")

    interaction_cases = interactions.where(F.col("case_id").isNotNull()).select("case_id").distinct()
    per_case_surveys = (surveys.where(F.col("case_id").isNotNull())
                        .groupBy("case_id").agg(F.count(F.lit(1)).alias("n")))
    orphans = per_case_surveys.join(interaction_cases, "case_id", "left_anti")
    known = broadcast_if_bounded(representatives.select("representative").distinct())
    per_rep = (interactions.where(F.col("representative").isNotNull())
               .groupBy("representative").agg(F.count(F.lit(1)).alias("n")))
    unknown = per_rep.join(known, "representative", "left_anti")
    reps_per_code = representatives.groupBy("representative").agg(F.count(F.lit(1)).alias("n"))
    ties = last_interactions(interactions).groupBy("case_id").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        part(interactions, empty_tables=empty(interactions),
             null_case_ids=F.count_if(F.col("case_id").isNull()),
             null_dates=F.count_if(F.col("int_date").isNull())),
        part(surveys, empty_tables=empty(surveys),
             null_case_ids=F.count_if(F.col("case_id").isNull()),
             null_dates=F.count_if(F.col("int_date").isNull()),
             invalid_scores=F.count_if(~is_valid_score())),
        part(reps_per_code, empty_tables=empty(reps_per_code),
             duplicate_representatives=F.count_if(F.col("n") > 1)),
        part(orphans, surveys_without_interactions=F.sum("n")),
        part(unknown, interactions_with_unknown_representative=F.sum("n")),
        part(ties, cases_with_tied_last_interaction=F.count_if(F.col("n") >= 2)),
    ]
    totals = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in CHECKS]))
    pairs = ", ".join(f"'{c}', {c}" for c in CHECKS)
    return totals.select(F.expr(f"stack({len(CHECKS)}, {pairs}) AS (check_name, violations)"))


def check_nps(stored: DataFrame, recomputed: DataFrame, keys: list[str],
              value: str = "nps", tolerance: float = 1e-9) -> DataFrame:
    """Compare a stored report with a recompute: one row per key and problem among 'missing',
    'extra', 'duplicated', 'different' and 'out_of_range'. Keys match NULL to NULL."""
    s = (stored.groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("_copies"), F.first(value).alias("_stored"),
              F.count_if(F.col(value).isNull() | (F.col(value) < -100) | (F.col(value) > 100))
              .alias("_bad")))
    rk = [f"_r_{k}" for k in keys]
    r = recomputed.select(*[F.col(k).alias(n) for k, n in zip(keys, rk)],
                          F.col(value).alias("_fresh"), F.lit(True).alias("_in_r"))
    j = s.join(r, null_safe_on(s, r, keys, rk), "full_outer")
    in_s = F.col("_copies").isNotNull()
    in_r = F.col("_in_r").isNotNull()
    same = F.coalesce(F.abs(F.col("_stored") - F.col("_fresh")) <= tolerance,
                      F.col("_stored").isNull() & F.col("_fresh").isNull())
    problems = F.array_compact(F.array(
        F.when(~in_s, F.lit("missing")),
        F.when(~in_r, F.lit("extra")),
        F.when(F.col("_copies") > 1, F.lit("duplicated")),
        F.when((F.col("_copies") == 1) & in_r & ~same, F.lit("different")),
        F.when(F.col("_bad") > 0, F.lit("out_of_range")),
    ))
    key_cols = [F.when(in_s, F.col(k)).otherwise(F.col(n)).alias(k) for k, n in zip(keys, rk)]
    return j.select(*key_cols, F.explode(problems).alias("problem"))


def representative_team_conflicts(representatives: DataFrame) -> DataFrame:
    """Representatives listed under two or more distinct teams (NULL a value): the sorted
    teams, NULL first, and the row count."""
    per_rep = (representatives.groupBy("representative")
               .agg(F.array_sort(F.collect_set("team")).alias("_teams"),
                    F.max(F.col("team").isNull().cast("int")).alias("_has_null"),
                    F.count(F.lit(1)).alias("rows")))
    teams = F.when(F.col("_has_null") == 1,
                   F.concat(F.array(F.lit(None).cast("string")), F.col("_teams"))).otherwise(F.col("_teams"))
    return (per_rep.withColumn("teams", teams)
            .where(F.size("teams") >= 2)
            .select("representative", "teams", "rows"))


def _normalized_code(c):
    return F.lower(F.regexp_replace(c, EDGE_SPACE, ""))


def unknown_representative_codes(interactions: DataFrame, representatives: DataFrame) -> DataFrame:
    """Interaction representative codes unknown to the dimension, with a hint when they match
    after trimming and lower-casing."""
    per_rep = (interactions.where(F.col("representative").isNotNull())
               .groupBy("representative").agg(F.count(F.lit(1)).alias("rows")))
    known = broadcast_if_bounded(representatives.select("representative").distinct())
    unknown = per_rep.join(known, "representative", "left_anti")
    normalized = broadcast_if_bounded(
        representatives.select(_normalized_code(F.col("representative")).alias("_norm")).distinct()
        .withColumn("_hit", F.lit(True)))
    return (unknown.join(normalized, _normalized_code(unknown["representative"]) == normalized["_norm"], "left")
            .select("representative", "rows",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("matches_after_normalizing")))


def inactive_representative_attributions(interactions: DataFrame, representatives: DataFrame,
                                         surveys: DataFrame) -> DataFrame:
    """Per survey month: attributed surveys, and those attributed through a representatives
    row marked inactive (``is_active`` false) or of unknown status (NULL). A high share means
    team reports lean on stale dimension rows."""
    attributed = case_attribution(interactions, representatives, ["is_active"])
    per_case = (surveys.where(F.col("case_id").isNotNull())
                .groupBy("case_id", month_of("int_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("n")))
    joined = per_case.join(attributed, "case_id")
    weighted = F.col("n") * F.col("weight")
    return (joined.groupBy("month")
            .agg(F.sum(weighted).cast("long").alias("attributed_surveys"),
                 F.sum(F.when(F.col("is_active") == F.lit(False), weighted).otherwise(0)).cast("long")
                 .alias("inactive_surveys"),
                 F.sum(F.when(F.col("is_active").isNull(), weighted).otherwise(0)).cast("long")
                 .alias("unknown_status_surveys"))
            .withColumn("inactive_share", F.col("inactive_surveys") / F.col("attributed_surveys")))
