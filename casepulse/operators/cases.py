"""Case-level analytics over interactions and surveys: summaries, hand-overs, reopenings,
response lags, durations, workload and data-arrival measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepulse.functions.scores import is_valid_score, month_of, score_class
from casepulse.operators.nps import DERIVATION, case_teams, last_interaction_date
from casepulse.operators.ordered import time_segment, with_previous
from casepulse.operators.stats import exact_percentiles

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def _micros_between(later, earlier):
    return F.unix_micros(later) - F.unix_micros(earlier)


def dedup_interactions(interactions: DataFrame) -> DataFrame:
    """One row per interaction id: redelivered copies (identical rows) are removed.

    Hash-partitioned on the id, so no key can be hot."""
    return interactions.dropDuplicates(["interaction_id"])


def dedup_surveys(surveys: DataFrame) -> DataFrame:
    """One row per survey id (copies of one id are identical rows)."""
    return surveys.dropDuplicates(["survey_id"])


def case_summary(interactions: DataFrame, surveys: DataFrame, kind: str = DERIVATION) -> DataFrame:
    """One summary row per case seen in interactions: interaction, hand-over, representative and
    survey counts, first and last dates and the mean valid score."""
    inter = (dedup_interactions(interactions.where(F.col("case_id").isNotNull()))
             .groupBy("case_id")
             .agg(F.count(F.lit(1)).alias("interactions"),
                  F.min("int_date").alias("first_date"),
                  F.max("int_date").alias("last_date"),
                  F.count_if(F.col("interaction_type") == kind).alias("derivations"),
                  F.count_distinct("representative").alias("representatives")))
    surv = (dedup_surveys(surveys.where(F.col("case_id").isNotNull()))
            .groupBy("case_id")
            .agg(F.count(F.lit(1)).alias("surveys"),
                 F.avg(F.when(is_valid_score(), F.col("nps_score"))).alias("avg_valid_score")))
    return (inter.join(surv, "case_id", "left")
            .select("case_id", "interactions", "first_date", "last_date", "derivations",
                    "representatives", F.coalesce("surveys", F.lit(0)).alias("surveys"),
                    "avg_valid_score"))


def repeat_contacts(interactions: DataFrame, quiet_seconds: int = 7 * SECONDS_PER_DAY) -> DataFrame:
    """Cases the customer came back to after more than ``quiet_seconds`` without activity:
    ``(case_id, reopens, first_reopen_at)``.

    Distinct dates per case are formed by aggregation first, so repeated rows and a very busy
    case shrink before the ordered pass."""
    dates = (interactions.where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull())
             .select("case_id", "int_date").distinct())
    ordered = with_previous(dates, ["case_id"], ["int_date"], time_segment("int_date", 86_400),
                            ["int_date"])
    gaps = ordered.withColumn("_gap_us", _micros_between(F.col("int_date"), F.col("prev_int_date")))
    return (gaps.where(F.col("_gap_us") > quiet_seconds * 1_000_000)
            .groupBy("case_id")
            .agg(F.count(F.lit(1)).cast("int").alias("reopens"),
                 F.min("int_date").alias("first_reopen_at")))


def handover_edges(interactions: DataFrame, kind: str = DERIVATION) -> DataFrame:
    """Every hand-over as ``(case_id, from_representative, to_representative)``.

    Per case, distinct interactions with a date are ordered by date then id; each hand-over with
    a predecessor goes from the predecessor's representative to its own. The ordered pass runs
    per case and hour, so a case with a huge history is spread over many tasks."""
    rows = (dedup_interactions(
        interactions.where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull()))
        .select("case_id", "interaction_id", "int_date", "interaction_type", "representative"))
    ordered = with_previous(rows, ["case_id"], ["int_date", "interaction_id"],
                            time_segment("int_date"), ["representative"], sparse=True)
    return (ordered.where((F.col("interaction_type") == kind) & F.col("has_previous"))
            .select("case_id", F.col("prev_representative").alias("from_representative"),
                    F.col("representative").alias("to_representative")))


def handover_transitions(interactions: DataFrame, kind: str = DERIVATION) -> DataFrame:
    """Hand-over counts per (from, to) representative pair, NULL being a value."""
    return (handover_edges(interactions, kind)
            .groupBy("from_representative", "to_representative")
            .agg(F.count(F.lit(1)).alias("handovers")))


def representative_daily_workload(interactions: DataFrame) -> DataFrame:
    """Distinct interactions and cases per representative and UTC day."""
    rows = (interactions.where(F.col("representative").isNotNull() & F.col("int_date").isNotNull())
            .withColumn("day", F.to_date("int_date")))
    return (rows.groupBy("representative", "day")
            .agg(F.count_distinct("interaction_id").alias("interactions"),
                 F.count_distinct("case_id").alias("cases")))


def ingestion_lag(interactions: DataFrame, late_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Per UTC day of the event: events, events more than ``late_seconds`` late, the largest
    lag in whole seconds (rounded down) and the late share."""
    lag_us = _micros_between(F.col("ingested_at"), F.col("int_date"))
    return (interactions.where(F.col("int_date").isNotNull())
            .groupBy(F.to_date("int_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(lag_us > late_seconds * 1_000_000).alias("late_events"),
                 F.floor(F.max(lag_us) / 1_000_000).cast("long").alias("max_lag_seconds"))
            .withColumn("late_share", F.col("late_events") / F.col("events")))


def surveys_derived_after_answer(interactions: DataFrame, surveys: DataFrame,
                                 kind: str = DERIVATION) -> DataFrame:
    """Per survey month: surveys of handed-over cases, and how many of them count as derived
    only because the first hand-over came after the answer (or has no date)."""
    first = (interactions.where(F.col("case_id").isNotNull() & (F.col("interaction_type") == kind))
             .groupBy("case_id").agg(F.min("int_date").alias("first_derivation")))
    s = surveys.where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull())
    late = F.col("first_derivation").isNull() | (F.col("first_derivation") > F.col("int_date"))
    return (s.join(first, "case_id")
            .groupBy(month_of("int_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("derived_surveys"), F.count_if(late).alias("late_derived"))
            .withColumn("late_share", F.col("late_derived") / F.col("derived_surveys")))


def survey_response_lag(interactions: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per survey month: surveys, median hours from the case's latest interaction to the
    answer, and the share answered before that interaction."""
    s = dedup_surveys(surveys.where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull()))
    lagged = (s.join(last_interaction_date(interactions), "case_id")
              .select(month_of("int_date").alias("month"),
                      (_micros_between(F.col("int_date"), F.col("last_date")) / 3.6e9)
                      .alias("lag_hours")))
    share = (lagged.groupBy("month")
             .agg(F.avg(F.when(F.col("lag_hours") < 0, 1.0).otherwise(0.0)).alias("share_before_last")))
    med = exact_percentiles(lagged, ["month"], "lag_hours", {"median_lag_hours": 0.5},
                            count_name="surveys")
    return (med.join(share, "month")
            .select("month", "surveys", "median_lag_hours", "share_before_last"))


def case_resolution_time(interactions: DataFrame, representatives: DataFrame) -> DataFrame:
    """Median and 90th percentile case duration (first to last interaction, hours) per last team
    and month of the last interaction."""
    dur = (interactions.where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull())
           .groupBy("case_id")
           .agg((_micros_between(F.max("int_date"), F.min("int_date")) / 3.6e9).alias("hours")))
    teams = (case_teams(interactions, representatives)
             .select("case_id", "team", month_of("last_date").alias("month")).distinct())
    per_case = teams.join(dur, "case_id")
    return exact_percentiles(per_case, ["month", "team"], "hours",
                             {"median_hours": 0.5, "p90_hours": 0.9}, count_name="cases")


def duplicate_survey_report(surveys: DataFrame) -> DataFrame:
    """Cases with two or more survey rows: rows, distinct survey ids and exact repeats.

    Exact repeats are collapsed map-side by grouping on the whole row first."""
    whole = (surveys.where(F.col("case_id").isNotNull())
             .groupBy(*surveys.columns).agg(F.count(F.lit(1)).alias("_copies")))
    return (whole.groupBy("case_id")
            .agg(F.sum("_copies").alias("survey_rows"),
                 F.count_distinct("survey_id").alias("distinct_surveys"),
                 F.count(F.lit(1)).alias("_distinct_rows"))
            .where(F.col("survey_rows") >= 2)
            .select("case_id", "survey_rows", "distinct_surveys",
                    (F.col("survey_rows") - F.col("_distinct_rows")).alias("exact_repeats")))


def months_to_refresh(interactions: DataFrame, surveys: DataFrame, since) -> DataFrame:
    """Survey months whose NPS may change because a case got interactions ingested at or after
    ``since``: ``(month, touched_surveys)``. Surveys are counted per case and month before the
    join, so a case with very many surveys is one row."""
    touched = (interactions.where(F.col("case_id").isNotNull() & (F.col("ingested_at") >= since))
               .select("case_id").distinct())
    per_case = (surveys.where(F.col("case_id").isNotNull())
                .groupBy("case_id", month_of("int_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_case.join(touched, "case_id", "left_semi")
            .groupBy("month").agg(F.sum("_n").alias("touched_surveys")))


def approx_distinct_cases_per_month(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active cases per month of activity (HyperLogLog++, ``rsd``)."""
    return (interactions.where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull())
            .groupBy(month_of("int_date").alias("month"))
            .agg(F.approx_count_distinct("case_id", rsd).cast("double").alias("cases_approx")))


def comment_terms(surveys: DataFrame) -> DataFrame:
    """Term frequencies of survey comments per score class (promoter, passive, detractor).

    Terms are maximal runs of Unicode letters after lower-casing; ``surveys`` counts the
    distinct surveys containing a term and ``occurrences`` its total count."""
    s = (dedup_surveys(surveys.where(F.col("comment").isNotNull() & is_valid_score()))
         .select("survey_id", score_class().alias("class"),
                 F.explode(F.split(F.lower("comment"), r"[^\p{L}]+")).alias("term"))
         .where(F.col("term") != ""))
    per_survey = s.groupBy("class", "term", "survey_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_survey.groupBy("class", "term")
            .agg(F.count(F.lit(1)).alias("surveys"), F.sum("_n").alias("occurrences")))


def stalled_handovers(interactions: DataFrame, as_of, wait_seconds: int = SECONDS_PER_DAY, kind: str = DERIVATION) -> DataFrame:
    """Hand-overs after which the customer waited longer than ``wait_seconds`` for the case's next interaction.

    Returns ``(interaction_id, case_id, representative, handed_over_at, answered_at, waited_hours)``. A hand-over is
    answered by the case's next interaction of any type at a strictly later time; ``answered_at`` is NULL if there
    is none before ``as_of``, and the wait then lasts until ``as_of``.

    The silences of a case are found first, from its distinct times, per case and day; few are long enough. A
    hand-over stalled if such a silence begins at its time, whatever else happened in that moment."""
    end = F.lit(as_of).cast("timestamp")
    seen = interactions.where(F.col("case_id").isNotNull() & (F.col("int_date") < end))
    times = seen.select("case_id", "int_date").distinct()
    ordered = with_previous(times, ["case_id"], ["int_date"], time_segment("int_date", SECONDS_PER_DAY), ["int_date"])
    answered = (ordered.where(F.col("has_previous"))
                .select("case_id", F.col("prev_int_date").alias("handed_over_at"), F.col("int_date").alias("answered_at")))
    open_ended = (seen.groupBy("case_id").agg(F.max("int_date").alias("handed_over_at"))
                  .withColumn("answered_at", F.lit(None).cast("timestamp")))
    waited = _micros_between(F.coalesce("answered_at", end), F.col("handed_over_at"))
    silences = answered.unionByName(open_ended).withColumn("_waited", waited).where(F.col("_waited") > wait_seconds * 1_000_000)
    handovers = (dedup_interactions(seen.where(F.col("interaction_type") == kind))
                 .select("interaction_id", "case_id", "representative", F.col("int_date").alias("handed_over_at")))
    return (handovers.join(silences, ["case_id", "handed_over_at"])
            .select("interaction_id", "case_id", "representative", "handed_over_at", "answered_at",
                    (F.col("_waited") / 3.6e9).alias("waited_hours")))


def case_backlog_daily(interactions: DataFrame, closing: str = "closure") -> DataFrame:
    """New, closed, reopened and open cases for every UTC day from the first to the last interaction.

    Returns ``(day, new_cases, closed_cases, reopened_cases, open_cases)``. At the end of a day a case is closed if
    one of its interactions at its latest time so far is a ``closing`` one. A case that is new and closed on one
    day counts as both, so open cases are the day before's plus new and reopened minus closed ones.

    Each case is reduced to its state at the end of the days on which something happened; only changes of state
    are counted, and the running sum goes over one row per day of the calendar."""
    state = F.max(F.struct("int_date", (F.coalesce("interaction_type", F.lit("")) == closing).alias("closed")))
    days = (interactions.where(F.col("case_id").isNotNull() & F.col("int_date").isNotNull())
            .groupBy("case_id", F.to_date("int_date").alias("day")).agg(state["closed"].alias("closed")))
    month = F.year("day") * 12 + F.month("day")
    ordered = with_previous(days, ["case_id"], ["day"], month, ["closed"])
    was_closed = F.coalesce("prev_closed", F.lit(False))
    changes = (ordered.groupBy("day")
               .agg(F.count_if(~F.col("has_previous")).alias("new_cases"),
                    F.count_if(F.col("closed") & ~was_closed).alias("closed_cases"),
                    F.count_if(~F.col("closed") & was_closed).alias("reopened_cases")))
    calendar = changes.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    counts = ["new_cases", "closed_cases", "reopened_cases"]
    daily = calendar.join(changes, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("new_cases") + F.col("reopened_cases") - F.col("closed_cases")
    return daily.select("day", *counts, F.sum(change).over(so_far).alias("open_cases"))
