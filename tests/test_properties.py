"""Properties over random small tables with NULL keys, NULL dates, ties, odd types and
out-of-range scores."""

import random
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casepulse.functions.scores import month_of, nps_value
from casepulse.operators import nps
from table_rows import frame

TYPES = ["contact", "rep_derivation", "Rep_Derivation", "rep_derivation ", None, "closure"]


def random_tables(spark, seed, null_case_derivation):
    rng = random.Random(seed)
    base = datetime(2025, 1, 1)
    inter = []
    for i in range(300):
        case = rng.choice([None] + list(range(1, 40))) if rng.random() < 0.05 else rng.randint(1, 40)
        when = None if rng.random() < 0.05 else base + timedelta(hours=rng.choice(range(0, 24 * 90, 12)))
        kind = rng.choice(TYPES)
        if case is None and kind == "rep_derivation" and not null_case_derivation:
            kind = "contact"
        inter.append((i, case, when, kind, rng.choice(["r1", "r2", "r3", " r1", None])))
    if null_case_derivation:
        inter.append((999, None, base, "rep_derivation", "r1"))
    reps = [("r1", "A"), ("r2", "B"), ("r3", None), ("r2", "B")]
    surveys = [(j, rng.choice([None] + list(range(1, 45))), None if rng.random() < 0.05 else
                base + timedelta(days=rng.randint(0, 120)), rng.choice([None, -1, 0, 3, 6, 7, 8, 9, 10, 11]))
               for j in range(200)]
    surveys += surveys[:10]
    return (frame(spark, "interactions", inter), frame(spark, "representatives", reps),
            frame(spark, "surveys", surveys))


def as_map(df, key):
    return {(r["month"], r[key]): (r["promoters"], r["detractors"], r["surveys"],
                                   None if r["nps"] is None else round(r["nps"], 9)) for r in df.collect()}


@pytest.mark.parametrize("seed,null_case", [(1, False), (2, True), (3, False)])
def test_derivation_report_equals_its_building_blocks(spark, seed, null_case):
    interactions, _, surveys = random_tables(spark, seed, null_case)
    derived = nps.derived_cases(interactions).where(F.col("case_id").isNotNull())
    non_derived = nps.non_derived_cases(interactions)
    parts = []
    for cases, label in ((derived, nps.DERIVED), (non_derived, nps.NON_DERIVED)):
        cohort = nps.surveys_for_cases(surveys, cases).withColumn("month", month_of("int_date"))
        parts.append(nps.label_cohort(nps.nps_counts(cohort, ["month"]), label))
    composed = nps.union_cohorts(*parts).withColumn("nps", nps_value())
    assert as_map(composed, "category") == as_map(nps.nps_by_derivation(interactions, surveys), "category")
    if null_case:
        assert non_derived.count() == 0


@pytest.mark.parametrize("seed", [4, 5])
def test_latest_interactions_equal_join_back_to_latest_date(spark, seed):
    interactions, _, _ = random_tables(spark, seed, False)
    latest = nps.last_interaction_date(interactions).select(F.col("case_id").alias("l_case"), "last_date")
    joined = (interactions.join(latest, (F.col("case_id") == F.col("l_case"))
                                & (F.col("int_date") == F.col("last_date")))
              .select("case_id", "int_date", "representative"))
    def rows(df):
        return sorted(tuple(r) for r in df.select("case_id", "int_date", "representative").collect())
    assert rows(nps.last_interactions(interactions)) == rows(joined)


@pytest.mark.parametrize("seed", [6, 7])
def test_plain_anti_equals_not_in_without_null_keys(spark, seed):
    interactions, _, surveys = random_tables(spark, seed, False)
    assert as_map(nps.nps_by_derivation(interactions, surveys), "category") == \
        as_map(nps.nps_by_derivation(interactions, surveys, null_aware=False), "category")


@pytest.mark.parametrize("seed", [8, 9])
def test_team_counts_equal_surveys_times_weights(spark, seed):
    interactions, reps, surveys = random_tables(spark, seed, False)
    teams = nps.case_teams(interactions, reps)
    weights = {}
    for r in teams.collect():
        weights[r["case_id"]] = weights.get(r["case_id"], 0) + r["weight"]
    expected = sum(weights.get(r["case_id"], 0) for r in surveys.collect())
    got = nps.nps_by_team(interactions, reps, surveys).agg(F.sum("surveys")).first()[0] or 0
    assert got == expected
    report = nps.nps_by_team(interactions, reps, surveys).collect()
    assert all(-100 <= r["nps"] <= 100 for r in report)


interaction_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from(["contact", "rep_derivation", "Rep_Derivation", None]),
    st.sampled_from(["r1", "r2", None])), min_size=1, max_size=25)
survey_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(1, 7)),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.integers(-1, 11))), max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(interaction_rows, survey_rows)
def test_reports_hold_their_laws(spark, inter, surv):
    base = datetime(2025, 1, 1)
    interactions = frame(spark, "interactions", [
        (i, c, None if d is None else base + timedelta(days=31 * d), t, r) for i, (c, d, t, r) in enumerate(inter)])
    surveys = frame(spark, "surveys", [
        (j, c, None if d is None else base + timedelta(days=31 * d), s) for j, (c, d, s) in enumerate(surv)])
    report = nps.nps_by_derivation(interactions, surveys).collect()
    assert all(-100 <= r["nps"] <= 100 for r in report)
    blocked = any(c is None and t == "rep_derivation" for c, _, t, _ in inter)
    known = {c for c, _, _, _ in inter if c is not None}
    counted = sum(r["surveys"] for r in report)
    if not blocked:
        assert counted == sum(1 for c, _, _ in surv if c in known)
    else:
        derived = {c for c, _, t, _ in inter if c is not None and t == "rep_derivation"}
        assert counted == sum(1 for c, _, _ in surv if c in derived)
