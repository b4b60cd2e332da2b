"""Monthly NPS reports on small hand-made tables covering the semantics that change numbers:
hand-overs after the survey, NOT IN with NULL keys, ties at the latest date, unknown
representatives, NULL dates, NULL and out-of-range scores, repeat surveys."""

from datetime import date

import pytest

from casepulse.operators import nps
from table_rows import frame, ts

INTERACTIONS = [
    (1, 1, ts("2024-01-05 09:00:00"), "contact", "r1"),
    (2, 1, ts("2024-01-06 10:00:00"), "rep_derivation", "r2"),
    (3, 1, ts("2024-01-07 11:00:00"), "rep_derivation", "r2"),
    (4, 2, ts("2024-01-10 09:00:00"), "contact", "r1"),
    (5, 3, ts("2024-01-15 09:00:00"), "contact", "r1"),
    (6, 3, ts("2024-01-15 09:00:00"), "contact", "r2"),
    (7, 4, ts("2024-01-31 09:00:00"), "contact", "r2"),
    (8, 4, ts("2024-02-01 00:00:00"), "rep_derivation", "r3"),
    (9, 5, ts("2024-02-02 09:00:00"), "contact", "r1"),
    (10, 5, ts("2024-02-03 09:00:00"), "contact", "r9"),
    (11, 6, ts("2024-02-10 09:00:00"), None, "r2"),
    (12, 7, ts("2024-02-12 09:00:00"), "contact", "r1"),
    (13, 8, None, "contact", "r1"),
]
REPRESENTATIVES = [("r1", "A"), ("r2", "B"), ("r3", "A")]
SURVEYS = [
    (1, 1, ts("2024-01-08 00:00:00"), 10),
    (2, 2, ts("2024-01-11 00:00:00"), 9),
    (3, 2, ts("2024-02-02 00:00:00"), 10),
    (4, 3, ts("2024-01-16 00:00:00"), 6),
    (5, 4, ts("2024-01-31 23:59:59"), 7),
    (6, 5, ts("2024-02-04 00:00:00"), 0),
    (7, 6, ts("2024-02-11 00:00:00"), 9),
    (8, 6, ts("2024-02-12 00:00:00"), None),
    (9, 6, ts("2024-02-13 00:00:00"), 11),
    (10, 8, ts("2024-02-14 00:00:00"), 8),
    (11, 9, ts("2024-02-15 00:00:00"), 10),
]
JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


@pytest.fixture
def tables(spark):
    return (frame(spark, "interactions", INTERACTIONS),
            frame(spark, "representatives", REPRESENTATIVES),
            frame(spark, "surveys", SURVEYS))


def counts(df, key):
    return {(r["month"], r[key]): (r["promoters"], r["detractors"], r["surveys"], round(r["nps"], 9))
            for r in df.collect()}


def test_derivation_report(tables):
    interactions, _, surveys = tables
    got = counts(nps.nps_by_derivation(interactions, surveys), "category")
    assert got == {
        (JAN, "derived"): (1, 0, 2, 50.0),
        (JAN, "non_derived"): (1, 1, 2, 0.0),
        (FEB, "non_derived"): (2, 1, 6, round(100 / 6, 9)),
    }


def test_derivation_report_by_last_interaction_month(tables):
    interactions, _, surveys = tables
    got = counts(nps.nps_by_derivation(interactions, surveys, month_from="last_interaction"), "category")
    assert got == {
        (JAN, "derived"): (1, 0, 1, 100.0),
        (JAN, "non_derived"): (2, 1, 3, round(100 / 3, 9)),
        (FEB, "derived"): (0, 0, 1, 0.0),
        (FEB, "non_derived"): (1, 1, 4, 0.0),
        (None, "non_derived"): (0, 0, 1, 0.0),
    }


def test_team_report(tables):
    interactions, reps, surveys = tables
    got = counts(nps.nps_by_team(interactions, reps, surveys), "team")
    assert got == {
        (JAN, "A"): (1, 1, 3, 0.0),
        (JAN, "B"): (1, 1, 2, 0.0),
        (FEB, "A"): (1, 0, 1, 100.0),
        (FEB, "B"): (1, 0, 3, round(100 / 3, 9)),
    }


def test_null_case_derivation_empties_non_derived(spark, tables):
    _, _, surveys = tables
    interactions = frame(spark, "interactions", INTERACTIONS + [(14, None, ts("2024-01-02 00:00:00"), "rep_derivation", "r1")])
    aware = counts(nps.nps_by_derivation(interactions, surveys), "category")
    assert set(aware) == {(JAN, "derived")}
    plain = counts(nps.nps_by_derivation(interactions, surveys, null_aware=False), "category")
    assert set(plain) == {(JAN, "derived"), (JAN, "non_derived"), (FEB, "non_derived")}


def test_duplicate_representative_rows_multiply(spark, tables):
    interactions, _, surveys = tables
    reps = frame(spark, "representatives", REPRESENTATIVES + [("r1", "A")])
    got = counts(nps.nps_by_team(interactions, reps, surveys), "team")
    assert got[(JAN, "A")][:3] == (2, 2, 5)


def test_report_sort_puts_null_month_last(tables):
    interactions, _, surveys = tables
    report = nps.nps_by_derivation(interactions, surveys, month_from="last_interaction")
    months = [r["month"] for r in nps.sort_report(report, ["month", "category"]).collect()]
    assert months[-1] is None and months[:-1] == sorted(m for m in months if m is not None)


def test_case_teams_weights_ties(tables):
    interactions, reps, _ = tables
    rows = {(r["case_id"], r["representative"], r["team"]): r["weight"]
            for r in nps.case_teams(interactions, reps).collect()}
    assert rows[(3, "r1", "A")] == 1 and rows[(3, "r2", "B")] == 1
    assert 5 not in {k[0] for k in rows}
    assert 8 not in {k[0] for k in rows}


def test_nps_bounds_and_cohorts_partition(tables):
    interactions, _, surveys = tables
    report = nps.nps_by_derivation(interactions, surveys, null_aware=False).collect()
    assert all(-100 <= r["nps"] <= 100 for r in report)
    known = {r[1] for r in INTERACTIONS if r[1] is not None}
    counted = sum(r["surveys"] for r in report)
    assert counted == sum(1 for s in SURVEYS if s[1] in known)


def test_result_does_not_depend_on_partitioning(tables):
    interactions, reps, surveys = tables
    base = counts(nps.nps_by_team(interactions, reps, surveys), "team")
    spread = counts(nps.nps_by_team(interactions.repartition(7), reps.repartition(3),
                                    surveys.repartition(5)), "team")
    assert base == spread


def test_input_checks_on_golden_tables(tables):
    from casepulse.operators.quality import nps_input_checks
    interactions, reps, surveys = tables
    got = {r["check_name"]: r["violations"] for r in nps_input_checks(interactions, reps, surveys).collect()}
    assert got == {"empty_tables": 0, "null_case_ids": 0, "null_dates": 1, "invalid_scores": 2,
                   "surveys_without_interactions": 1, "interactions_with_unknown_representative": 1,
                   "duplicate_representatives": 0, "cases_with_tied_last_interaction": 1}


def test_surveys_with_team_fans_out_per_attribution(tables):
    interactions, reps, surveys = tables
    teams = nps.case_teams(interactions, reps)
    attributed = nps.surveys_with_team(surveys, teams)
    # case 1: r2/B; case 2: r1/A; case 3: tie r1/A and r2/B; case 4: r3/A; case 6: r2/B; case 7: r1/A
    per_case = {1: 1, 2: 1, 3: 2, 4: 1, 6: 1, 7: 1}
    expected = sum(per_case.get(s[1], 0) for s in SURVEYS)
    assert attributed.count() == expected
