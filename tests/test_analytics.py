"""Exact percentiles, bootstrap intervals, graph algorithms, JDBC ranges and plan shapes,
each against a brute-force version on small inputs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from casepulse.operators import bootstrap, model, nps
from casepulse.operators.stats import exact_percentiles
from casepulse.plans.common import inputs
from casepulse.sources.jdbc import range_predicates
from table_rows import frame, ts


def lower_percentile(values, p):
    s = sorted(values)
    k = max(math.ceil(p * len(s) - 1e-12), 1)
    return s[k - 1]


def test_exact_percentiles_match_sorting(spark):
    rng = random.Random(3)
    rows = []
    for g in ["a", "b", None]:
        n = {"a": 5000, "b": 7, None: 1}[g]
        rows += [(g, float(rng.choice([1, 2, 2, 3, 10, rng.random()]))) for _ in range(n)]
    rows += [("a", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in
           exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, accuracy=100).collect()}
    for g in ["a", "b", None]:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (len(vals), lower_percentile(vals, 0.5), lower_percentile(vals, 0.9))
    assert "c" not in got


def test_bootstrap_matches_row_resampling(spark):
    scores = [10] * 40 + [9] * 10 + [7] * 20 + [3] * 25 + [None] * 5
    counts = spark.createDataFrame([("A", 50, 25, len(scores))], "team string, promoters long, detractors long, surveys long")
    row = bootstrap.bootstrap_nps(counts, ["team"], replicates=4000).collect()[0]
    arr = np.array([-1 if s is None else s for s in scores])
    rng = np.random.default_rng(1)
    sample = arr[rng.integers(0, len(arr), size=(4000, len(arr)))]
    nps_b = 100.0 * ((sample >= 9).sum(1) - ((sample >= 0) & (sample <= 6)).sum(1)) / len(arr)
    lo, hi = np.quantile(nps_b, 0.025), np.quantile(nps_b, 0.975)
    assert row["nps"] == 25.0
    assert abs(row["nps_low"] - lo) <= 2.5 and abs(row["nps_high"] - hi) <= 2.5
    assert row["nps_low"] < 25.0 < row["nps_high"]


def test_case_features_count_people_without_copying_rows(spark):
    rows = [(1, 1, ts("2025-01-01 00:00:00"), "contact", "a"), (1, 1, ts("2025-01-01 00:00:00"), "contact", "a"),
            (2, 1, ts("2025-01-01 02:00:00"), "closure", "b"), (3, 1, None, "other", None), (4, 1, None, None, "a"),
            (5, None, None, "contact", "c")]
    reps = spark.createDataFrame([("b", "blue"), ("b", "amber")], "representative string, team string")
    features = model.case_features(frame(spark, "interactions", rows), reps)
    (got,) = features.collect()
    assert (got["interactions"], got["representatives"], got["unknown_types"], got["duration_hours"]) == (4, 2, 2, 2)
    assert (got["n_contact"], got["n_closure"], got["n_callback"], got["last_team"]) == (1, 1, 0, "amber")
    assert "Expand" not in features._jdf.queryExecution().executedPlan().toString()


def test_range_predicates_cover_every_row_once(spark):
    values = [None, -5, 0, 1, 24, 25, 26, 99, 100, 1000, None]
    df = spark.createDataFrame([(v,) for v in values], "case_id long")
    preds = range_predicates("case_id", 0, 100, 4)
    total = sum(df.where(p).count() for p in preds)
    assert total == len(values)
    assert df.where(" OR ".join(f"({p})" for p in preds)).count() == len(values)


def test_report_plans_stay_in_the_jvm_and_avoid_pair_joins(spark, small_tables):
    interactions, reps, surveys = inputs(spark, small_tables, "interactions", "representatives", "surveys")
    for df in (nps.nps_by_derivation(interactions, surveys), nps.nps_by_team(interactions, reps, surveys)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan
    team_plan = nps.last_interactions(interactions)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in team_plan
    scan = interactions.select("case_id", "interaction_type").where(F.col("interaction_type") == "x")
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "representative" not in text.split("ReadSchema")[1]


def test_exact_percentiles_stay_exact_when_the_sketch_is_too_coarse(spark):
    rng = random.Random(9)
    rows = [(g, float(rng.randint(0, 50))) for g in ["a", "b", None] for _ in range(700)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["p10"], r["p50"], r["p95"]) for r in
           exact_percentiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p95": 0.95},
                             accuracy=10, margin=0.0).collect()}
    for g in ["a", "b", None]:
        vals = [v for k, v in rows if k == g]
        assert got[g] == tuple(lower_percentile(vals, p) for p in (0.1, 0.5, 0.95))


def test_broadcast_only_within_the_proven_bound(spark):
    from casepulse.operators.joins import broadcast_if_bounded
    small = spark.range(3).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    assert broadcast_if_bounded(small, max_rows=3) is not small
    assert broadcast_if_bounded(big, max_rows=3) is big
    joined = spark.range(10).withColumnRenamed("id", "k").join(broadcast_if_bounded(small, max_rows=3), "k")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()



def test_range_predicates_reject_bad_bounds():
    import pytest
    with pytest.raises(ValueError):
        range_predicates("case_id", 10, 0, 4)
    assert range_predicates("case_id", 0, 10, 1) == ["case_id IS NOT NULL", "case_id IS NULL"]
