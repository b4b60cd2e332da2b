"""Segmented ordered passes equal a plain per-key sort, across segment boundaries."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from casepulse.operators import cases
from casepulse.operators.ordered import with_previous, with_running_max
from table_rows import frame, ts


@pytest.mark.parametrize("sparse", [False, True])
@pytest.mark.parametrize("length", [1, 37])
def test_with_previous_matches_sorting(spark, length, sparse):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", "hot"] + ["hot"] * 5), rng.randint(0, 500), i, rng.choice(["x", "y", None]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v string")
    got = {r["id"]: (r["prev_v"], r["prev_id"], r["has_previous"]) for r in
           with_previous(df, ["k"], ["t", "id"], F.floor(F.col("t") / length), ["v", "id"], sparse=sparse).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["k", "t", "id"])
    for _, g in pdf.groupby("k"):
        prev = None
        for r in g.itertuples():
            exp = (None, None, False) if prev is None else (prev.v, prev.id, True)
            assert got[r.id] == exp
            prev = r


def test_sparse_segments_keep_tied_rows_and_leave_out_null_keys(spark):
    rows = [("a", 1, "x")] * 3 + [("a", 1, "y"), ("a", 99, None), ("a", None, "z"), (None, 1, "x"), (None, 2, "y")]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = with_previous(df, ["k"], ["t"], F.floor(F.col("t") / 10), ["t"], sparse=True).collect()
    assert sorted((r["t"], str(r["v"])) for r in got) == [(1, "x"), (1, "x"), (1, "x"), (1, "y"), (99, "None")]
    assert sorted((r["has_previous"], r["t"], r["prev_t"]) for r in got) == [
        (False, 1, None), (True, 1, 1), (True, 1, 1), (True, 1, 1), (True, 99, 1)]


def test_handovers_read_interactions_once_and_join_nothing(spark):
    rows = [(1, 1, ts("2025-01-01 10:00:00"), "contact", "A", "web", ts("2025-01-01 10:00:00")),
            (2, 1, ts("2025-01-01 10:05:00"), "rep_derivation", "B", "web", ts("2025-01-01 10:05:00")),
            (2, 1, ts("2025-01-01 10:05:00"), "rep_derivation", "B", "web", ts("2025-01-01 10:05:00")),
            (3, 1, ts("2025-01-03 10:00:00"), "rep_derivation", None, "web", ts("2025-01-03 10:00:00")),
            (4, 2, ts("2025-01-03 10:00:00"), "rep_derivation", "A", "web", ts("2025-01-03 10:00:00")),
            (None, 1, ts("2025-01-04 10:00:00"), "rep_derivation", "A", "web", None)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = cases.handover_transitions(frame(spark, "interactions", rows))
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {tuple(r) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got == {("A", "B", 1), ("B", None, 1), (None, "A", 1)}
    # By interaction, by case and segment, by case, and the counts.
    assert plan.count("+- Exchange hashpartitioning") == 4 and "Join" not in plan


def test_with_running_max_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["f1", "f2"]), i, i if rng.random() < 0.05 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, n long, s long")
    got = {(r["k"], r["n"]): r["m"] for r in
           with_running_max(df, ["k"], ["n"], F.floor(F.col("n") / 64), "s", "m").collect()}
    best = {}
    for k, n, s in sorted(rows):
        if s is not None:
            best[k] = max(best.get(k, s), s)
        assert got[(k, n)] == best.get(k)
