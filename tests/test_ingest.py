"""Topic decoding, cleaning, merging and stored-report refresh."""

import json
from datetime import date


from casepulse.operators import quality
from casepulse.plans import ingest_jobs
from table_rows import frame, ts

SURVEY_TOPIC = "support.surveys.v1"
INTER_TOPIC = "support.interactions.v1"


# Broker records below are made up for the test.
def record(offset, payload, topic_name=SURVEY_TOPIC):
    value = None if payload is None else (payload if isinstance(payload, bytes) else json.dumps(payload).encode())
    return (b"k", value, topic_name, 0, offset, ts("2025-12-01 00:00:00"))


def test_clean_interactions_trims_and_flags(spark):
    rows = [(1, None, ts("2025-01-01 00:00:00"), " contact ", "\tr1\n", "  "),
            (2, 7, None, "Rep_Derivation", " R 2 ", None),
            (3, 8, ts("2025-01-01 00:00:00"), "", "r3", "web"),
            (3, 8, ts("2025-01-01 00:00:00"), "", "r3", "web")]
    got = quality.clean_interactions(frame(spark, "interactions", rows)).collect()
    assert len(got) == 4
    assert (got[0]["interaction_type"], got[0]["representative"], got[0]["channel"], got[0]["reject_reason"]) == (
        "contact", "r1", None, "missing_case_id")
    assert (got[1]["representative"], got[1]["reject_reason"]) == ("R 2", "missing_int_date")
    assert got[2]["interaction_type"] is None and got[2]["reject_reason"] is None


def test_clean_surveys_keeps_invalid_scores(spark):
    rows = [(1, 1, ts("2025-01-01 00:00:00"), 11, " web\n", "  Muy bien 😀 \n"),
            (2, 1, ts("2025-01-01 00:00:00"), None, "app", ""),
            (3, 1, ts("2025-01-01 00:00:00"), 0, "app", None)]
    got = quality.clean_surveys(frame(spark, "surveys", rows)).collect()
    assert [(r["channel"], r["comment"], r["score_valid"]) for r in got] == [
        ("web", "Muy bien 😀", False), ("app", None, False), ("app", None, True)]


def test_merge_by_key_latest_wins_and_is_idempotent(spark):
    current = frame(spark, "interactions", [(1, 10, ts("2025-01-01 00:00:00"), "contact", "r1", None, ts("2025-01-01 00:00:00")),
                                            (2, 20, ts("2025-01-02 00:00:00"), "contact", "r1", None, ts("2025-01-02 00:00:00"))])
    arrivals = frame(spark, "interactions", [(2, 20, ts("2025-01-02 00:00:00"), "closure", "r2", None, ts("2025-01-05 00:00:00")),
                                             (3, 30, ts("2025-01-03 00:00:00"), "contact", "r3", None, ts("2025-01-03 00:00:00"))])
    once = ingest_jobs.merge_by_key(current, arrivals, "interaction_id", "ingested_at")
    twice = ingest_jobs.merge_by_key(once, arrivals, "interaction_id", "ingested_at")
    rows = sorted((r["interaction_id"], r["interaction_type"]) for r in once.collect())
    assert rows == [(1, "contact"), (2, "closure"), (3, "contact")]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_consistency_check_finds_each_problem(spark):
    fresh = spark.createDataFrame([(date(2024, 1, 1), "derived", 10.0), (date(2024, 1, 1), "non_derived", 5.0),
                                   (None, "derived", 0.0), (date(2024, 2, 1), "derived", 1.0)],
                                  "month date, category string, nps double")
    stored = spark.createDataFrame([(date(2024, 1, 1), "derived", 10.0), (date(2024, 1, 1), "non_derived", 6.0),
                                    (None, "derived", 0.0), (None, "derived", 0.0),
                                    (date(2024, 3, 1), "derived", 150.0)], fresh.schema)
    got = sorted((str(r["month"]), r["category"], r["problem"])
                 for r in quality.check_nps(stored, fresh, ["month", "category"]).collect())
    assert got == [("2024-01-01", "non_derived", "different"), ("2024-02-01", "derived", "missing"),
                   ("2024-03-01", "derived", "extra"), ("2024-03-01", "derived", "out_of_range"),
                   ("None", "derived", "duplicated")]
    assert quality.check_nps(fresh, fresh, ["month", "category"]).count() == 0
