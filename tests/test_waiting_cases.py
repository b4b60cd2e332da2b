"""Stalled hand-overs, daily backlog, and streams that watch for silence. All rows are made up."""

from datetime import date

from casepulse.operators import cases
from table_rows import frame, ts


def event(i, case, when, kind="contact", ingested=None):
    return (i, case, None if when is None else ts(when), kind, f"rep-{i}", None, ts(ingested or when or "2025-01-01 00:00:00"))


def test_stalled_handovers(spark):
    hand = "rep_derivation"
    rows = [event(1, 1, "2025-01-01 00:00:00", hand), event(1, 1, "2025-01-01 00:00:00", hand), event(2, 1, "2025-01-01 00:00:00"),
            event(3, 1, "2025-01-02 00:00:01", hand), event(4, 1, "2025-01-03 00:00:01"),
            event(5, 2, "2025-01-08 23:59:59", hand), event(6, 3, "2025-01-09 00:00:00", hand),
            event(7, 3, "2025-01-10 00:00:00"), event(8, None, "2025-01-01 00:00:00", hand), event(9, 4, None, hand)]
    got = {tuple(r) for r in cases.stalled_handovers(frame(spark, "interactions", rows), "2025-01-10 00:00:00").collect()}
    assert got == {(1, 1, "rep-1", ts("2025-01-01 00:00:00"), ts("2025-01-02 00:00:01"), 24 + 1 / 3600),
                   (5, 2, "rep-5", ts("2025-01-08 23:59:59"), None, 24 + 1 / 3600)}


def test_backlog_counts_changes_of_state(spark):
    rows = [event(1, 1, "2025-01-01 09:00:00"), event(2, 1, "2025-01-03 10:00:00", "closure"), event(3, 1, "2025-01-03 10:00:00"),
            event(4, 1, "2025-01-05 09:00:00"), event(5, 2, "2025-01-01 09:00:00", "closure"), event(6, 2, "2025-01-05 09:00:00", "closure"),
            event(7, 3, "2025-01-05 08:00:00", "closure"), event(8, 3, "2025-01-05 09:00:00", None), event(9, None, "2025-01-20 00:00:00")]
    got = [tuple(r) for r in cases.case_backlog_daily(frame(spark, "interactions", rows * 2)).orderBy("day").collect()]
    assert got == [(date(2025, 1, 1), 2, 1, 0, 1), (date(2025, 1, 2), 0, 0, 0, 1), (date(2025, 1, 3), 0, 1, 0, 0),
                   (date(2025, 1, 4), 0, 0, 0, 0), (date(2025, 1, 5), 1, 0, 1, 2)]
    assert cases.case_backlog_daily(frame(spark, "interactions", [])).collect() == []
