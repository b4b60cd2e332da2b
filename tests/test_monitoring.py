"""Log, metric and scheduler operators on small hand-made inputs (all lines, samples and runs
are made up for the tests)."""

from datetime import date, datetime
from decimal import Decimal
from casepulse.operators import metrics
from table_rows import frame, ts


def test_threshold_is_strict_and_per_metric(spark):
    rows = [(1, ts("2024-01-01 12:00:00"), None, "hosts", "i-1", "cpu_usage", Decimal("70.00")),
            (2, ts("2024-01-01 12:00:00"), None, "hosts", "i-1", "cpu_usage", Decimal("70.01")),
            (3, ts("2024-01-01 12:00:00"), None, "hosts", "i-1", "cpu_usage", None),
            (4, ts("2024-01-01 12:00:00"), None, "hosts", "i-1", "memory_usage", Decimal("99.00"))]
    df = frame(spark, "metric_samples", rows)
    assert [r["sample_id"] for r in metrics.filter_threshold(df).collect()] == [2]


def test_gauge_latest_write_wins(spark):
    rows = [(1, ts("2024-01-01 12:00:00"), None, "hosts", "i-1", "cpu_usage", Decimal("50.00")),
            (2, ts("2024-01-01 12:00:00"), None, "hosts", "i-1", "cpu_usage", Decimal("75.00")),
            (3, ts("2024-01-01 11:00:00"), None, "hosts", "i-1", "memory_usage", Decimal("60.00"))]
    snap = metrics.gauge_snapshot(frame(spark, "metric_samples", rows)).collect()
    assert [(r["cpu_usage"], r["memory_usage"], r["disk_usage"]) for r in snap] == [
        (Decimal("75.00"), Decimal("60.00"), None)]


def test_metric_alerts_test_only_the_newest_bucket(spark):
    def s(i, inst, hhmm, v):
        return (i, ts(f"2024-01-01 {hhmm}:00"), None, "hosts", inst, "cpu_usage", Decimal(v))
    rows = [s(1, "i-1", "11:59", "99"), s(2, "i-1", "12:00", "40"), s(3, "i-1", "12:05", "70"),
            s(4, "i-1", "12:09", "80"), s(5, "i-1", "12:10", "0"),
            s(6, "i-2", "12:01", "95"), s(7, "i-2", "12:06", "30"),
            s(8, "i-3", "12:07", "70"), s(9, "i-4", "11:00", "99")]
    alerts = metrics.metric_alerts(frame(spark, "metric_samples", rows), "2024-01-01 12:10:00").collect()
    assert [(r["instance_id"], r["window_start"], r["average"]) for r in alerts] == [
        ("i-1", datetime(2024, 1, 1, 12, 5), 75.0)]
    assert "i-1" in alerts[0]["message"] and "75.00" in alerts[0]["message"]


def test_sustained_breach_episodes(spark):
    def s(i, hhmm, v):
        return (i, ts(f"2024-01-01 {hhmm}:00"), None, "hosts", "i-1", "cpu_usage", Decimal(v))
    rows = [s(1, "10:00", "80"), s(2, "10:05", "90"), s(3, "10:10", "75"), s(4, "10:15", "60"),
            s(5, "10:20", "95"), s(6, "10:25", "95"), s(7, "10:35", "95")]
    got = [(r["episode_start"], r["episode_end"], r["buckets"], r["peak_average"])
           for r in metrics.sustained_breaches(frame(spark, "metric_samples", rows)).collect()]
    assert got == [(datetime(2024, 1, 1, 10, 0), datetime(2024, 1, 1, 10, 15), 3, 90.0)]


def test_no_problems_no_summary(spark):
    logs_df = frame(spark, "log_lines", [(1, "f", 1, "2025-12-25T10:00:00.000Z INFO [s] fine")])
    samples = frame(spark, "metric_samples", [(1, ts("2025-12-25 10:00:00"), None, "hosts", "i", "cpu_usage", Decimal("10"))])
    assert metrics.system_alerts(logs_df, samples).count() == 0


def test_metric_average_counts_null_rows_as_buckets(spark):
    rows = [(1, ts("2024-01-01 12:00:10"), None, "hosts", "i", "cpu_usage", None),
            (2, ts("2024-01-01 12:06:00"), None, "hosts", "i", "cpu_usage", Decimal("10.50")),
            (3, ts("2024-01-01 12:06:00"), None, "hosts", "i", "cpu_usage", Decimal("10.50"))]
    got = sorted((r["window_start"], r["samples"], r["average"])
                 for r in metrics.metric_average(frame(spark, "metric_samples", rows)).collect())
    assert got == [(datetime(2024, 1, 1, 12, 0), 0, None), (datetime(2024, 1, 1, 12, 5), 2, 10.5)]


def test_metrics_report_rows_and_csv(spark, scratch):
    from casepulse.sources.tables import write_csv_report
    snapshot = spark.createDataFrame([(75, 60)], "cpu_usage int, memory_usage int")
    report = metrics.metrics_report(snapshot, [], ["cpu_usage", "memory_usage"])
    assert sorted(tuple(r) for r in report.collect()) == [("cpu_usage", 75), ("memory_usage", 60)]
    back = write_csv_report(report, f"{scratch}/report")
    assert back.columns == ["metric", "value"]
    assert sorted(tuple(r) for r in back.collect()) == [("cpu_usage", "75"), ("memory_usage", "60")]


def test_lookback_is_half_open_and_series_match_exactly(spark):
    rows = [(1, ts("2024-01-01 11:50:00"), None, "hosts", "i-1", "cpu_usage", Decimal("1")),
            (2, ts("2024-01-01 11:59:59"), None, "hosts", "i-1", "cpu_usage", Decimal("2")),
            (3, ts("2024-01-01 12:00:00"), None, "hosts", "i-1", "cpu_usage", Decimal("3")),
            (4, ts("2024-01-01 11:55:00"), None, "hosts", "i-1", "CPU_Usage", Decimal("4"))]
    df = metrics.select_series(frame(spark, "metric_samples", rows), namespace="hosts", metric="cpu_usage")
    got = sorted(r["sample_id"] for r in metrics.filter_lookback(df, "2024-01-01 12:00:00", 600).collect())
    assert got == [1, 2]


def test_late_samples_are_strictly_over_ten_minutes(spark):
    rows = [(1, ts("2024-01-01 12:00:00"), ts("2024-01-01 12:10:00"), "hosts", "i-1", "cpu_usage", Decimal("1")),
            (2, ts("2024-01-01 12:00:00"), datetime(2024, 1, 1, 12, 10, 0, 1), "hosts", "i-1", "cpu_usage", Decimal("1"))]
    row = metrics.late_samples(frame(spark, "metric_samples", rows)).collect()[0]
    assert (row["samples"], row["late_samples"]) == (2, 1)
    assert abs(row["max_delay_seconds"] - 600.000001) < 1e-9


def test_reopen_and_ingestion_lag_boundaries(spark):
    from datetime import timedelta

    from casepulse.operators import cases
    base = datetime(2025, 3, 1)
    rows = [(1, 1, base, "contact", "r1", None, base),
            (2, 1, base + timedelta(days=7), "contact", "r1", None, base + timedelta(days=8)),
            (3, 1, base + timedelta(days=14, microseconds=1), "contact", "r1", None,
             base + timedelta(days=15, microseconds=2)),
            (4, 1, base + timedelta(days=14, microseconds=1), "contact", "r2", None,
             base + timedelta(days=14, microseconds=1))]
    df = frame(spark, "interactions", rows)
    reopened = cases.repeat_contacts(df).collect()
    assert [(r["reopens"], r["first_reopen_at"]) for r in reopened] == [(1, base + timedelta(days=14, microseconds=1))]
    lag = {r["day"]: (r["events"], r["late_events"], r["max_lag_seconds"]) for r in cases.ingestion_lag(df).collect()}
    assert lag[date(2025, 3, 8)] == (1, 0, 86400)
    assert lag[date(2025, 3, 15)] == (2, 1, 86400)
