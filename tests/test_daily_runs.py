"""Stored results stay right over any mix of runs, late files and odd values. All rows are made up."""

import json
from datetime import date
from decimal import Decimal
from casepulse.operators.components import connected_components
from casepulse.plans import monitoring_jobs, pipeline_jobs
from casepulse.sources.snapshots import SnapshotTable
from casepulse.sources.tables import write_csv_report
from table_rows import frame, ts


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_a_full_run_and_a_daily_run_store_each_day_once(spark, scratch):
    write_tables(spark, scratch, metric_samples=[
        (1, ts("2025-12-30 10:01:00"), ts("2025-12-30 10:01:00"), "hosts", "a", "cpu_usage", Decimal("90"))],
        log_lines=[(1, "/a", 1, "2025-12-30T01:00:00.000Z ERROR [s] Error one"), (2, "/a", 2, "2025-12-31T01:00:00.000Z ERROR [s] Error two")])
    expected = [(date(2025, 12, 30), 1, 1, 2), (date(2025, 12, 31), 1, 0, 1)]
    for day in (None, "2025-12-31", "2025-12-30", None):
        rows = monitoring_jobs.system_alert_summary(spark, scratch, day, f"{scratch}/alerts").collect()
        assert [tuple(r) for r in rows] == expected


def test_one_day_reads_only_its_samples(spark, small_tables):
    from casepulse.operators import metrics
    from casepulse.plans.common import inputs, of_day
    lines, samples = of_day(*inputs(spark, small_tables, "log_lines", "metric_samples"), "2025-12-30")
    plan = metrics.system_alerts(lines, samples)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(ts,2025-12-30" in plan and "StringStartsWith(line,2025-12-30)" in plan


def test_csv_report_returns_values_unchanged(spark, scratch):
    values = [" hosts ", "hosts", "two\nlines", 'a "quoted" word', "x,y"]
    back = write_csv_report(spark.createDataFrame([(v,) for v in values], "v string"), f"{scratch}/report")
    assert sorted(r["v"] for r in back.collect()) == sorted(values)


def test_the_last_write_wins_whatever_the_clock(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", spark.range(0).schema)
    assert table.latest_version() is None
    assert [table.write(spark.range(n)) for n in (3, 5)] == [1, 2]
    assert table.read().count() == 5


def add_file(spark, folder, name, rows, part):
    frame(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet/part={part}")


def test_components_ignore_loops_and_missing_ends(spark):
    links = spark.createDataFrame([(1, 1), (2, None), (5, 4), (4, 3), (9, 8)], "a int, b int")
    assert {tuple(r) for r in connected_components(links).collect()} == {(5, 3), (4, 3), (9, 8)}


def test_site_escalation_step(spark, scratch):
    month = ts("2025-01-10 00:00:00")
    write_tables(spark, scratch, surveys=[], representatives=[("r1", "T", "north"), ("r1", "T", "north"), ("r2", "T", "south"), ("r3", "T", None)],
                 interactions=[(1, 1, month, "escalation", " r1"), (2, 1, month, "contact", "r1"), (3, 2, month, "contact", "r2"),
                               (4, 2, month, "escalation", "r3"), (5, 2, None, "escalation", "r2")])
    rows = {tuple(r) for r in pipeline_jobs.run_sql_step(spark, scratch).collect()}
    assert rows == {(date(2025, 1, 1), "north", 2, 1, 0.5), (date(2025, 1, 1), "south", 1, 0, -0.5)}
