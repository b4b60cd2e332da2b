"""Raw log files, alarm rules and forecasts on inputs that the tests make up."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from casepulse.operators import alarms, metrics
from casepulse.plans.monitoring_jobs import raw_log_file_scan
from casepulse.sources.logs import read_logs
from table_rows import frame, ts


@pytest.fixture(params=[7, 128 << 20])
def split_bytes(spark, request):
    """Read files in pieces of a few bytes, and whole."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(request.param))
    yield request.param
    spark.conf.set(key, before)


def test_positions_do_not_depend_on_how_files_are_split(spark, tmp_path, split_bytes):
    many = [f"line {i}" for i in range(50)] + ["2025-12-25 10:00:09 ERROR [s] ValueError é", "Error again"]
    texts = {"a.log": "2025-12-25 10:00:00 INFO [s] ERROR\r is no line end\n\n2025-12-24T10:00:00.500Z INFO [s] late\n",
             "b.log": "\n".join(many) + "\n", "c.log": "Error without an end", "empty.log": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    got = {r["file_name"].rsplit("/", 1)[1]: tuple(r)[1:] for r in raw_log_file_scan(spark, str(tmp_path)).collect()}
    assert got == {
        "a.log": (3, 0, None, datetime(2025, 12, 24, 10, 0, 0, 500000), datetime(2025, 12, 25, 10)),
        "b.log": (52, 2, 51, datetime(2025, 12, 25, 10, 0, 9), datetime(2025, 12, 25, 10, 0, 9)),
        "c.log": (1, 1, 1, None, None)}
    numbered = {(r["file_name"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in read_logs(spark, str(tmp_path)).collect()}
    assert [numbered["b.log", i + 1] for i in range(52)] == many and len(numbered) == 56


def test_files_named_by_their_folders(spark, scratch):
    lines = spark.createDataFrame([("/var/log/a b.log", "Error"), ("007", "fine")], "file_name string, line string")
    lines.write.partitionBy("file_name").text(f"{scratch}/logs")
    got = {r["file_name"]: r["error_lines"] for r in raw_log_file_scan(spark, f"{scratch}/logs", True).collect()}
    assert got == {"/var/log/a b.log": 1, "007": 0}


def sample(i, when, instance, metric, value, namespace="hosts"):
    return (i, ts(when), ts(when), namespace, instance, metric, None if value is None else Decimal(value))


def test_each_rule_has_its_own_series_period_and_lookback(spark):
    samples = frame(spark, "metric_samples", [
        sample(1, "2025-12-31 11:50:00", "a", "cpu_usage", "99"), sample(2, "2025-12-31 11:55:00", "a", "cpu_usage", "60"),
        sample(3, "2025-12-31 11:59:59", "a", "cpu_usage", "80"), sample(4, "2025-12-31 12:00:00", "a", "cpu_usage", "99"),
        sample(5, "2025-12-31 11:56:00", "b", "cpu_usage", None), sample(6, "2025-12-31 11:51:00", "b", "cpu_usage", "71"),
        sample(7, "2025-12-01 00:00:00", "c", "cpu_usage", "99"), sample(8, "2025-12-31 11:56:00", "d", "cpu_usage", "99", "pods"),
        sample(9, "2025-12-31 02:10:00", "a", "memory_usage", "50"), sample(10, "2025-12-31 11:00:00", "b", "memory_usage", "99")])
    rules = alarms.rules_table(spark, [alarms.AlarmRule("cpu", "hosts", "cpu_usage", None, 300, 600, 70.0),
                                       alarms.AlarmRule("memory", "hosts", "memory_usage", "a", 3600, 86_400, 49.5),
                                       alarms.AlarmRule("gone", "hosts", "memory_usage", "z", 3600, 86_400, 0.0)])
    got = {(r["rule"], r["instance_id"]): (r["state"], r["window_start"], r["average"])
           for r in alarms.alarm_states(samples, rules, "2025-12-31 12:00:00").collect()}
    assert got == {("cpu", "a"): ("ok", ts("2025-12-31 11:55:00"), 70.0), ("cpu", "b"): ("alarm", ts("2025-12-31 11:50:00"), 71.0),
                   ("cpu", "c"): ("no_data", None, None), ("memory", "a"): ("alarm", ts("2025-12-31 02:00:00"), 50.0),
                   ("gone", "z"): ("no_data", None, None)}


@pytest.mark.parametrize("day", ["2025-01-01", "1999-12-31"])
def test_forecast_does_not_depend_on_the_date(spark, day):
    samples = frame(spark, "metric_samples", [
        sample(1, f"{day} 00:00:00", "grows", "disk_usage", "50"), sample(2, f"{day} 06:00:00", "grows", "disk_usage", "60"),
        sample(3, f"{day} 12:00:00", "grows", "disk_usage", "70"), sample(4, f"{day} 12:00:00", "grows", "disk_usage", "-1"),
        sample(5, f"{day} 00:00:00", "flat", "disk_usage", "50"), sample(6, f"{day} 12:00:00", "flat", "disk_usage", "50"),
        sample(7, f"{day} 00:00:00", "full", "disk_usage", "100"), sample(8, f"{day} 00:00:01", "full", "disk_usage", "100"),
        sample(9, f"{day} 00:00:00", "once", "disk_usage", "10"), sample(10, f"{day} 00:00:00", "once", "disk_usage", "20")])
    got = {r["instance_id"]: (r["growth_per_day"], r["days_to_full"]) for r in metrics.disk_full_forecast(samples).collect()}
    assert got == {"grows": (pytest.approx(40), pytest.approx(0.75)), "flat": (0.0, None), "full": (0.0, 0.0)}
