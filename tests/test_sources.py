"""Reading raw log files and writing CSV reports."""

import glob
import os
from casepulse.sources.logs import read_logs
from casepulse.sources.snapshots import SnapshotTable
from casepulse.sources.tables import write_csv_report


def test_read_logs_numbers_lines_across_blocks(spark, scratch):
    # Made-up log lines for the test.
    files = {
        "host-a.log": [f"2025-12-25T10:00:{i % 60:02d}.000Z INFO [svc] request {i}" if i % 7 else "  continuation"
                       for i in range(1, 400)],
        "host-b.log": ["", "2025-12-25 10:00:00 ERROR [svc] ValueError: ünïcode", "Traceback"],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_logs(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file_name"]), {})[r["line_no"]] = r["line"]
    for name, lines in files.items():
        assert by_file[name] == {i + 1: line for i, line in enumerate(lines)}
    assert len({r["line_id"] for r in got}) == len(got)


def test_csv_report_replaces_previous(spark, scratch):
    path = f"{scratch}/r"
    schema = "metric string, value string"
    write_csv_report(spark.createDataFrame([("cpu_usage", "75.00"), ("memory_usage", "60.00")], schema), path)
    latest = write_csv_report(spark.createDataFrame([("cpu_usage", "71.50")], schema), path)
    assert [tuple(r) for r in latest.collect()] == [("cpu_usage", "71.50")]
    folder = SnapshotTable(spark, path, latest.schema, fmt="csv").location()
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{folder}/part-*.csv")))
    assert "memory_usage" not in text and "metric,value" in text and "71.50" in text
    assert len(glob.glob(f"{path}/versions/*")) == 2
