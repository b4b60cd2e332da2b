"""Stored reports that are renewed month by month, and the figures that late data revise. All rows are made up."""

import glob
from datetime import date
from casepulse.plans import pipeline_jobs
from table_rows import frame, ts

JAN, FEB, MAR, DEC = date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1), date(2025, 12, 1)
OLD, LATE = ts("2025-03-05 00:00:00"), ts("2025-12-05 00:00:00")
SURVEYS = [(1, 1, ts("2025-01-10 00:00:00"), 10), (2, 2, ts("2025-01-11 00:00:00"), 0), (3, 2, ts("2025-02-11 00:00:00"), 10),
           (4, 3, ts("2025-03-11 00:00:00"), 0), (5, 2, None, 7)]
INTERACTIONS = [(i, i, ts("2025-01-02 00:00:00"), "contact", "r1", None, OLD) for i in (1, 2, 3)]


def tables(spark, folder, late, surveys=()):
    frame(spark, "interactions", INTERACTIONS + late).write.parquet(f"{folder}/interactions.parquet")
    frame(spark, "surveys", SURVEYS + list(surveys)).write.parquet(f"{folder}/surveys.parquet")
    frame(spark, "representatives", [("r1", "A"), ("r2", "B")]).write.parquet(f"{folder}/representatives.parquet")
    return folder


def revisions(spark, folder, store):
    return {tuple(r) for r in pipeline_jobs.nps_late_data_revisions(spark, folder, store_path=store).collect()}


def test_a_late_hand_over_revises_the_months_of_its_case(spark, scratch):
    late = [(9, 2, ts("2025-01-03 00:00:00"), "rep_derivation", "r2", None, LATE)]
    folder = tables(spark, f"{scratch}/in", late, [(6, 1, ts("2025-12-06 00:00:00"), 9)])
    assert revisions(spark, folder, f"{scratch}/store") == {
        ("derivation", JAN, "non_derived", 0.0, 100.0), ("derivation", JAN, "derived", None, -100.0),
        ("derivation", FEB, "non_derived", 100.0, None), ("derivation", FEB, "derived", None, 100.0),
        ("derivation", None, "non_derived", 0.0, None), ("derivation", None, "derived", None, 0.0),
        ("derivation", DEC, "non_derived", None, 100.0),
        ("team", JAN, "A", 0.0, 100.0), ("team", JAN, "B", None, -100.0), ("team", FEB, "A", 100.0, None),
        ("team", FEB, "B", None, 100.0), ("team", None, "A", 0.0, None), ("team", None, "B", None, 0.0),
        ("team", DEC, "A", None, 100.0)}
    assert revisions(spark, folder, f"{scratch}/store") == set()
    # The first write holds everything; refreshes never wrote the untouched month again.
    written = [spark.read.parquet(p) for p in glob.glob(f"{scratch}/store/reports/rows/run=*")]
    assert sorted(df.where("month = '2025-03-01'").count() for df in written) == [0, 0, 2]


def test_a_late_hand_over_without_a_case_empties_the_other_cohort_everywhere(spark, scratch):
    folder = tables(spark, f"{scratch}/in", [(9, None, None, "rep_derivation", "r2", None, LATE)])
    assert revisions(spark, folder, f"{scratch}/store") == {
        ("derivation", m, "non_derived", nps, None) for m, nps in ((JAN, 0.0), (FEB, 100.0), (MAR, -100.0), (None, 0.0))}
