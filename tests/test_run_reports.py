"""Reports over runs and users, on small rows with results worked out by hand."""

from __future__ import annotations

from datetime import date

from bundlescope.operators import reports
from tests.conftest import WHEN, requests_df

EARLY, LATE, NEXT_WEEK = (f"{day}-03-2026@00-00-00.000" for day in ("02", "08", "09"))


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_user_upload_activity(spark):
    requests = requests_df(spark, [
        (1, "ann", EARLY, "P", "b.zip"), (1, "ann", EARLY, "P", "b.zip"), (2, "ann", EARLY, "P", "b.zip"),
        (3, "ann", LATE, "P", "b.zip"), (4, "ann", LATE, None, "b.zip"), (5, "bo", LATE, None, "b.zip"),
        (6, None, LATE, "P", "b.zip")])
    status = spark.createDataFrame(
        [(f"ann###{EARLY}###P###b.zip", "missing"), (f"ann###{LATE}###P###b.zip", "Done")],
        "run_key string, status string")
    assert _rows(reports.user_upload_activity(requests, status)) == [
        ("ann", 4, 2, 1, WHEN, WHEN), ("bo", 1, 0, 0, WHEN, WHEN)]


def test_consecutive_run_diff(spark):
    # r3 comes first by time; r1 and r2 share a time; r4 is of another user, r5 has no valid time
    runs = spark.createDataFrame(
        [("r1", "u", LATE, "P", "b"), ("r2", "u", LATE, "P", "b"), ("r3", "u", EARLY, "P", "b"),
         ("r4", "v", LATE, "P", "b"), ("r5", "u", "unknown", "P", "b")],
        "run_key string, username string, upload_time string, product string, log_bundle string")
    members = spark.createDataFrame(
        [("r3", "r3/a"), ("r3", "r3/d/b"), ("r1", "r1/a"), ("r1", "r1/c"), ("r4", "r4/x"), ("r5", "r5/y")],
        "run_key string, path string")
    assert _rows(reports.consecutive_run_diff(runs, members)) == [
        ("r1", "r3", "c", "added"), ("r1", "r3", "d/b", "removed"),
        ("r2", "r1", "a", "removed"), ("r2", "r1", "c", "removed")]


def test_rule_fire_trend(spark):
    runs = spark.createDataFrame([("r1", EARLY), ("r2", LATE), ("r3", NEXT_WEEK), ("r4", "unknown")],
                                 "run_key string, upload_time string")
    results = spark.createDataFrame(
        [("r1", "P", "rule", True), ("r2", "P", "rule", None), ("r3", "P", "rule", False), ("r4", "P", "rule", True)],
        "run_key string, product string, rule_name string, fired boolean")
    assert _rows(reports.rule_fire_trend(runs, results)) == [
        ("P", "rule", date(2026, 3, 2), 2, 1), ("P", "rule", date(2026, 3, 9), 1, 0)]
