"""Naming, path, time and regex helpers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from bundlescope.functions.columns import (
    bundle_name, event_time, extension, file_name, folder_name, path_contains, run_key,
    tokens, upload_ts,
)
from bundlescope.functions.regex import count_groups
from bundlescope.operators.patterns import RESULT_COLUMNS, catalog_problems, conform


def test_names_and_keys(spark):
    df = spark.createDataFrame([("ping###u###t.zip", "u", "t", "P"), ("plain.zip", "u", None, "P")],
                               "f string, u string, t string, p string")
    rows = df.select(bundle_name("f").alias("b"), run_key("u", "t", "p", bundle_name("f"))
                     .alias("k")).collect()
    assert [tuple(r) for r in rows] == [("ping", "u###t###P###ping"), ("plain.zip", None)]


def test_paths(spark):
    df = spark.createDataFrame([("rk/top.log",), ("rk/logs/node_dumps.zip/b/syslog.log",)], "p string")
    rows = df.select(folder_name("p"), file_name("p"), extension(file_name("p"))).collect()
    assert [tuple(r) for r in rows] == [("rk", "top.log", "log"), ("b", "syslog.log", "log")]
    ext = spark.createDataFrame([(".hidden",), ("noext",), ("a.TXT",), ("x.log.1",)], "n string")
    assert [r[0] for r in ext.select(extension("n")).collect()] == ["", "", "txt", "1"]


def test_needles(spark):
    df = spark.createDataFrame([("u###t###Core-SW###dump/logs/Node10/error.log",)], "p string")
    needles = ["node1", "DUMP", "", "*.log", "error.log", "core-sw", "Node2"]
    hits = [df.select(path_contains(F.col("p"), F.lit(n))).first()[0] for n in needles]
    assert hits == [True, True, True, False, True, True, False]
    assert df.select(path_contains(F.col("p"), F.lit(None).cast("string"))).first()[0] is None


def test_times(spark):
    df = spark.createDataFrame([("28-02-2026@01-02-03.456",), ("31-02-2026@01-02-03.456",),
                                ("2026-02-28T01:02:03.456",), ("unknown",), ("1-02-2026@01-02-03.456",)],
                               "t string")
    got = [r[0] for r in df.select(upload_ts("t")).collect()]
    assert got == [datetime(2026, 2, 28, 1, 2, 3, 456000), None, None, None, None]
    lines = spark.createDataFrame([("2026-01-05 10:00:00.123 INFO x",), ("2026-13-05 10:00:00.123 X",),
                                   ("short",)], "l string")
    assert [r[0] for r in lines.select(event_time("l")).collect()] == [
        datetime(2026, 1, 5, 10, 0, 0, 123000), None, None]


def test_tokens(spark):
    df = spark.createDataFrame([("Ping-Trace",), ("mapping",), ("ping",)], "b string")
    assert [r[0] for r in df.select(tokens("b")).collect()] == [["ping", "trace"], ["mapping"], ["ping"]]


def test_count_groups():
    assert count_groups("a(b)c") == 1
    assert count_groups(r"\(x\)") == 0
    assert count_groups("(?:a)(?<name>b)(?=c)(?<=d)(?!e)") == 1
    assert count_groups("[(]([)])") == 1
    assert count_groups(r"\Q(a)\E(b)") == 1
    assert count_groups("^(\\d+)-(\\d+)") == 2
    assert count_groups(None) is None


def test_catalog_problems(spark):
    # Made-up catalog rows, one per problem.
    rows = [
        ("ok", "P", "Global", "n", "f", "true", '{"regex": "a(b)", "keys": ["k"]}', None),
        ("nulln", "P", "Global", None, "f", "true", '{"regex": "a", "keys": []}', None),
        ("nos", "P", "Global", "n", "f", "true", None, None),
        ("cut", "P", "Global", "n", "f", "true", '{"regex": "(a)", "keys": ["k"', None),
        ("num", "P", "Global", "n", "f", "true", '{"regex": 5, "keys": ["k"]}', None),
        ("many", "P", "Global", "n", "f", "true",
         '{"regex": "(a)", "keys": ["1","2","3","4","5","6","7","8","9","10","11"]}', None),
        ("badre", "P", "Global", "n", "f", "true", '{"regex": "(a", "keys": ["k"]}', None),
        ("mism", "P", "Global", "n", "f", "true", '{"regex": "(a)(b)", "keys": ["k"]}', None),
        ("dup", "P", "Global", "n", "f", "true", '{"regex": "(a)", "keys": ["k"]}', None),
        ("dup", "P", "Global", "n2", "f", "true", '{"regex": "(a)", "keys": ["k"]}', None),
        ("lvl", "P", "GLOBAL", "n", "f", "true", '{"regex": "(a)", "keys": ["k"]}', None),
        ("ok", "P", "Global", "n", "f", "true", '{"regex": "a(b)", "keys": ["k"]}', None),
    ]
    cols = ("pattern_name string, product string, pattern_level string, folder string, "
            "file_name string, enabled string, pattern_schema string, rel_version string")
    got = {(r.pattern_name, r.folder): r.problem
           for r in catalog_problems(spark.createDataFrame(rows, cols)).collect()}
    assert got == {("ok", "n"): None, ("nulln", None): "null_needle", ("nos", "n"): "no_schema",
                   ("cut", "n"): "bad_json", ("num", "n"): "bad_json",
                   ("many", "n"): "too_many_keys", ("badre", "n"): "bad_regex",
                   ("mism", "n"): "key_group_mismatch", ("dup", "n"): "name_conflict",
                   ("dup", "n2"): "name_conflict", ("lvl", "n"): "level_case"}


def test_conform(spark):
    df = spark.createDataFrame([("p", "extra")], "pattern_name string, other string")
    out = conform(df)
    assert out.columns == RESULT_COLUMNS and len(out.columns) == 32
    row = out.first()
    assert row.pattern_name == "p" and all(row[c] is None for c in RESULT_COLUMNS if c != "pattern_name")
