"""Reports over records and raw lines, on small rows with results worked out by hand."""

from __future__ import annotations

from bundlescope.operators import reports
from bundlescope.operators.patterns import KEY_COLUMNS, VAL_COLUMNS


def test_top_patterns_per_product(spark):
    hits = {("P", "b"): 2, ("P", "a"): 2, ("P", "B"): 2, ("P", "c"): 3, ("P", "d"): 1, ("P", "e"): 1, (None, "a"): 1}
    records = spark.createDataFrame([key for key, n in hits.items() for _ in range(n)],
                                    "product string, pattern_name string")
    assert {tuple(r) for r in reports.top_patterns_per_product(records).collect()} == {
        ("P", 1, "c", 3), ("P", 2, "B", 2), ("P", 3, "a", 2), ("P", 4, "b", 2), ("P", 5, "d", 1), (None, 1, "a", 1)}


def test_pattern_records_map(spark):
    slots = [{"key1": "a", "val1": "1", "key2": "b", "key3": "a", "val3": "3"},
             {"key2": "a", "val2": "2", "key10": "z", "val10": ""}, {"val1": "no key"}]
    columns = ["run_key", "path", "pattern_name", "schema_file_name", *KEY_COLUMNS, *VAL_COLUMNS]
    rows = [(i, *(s.get(c) for c in columns)) for i, s in enumerate(slots)]
    records = spark.createDataFrame(rows, "row_index bigint, " + ", ".join(f"{c} string" for c in columns))
    assert {r.row_index: r.fields for r in reports.pattern_records_map(records).collect()} == {
        0: {"a": "1", "b": None}, 1: {"a": "2", "z": ""}, 2: {}}


def test_lookup_and_sample(spark):
    lines = spark.createDataFrame(
        [("p2", 1, "core dump"), ("p1", 2, "Dump-x"), ("p1", 10, "dumps"), ("p1", 1, None)],
        "path string, row_index bigint, log_bundle string")
    assert [r.path for r in reports.lookup(lines, "core dump").collect()] == ["p2"]
    assert {r.log_bundle for r in reports.lookup(lines, "DUMP", "token").collect()} == {"core dump", "Dump-x"}
    assert [(r.path, r.row_index) for r in reports.sample(lines, 3).collect()] == [("p1", 1), ("p1", 2), ("p1", 10)]
