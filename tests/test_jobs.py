"""Stored jobs over small made-up uploads: order, reruns and late archives."""

from __future__ import annotations

import os

import pytest

from bundlescope.operators.files import line_count
from bundlescope.operators.lines import RAW_COLUMNS
from bundlescope.operators.patterns import RECORD_COLUMNS, catalog_problems
from bundlescope.plans import analysis, ingest, jobs, loose
from bundlescope.sources import archives as ar
from bundlescope.sources import store as st
from tests.conftest import archives_df, make_zip

RUN = ("u", "01-02-2026@03-04-05.006", "p")


def _rows(df):
    return sorted(map(tuple, df.select(*RAW_COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("first", ["archives", "loose"])
def test_archive_and_loose_lines_live_side_by_side(spark, data_dir, tmp_path, first):
    folder = os.path.join(data_dir, "sf0.001")
    store = st.Store(spark, str(tmp_path))
    both = [jobs.bundle_ingest, loose.loose_tree_ingest]
    for job in both if first == "archives" else reversed(both):
        job(spark, folder, store)
    want = ingest.raw_log_lines(spark, folder).unionByName(loose.loose_raw_lines(spark, folder))
    assert _rows(store.read(st.RAW_TABLE)) == _rows(want)


def test_bundle_status_and_matches_take_few_files(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    store = st.Store(spark, str(tmp_path))
    for _ in range(2):
        matches = jobs.bundle_analysis(spark, folder, store)
        assert sorted(matches.select("run_key", "path", "pattern_name").collect()) == sorted(
            analysis.file_pattern_match(spark, folder).select("run_key", "path", "pattern_name").collect())
        assert sorted(store.read(st.BUNDLE_STATUS_TABLE).select("run_key", "status").collect()) == sorted(
            ingest.bundle_status(spark, folder).select("run_key", "status").collect())
    for table in (st.BUNDLE_STATUS_TABLE, st.MATCH_TABLE):
        assert len([*tmp_path.glob(f"{table}/**/*.parquet")]) <= 4


def test_safety_issues_below_the_third_level_and_after_damage(spark):
    deep = {"a.zip": {"b.zip": {"c.zip": {"../up.txt": b"x"}}}}
    damaged = bytearray(make_zip({"one.log": b"abc" * 50, "/abs.log": b"x"}))
    damaged[damaged.index(b"one.log") + 9] ^= 0xFF  # spoil the first member's data
    found = {r.archive_path: set(r.issues) for r in ar.unpack(archives_df(
        spark, {"deep": make_zip(deep), "damaged": bytes(damaged), "cut": bytes(damaged[:60])}))
        .where("kind = 'archive'").collect()}
    assert found == {"deep": {"unsafe_name"}, "damaged": {"unsafe_name"}, "cut": {"unreadable"}}


def test_last_line_of_another_break_character_counts(spark):
    df = spark.createDataFrame([("a\n\u0085",), ("a\n",), ("a\r\n ",), ("",)], "t string")
    assert [r[0] for r in df.select(line_count("t")).collect()] == [2, 1, 2, 0]


def test_null_keys_are_a_problem(spark):
    rows = [(f"p{i}", "x", "Global", "a", "b", "true", schema, "1") for i, schema in enumerate(
        ['{"regex": "(a)", "keys": [null]}', '{"regex": "(a)(b)", "keys": ["k", null]}',
         '{"regex": "(a)", "keys": ["k"]}'])]
    catalog = spark.createDataFrame(rows, "pattern_name string, product string, pattern_level string, "
                                    "folder string, file_name string, enabled string, "
                                    "pattern_schema string, rel_version string")
    found = {r.pattern_name: r.problem for r in catalog_problems(catalog).collect()}
    assert found == {"p0": "bad_json", "p1": "bad_json", "p2": None}


def test_stored_records_equal_extracted_ones(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.pattern_extract(spark, folder, st.Store(spark, str(tmp_path)))
    assert got.columns == RECORD_COLUMNS
    want = analysis.pattern_extract(spark, folder).select(*RECORD_COLUMNS)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
