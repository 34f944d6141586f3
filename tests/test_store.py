"""Result store: per-run replacement, clearing, merge and CSV round trips."""

from __future__ import annotations

import itertools
import threading

import pytest
from bundlescope.session import scratch_dir
from bundlescope.sources import catalogs
from bundlescope.sources import csv as csvio
from bundlescope.sources.store import Store


def _rows(spark, rows):
    return spark.createDataFrame(rows, "run_key string, path string, n bigint")


def test_replace_runs_and_clear(spark):
    store = Store(spark, scratch_dir(spark, "store-test"))
    a = _rows(spark, [("A", "A/x", 1), ("A", "A/y", 2), ("B", "B/x", 3)])
    runs = a.select("run_key").distinct()
    store.replace_runs("t", a, runs)
    store.replace_runs("t", a, runs)
    assert store.read("t").count() == 3
    empty_a = _rows(spark, [("C", "C/z", 9)])
    store.replace_runs("t", empty_a, spark.createDataFrame([("A",), ("C",)], "run_key string"))
    got = sorted((r.run_key, r.path) for r in store.read("t").collect())
    assert got == [("B", "B/x"), ("C", "C/z")]


def test_a_run_is_one_file_unless_it_is_large(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.range(0, 4000, 1, 8).selectExpr("concat('r', id % 20) run_key", "concat('p', id) path", "id n")
    runs = spark.createDataFrame([("r0",), ("empty",)], "run_key string")
    for table, large in (("status", False), ("lines", True)):
        store.replace_runs(table, rows, runs, large_runs=large)
        files = [*tmp_path.glob(f"{table}/run_key=*/*/*.parquet")]
        assert len(files) == 21 == len({f.parent for f in files})
        assert store.read(table).count() == 4000
        assert {r.n for r in store.read_runs(table, runs).collect()} == set(range(0, 4000, 20))


def test_only_stored_runs_are_overwritten(spark, monkeypatch):
    store, modes = Store(spark, scratch_dir(spark, "store-test")), []
    writer = Store._writer
    monkeypatch.setattr(Store, "_writer", lambda self, df, mode: modes.append(mode) or writer(self, df, mode))
    for n in (1, 2):
        store.replace_runs("t", _rows(spark, [("A", "A/x", n), ("B", "B/x", n)]))
    assert modes == ["append", "overwrite"]
    assert sorted((r.run_key, r.n) for r in store.read("t").collect()) == [("A", 2), ("B", 2)]


def test_short_results_of_many_runs_share_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first = _rows(spark, [(f"r{i}", "p", i) for i in range(30)])
    store.put_runs("t", first, first)
    assert len([*tmp_path.glob("t/**/*.parquet")]) < 8
    store.put_runs("t", _rows(spark, [("r1", "q", -1), ("r1", "q", -1)]), spark.createDataFrame([("r2",)], "run_key string"))
    store.put_runs("t", _rows(spark, [("r3", "loose", 0)]), origin="loose")
    got = sorted((r.run_key, r.path, r.n) for r in store.read("t").collect())
    assert got == sorted([(f"r{i}", "p", i) for i in range(30) if i not in (1, 2)]
                         + [("r1", "q", -1)] * 2 + [("r3", "loose", 0)])


def test_a_table_keeps_its_form(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    old = _rows(spark, [("A", "p", 1), ("B", "p", 1)])
    new, cleared = _rows(spark, [("A", "p", 2)]), spark.createDataFrame([("B",)], "run_key string")
    for table, first, then in (("folders", store.replace_runs, store.put_runs),
                               ("files", store.put_runs, store.replace_runs)):
        first(table, old)
        then(table, new, cleared)
        assert [tuple(r) for r in store.read(table).select("run_key", "n").collect()] == [("A", 2)]
        assert bool([*tmp_path.glob(f"{table}/run_key=*")]) == (table == "folders")


def test_run_keys_stay_text(spark):
    store = Store(spark, scratch_dir(spark, "store-text"))
    df = _rows(spark, [("007", "007/a", 1), ("u###t@1###P###b", "x", 2)])
    store.replace_runs("t", df, df.select("run_key"))
    assert sorted(r.run_key for r in store.read("t").collect()) == ["007", "u###t@1###P###b"]


def test_merge_upserts(spark):
    store = Store(spark, scratch_dir(spark, "store-merge"))
    first = _rows(spark, [("A", "p1", 1), ("A", "p2", 2)])
    second = _rows(spark, [("A", "p2", 20), ("B", "p3", 3)])
    store.merge("m", first, ["path"], scratch_dir(spark, "m1"))
    store.merge("m", second, ["path"], scratch_dir(spark, "m2"))
    got = sorted((r.path, r.n) for r in store.read("m", first.schema).collect())
    assert got == [("p1", 1), ("p2", 20), ("p3", 3)]


def test_csv_round_trip(spark):
    # Made-up values chosen to stress CSV quoting.
    values = [" a ", "", None, 'q"x,\\y', "\\N", "tab\there", "nel\u0085x", "ünï", '"']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v string")
    folder = scratch_dir(spark, "csv")
    csvio.write_csv(csvio.as_text(df), folder)
    back = csvio.read_csv(spark, folder)
    assert back.dtypes == [("id", "string"), ("v", "string")]
    got = {int(r.id): r.v for r in back.collect()}
    assert got == dict(enumerate(values))


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_csv_is_read_by_many_tasks(spark, small_splits):
    # Made-up values: every short text over characters that CSV or its escapes treat specially.
    signs = ["\n", "\r", "\u0001", "\0", "n", "1", "_", " ", '"', ",", "\\"]
    values = ["".join(t) for n in range(4) for t in itertools.product(signs, repeat=n)]
    folder = scratch_dir(spark, "csv")
    df = spark.createDataFrame(list(enumerate(values * 4)), "id bigint, v string")
    csvio.write_csv(df.coalesce(1), folder)
    back = csvio.read_csv(spark, folder)
    assert back.rdd.getNumPartitions() > 3
    assert {int(r.id): r.v for r in back.collect()} == dict(enumerate(values * 4))


def test_compressed_csv_is_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csvio, "ROWS_PER_FILE", 100)
    csvio.write_csv(spark.range(0, 950, 1, 1).selectExpr("concat(' ', id) v"), str(tmp_path / "c"), "gzip")
    assert len([*tmp_path.glob("c/*.csv.gz")]) == 10
    assert sorted(r.v for r in csvio.read_csv(spark, str(tmp_path / "c")).collect()) == sorted(f" {i}" for i in range(950))


def test_csv_of_one_column(spark):
    values = ["", " ", "\0", "\n", "\u0001_", "a"]
    folder = scratch_dir(spark, "csv")
    csvio.write_csv(spark.createDataFrame([(v,) for v in values], "v string"), folder)
    assert sorted(r.v for r in csvio.read_csv(spark, folder).collect()) == sorted(values)


def test_csv_of_other_programs(spark, tmp_path):
    (tmp_path / "x.csv").write_text('k,v\n1,"two\nlines"\n2,\n')
    assert sorted(map(tuple, csvio.read_csv(spark, str(tmp_path / "x.csv"), multi_line=True).collect())) == [
        ("1", "two\nlines"), ("2", None)]


def test_load_csv_overwrites_named_table(spark):
    store = Store(spark, scratch_dir(spark, "store-csv"))
    a = scratch_dir(spark, "a")
    b = scratch_dir(spark, "b")
    csvio.write_csv(spark.createDataFrame([("1", "x")], "k string, v string"), a)
    csvio.write_csv(spark.createDataFrame([("2", "y"), ("2", "y")], "k string, v string"), b)
    assert store.load_csv("idx", a) == "Done"
    assert store.load_csv("idx", b) == "Done"
    assert sorted(tuple(r) for r in store.read("idx").collect()) == [("2", "y"), ("2", "y")]


def test_catalog_kind(spark, data_dir):
    for bad in ["Pattern", "RULE", "", None, "other"]:
        with pytest.raises(ValueError):
            catalogs.read_catalog(spark, "/nonexistent", bad)
    rules = catalogs.read_catalog(spark, f"{data_dir}/sf0.001", "rule")
    assert rules.columns[:6] == catalogs.RULE_COLUMNS
