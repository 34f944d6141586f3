"""Unpacking archives: nesting, hidden files, failures and safety issues."""

from __future__ import annotations

import zipfile
import io

from pyspark.sql import functions as F

from bundlescope.operators import files as fo
from bundlescope.operators.runs import runs
from bundlescope.sources.archives import unpack
from tests.conftest import archives_df, make_zip, requests_df

GOOD = make_zip({
    "a/": b"",
    "a/e.log": b"",
    "a/.h": b"hidden\n",
    "a/_u": b"",
    "top.log": b"root line\n",
    "n.zip": {"b/x.log": b"x1\nx2\n", "deeper.zip": {"y.log": b"y\n"}},
})


def _entries(spark, archives):
    return {r.archive_path: r for r in unpack(archives_df(spark, archives)).where(
        F.col("kind") == "archive").collect()}


def test_members_nested_and_hidden(spark):
    rows = unpack(archives_df(spark, {"/in/b1###u###t.zip": GOOD})).where(
        F.col("kind") == "file").collect()
    names = sorted(r.member for r in rows)
    assert names == ["a/.h", "a/_u", "a/e.log", "n.zip/b/x.log", "n.zip/deeper.zip/y.log",
                     "top.log"]
    sizes = {r.member: r.size for r in rows}
    assert sizes["a/e.log"] == 0 and sizes["n.zip/b/x.log"] == 6


def test_inventory_counts(spark):
    summary = _entries(spark, {"/in/good.zip": GOOD})["/in/good.zip"]
    assert summary.readable and summary.error is None
    assert summary.members == 6 and summary.nested_archives == 2 and summary.max_depth == 3
    assert summary.expanded_bytes == 0 + 7 + 0 + 10 + 6 + 2


def test_unreadable_archives(spark):
    truncated = GOOD[: len(GOOD) // 2]
    bad = _entries(spark, {"/in/empty.zip": b"", "/in/text.zip": b"not a zip at all",
                           "/in/cut.zip": truncated})
    for path, row in bad.items():
        assert not row.readable and row.error, path
        assert "unreadable" in row.issues
        assert row.members is None


def test_unsafe_names_and_depth(spark):
    unsafe = make_zip({"ok.log": b"1\n", "../../etc/passwd": b"x\n"})
    absolute = make_zip({"/abs.log": b"1\n"})
    nested_unsafe = make_zip({"n.zip": {"a/../../b.log": b"1\n"}})
    too_deep = make_zip({"l2.zip": {"l3.zip": {"l4.zip": {"f.log": b"1\n"}}}})
    got = _entries(spark, {"/u1.zip": unsafe, "/u2.zip": absolute, "/u3.zip": nested_unsafe,
                           "/deep.zip": too_deep})
    for path in ["/u1.zip", "/u2.zip", "/u3.zip"]:
        assert not got[path].readable
        assert got[path].issues == ["unsafe_name"]
    assert not got["/deep.zip"].readable and got["/deep.zip"].issues == []


def test_high_ratio(spark):
    bomb = make_zip({"zeros.bin": b"\0" * (4 << 20), "small.log": b"a\n"})
    row = _entries(spark, {"/bomb.zip": bomb})["/bomb.zip"]
    assert row.readable and row.issues == ["high_ratio"]


def test_bundle_extract_and_status(spark):
    archives = archives_df(spark, {
        "/in/1/b1###u1###t1.zip": GOOD,
        "/in/2/b2###u2###t2.zip": b"broken",
        "/in/3/b3###u3###t3.zip": make_zip({"logs/n/bad.log": b"ok\n\xff\n", "logs/n/ok.log": b"1\n"}),
        "/in/4/orphan.zip": GOOD,
    })
    requests = requests_df(spark, [
        (1, "u1", "t1", "P", "b1###u1###t1.zip"),
        (1, "u1", "t1", "P", "b1###u1###t1.zip"),
        (2, "u2", "t2", "P", "b2###u2###t2.zip"),
        (3, "u3", "t3", "Q", "b3###u3###t3.zip"),
        (4, "u4", "t4", "Q", "missing.zip"),
        (5, None, "t5", "Q", "b3###u3###t3.zip"),
    ])
    entries = fo.run_entries(requests, archives)
    extract = {r.path: r for r in fo.bundle_extract(entries).collect()}
    assert "u2###t2###P###b2/b2###u2###t2.zip" in extract
    assert extract["u2###t2###P###b2/b2###u2###t2.zip"].error
    assert extract["u1###t1###P###b1/n.zip/b/x.log"].size == 6
    assert not any("orphan" in p for p in extract)
    status = {r.run_key: r for r in fo.bundle_status(runs(requests), entries).collect()}
    assert status["u1###t1###P###b1"].status == "Done" and status["u1###t1###P###b1"].files == 6
    assert status["u2###t2###P###b2"].status == "failed"
    assert status["u3###t3###Q###b3"].file_errors == 1
    assert status["u4###t4###Q###missing.zip"].status == "missing"
    assert len(status) == 4
    files = fo.member_files(entries)
    st = {r.path: r for r in fo.file_status(files).collect()}
    assert st["u3###t3###Q###b3/logs/n/bad.log"].total_rows is None
    assert st["u3###t3###Q###b3/logs/n/bad.log"].status != "Done"
    assert st["u1###t1###P###b1/top.log"].folder_name == "u1###t1###P###b1"
    assert st["u1###t1###P###b1/a/e.log"].total_rows == 0
    assert st["u1###t1###P###b1/a/e.log"].status == "Done"


def test_same_archive_name_twice(spark):
    body = make_zip({"f.log": b"1\n"})
    archives = archives_df(spark, {"/a/b###u###t.zip": body, "/b/b###u###t.zip": body})
    requests = requests_df(spark, [(1, "u", "t", "P", "b###u###t.zip")])
    rows = fo.bundle_extract(fo.run_entries(requests, archives)).collect()
    assert len(rows) == 2


def test_listing_matches_zipfile_walk(spark):
    """Member listing equals a plain zipfile walk."""
    def walk(data, prefix=""):
        out = []
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            for info in zf.infolist():
                if info.filename.endswith("/"):
                    continue
                body = zf.read(info)
                if info.filename.lower().endswith(".zip"):
                    out += walk(body, prefix + info.filename + "/")
                else:
                    out.append((prefix + info.filename, len(body)))
        return out
    rows = unpack(archives_df(spark, {"/g.zip": GOOD})).where(F.col("kind") == "file").collect()
    assert sorted((r.member, r.size) for r in rows) == sorted(walk(GOOD))
