"""Jobs over the stored tables compared with plain-Python oracles."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from bundlescope.plans import analysis, ingest, loose, reports
from tests import bruteforce as bf

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


def test_raw_lines_match_oracle(spark, folder):
    got = Counter((r.path, r.row_index, r.log_text, r.run_key, r.folder_name, r.file_name,
                   r.timestamp, r.log_bundle)
                  for r in ingest.raw_log_lines(spark, folder).collect())
    want = Counter()
    for f in bf.files(folder):
        for i, line in enumerate(bf.lines_of(f["content"]) or [], 1):
            parts = f["path"].split("/")
            want[(f["path"], i, line, f["run_key"], parts[-2], parts[-1], f["upload_time"],
                  f["log_bundle"])] += 1
    assert got == want


def test_line_counts_law(spark, folder):
    counts = {r.path: r.total_rows for r in ingest.file_line_counts(spark, folder).collect()}
    for f in bf.files(folder):
        lines = bf.lines_of(f["content"])
        assert counts[f["path"]] == (None if lines is None else len(lines))
    total = sum(v for v in counts.values() if v is not None)
    assert total == ingest.raw_log_lines(spark, folder).count()


def test_bundle_extract_members(spark, folder):
    got = Counter((r.path, r.size) for r in ingest.bundle_extract(spark, folder).collect()
                  if r.error is None)
    want = Counter((f["path"], len(f["content"])) for f in bf.files(folder))
    assert got == want


def test_file_pattern_match_oracle(spark, folder):
    got = Counter(tuple(r) for r in analysis.file_pattern_match(spark, folder).collect())
    assert got == Counter(bf.matches(folder))


def test_archive_inventory_readability(spark, folder):
    got = {r.path: r.readable for r in ingest.archive_inventory(spark, folder).collect()}
    want = {p: m is not None for p, m in bf.unpacked(folder).items()}
    assert got == want


def test_rule_summary_laws(spark, folder):
    rows = analysis.rule_evaluate(spark, folder).collect()
    for r in rows:
        assert r.hits >= 0
    runs = bf.runs(folder)
    assert {r.run_key for r in rows} <= set(runs)
    summary = analysis.rule_summary(spark, folder).collect()
    assert {r.run_key for r in summary} == set(runs)


def test_loose_listing_keeps_every_file(spark, folder):
    listed = loose.file_listing(spark, folder).collect()
    assert len(listed) == len(bf.table(folder, "loose_files"))
    for r in listed:
        assert r.path.startswith(r.run_key + "/")
        assert r.run_key.count("###") == 3


def test_text_line_scan_oracle(spark, folder):
    got = Counter((r.path, r.line_no, r.line) for r in loose.text_line_scan(spark, folder).collect())
    want = Counter()
    for row in bf.table(folder, "loose_files"):
        parts = row["path"].split("/")
        rel = "/".join(parts[next(i for i, p in enumerate(parts) if "###" in p):])
        for i, line in enumerate(bf.lines_of(row["content"]) or [], 1):
            want[(rel, i, line)] += 1
    assert got == want


def test_error_context_oracle(spark, folder):
    got = Counter(tuple(r) for r in reports.error_line_context(spark, folder).collect())
    want = Counter()
    for f in bf.files(folder):
        lines = bf.lines_of(f["content"]) or []
        for a, text in enumerate(lines, 1):
            if "ERROR" in text:
                for j in range(max(1, a - 2), min(len(lines), a + 2) + 1):
                    want[(f["path"], a, j, j - a, lines[j - 1])] += 1
    assert got == want
