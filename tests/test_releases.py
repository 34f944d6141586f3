"""One-pass extraction and catalog updates, against whole extractions."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bundlescope.functions.regex import required_text
from bundlescope.operators import patterns as po
from bundlescope.plans import jobs, releases
from bundlescope.sources import catalogs, tables
from bundlescope.sources import store as st
from tests import bruteforce


def test_required_text():
    known = {r"code=0x([0-9a-f]{3})": "code=0x", r"a|b": "", r"ab?c": "a", r"^([^,]+),x(y)*zzz+$": "zzz",
             r"(?i)abc": "", r"\\x41b": "", r"at ([\w.]+)\((\w+\.java)": "at ", None: "", "": "", r"[a[b]c]dd": "",
             r"a{2}bc": "bc", r"x(a(b)c)?yy": "yy"}
    assert {p: required_text(p) for p in known} == known


def _record_values(folder):
    """(path, pattern name, line number, values) of every record, by Python's re."""
    out = Counter()
    usable = []
    for row in map(dict, {tuple(p.items()) for p in bruteforce.catalog(folder)}):
        try:
            schema = json.loads(row["pattern_schema"])
            regex = re.compile(schema["regex"])
            keys = schema["keys"]
        except (TypeError, ValueError, KeyError, re.error):
            continue
        if row["folder"] is None or row["file_name"] is None or row["pattern_level"] != "Global" \
                or (row["enabled"] or "").strip().lower() != "true" or len(keys) > 10 or len(keys) != regex.groups:
            continue
        usable.append((row, regex))
    for file in bruteforce.files(folder):
        path = file["path"].lower()
        for row, regex in usable:
            if row["product"] == file["product"] and row["folder"].lower() in path and row["file_name"].lower() in path:
                for i, line in enumerate(bruteforce.lines_of(file["content"]) or [], 1):
                    if match := regex.search(line):
                        out[file["path"], row["pattern_name"], row["file_name"], i, *match.groups()] += 1
    return out


def test_records_equal_plain_version(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.pattern_extract(spark, folder, st.Store(spark, str(tmp_path))).collect()
    values = Counter((r.path, r.pattern_name, r.schema_file_name, r.row_index,
                      *[r[f"val{i}"] for i in range(1, 11) if r[f"key{i}"] is not None]) for r in got)
    assert values == _record_values(folder) and len(values) > 100


@pytest.mark.parametrize("shared_files", [False, True])
def test_new_release_touches_only_what_changed(spark, data_dir, tmp_path, monkeypatch, shared_files):
    folder = os.path.join(data_dir, "sf0.01")
    catalog = catalogs.read_pattern_catalog(spark, folder)
    version = F.coalesce("rel_version", F.lit(""))
    old, new = catalog.where(version != "5.0"), catalog.where(version != "4.2")
    store, staged = st.Store(spark, str(tmp_path)), jobs.stage(spark, folder)
    jobs.write_records(store, staged, old, shared_files)
    applied = []
    extract = po.apply_definitions
    monkeypatch.setattr(po, "apply_definitions", lambda files, defs: (
        applied.extend(r.rel_version for r in defs.collect()), extract(files, defs))[1])
    uploads = tables.upload_requests(spark, folder), tables.bundle_archives(spark, folder)
    report = {(r.run_key, r.pattern_name): (r.records_before, r.records_after)
              for r in releases.update_records(store, *uploads, new).collect()}
    assert set(applied) == {"5.0"}
    monkeypatch.undo()

    def counts(rows):
        return Counter((r.run_key, r.pattern_name) for r in rows)

    before, want = (po.extract_records(staged.files, c).collect() for c in (old, new))
    stored = store.read(st.PATTERN_TABLE).select(*want[0].__fields__)
    assert Counter(stored.collect()) == Counter(want)
    before, after = counts(before), counts(want)
    assert report == {k: (before[k], after[k]) for k in before.keys() | after.keys() if before[k] != after[k]}
    assert releases.update_records(store, *uploads, new).count() == 0
    assert bool([*tmp_path.glob(f"{st.PATTERN_TABLE}/run_key=*")]) != shared_files
    assert Counter(stored.collect()) == Counter(want)
