"""Refreshed findings and unexplained errors against whole evaluations."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from bundlescope.operators.drift import word_template
from bundlescope.operators.files import run_entries
from bundlescope.plans import analysis, findings, ingest
from bundlescope.sources import catalogs, tables
from bundlescope.sources import store as st


def test_refresh_reads_new_archives_only(spark, data_dir, tmp_path, monkeypatch):
    folder = os.path.join(data_dir, "sf0.01")
    requests, archives = tables.upload_requests(spark, folder), tables.bundle_archives(spark, folder)
    both = catalogs.read_pattern_catalog(spark, folder), catalogs.read_rule_catalog(spark, folder)
    want = sorted(map(repr, analysis.rule_evaluate(spark, folder).select(
        "run_key", "rule_name", "severity", "hits", "fired").collect()))
    early = F.pmod(F.xxhash64("path"), F.lit(3)) > 0
    store, unpacked = st.Store(spark, str(tmp_path)), []
    monkeypatch.setattr(findings.fo, "run_entries", lambda r, a: (
        unpacked.append({x.path for x in a.select("path").collect()}), run_entries(r, a))[1])

    def fired():
        return {(r.run_key, r.rule_name): r.hits for r in store.read(st.RULE_TABLE).where("fired").collect()}

    findings.refresh_findings(store, requests, archives.where(early), *both)
    before = fired()
    new = findings.refresh_findings(store, requests, archives, *both).collect()

    def stored():
        return sorted(map(repr, store.read(st.RULE_TABLE).select(
            "run_key", "rule_name", "severity", "hits", "fired").collect()))

    assert stored() == want
    after = fired()
    assert {(r.run_key, r.rule_name): r.hits for r in new} == {k: n for k, n in after.items() if k not in before}
    assert new and not unpacked[0] & unpacked[1]
    assert findings.refresh_findings(store, requests, archives, *both).count() == 0
    assert stored() == want and not unpacked[2]


def test_unexplained_errors(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    explained = {(r.path, r.row_index) for r in analysis.pattern_extract(spark, folder).collect()}
    want = defaultdict(list)
    lines = ingest.raw_log_lines(spark, folder).withColumn("template", word_template(F.col("log_text")))
    for r in lines.where("log_text LIKE '____-__-__ __:__:__.___ ERROR%'").collect():
        if r.log_text[24:].split(" ")[0] == "ERROR" and (r.path, r.row_index) not in explained:
            want[r["product"], r.template].append((r.log_text, r.run_key))
    got = {(r["product"], r.template): (r.runs, r.lines, r.example)
           for r in findings.unexplained_errors(spark, folder).collect()}
    assert got == {k: (len({run for _, run in v}), len(v), min(t for t, _ in v)) for k, v in want.items()}
    assert got
