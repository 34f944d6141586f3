"""Record extraction and rule evaluation compared with plain-Python oracles."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter

from bundlescope.plans import analysis
from tests import bruteforce as bf


def usable(rows: list[dict]) -> list[dict]:
    distinct = {tuple(sorted(r.items())): r for r in rows}.values()
    out = []
    for r in distinct:
        if r["folder"] is None or r["file_name"] is None or r["pattern_schema"] is None:
            continue
        if (r["enabled"] or "").strip().lower() != "true" or r["pattern_level"] != "Global":
            continue
        try:
            spec = json.loads(r["pattern_schema"])
        except ValueError:
            continue
        if not isinstance(spec, dict) or not isinstance(spec.get("regex"), str):
            continue
        keys = spec.get("keys")
        if not isinstance(keys, list) or not all(isinstance(k, str) for k in keys) or len(keys) > 10:
            continue
        try:
            rx = re.compile(spec["regex"], re.ASCII)
            trx = re.compile(spec["time_regex"], re.ASCII) if spec.get("time_regex") else None
        except re.error:
            continue
        if rx.groups != len(keys):
            continue
        out.append({**r, "rx": rx, "trx": trx, "keys": keys})
    return out


def expected_records(folder: str) -> Counter:
    defs = usable(bf.catalog(folder))
    out = Counter()
    for f in bf.files(folder):
        low = f["path"].lower()
        lines = bf.lines_of(f["content"]) or []
        for d in defs:
            if d["product"] != f["product"]:
                continue
            if d["folder"].lower() not in low or d["file_name"].lower() not in low:
                continue
            seq = 0
            for i, line in enumerate(lines, 1):
                m = d["rx"].search(line)
                if not m:
                    continue
                seq += 1
                vals = [m.group(k + 1) or None for k in range(len(d["keys"]))]
                tm = d["trx"].search(line) if d["trx"] else None
                when = (tm.group(1) or None) if tm and d["trx"].groups >= 1 else None
                key = hashlib.md5(f"{f['path']}###{d['pattern_name']}###{i}".encode()).hexdigest()
                out[(f["path"], d["pattern_name"], d["file_name"], i, seq, key, when,
                     tuple(d["keys"]), tuple(vals))] += 1
    return out


def test_records_match_oracle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = Counter()
    for r in analysis.pattern_extract(spark, folder).collect():
        n = len([k for k in [r[f"key{i}"] for i in range(1, 11)] if k is not None])
        got[(r.path, r.pattern_name, r.schema_file_name, r.row_index, r.pattern_seq_id,
             r.unique_pattern_key, r.date_time, tuple(r[f"key{i}"] for i in range(1, n + 1)),
             tuple(r[f"val{i}"] for i in range(1, n + 1)))] += 1
    assert got == expected_records(folder)


def test_rule_hits_match_records(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    records = Counter((k[0].split("/")[0], k[1]) for k in expected_records(folder).elements())
    rules = bf.table(folder, "rule_catalog")
    runs = bf.runs(folder)
    want = {}
    for key, run in runs.items():
        for rule in rules:
            if rule["product"] != run["product"]:
                continue
            hits = records.get((key, rule["pattern_name"]), 0)
            fired = None if rule["min_hits"] is None else hits >= rule["min_hits"]
            want[(key, rule["rule_name"])] = (rule["severity"], hits, fired)
    got = {(r.run_key, r.rule_name): (r.severity, r.hits, r.fired)
           for r in analysis.rule_evaluate(spark, folder).collect()}
    assert got == want
