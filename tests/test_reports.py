"""Report jobs compared with plain-Python statements of what they return."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from functools import lru_cache

import pytest

from bundlescope.plans import analysis, mining, reports
from bundlescope.sources import store as st
from tests import bruteforce as bf

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@lru_cache
def files(folder):
    return [{**f, "lines": bf.lines_of(f["content"])} for f in bf.files(folder)]


def upload_time(text):
    if not re.fullmatch(r"\d\d-\d\d-\d{4}@\d\d-\d\d-\d\d\.\d{3}", text):
        return None
    try:
        return datetime.strptime(text, "%d-%m-%Y@%H-%M-%S.%f")
    except ValueError:
        return None


def event_time(line):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", line[:23], re.ASCII):
        return None
    try:
        return datetime.strptime(line[:23], "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def monday(day):
    return day - timedelta(days=day.weekday())


def lines(folder):
    for f in files(folder):
        for i, text in enumerate(f["lines"] or [], 1):
            yield f, i, text


def grouped(rows):
    """{key: column sums} of (key, values) rows."""
    sums = {}
    for key, *values in rows:
        sums[key] = [a + b for a, b in zip(sums.get(key, [0] * len(values)), values)]
    return {(*key, *values) for key, values in sums.items()}


def run_line_totals(folder):
    return grouped(((f["run_key"],), 1, len(f["content"]), len(f["lines"] or []), f["lines"] is None)
                   for f in files(folder))


def member_type_profile(folder):
    def extension(name):
        return name.rsplit(".", 1)[1].lower() if "." in name[1:] else ""
    return grouped(((f["product"], extension(f["path"].split("/")[-1])), 1, len(f["content"]),
                    len(f["lines"] or [])) for f in files(folder))


def product_ingest_daily(folder):
    runs = {k: r for k, r in bf.runs(folder).items() if upload_time(r["upload_time"])}
    rows = [((r["product"], upload_time(r["upload_time"]).date()), 1, 0, 0) for r in runs.values()]
    rows += [((f["product"], upload_time(f["upload_time"]).date()), 0, 1, len(f["lines"] or []))
             for f in files(folder) if f["run_key"] in runs]
    return grouped(rows)


def largest_files(folder):
    by = defaultdict(list)
    for f in files(folder):
        if f["lines"] is not None:
            by[f["product"]].append((-len(f["lines"]), f["path"].encode(), f["path"]))
    return {(p, i, path, -n) for p, own in by.items()
            for i, (n, _, path) in enumerate(sorted(own)[:10], 1)}


def line_search(folder):
    return {(f["run_key"], f["path"], i, t) for f, i, t in lines(folder) if "watchdog" in t.lower()}


def run_event_span(folder):
    times = defaultdict(list)
    for f, _, text in lines(folder):
        if at := event_time(text):
            times[f["run_key"]].append(at)
    return {(k, min(v), max(v), len(v)) for k, v in times.items()}


def level_counts(folder):
    return grouped(((f["run_key"], t[24:].split(" ")[0]), 1) for f, _, t in lines(folder) if event_time(t))


def encoding_report(folder):
    def style(data):
        found = {{b"\r\n": "crlf", b"\r": "cr", b"\n": "lf"}[m] for m in re.findall(b"\r\n|\r|\n", data)}
        return "none" if not found else found.pop() if len(found) == 1 else "mixed"
    return {(f["path"], f["content"].startswith(b"\xef\xbb\xbf"), f["lines"] is not None,
             style(f["content"]), f["content"].endswith((b"\n", b"\r"))) for f in files(folder)}


def duplicate_files(folder):
    owners = defaultdict(list)
    for f in files(folder):
        if f["content"]:
            owners[hashlib.md5(f["content"]).hexdigest()].append(f["run_key"])
    return {(k, len(v), len(set(v))) for k, v in owners.items() if len(set(v)) > 1}


def unmatched_files(folder):
    matched = {m[0] for m in bf.matches(folder)}
    return {(f["run_key"], f["path"], f["path"].split("/")[-1])
            for f in files(folder) if f["path"] not in matched}


def late_arrivals(folder):
    rows = set()
    for key, run in bf.runs(folder).items():
        for a in bf.table(folder, "bundle_archives"):
            at = upload_time(run["upload_time"])
            if at and a["path"].split("/")[-1] == run["bundle_file"]:
                seconds = int((a["modification_time"] - at).total_seconds())
                rows.add((key, a["path"], seconds, seconds > 86400))
    return rows


def bundle_lookup(folder):
    return {(f["run_key"], f["path"], i, t) for f, i, t in lines(folder) if f["log_bundle"] == "ping"}


def template_drift(folder):
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    weeks = defaultdict(lambda: defaultdict(Counter))
    for f, _, text in lines(folder):
        if at := upload_time(f["upload_time"]):
            words = ["*" if re.search("[0-9]", w) or w in months else w
                     for w in re.split("[ \t]+", text) if w]
            weeks[f["product"]][monday(at.date())][" ".join(words)] += 1
    rows = set()
    for product, by in weeks.items():
        for before, now in zip(sorted(by), sorted(by)[1:]):
            a, b = by[before], by[now]
            share = {t: (Fraction(a[t], a.total()), Fraction(b[t], b.total())) for t in {*a, *b}}
            top = sorted((-abs(x - y), t.encode(), t) for t, (x, y) in share.items() if x != y)[:10]
            rows |= {(product, now, before, i, t, float(share[t][0]), float(share[t][1]))
                     for i, (_, _, t) in enumerate(top, 1)}
    return rows


def run_timeline(folder):
    by, rows = defaultdict(list), set()
    for f in files(folder):
        last = None
        for i, text in enumerate(f["lines"] or [], 1):
            last = line_time(text, upload_time(f["upload_time"])) or last
            by[f["run_key"]].append((last is None, last or datetime.min, f["path"].encode(), i, f["path"],
                                     last, text))
    for key, own in by.items():
        rows |= {(key, seq, at, path, i, text)
                 for seq, (_, _, _, i, path, at, text) in enumerate(sorted(own), 1)}
    return rows


def line_time(text, upload):
    try:
        if m := re.match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{3})?", text, re.ASCII):
            return datetime.fromisoformat(m[0])
        if m := re.match(r"\[(\d{13})\]", text, re.ASCII):
            return datetime(1970, 1, 1) + timedelta(milliseconds=int(m[1]))
        if upload and (m := re.match(r"([A-Z][a-z]{2}) ([ 1-3]\d) (\d\d:\d\d:\d\d)", text, re.ASCII)):
            for year in range(upload.year, upload.year - 9, -1):
                try:
                    at = datetime.strptime(f"{year} {m[1]} {m[2].strip()} {m[3]}", "%Y %b %d %H:%M:%S")
                except ValueError:
                    continue
                if at <= upload:
                    return at
    except ValueError:
        pass
    return None


def test_record_reports(spark, folder):
    records = [r.asDict() for r in analysis.pattern_records(spark, folder).collect()]
    hits = Counter((r["run_key"], r["pattern_name"]) for r in records)
    paths = defaultdict(set)
    for r in records:
        paths[r["run_key"], r["pattern_name"]].add(r["path"])
    assert {tuple(r) for r in reports.pattern_hit_counts(spark, folder).collect()} \
        == {(*k, n, len(paths[k])) for k, n in hits.items()}
    values = Counter((r["pattern_name"], r[f"key{i}"], r[f"val{i}"]) for r in records
                     for i in range(1, 11) if r[f"key{i}"] is not None)
    assert {tuple(r) for r in reports.pattern_value_counts(spark, folder).collect()} \
        == {(*k, n) for k, n in values.items()}
    pairs = Counter((a, b) for run, a in hits for other, b in hits if run == other and a < b)
    assert {tuple(r) for r in reports.pattern_cooccurrence(spark, folder).collect()} \
        == {(*k, n) for k, n in pairs.items()}


def test_approximate_line_reports(spark, folder):
    by = defaultdict(list)
    for f, _, text in lines(folder):
        by[f["product"]].append(text)
    for r in mining.distinct_lines_approx(spark, folder).collect():
        assert abs(r.distinct_lines / len(set(by[r.product])) - 1) < 0.05
    for r in mining.line_length_quantiles(spark, folder).collect():
        sizes = sorted(map(len, by[r.product]))
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            slack = len(sizes) / 1000 + 1
            assert sizes[max(0, int(share * len(sizes) - slack))] <= value \
                <= sizes[min(len(sizes) - 1, int(share * len(sizes) + slack))]
    got = {(r.product, r.log_text): r.est_lines
           for r in mining.frequent_messages_approx(spark, folder).collect()}
    assert got == {(p, t): n for p, own in by.items() for t, n in Counter(own).items()
                   if n > 0.005 * len(own)}


def test_similar_files(spark, folder):
    sets = defaultdict(set)
    for f, _, text in lines(folder):
        sets[f["path"]].add(text)
    large = sorted((p, s) for p, s in sets.items() if len(s) >= 5)
    want = {(a, b, len(x & y) / len(x | y)) for i, (a, x) in enumerate(large) for b, y in large[i + 1:]
            if len(x & y) >= 0.9 * len(x | y)}
    got = [tuple(r) for r in mining.similar_files_minhash(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_files_with_equal_lines_are_all_paired(spark):
    from bundlescope.operators.sketches import similar_files
    # Made-up files: three with the same ten lines, one with an eleventh.
    rows = [(p, f"line {i}") for p in "abc" for i in range(10)] + [("B", f"line {i}") for i in range(11)]
    got = similar_files(spark.createDataFrame(rows, "path string, log_text string")).collect()
    assert {tuple(r) for r in got} == {("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0)} | {
        ("B", p, 10 / 11) for p in "abc"}


def test_best_threshold_beats_all_others(spark):
    from bundlescope.operators.tuning import tune_thresholds
    # Made-up hits: faulty runs have 5, 7 and 0, sound runs 0, 1 and 5.
    faulty, sound = [5, 7, 0], [0, 1, 5]
    judged = spark.createDataFrame([(f"f{i}", "p", True) for i in range(3)]
                                   + [(f"s{i}", "p", False) for i in range(3)],
                                   "run_key string, product string, faulty boolean")
    hits = spark.createDataFrame([(f"{k}{i}", "x", n) for k, own in (("f", faulty), ("s", sound))
                                  for i, n in enumerate(own) if n],
                                 "run_key string, pattern_name string, hits bigint")
    rules = spark.createDataFrame([("a", "p", "x", 1), ("a", "p", "x", 1), ("b", "p", "x", None),
                                   ("c", "p", "y", 0), ("d", "q", "x", 1), ("e", "p", None, 1)],
                                  "rule_name string, product string, pattern_name string, min_hits bigint")

    def accuracy(t):
        return Fraction(sum(n >= t for n in faulty) + sum(n < t for n in sound), 6)

    best = min(range(1, 10), key=lambda t: (-accuracy(t), t))
    top = (best, float(accuracy(best)))
    got = sorted((tuple(r) for r in tune_thresholds(judged, hits, rules).collect()), key=repr)
    assert got == [("a", "p", "x", 1, float(accuracy(1)), *top)] * 2 + [
        ("b", "p", "x", None, None, *top), ("c", "p", "y", 0, 0.5, None, None),
        ("d", "q", "x", 1, None, None, None), ("e", "p", None, 1, 0.5, None, None)]


def test_yearless_times_take_the_latest_year_before_the_upload(spark):
    from pyspark.sql import functions as F

    from bundlescope.operators.timeline import line_time as of
    upload = datetime(2027, 1, 2)
    texts = ["Jan  1 00:00:00 x", "Jan  3 00:00:00", "Feb 29 12:00:00", "Feb 30 12:00:00", "Jan 01 00:00:00",
             "2026-03-01 12:00:00.5", "2026-03-01 12:00:60", "[1772366400123] y", "[177236640012]"]
    df = spark.createDataFrame([(t, upload) for t in texts], "t string, u timestamp_ntz")
    assert [r[0] for r in df.select(of(F.col("t"), F.col("u"))).collect()] == [
        datetime(2027, 1, 1), datetime(2026, 1, 3), datetime(2024, 2, 29, 12), None, None,
        datetime(2026, 3, 1, 12), None, datetime(2026, 3, 1, 12, 0, 0, 123000), None]


def test_csv_keeps_nulls_empty_texts_and_null_characters_apart(spark, tmp_path):
    from bundlescope.sources import csv
    rows = [("1", None), ("2", ""), ("3", "\0"), ("4", "\0\0"), ("5", ' "a\\ ')]
    csv.write_csv(spark.createDataFrame(rows, "k string, v string"), str(tmp_path / "c"))
    assert sorted(map(tuple, csv.read_csv(spark, str(tmp_path / "c")).collect())) == rows


def test_lines_are_numbered_across_splits(spark, tmp_path):
    from bundlescope.sources.textfiles import numbered_lines
    want = []
    for name, n in (("a b", 5000), ("c", 1)):
        (tmp_path / "logs" / f"tag={name}").mkdir(parents=True)
        own = ["" if i % 7 == 0 else f"line {i}\u2028\u0085 " for i in range(n)]
        (tmp_path / "logs" / f"tag={name}" / "x.txt").write_text("".join(t + "\n" for t in own), newline="")
        want += [(name, i, t) for i, t in enumerate(own, 1)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        got = numbered_lines(spark, str(tmp_path / "logs"), "tag")
        assert sorted(map(tuple, got.collect())) == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_import_reads_both_catalogs_in_any_format(spark, tmp_path):
    from bundlescope.sources import catalogs, csv
    pattern = ("p", " A", "Global", None, "", None, '{"regex": "\\\\d \\"x\\""}', "1")
    patterns = spark.createDataFrame([pattern] * 2, ", ".join(f"{c} string" for c in catalogs.PATTERN_COLUMNS))
    rules = spark.createDataFrame([("r", "A", "p", 3, "low", None)], "rule_name string, product string, "
                                  "pattern_name string, min_hits bigint, severity string, description string")
    store = st.Store(spark, str(tmp_path / "store"))
    for fmt in catalogs.CATALOG_FORMATS:
        paths = [str(tmp_path / f"{fmt}-{i}") for i in range(2)]
        for path, df in zip(paths, (patterns, rules)):
            csv.write_csv(csv.as_text(df), path) if fmt == "csv" else df.write.format(fmt).save(path)
        assert [tuple(r) for r in catalogs.import_catalogs(store, *paths, fmt).collect()] == [pattern] * 2
        assert [tuple(r) for r in store.read(st.RULE_CONFIG_TABLE).collect()] == [("r", "A", "p", 3, "low", None)]
    with pytest.raises(ValueError):
        catalogs.import_catalogs(store, *paths, "xls")
