"""Line splitting, numbering and decoding rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bundlescope.functions.text import decoded_text, is_decodable, split_lines
from bundlescope.operators import numbering
from bundlescope.operators.files import line_count
from bundlescope.operators.lines import explode_lines
from bundlescope.sources.textfiles import numbered_lines

CASES = [
    (b"", []),
    (b"a", ["a"]),
    (b"a\n", ["a"]),
    (b"\n", [""]),
    (b"a\n\n", ["a", ""]),
    (b"a\r\nb\rc\n\nd", ["a", "b", "c", "", "d"]),
    ("x\u000by z\u0085w".encode(), ["x\u000by z\u0085w"]),
    (b"\xef\xbb\xbfbom\n", ["bom"]),
    (b" tab\t \r\n  ", [" tab\t ", "  "]),
    (b"\r\r", ["", ""]),
]


def expected_lines(data: bytes) -> list[str] | None:
    """Plain-Python statement of the line rules."""
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    out, cur, i = [], [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\r" or ch == "\n":
            out.append("".join(cur))
            cur = []
            if ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        else:
            cur.append(ch)
        i += 1
    if cur:
        out.append("".join(cur))
    return out


@pytest.mark.parametrize("data,expected", CASES)
def test_expected_rules(data, expected):
    assert expected_lines(data) == expected


def test_split_matches_rules(spark):
    df = spark.createDataFrame([(i, bytearray(d)) for i, (d, _) in enumerate(CASES)],
                               "id int, content binary")
    got = df.select("id", split_lines(decoded_text("content")).alias("lines"),
                    line_count(decoded_text("content")).alias("n")).collect()
    for row in got:
        assert row.lines == CASES[row.id][1]
        assert row.n == len(CASES[row.id][1])


def test_invalid_utf8_gives_no_lines(spark):
    df = spark.createDataFrame([("bad", bytearray(b"ok\n\xff\n")), ("good", bytearray(b"ok\n")),
                                ("latin", bytearray("café".encode("latin-1")))],
                               "path string, content binary")
    valid = {r.path: r.v for r in df.select("path", is_decodable("content").alias("v")).collect()}
    assert valid == {"bad": False, "good": True, "latin": False}
    lines = explode_lines(df, keep=["path"]).collect()
    assert [(r.path, r.row_index, r.log_text) for r in lines] == [("good", 1, "ok")]


def test_numbering_restarts_per_path(spark):
    df = spark.createDataFrame([("a/x/f.log", bytearray(b"1\n2\n3")), ("b/x/f.log", bytearray(b"p\nq"))],
                               "path string, content binary")
    rows = explode_lines(df, keep=["path"]).orderBy("path", "row_index").collect()
    assert [(r.path, r.row_index) for r in rows] == [
        ("a/x/f.log", 1), ("a/x/f.log", 2), ("a/x/f.log", 3), ("b/x/f.log", 1), ("b/x/f.log", 2)]


def test_long_and_random_lines(spark):
    import random
    rnd = random.Random(7)
    blobs = []
    for i in range(40):
        parts = [rnd.choice(["", "x" * rnd.randint(0, 50), "é ", " \t"])
                 + rnd.choice(["\n", "\r\n", "\r"]) for _ in range(rnd.randint(0, 30))]
        tail = rnd.choice(["", "end"])
        blobs.append(("".join(parts) + tail).encode())
    df = spark.createDataFrame([(f"p{i}", bytearray(b)) for i, b in enumerate(blobs)],
                               "path string, content binary")
    got = {}
    for r in explode_lines(df, keep=["path"]).collect():
        got.setdefault(r.path, []).append((r.row_index, r.log_text))
    for i, b in enumerate(blobs):
        want = expected_lines(b)
        have = [t for _, t in sorted(got.get(f"p{i}", []))]
        assert have == want
        assert [n for n, _ in sorted(got.get(f"p{i}", []))] == list(range(1, len(want) + 1))


def test_large_logs_keep_all_lines_when_files_are_cut_anew(spark, tmp_path, monkeypatch):
    (tmp_path / "product=a").mkdir()
    (tmp_path / "product=a" / "x.log").write_text("".join(f"line {i}\n" for i in range(50_000)))
    sizes = "spark.sql.files.maxPartitionBytes"

    def recut(df):
        spark.conf.set(sizes, "70000")
        return df

    monkeypatch.setattr(numbering, "small_side", recut)
    before = spark.conf.get(sizes)
    try:
        spark.conf.set(sizes, "200000")
        got = numbered_lines(spark, str(tmp_path), "product").collect()
    finally:
        spark.conf.set(sizes, before)
    assert {(r.line_no, r.line) for r in got} == {(i + 1, f"line {i}") for i in range(50_000)}
    assert len(got) == 50_000
