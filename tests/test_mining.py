"""Reports over all lines: how often they read them, and what they find."""

from __future__ import annotations

import pytest

from bundlescope.operators import mining, sketches

LINES = [("a", "disk 1 failed")] * 6 + [("a", "disk 2 failed")] * 2 + [("b", "up")]


@pytest.fixture
def counted_lines(spark):
    """Lines, and an accumulator of how many were read."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [("r", "r/f", i, *line) for i, line in enumerate(LINES)]
    schema = "run_key string, path string, row_index bigint, product string, log_text string"
    return spark.createDataFrame(rows, schema).mapInArrow(count, schema), read


def test_frequent_lines_reads_lines_twice(counted_lines):
    lines, read = counted_lines
    got = sorted(map(tuple, sketches.frequent_lines(lines, 0.5).collect()))
    assert got == [("a", "disk 1 failed", 6), ("b", "up", 1)]
    assert read.value == 2 * len(LINES)


def test_anomaly_scores_reads_lines_once(counted_lines):
    lines, read = counted_lines
    got = {r.row_index: (r.template, r.score) for r in mining.anomaly_scores(lines).collect()}
    assert got == {i: ("up" if p == "b" else "disk <NUM> failed", 0.0) for i, (p, _) in enumerate(LINES)}
    assert read.value == len(LINES)
