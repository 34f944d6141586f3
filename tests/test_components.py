"""Connected components over chains, stars and odd edge tables."""

from __future__ import annotations

from bundlescope.operators.graph import connected_components, run_clusters


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(edges).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_odd_edges(spark):
    edges = spark.createDataFrame(
        [(5, 3), (3, 5), (3, 3), (9, None), (8, 7), (7, 6), (5, 4)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {3: 3, 4: 3, 5: 3, 6: 6, 7: 6, 8: 6}
    assert connected_components(edges.where("false")).count() == 0


def test_runs_linked_through_a_third(spark):
    files = spark.createDataFrame(
        [("a", b"x"), ("b", b"x"), ("b", b"y"), ("c", b"y"), ("d", b"z"), ("e", b""), ("f", b"")],
        "run_key string, content binary")
    found = {tuple(r) for r in run_clusters(files).collect()}
    assert found == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3)}
