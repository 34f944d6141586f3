"""Connected components of an edge table, and runs linked by identical files.

``connected_components`` alternates two star operations: every node passes the
smallest node it touches to its larger neighbours, then to its smaller ones.
Each round shortens a chain by about half, so rounds grow with the logarithm of
the longest chain; it ends when a round changes nothing.  The smallest
neighbour comes from a partial aggregation and is joined back to the edges, so
a node with very many neighbours never meets in one task.  Every round is
checkpointed in the shared folder, which keeps the lineage short and survives
lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("s")).first()
    return row.n, row.s


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node, component (the smallest node reachable) for every node that has an
    edge to another node.

    Repeated edges, edges in either direction and self-links are fine; edges
    with a null end link nothing and are ignored.  No edges give no rows.
    """
    lo, hi = F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")
    stars = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))) \
        .select(hi, lo).distinct().checkpoint()
    before = _signature(stars)
    while before[0]:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")) \
            .unionAll(stars.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")) \
            .select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")) \
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").where(F.col("lo") != F.col("m")) \
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = small.unionAll(lowest.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        after = _signature(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.unionAll(members.select(F.col("component").alias("node"), "component").distinct())


def run_clusters(files: DataFrame) -> DataFrame:
    """run_key, cluster (smallest run key of its component), cluster_runs,
    for runs in components of two or more runs.

    A digest held by n runs gives n - 1 links to its smallest run key, never
    all pairs.
    """
    holders = files.where(F.length("content") > 0) \
        .select("run_key", F.md5("content").alias("digest")).distinct().checkpoint()
    first = holders.groupBy("digest").agg(F.min("run_key").alias("first"))
    clusters = connected_components(holders.join(first, "digest"), "run_key", "first")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("cluster_runs"))
    return clusters.join(sizes, "component").select(
        F.col("node").alias("run_key"), F.col("component").alias("cluster"), "cluster_runs")
