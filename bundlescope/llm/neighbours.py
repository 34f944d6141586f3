"""Approximate nearest neighbours with balanced posting lists.

Centroids split the space into lists of about equal size.  A vector near a
border goes into every list whose centroid is almost as close as the nearest
one.  A query looks for its nearest centroids in an in-memory neighbour graph
and reads all lists whose centroid is not much farther than the closest, however
many these are; within a list, distances are exact.

Only the centroids, at most MAX_LISTS of them, are held by every task.  Lists
are spread over the cluster, and a list with very many vectors is cut into
parts that are searched in different tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bundlescope.llm.sampling import bounded_sample

#: Vectors that the centroids are fitted on at most.
TRAIN_VECTORS = 20_000
LIST_SIZE = 256
MAX_LISTS = 4_096
#: Vectors of one list that are searched in one task at most.
PART_ROWS = 4_000
GRAPH_DEGREE = 24
#: A vector joins lists up to this many times as far as its nearest centroid.
BORDER_RATIO = 1.02
#: A query reads lists up to this many times as far as its nearest centroid.
SEARCH_RATIO = 1.25
#: Centroids that a graph search keeps in its front at first.
FRONT = 8


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of a to all rows of b."""
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def balanced_centroids(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of equally large parts: each part is cut in two across the line
    between its two halves' means, at the median."""
    parts = [vectors]
    rng = np.random.Generator(np.random.PCG64(7))
    while len(parts) < lists:
        largest = max(range(len(parts)), key=lambda i: len(parts[i]))
        own = parts.pop(largest)
        if len(own) < 2:
            parts.append(own)
            break
        ends = own[rng.choice(len(own), 2, replace=False)]
        for _ in range(4):
            near = _distances(own, ends).argmin(1).astype(bool)
            if near.all() or not near.any():
                break
            ends = np.stack([own[~near].mean(0), own[near].mean(0)])
        order = np.argsort(own @ (ends[1] - ends[0]), kind="stable")
        parts += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
    return np.stack([p.mean(0) for p in parts])


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest others and to a few at random."""
    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        degree = min(GRAPH_DEGREE, len(centroids))
        near = np.concatenate([np.argsort(_distances(centroids[i:i + 512], centroids), axis=1)[:, :degree]
                               for i in range(0, len(centroids), 512)])
        rng = np.random.Generator(np.random.PCG64(8))
        return cls(centroids, np.hstack([near, rng.integers(0, len(centroids), (len(centroids), 8))]))

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each query and their distances,
        nearest first: best-first search with a front of ``width`` centroids."""
        rows, width = np.arange(len(queries)), min(width, len(self.centroids))
        seen = np.zeros((len(queries), len(self.centroids)), bool)
        entry = np.unique(np.linspace(0, len(self.centroids) - 1, max(width, 16)).astype(int))
        far = _distances(queries, self.centroids[entry])
        front = np.broadcast_to(entry, far.shape)
        seen[:, entry] = True
        opened = np.zeros(far.shape, bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            front, far, opened = (np.take_along_axis(x, order, 1) for x in (front, far, opened))
            todo = np.where(opened, np.inf, far)
            pick = todo.argmin(1)
            live = np.isfinite(todo[rows, pick])
            if not live.any():
                return front, np.sqrt(far)
            opened[rows, pick] = True
            new = self.links[front[rows, pick]]
            # Each neighbour counts once, when first met.
            fresh = live[:, None] & ~seen[rows[:, None], new]
            seen[rows[:, None], new] |= live[:, None]
            repeat = np.zeros_like(fresh)
            sort = np.argsort(new, axis=1, kind="stable")
            same = np.take_along_axis(new, sort, 1)
            np.put_along_axis(repeat, sort[:, 1:], same[:, 1:] == same[:, :-1], 1)
            distance = ((self.centroids[new] - queries[:, None]) ** 2).sum(2)
            distance[~fresh | repeat] = np.inf
            front, far = np.hstack([front, new]), np.hstack([far, distance])
            opened = np.hstack([opened, ~np.isfinite(distance)])


    def within(self, queries: np.ndarray, ratio: float) -> list[np.ndarray]:
        """The centroids up to ``ratio`` times as far from each query as its nearest
        one.  The front of the search grows for queries that have more."""
        found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(queries)
        rows, width = np.arange(len(queries)), FRONT
        while len(rows):
            near, far = self.search(queries[rows], width)
            inside = far <= far[:, :1] * ratio + 1e-12
            whole = ~inside[:, -1] | (width >= len(self.centroids))
            for row, own, take in zip(rows[whole], near[whole], inside[whole]):
                found[row] = own[take].astype(np.int32)
            rows, width = rows[~whole], 4 * width
        return found


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _lists(graph: CentroidGraph, size: int, ratio: float):
    """The lists of each vector: those up to ratio times as far as the nearest."""
    def of(vectors: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(vectors), 1024):
            rows += graph.within(_matrix(vectors.slice(at, 1024), size), ratio)
        return pa.array(rows, pa.list_(pa.int32()))

    return F.arrow_udf(of, "array<int>")


def _search(size: int, k: int):
    def of(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(vectors):
            ids = vectors["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], _matrix(vectors["vector"].combine_chunks(), size)[order]
            own, asked = queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks(), size)
            for query, vector in zip(own, asked):
                far = np.sqrt(((rows - vector) ** 2).sum(1))
                again = (ids[1:] == ids[:-1]) & (far[1:] == far[:-1])
                far[1:][again] = np.inf
                far[ids == query] = np.inf
                best = np.argsort(far, kind="stable")[:k]
                best = best[np.isfinite(far[best])]
                out.append((np.full(len(best), query), ids[best], far[best]))
        parts = list(zip(*out)) or [[np.zeros(0, np.int64)]] * 2 + [[np.zeros(0)]]
        return pa.table([np.concatenate(p) for p in parts], ["query_id", "id", "score"])

    return of


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), key and score (Euclidean distance in double
    precision) of the k nearest vectors found for each query, nearest first and
    ties by smaller key.

    Rows with a query's own key are no candidates for it.  Vectors that are
    null, all zero, or hold a null or a non-finite number take no part, nor do
    those of another length than most; neither do null keys.  Equal rows give
    one result.  Other columns are ignored.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.where(_usable(F.col(vector)) & F.col(key).isNotNull()).select(
            F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    schema = f"query_id bigint, rank int, {key} bigint, score double"
    usable = rows(vectors)
    sizes = usable.groupBy(F.size("vector").alias("size")).count() \
        .orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    size, total = sizes[0]["size"], sizes[0]["count"]
    usable = usable.where(F.size("vector") == size)
    sample = bounded_sample(usable, "id", TRAIN_VECTORS).toArrow()
    fitted = np.unique(_matrix(sample["vector"].combine_chunks(), size), axis=0)
    lists = int(np.clip(-(-total // LIST_SIZE), 1, MAX_LISTS))
    graph = CentroidGraph.build(balanced_centroids(fitted, lists))

    stored = usable.select("id", "vector", F.explode(
        _lists(graph, size, BORDER_RATIO)(F.col("vector"))).alias("list")).checkpoint()
    # One row for each list, of which there are at most MAX_LISTS.
    parts = F.broadcast(stored.groupBy("list").agg(
        F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")).checkpoint())
    stored = stored.join(parts, "list") \
        .select("id", "vector", "list", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))
    asked = rows(queries).where(F.size("vector") == size) \
        .withColumn("list", F.explode(_lists(graph, size, SEARCH_RATIO)(F.col("vector")))) \
        .join(parts, "list") \
        .select("id", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    found = asked.groupBy("list", "part").cogroup(stored.groupBy("list", "part")) \
        .applyInArrow(_search(size, k), "query_id bigint, id bigint, score double").distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(key), "score")
