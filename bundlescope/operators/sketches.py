"""Approximate and similarity reports over log lines.

Estimates use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles);
both combine partial results map-side, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundlescope.operators.joins import small_side

#: Relative standard deviation of the distinct-count estimate.
DISTINCT_RSD = 0.01
#: Rank accuracy of the quantile summary (error at most 1/accuracy).
QUANTILE_ACCURACY = 10000
#: Minhash signature length and its banding (bands x rows = length).
MINHASH_BANDS = 16
MINHASH_ROWS = 4


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product").agg(
        F.approx_count_distinct("log_text", rsd=DISTINCT_RSD).cast("double")
        .alias("distinct_lines"))


def line_length_quantiles(lines: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.char_length("log_text"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = lines.groupBy("product").agg(q.alias("q"))
    return agg.select("product", *[F.col("q")[i].cast("bigint").alias(name)
                                   for i, name in enumerate(["p50", "p90", "p99"])])


def frequent_lines(lines: DataFrame, support: float = 0.005) -> DataFrame:
    """Lines occurring in more than ``support`` of their product's lines.

    Lines are first counted by a 64-bit hash (8 bytes a row cross the
    shuffle, not the text); at most ``1/support`` hashes per product can pass
    the threshold, so that heavy set is small by construction and is
    broadcast to count the matching texts exactly.  ``lines`` is read once for
    each of the two counts.
    """
    keyed = lines.select("product", "log_text", F.xxhash64("log_text").alias("h"))
    by_hash = keyed.groupBy("product", "h").agg(F.count("*").alias("c"))
    totals = by_hash.groupBy("product").agg(F.sum("c").alias("n"))
    heavy = by_hash.join(totals, "product") \
        .where(F.col("c") > F.col("n") * support).select("product", "h", "n").checkpoint()
    return keyed.join(small_side(heavy), ["product", "h"]) \
        .groupBy("product", "log_text", "n").agg(F.count("*").alias("est_lines")) \
        .where(F.col("est_lines") > F.col("n") * support) \
        .select("product", "log_text", F.col("est_lines").cast("bigint"))


def similar_files(lines: DataFrame, threshold: float = 0.9, min_lines: int = 5) -> DataFrame:
    """Pairs of files whose distinct-line sets have Jaccard >= ``threshold``.

    Minhash signatures (min over each file's lines of 64 seeded hashes) are
    built with partial aggregation; files sharing any band of 4 signature
    values become candidates (a pair at 0.9 is missed with probability below
    1e-7), and each candidate's Jaccard is then computed exactly from the two
    line sets.  Files with equal line sets are compared as one, and take their
    places in the result at the end.
    """
    sets = lines.select("path", F.xxhash64("log_text").alias("h")).distinct()
    whole = sets.groupBy("path").agg(
        F.count("*").alias("n"), *[F.bit_xor(F.xxhash64(F.lit(i), "h")).alias(f"x{i}") for i in range(2)])
    members = whole.where(F.col("n") >= min_lines).select(
        "path", "n", F.min("path").over(Window.partitionBy("n", "x0", "x1")).alias("rep")).checkpoint()
    sizes = members.where(F.col("path") == F.col("rep")).select("path", "n")
    sets = sets.join(sizes.select("path"), "path", "left_semi")
    k = MINHASH_BANDS * MINHASH_ROWS
    sig = sets.groupBy("path").agg(*[F.min(F.xxhash64(F.lit(i), "h")).alias(f"m{i}")
                                     for i in range(k)])
    bands = sig.select("path", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"m{b * MINHASH_ROWS + r}") for r in range(MINHASH_ROWS)])
                 .alias("sig")) for b in range(MINHASH_BANDS)])).alias("b")) \
        .select("path", "b.band", "b.sig")
    left = bands.select(F.col("path").alias("path_a"), "band", "sig")
    right = bands.select(F.col("path").alias("path_b"), "band", "sig")
    cands = left.join(right, ["band", "sig"]).where(F.col("path_a") < F.col("path_b")) \
        .select("path_a", "path_b").distinct()
    a_lines = sets.select(F.col("path").alias("path_a"), "h")
    b_lines = sets.select(F.col("path").alias("path_b"), "h")
    shared = cands.join(a_lines, "path_a").join(b_lines, ["path_b", "h"], "left_semi") \
        .groupBy("path_a", "path_b").agg(F.count("*").alias("inter"))
    na = sizes.select(F.col("path").alias("path_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("path").alias("path_b"), F.col("n").alias("nb"))
    scored = shared.join(na, "path_a").join(nb, "path_b").withColumn(
        "est_jaccard", (F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))).cast("double"))
    alike = scored.where(F.col("est_jaccard") >= threshold).select("path_a", "path_b", "est_jaccard") \
        .unionAll(sizes.select("path", "path", F.lit(1.0)))
    a = members.select(F.col("rep").alias("path_a"), F.col("path").alias("a"))
    b = members.select(F.col("rep").alias("path_b"), F.col("path").alias("b"))
    return alike.join(a, "path_a").join(b, "path_b") \
        .where((F.col("path_a") != F.col("path_b")) | (F.col("a") < F.col("b"))) \
        .select(F.least("a", "b").alias("path_a"), F.greatest("a", "b").alias("path_b"), "est_jaccard")
