"""Which catalog patterns apply to which files.

A file and a catalog row match when the row's product equals the run's
product exactly, its level is exactly ``Global``, and the lower-cased path
contains both lower-cased needles (``folder`` and ``file_name``) as literal
substrings, anywhere and in either order.  The path includes the run key, so
a user, product or bundle name can satisfy a needle.  A null needle never
matches, an empty one always does, and ``enabled`` is not tested.

The catalog is small and bounded, so it is broadcast (behind a size check)
and the match is a broadcast hash join on product with the containment test
as a join filter: the file side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.functions.columns import file_name, path_contains
from bundlescope.operators.joins import small_side
from bundlescope.sources.catalogs import GLOBAL_LEVEL

MATCH_COLUMNS = ["path", "folder", "file_name", "run_key", "pattern_name"]


def global_patterns(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("pattern_level") == F.lit(GLOBAL_LEVEL))


def match_files(files: DataFrame, catalog: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Match ``files`` (run_key, path, product, ...) against global catalog rows.

    Returns path, folder, file_name (the pattern's needles), run_key,
    pattern_name, product plus ``extra`` columns of the file side.  Repeated
    catalog rows give repeated matches.
    """
    extra = extra or []
    pats = global_patterns(catalog).select(
        F.col("product").alias("pattern_product"), "pattern_name",
        F.col("folder").alias("needle_folder"), F.col("file_name").alias("needle_file"))
    pats = small_side(pats)
    side = files.select("run_key", "path", "product", *extra)
    cond = ((side["product"] == pats["pattern_product"])
            & path_contains(side["path"], pats["needle_folder"])
            & path_contains(side["path"], pats["needle_file"]))
    joined = side.join(pats, cond, "inner")
    return joined.select("path", F.col("needle_folder").alias("folder"),
                         F.col("needle_file").alias("file_name"), "run_key", "pattern_name",
                         "product", *extra)


def unmatched_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Files that no global pattern of their product applies to."""
    matched = match_files(files, catalog).select("path").distinct()
    return files.join(matched, "path", "left_anti") \
        .select("run_key", "path", file_name("path").alias("file_name"))


def unused_patterns(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct global catalog rows that apply to no file of any run."""
    keys = ["pattern_name", "product", "folder", "file_name"]
    defs = global_patterns(catalog).distinct()
    used = match_files(files, catalog) \
        .select("pattern_name", "product", "folder", "file_name").distinct()
    return defs.join(used, keys, "left_anti").select(*keys)


def needle_hits(paths: DataFrame, catalog: DataFrame) -> DataFrame:
    """(path, needle) for every distinct catalog needle the path contains."""
    needles = catalog.select(F.col("folder").alias("needle")) \
        .union(catalog.select(F.col("file_name").alias("needle"))) \
        .where(F.col("needle").isNotNull()).distinct()
    needles = small_side(needles)
    return paths.select("path").join(needles, path_contains(F.col("path"), F.col("needle")), "inner") \
        .select("path", "needle")
