"""Jobs for uploads that arrived unpacked (loose files).

Every function takes ``(spark, tables_dir)``; ``loose_tree_ingest`` also
writes raw lines and file status to a store, partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.operators import files as fo
from bundlescope.operators import lines as lo
from bundlescope.operators import matching as mo
from bundlescope.sources import catalogs, tables
from bundlescope.sources import store as st
from bundlescope.sources.loose import loose_tree


def file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loose file, including empty, hidden and ``_`` files."""
    return loose_tree(tables.loose_files(spark, tables_dir), keep_content=False) \
        .select("run_key", "path", "size")


def text_line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """path, line_no, line for every line of every decodable loose file."""
    tree = loose_tree(tables.loose_files(spark, tables_dir))
    return lo.explode_lines(tree, keep=["path"]).select(
        "path", F.col("row_index").alias("line_no"), F.col("log_text").alias("line"))


def loose_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lo.raw_log_lines(loose_tree(tables.loose_files(spark, tables_dir)))


def loose_tree_ingest(spark: SparkSession, tables_dir: str,
                      store: st.Store | None = None) -> DataFrame:
    """Ingest loose trees: raw lines and file status, replacing each run's rows."""
    store = store or st.default_store(spark)
    tree = loose_tree(tables.loose_files(spark, tables_dir))
    run_table = tree.select("run_key").distinct()
    store.replace_runs(st.RAW_TABLE, lo.raw_log_lines(tree), run_table, "loose", large_runs=True)
    store.replace_runs(st.STATUS_TABLE, fo.file_status(tree), run_table, "loose")
    return store.read_runs(st.RAW_TABLE, run_table, "loose").select(*lo.RAW_COLUMNS)


def loose_pattern_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    tree = loose_tree(tables.loose_files(spark, tables_dir), keep_content=False)
    return mo.match_files(tree, catalogs.read_pattern_catalog(spark, tables_dir)) \
        .select(*mo.MATCH_COLUMNS)


#: Loose files with their path from the run key on.
FILE_LISTING_SQL = """
SELECT split_part(rel, '/', 1) AS run_key, rel AS path, length AS size
FROM (SELECT regexp_extract(path, '^(?:[^/]*/)*?([^/]*###[^/]*/.*)$', 1) AS rel, length
      FROM loose_files)
"""

#: Loose files matched against their product's global patterns.
LOOSE_PATTERN_MATCH_SQL = """
WITH f AS (
  SELECT rel AS path, split_part(rel, '/', 1) AS run_key,
         split_part(split_part(rel, '/', 1), '###', 3) AS product
  FROM (SELECT regexp_extract(path, '^(?:[^/]*/)*?([^/]*###[^/]*/.*)$', 1) AS rel
        FROM loose_files))
SELECT f.path, p.folder, p.file_name, f.run_key, p.pattern_name
FROM f JOIN pattern_catalog p
  ON p.product = f.product AND p.pattern_level = 'Global'
 AND contains(lower(f.path), lower(p.folder)) AND contains(lower(f.path), lower(p.file_name))
"""
