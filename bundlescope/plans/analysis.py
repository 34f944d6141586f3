"""Catalog, matching, extraction and rule jobs.

Every function takes ``(spark, tables_dir)``.  Catalogs are read once per
job and broadcast behind a size check; the file side is never shuffled for
matching or extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.operators import files as fo
from bundlescope.operators import matching as mo
from bundlescope.operators import patterns as po
from bundlescope.operators import rules as rlo
from bundlescope.operators import runs as ro
from bundlescope.plans.ingest import member_files
from bundlescope.sources import catalogs, tables

DEFAULT_PRODUCT = "Core-SW"


def pattern_catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogs.read_pattern_catalog(spark, tables_dir)


def rule_catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogs.read_rule_catalog(spark, tables_dir)


def catalog_by_kind(spark: SparkSession, tables_dir: str, kind: str = "rule") -> DataFrame:
    return catalogs.read_catalog(spark, tables_dir, kind)


def product_patterns(spark: SparkSession, tables_dir: str,
                     product: str = DEFAULT_PRODUCT) -> DataFrame:
    return catalogs.product_patterns(catalogs.read_pattern_catalog(spark, tables_dir), product)


def pattern_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogs.pattern_fields(catalogs.read_pattern_catalog(spark, tables_dir))


def rule_catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rlo.validate(catalogs.read_rule_catalog(spark, tables_dir),
                        catalogs.read_pattern_catalog(spark, tables_dir))


def file_pattern_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = member_files(spark, tables_dir, keep_content=False)
    return mo.match_files(files, catalogs.read_pattern_catalog(spark, tables_dir)) \
        .select(*mo.MATCH_COLUMNS)


def unmatched_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = member_files(spark, tables_dir, keep_content=False)
    return mo.unmatched_files(files, catalogs.read_pattern_catalog(spark, tables_dir))


def unused_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = member_files(spark, tables_dir, keep_content=False)
    return mo.unused_patterns(files, catalogs.read_pattern_catalog(spark, tables_dir))


def path_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = member_files(spark, tables_dir, keep_content=False)
    return mo.needle_hits(files, catalogs.read_pattern_catalog(spark, tables_dir))


def pattern_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 35 record columns (the 32 result columns, run_key, path, row_index)."""
    return po.extract_records(member_files(spark, tables_dir),
                              catalogs.read_pattern_catalog(spark, tables_dir)).select(*po.RECORD_COLUMNS)


def pattern_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pattern_records(spark, tables_dir)


def pattern_result_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = catalogs.read_pattern_catalog(spark, tables_dir) \
        .where(F.col("pattern_name").isNotNull()).select("pattern_name").distinct()
    return po.conform(names)


def rule_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rule_evaluate rows with product, pattern_name and min_hits kept."""
    requests = tables.upload_requests(spark, tables_dir)
    return rlo.evaluate(ro.runs(requests), pattern_records(spark, tables_dir),
                        catalogs.read_rule_catalog(spark, tables_dir))


def rule_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_results(spark, tables_dir).select(*rlo.RESULT_COLUMNS)


def rule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.upload_requests(spark, tables_dir)
    return rlo.summarize(ro.runs(requests), rule_results(spark, tables_dir))


def rule_fire_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rlo.fire_rates(rule_results(spark, tables_dir))


def severity_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.upload_requests(spark, tables_dir)
    results = rule_results(spark, tables_dir)
    users = ro.runs(requests).select("run_key", "username")
    fired = results.where(F.col("fired") & F.col("severity").isin("high", "critical"))
    return fired.join(users, "run_key", "inner").select(
        "run_key", "username", "product", "rule_name", "severity", "hits")


#: Every pattern definition as stored.
PATTERN_CATALOG_SCAN_SQL = """
SELECT pattern_name, product, pattern_level, folder, file_name, enabled, pattern_schema,
       rel_version
FROM pattern_catalog
"""

#: Every rule definition as stored.
RULE_CATALOG_SCAN_SQL = """
SELECT rule_name, product, pattern_name, min_hits, severity, description FROM rule_catalog
"""

#: Global patterns of the default product, compared exactly.
PRODUCT_PATTERNS_SQL = """
SELECT pattern_name, product, pattern_level, folder, file_name, enabled, pattern_schema,
       rel_version
FROM pattern_catalog WHERE product = 'Core-SW' AND pattern_level = 'Global'
"""

#: The six fields the matcher reads.
PATTERN_FIELDS_SQL = """
SELECT folder, file_name, pattern_schema, pattern_name, enabled, pattern_level
FROM pattern_catalog
"""

#: Rules naming a missing pattern, or with an unusable threshold.
RULE_CATALOG_VALIDATION_SQL = """
SELECT r.rule_name, r.product, r.pattern_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM pattern_catalog p
                             WHERE p.pattern_name = r.pattern_name AND p.product = r.product)
            THEN 'unknown_pattern'
            WHEN r.min_hits IS NULL OR r.min_hits < 1 THEN 'bad_min_hits' END AS problem
FROM rule_catalog r
"""
