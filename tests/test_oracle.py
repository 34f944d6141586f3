"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from bundlescope.plans import analysis, ingest, loose, reports

CASES = [
    ("bundle_name", ingest.bundle_name, ingest.BUNDLE_NAME_SQL),
    ("run_key", ingest.run_key, ingest.RUN_KEY_SQL),
    ("upload_dedup", ingest.upload_dedup, ingest.UPLOAD_DEDUP_SQL),
    ("upload_time_typed", ingest.upload_time_typed, ingest.UPLOAD_TIME_TYPED_SQL),
    ("orphan_archives", ingest.orphan_archives, ingest.ORPHAN_ARCHIVES_SQL),
    ("upload_validation", ingest.upload_validation, ingest.UPLOAD_VALIDATION_SQL),
    ("pattern_catalog_scan", analysis.pattern_catalog_scan, analysis.PATTERN_CATALOG_SCAN_SQL),
    ("rule_catalog_scan", analysis.rule_catalog_scan, analysis.RULE_CATALOG_SCAN_SQL),
    ("product_patterns", analysis.product_patterns, analysis.PRODUCT_PATTERNS_SQL),
    ("pattern_fields", analysis.pattern_fields, analysis.PATTERN_FIELDS_SQL),
    ("rule_catalog_validation", analysis.rule_catalog_validation,
     analysis.RULE_CATALOG_VALIDATION_SQL),
    ("file_listing", loose.file_listing, loose.FILE_LISTING_SQL),
    ("loose_pattern_match", loose.loose_pattern_match, loose.LOOSE_PATTERN_MATCH_SQL),
    ("duplicate_bundles", reports.duplicate_bundles, reports.DUPLICATE_BUNDLES_SQL),
]

TABLES = ["upload_requests", "bundle_archives", "loose_files", "pattern_catalog", "rule_catalog"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_dir, sf, name, job, sql):
    folder = os.path.join(data_dir, sf)
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck(folder, sql))
    assert got == want
