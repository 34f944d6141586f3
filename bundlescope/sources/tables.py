"""Input tables of a deployment, stored as Parquet under one folder.

``read_table(spark, folder, name)`` reads ``<folder>/<name>.parquet``.  The
reads are plain Parquet scans, so Catalyst prunes columns (the archive bytes
are only read by jobs that unpack archives) and pushes filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UPLOAD_REQUESTS = "upload_requests"
BUNDLE_ARCHIVES = "bundle_archives"
LOOSE_FILES = "loose_files"
BUNDLE_TRIAGE = "bundle_triage"
PATTERN_CATALOG = "pattern_catalog"
RULE_CATALOG = "rule_catalog"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, UPLOAD_REQUESTS)


def bundle_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BUNDLE_ARCHIVES)


def loose_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOOSE_FILES)


def bundle_triage(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BUNDLE_TRIAGE)
