"""Ingest jobs: unpack archives, list files, split and tag lines, report status.

Every function takes ``(spark, tables_dir)``: the folder holding the input
tables (``upload_requests``, ``bundle_archives``, ...) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.operators import files as fo
from bundlescope.operators import lines as lo
from bundlescope.operators import runs as ro
from bundlescope.sources import tables
from bundlescope.operators.joins import spread
from bundlescope.sources.archives import unpack


def _entries(spark: SparkSession, tables_dir: str, keep_content: bool = True) -> DataFrame:
    return fo.run_entries(tables.upload_requests(spark, tables_dir),
                          tables.bundle_archives(spark, tables_dir), keep_content=keep_content)


def member_files(spark: SparkSession, tables_dir: str, keep_content: bool = True) -> DataFrame:
    """Member files of all runs with run tags, folder and file names."""
    return fo.member_files(_entries(spark, tables_dir, keep_content))


def bundle_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member file of every run (or per archive that failed)."""
    return fo.bundle_extract(_entries(spark, tables_dir, keep_content=False))


def line_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lo.numbered_lines(member_files(spark, tables_dir))


def raw_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lo.raw_log_lines(member_files(spark, tables_dir))


def file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.file_line_counts(member_files(spark, tables_dir))


def file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.file_status(member_files(spark, tables_dir))


def string_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file status table with every column as text."""
    status = file_status(spark, tables_dir)
    return status.select(*[F.col(c).cast("string").alias(c) for c in status.columns])


def file_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.file_errors(member_files(spark, tables_dir))


def bundle_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.upload_requests(spark, tables_dir)
    archives = tables.bundle_archives(spark, tables_dir)
    return fo.bundle_status(ro.runs(requests), fo.run_entries(requests, archives))


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored archive, with or without a request."""
    archives = tables.bundle_archives(spark, tables_dir)
    entries = unpack(spread(archives, "path"), keep_content=False)
    return fo.archive_inventory(entries)


def archive_safety_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    archives = tables.bundle_archives(spark, tables_dir)
    entries = unpack(spread(archives, "path"), keep_content=False)
    return fo.archive_issues(entries)


def path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_files(spark, tables_dir, keep_content=False) \
        .select("path", "folder_name", "file_name")


def bundle_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.bundle_names(tables.upload_requests(spark, tables_dir))


def run_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.request_run_keys(tables.upload_requests(spark, tables_dir))


def upload_time_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.typed_upload_times(tables.upload_requests(spark, tables_dir))


def upload_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.dedup_requests(tables.upload_requests(spark, tables_dir))


def upload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.validate_requests(tables.upload_requests(spark, tables_dir),
                                tables.bundle_archives(spark, tables_dir))


def orphan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.orphan_archives(tables.upload_requests(spark, tables_dir),
                              tables.bundle_archives(spark, tables_dir))


#: Bundle name of every distinct archive file name requested.
BUNDLE_NAME_SQL = """
SELECT DISTINCT bundle_file, split_part(bundle_file, '###', 1) AS log_bundle
FROM upload_requests WHERE bundle_file IS NOT NULL
"""

#: Run key of every request, null when a part is missing.
RUN_KEY_SQL = """
SELECT DISTINCT request_id,
       username || '###' || upload_time || '###' || product || '###'
         || split_part(bundle_file, '###', 1) AS run_key
FROM upload_requests
"""

#: First request and request count of every run.
UPLOAD_DEDUP_SQL = """
SELECT username || '###' || upload_time || '###' || product || '###'
         || split_part(bundle_file, '###', 1) AS run_key,
       min(request_id) AS request_id, CAST(count(DISTINCT request_id) AS BIGINT) AS requests,
       min(received_at) AS first_received_at
FROM upload_requests
WHERE username IS NOT NULL AND upload_time IS NOT NULL AND product IS NOT NULL
  AND bundle_file IS NOT NULL
GROUP BY 1
"""

#: Upload time parsed day first, null unless it has exactly the expected shape.
UPLOAD_TIME_TYPED_SQL = """
SELECT DISTINCT request_id, upload_time,
       CASE WHEN regexp_full_match(upload_time, '\\d{2}-\\d{2}-\\d{4}@\\d{2}-\\d{2}-\\d{2}\\.\\d{3}')
            THEN try_strptime(upload_time, '%d-%m-%Y@%H-%M-%S.%g') END AS upload_ts
FROM upload_requests
"""

#: Stored archives that no request with a full identity names.
ORPHAN_ARCHIVES_SQL = """
SELECT path, length, modification_time
FROM bundle_archives a
WHERE NOT EXISTS (
  SELECT 1 FROM upload_requests r
  WHERE r.username IS NOT NULL AND r.upload_time IS NOT NULL AND r.product IS NOT NULL
    AND r.bundle_file IS NOT NULL
    AND r.bundle_file = regexp_extract(a.path, '[^/]*$'))
"""

#: Validity of every request with the first reason it cannot become a run.
UPLOAD_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT request_id, username, upload_time, product, bundle_file
           FROM upload_requests),
names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM bundle_archives),
judged AS (
  SELECT request_id,
         CASE WHEN username IS NULL OR upload_time IS NULL OR product IS NULL
                   OR bundle_file IS NULL THEN 'null_field'
              WHEN NOT regexp_full_match(upload_time,
                        '\\d{2}-\\d{2}-\\d{4}@\\d{2}-\\d{2}-\\d{2}\\.\\d{3}')
                   OR try_strptime(upload_time, '%d-%m-%Y@%H-%M-%S.%g') IS NULL THEN 'bad_time'
              WHEN bundle_file NOT IN (SELECT name FROM names) THEN 'no_archive'
         END AS reason
  FROM r)
SELECT request_id, reason IS NULL AS valid, reason FROM judged
"""
