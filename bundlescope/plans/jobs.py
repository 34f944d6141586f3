"""Whole jobs that write their results to a store.

The archives are unpacked once per job and the member files written to a
staging table below the shared checkpoint folder; every output (raw lines,
file status, bundle status, matches, records, rule results) is then derived
from that table, so no archive is unpacked twice and a lost executor never
forces a re-read of the archives.  Lines, file status, records and rule results
are written partitioned by run with dynamic partition overwrite, the few rows of
the other tables to a few files for all runs.  Either way, rerunning a job, or
resuming it after a stop, replaces each run's rows and never duplicates them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.operators import files as fo
from bundlescope.operators import lines as lo
from bundlescope.operators import matching as mo
from bundlescope.operators import patterns as po
from bundlescope.operators import rules as rlo
from bundlescope.operators import runs as ro
from bundlescope.session import scratch_dir
from bundlescope.sources import catalogs, tables
from bundlescope.sources import store as st

VALIDATION_REPORT = "pattern_catalog_problems"
QUARANTINE_TABLE = "upload_quarantine"


@dataclass
class Staged:
    """Inputs of one job run, with member files staged once."""

    run_table: DataFrame
    entries: DataFrame
    files: DataFrame


def stage(spark: SparkSession, tables_dir: str) -> Staged:
    """Unpack every run's archives once and stage the rows in shared storage."""
    return stage_uploads(tables.upload_requests(spark, tables_dir), tables.bundle_archives(spark, tables_dir))


def stage_uploads(requests: DataFrame, archives: DataFrame) -> Staged:
    """:func:`stage` for given requests and archives."""
    spark = requests.sparkSession
    entries = fo.run_entries(requests, archives, keep_content=True)
    folder = scratch_dir(spark, "entries")
    entries.write.mode("overwrite").parquet(folder)
    staged = spark.read.parquet(folder)
    run_table = ro.runs(requests)
    return Staged(run_table, staged, fo.member_files(staged))


def write_ingest(store: st.Store, staged: Staged) -> None:
    store.replace_runs(st.RAW_TABLE, lo.raw_log_lines(staged.files), staged.run_table, large_runs=True)
    store.replace_runs(st.STATUS_TABLE, fo.file_status(staged.files), staged.run_table)
    store.put_runs(st.BUNDLE_STATUS_TABLE, fo.bundle_status(staged.run_table, staged.entries),
                   staged.run_table)


def bundle_ingest(spark: SparkSession, tables_dir: str, store: st.Store | None = None) -> DataFrame:
    """Ingest every upload; returns the stored raw lines."""
    store = store or st.default_store(spark)
    staged = stage(spark, tables_dir)
    write_ingest(store, staged)
    return store.read_runs(st.RAW_TABLE, staged.run_table).select(*lo.RAW_COLUMNS)


def bundle_analysis(spark: SparkSession, tables_dir: str, store: st.Store | None = None) -> DataFrame:
    """Ingest, then match files against their product's global patterns.

    Returns run_key, path, pattern_name, total_rows for every match, as stored.
    """
    store = store or st.default_store(spark)
    staged = stage(spark, tables_dir)
    write_ingest(store, staged)
    catalog = catalogs.read_pattern_catalog(spark, tables_dir)
    decoded = fo.with_decoding(staged.files)
    matches = mo.match_files(decoded, catalog, extra=["total_rows"]) \
        .select("run_key", "path", "pattern_name", "total_rows", "folder", "file_name")
    store.put_runs(st.MATCH_TABLE, matches, staged.run_table)
    return store.read_runs(st.MATCH_TABLE, staged.run_table) \
        .select("run_key", "path", "pattern_name", "total_rows")


def write_records(store: st.Store, staged: Staged, catalog: DataFrame, shared_files: bool = False) -> None:
    """Store the records of all staged files, the problems of the catalog, and the
    definitions that were applied.  With ``shared_files`` a new table of records is
    kept in files shared by all runs instead of a folder for each."""
    store.overwrite(VALIDATION_REPORT,
                    po.catalog_problems(catalog).where(F.col("problem").isNotNull()))
    write = store.put_runs if shared_files else store.replace_runs
    write(st.PATTERN_TABLE, po.extract_records(staged.files, catalog), staged.run_table, large_runs=True)
    store.overwrite(st.DEFINITIONS_TABLE, po.definitions(catalog))


def pattern_extract(spark: SparkSession, tables_dir: str, store: st.Store | None = None) -> DataFrame:
    """Extract records of every run; returns the stored records."""
    store = store or st.default_store(spark)
    staged = stage(spark, tables_dir)
    write_records(store, staged, catalogs.read_pattern_catalog(spark, tables_dir))
    return store.read_runs(st.PATTERN_TABLE, staged.run_table).select(*po.RECORD_COLUMNS)


def write_rules(spark: SparkSession, tables_dir: str, store: st.Store, staged: Staged) -> None:
    write_records(store, staged, catalogs.read_pattern_catalog(spark, tables_dir))
    records = store.read_runs(st.PATTERN_TABLE, staged.run_table)
    results = rlo.evaluate(staged.run_table, records, catalogs.read_rule_catalog(spark, tables_dir))
    store.replace_runs(st.RULE_TABLE, results.select(*rlo.RESULT_COLUMNS), staged.run_table)
    stored = store.read_runs(st.RULE_TABLE, staged.run_table)
    store.put_runs(st.RULE_SUMMARY_TABLE, rlo.summarize(staged.run_table, stored), staged.run_table)


def rule_evaluate(spark: SparkSession, tables_dir: str, store: st.Store | None = None) -> DataFrame:
    """Extract records and evaluate the rules of every run; returns stored results."""
    store = store or st.default_store(spark)
    staged = stage(spark, tables_dir)
    write_rules(spark, tables_dir, store, staged)
    return store.read_runs(st.RULE_TABLE, staged.run_table).select(*rlo.RESULT_COLUMNS)


def rule_summary(spark: SparkSession, tables_dir: str, store: st.Store | None = None) -> DataFrame:
    store = store or st.default_store(spark)
    staged = stage(spark, tables_dir)
    write_rules(spark, tables_dir, store, staged)
    return store.read_runs(st.RULE_SUMMARY_TABLE, staged.run_table)


def catalog_validation(spark: SparkSession, tables_dir: str, store: st.Store | None = None) -> DataFrame:
    """Validate the pattern catalog, writing the problem rows as a report."""
    store = store or st.default_store(spark)
    report = po.catalog_problems(catalogs.read_pattern_catalog(spark, tables_dir))
    folder = scratch_dir(spark, "catalog-check")
    report.write.mode("overwrite").parquet(folder)
    checked = spark.read.parquet(folder)
    store.overwrite(VALIDATION_REPORT, checked.where(F.col("problem").isNotNull()))
    return checked


def upload_validation(spark: SparkSession, tables_dir: str, store: st.Store | None = None) -> DataFrame:
    """Validate requests; rejected ones go to a quarantine table with the reason."""
    store = store or st.default_store(spark)
    requests = tables.upload_requests(spark, tables_dir)
    verdicts = ro.validate_requests(requests, tables.bundle_archives(spark, tables_dir))
    folder = scratch_dir(spark, "request-check")
    verdicts.write.mode("overwrite").parquet(folder)
    checked = spark.read.parquet(folder)
    rejected = requests.dropDuplicates(["request_id"]).join(
        checked.where(~F.col("valid")).select("request_id", "reason"), "request_id")
    store.overwrite(QUARANTINE_TABLE, rejected)
    return checked
