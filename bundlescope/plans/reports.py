"""Report jobs over ingested runs, files, lines, records and rule results.

Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.operators import content as co
from bundlescope.operators import files as fo
from bundlescope.operators import lines as lo
from bundlescope.operators import reports as rep
from bundlescope.operators import runs as ro
from bundlescope.plans.analysis import pattern_records, rule_results
from bundlescope.plans.ingest import member_files
from bundlescope.sources import tables

SEARCH_TERM = "watchdog"
LOOKUP_BUNDLE = "ping"
SAMPLE_ROWS = 1000


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.with_decoding(member_files(spark, tables_dir))


def _raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lo.raw_log_lines(member_files(spark, tables_dir))


def run_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.run_line_totals(_decoded(spark, tables_dir))


def product_ingest_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_table = ro.runs(tables.upload_requests(spark, tables_dir))
    return rep.product_ingest_daily(run_table, _decoded(spark, tables_dir))


def user_upload_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.upload_requests(spark, tables_dir)
    archives = tables.bundle_archives(spark, tables_dir)
    status = fo.bundle_status(ro.runs(requests), fo.run_entries(requests, archives))
    return rep.user_upload_activity(requests, status)


def ingest_health_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.upload_requests(spark, tables_dir)
    archives = tables.bundle_archives(spark, tables_dir)
    run_table = ro.runs(requests)
    status = fo.bundle_status(run_table, fo.run_entries(requests, archives))
    joined = status.join(run_table.select("run_key", "product"), "run_key")
    return joined.groupBy("product").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == "missing").cast("bigint").alias("runs_missing"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("runs_failed"),
        F.sum("files").cast("bigint").alias("files"),
        F.sum("file_errors").cast("bigint").alias("error_files"))


def member_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.member_type_profile(_decoded(spark, tables_dir))


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.largest_files(fo.file_status(member_files(spark, tables_dir)))


def line_search(spark: SparkSession, tables_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    return rep.line_search(_raw_lines(spark, tables_dir), term)


def error_line_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.error_line_context(member_files(spark, tables_dir))


def run_event_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.run_event_span(_raw_lines(spark, tables_dir))


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.level_counts(_raw_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.upload_requests(spark, tables_dir)
    pairs = ro.run_archives(ro.runs(requests), tables.bundle_archives(spark, tables_dir))
    return rep.late_arrivals(pairs)


def consecutive_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_table = ro.runs(tables.upload_requests(spark, tables_dir))
    members = member_files(spark, tables_dir, keep_content=False)
    return rep.consecutive_run_diff(run_table, members)


def rule_fire_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_table = ro.runs(tables.upload_requests(spark, tables_dir))
    return rep.rule_fire_trend(run_table, rule_results(spark, tables_dir))


def pattern_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.pattern_hit_counts(pattern_records(spark, tables_dir))


def top_patterns_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_patterns_per_product(pattern_records(spark, tables_dir))


def pattern_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.pattern_value_counts(pattern_records(spark, tables_dir))


def pattern_records_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.pattern_records_map(pattern_records(spark, tables_dir))


def pattern_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.pattern_cooccurrence(pattern_records(spark, tables_dir))


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.encoding_report(member_files(spark, tables_dir))


def duplicate_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.duplicate_archives(tables.bundle_archives(spark, tables_dir))


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.duplicate_files(member_files(spark, tables_dir))


def _bundle_files(spark: SparkSession, tables_dir: str, bundle: str, mode: str) -> DataFrame:
    """Member files of the runs whose bundle name passes the lookup, so that
    only those archives are unpacked."""
    requests = tables.upload_requests(spark, tables_dir)
    archives = tables.bundle_archives(spark, tables_dir)
    run_table = rep.lookup(ro.runs(requests), bundle, mode)
    wanted = run_table.select("bundle_file").distinct()
    narrowed = requests.join(wanted, "bundle_file", "left_semi")
    return fo.member_files(fo.run_entries(narrowed, archives))


def bundle_lookup(spark: SparkSession, tables_dir: str, bundle: str = LOOKUP_BUNDLE) -> DataFrame:
    lines = lo.raw_log_lines(_bundle_files(spark, tables_dir, bundle, "equal"))
    return rep.lookup(lines, bundle, "equal")


def bundle_lookup_token(spark: SparkSession, tables_dir: str,
                        bundle: str = LOOKUP_BUNDLE) -> DataFrame:
    lines = lo.raw_log_lines(_bundle_files(spark, tables_dir, bundle, "token"))
    return rep.lookup(lines, bundle, "token")


def bundle_sample(spark: SparkSession, tables_dir: str, bundle: str = LOOKUP_BUNDLE,
                  n: int = SAMPLE_ROWS) -> DataFrame:
    return rep.sample(bundle_lookup(spark, tables_dir, bundle), n)


#: Groups of byte-identical non-empty archives.
DUPLICATE_BUNDLES_SQL = """
SELECT md5(content) AS content_md5, CAST(count(*) AS BIGINT) AS archives,
       list_sort(list(path)) AS paths
FROM bundle_archives WHERE octet_length(content) > 0
GROUP BY 1 HAVING count(*) >= 2
"""
