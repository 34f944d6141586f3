"""Runs: the uploads the system ingests, derived from upload requests.

A run is one distinct ``(username, upload_time, product, bundle_file)`` among
requests with all four fields present.  Its key is
``username###upload_time###product###bundle``, with ``bundle`` the archive
name before its first ``###``.  A run's archives are the stored archives whose
file name equals ``bundle_file`` exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.functions.columns import archive_name, bundle_name, run_key, upload_ts

IDENTITY = ["username", "upload_time", "product", "bundle_file"]
RUN_COLUMNS = ["run_key", "username", "upload_time", "product", "log_bundle", "bundle_file"]


def has_identity() -> F.Column:
    cond = F.lit(True)
    for c in IDENTITY:
        cond = cond & F.col(c).isNotNull()
    return cond


def runs(requests: DataFrame) -> DataFrame:
    """One row per run: run_key, username, upload_time, product, log_bundle, bundle_file."""
    distinct = requests.where(has_identity()).select(*IDENTITY).distinct()
    return distinct.select(
        run_key("username", "upload_time", "product", bundle_name("bundle_file")).alias("run_key"),
        "username", "upload_time", "product",
        bundle_name("bundle_file").alias("log_bundle"), "bundle_file")


def archive_listing(archives: DataFrame) -> DataFrame:
    """Archive metadata without the bytes: path, name, length, modification_time."""
    return archives.select("path", archive_name("path").alias("archive_name"),
                           "length", "modification_time")


def run_archives(run_table: DataFrame, archives: DataFrame) -> DataFrame:
    """Each run with each of its archives (inner join on the archive name)."""
    listing = archive_listing(archives).withColumnRenamed("path", "archive_path")
    return run_table.join(listing, run_table["bundle_file"] == listing["archive_name"], "inner") \
        .drop("archive_name")


def request_run_keys(requests: DataFrame) -> DataFrame:
    """One row per request_id: request_id, run_key (null when a part is missing)."""
    return requests.select(
        "request_id",
        run_key("username", "upload_time", "product", bundle_name("bundle_file")).alias("run_key"),
    ).distinct()


def bundle_names(requests: DataFrame) -> DataFrame:
    """One row per distinct non-null bundle_file with its bundle name."""
    return requests.where(F.col("bundle_file").isNotNull()).select("bundle_file").distinct() \
        .select("bundle_file", bundle_name("bundle_file").alias("log_bundle"))


def typed_upload_times(requests: DataFrame) -> DataFrame:
    """One row per request_id with upload_time parsed day first (null if invalid)."""
    return requests.select("request_id", "upload_time").distinct() \
        .withColumn("upload_ts", upload_ts("upload_time"))


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per run with its first request and how many requests it had."""
    keyed = requests.where(has_identity()).select(
        run_key("username", "upload_time", "product", bundle_name("bundle_file")).alias("run_key"),
        "request_id", "received_at")
    return keyed.groupBy("run_key").agg(
        F.min("request_id").alias("request_id"),
        F.count_distinct("request_id").alias("requests"),
        F.min("received_at").alias("first_received_at"))


def validate_requests(requests: DataFrame, archives: DataFrame) -> DataFrame:
    """One row per request_id: request_id, valid, reason.

    Reasons, first that applies: ``null_field``, ``bad_time`` (not a real
    ``dd-MM-yyyy@HH-mm-ss.SSS`` time), ``no_archive`` (no stored archive is
    named ``bundle_file``).
    """
    names = archive_listing(archives).select("archive_name").distinct()
    reqs = requests.select("request_id", *IDENTITY).distinct()
    with_archive = reqs.join(names, reqs["bundle_file"] == names["archive_name"], "left")
    reason = (F.when(~has_identity(), F.lit("null_field"))
              .when(upload_ts("upload_time").isNull(), F.lit("bad_time"))
              .when(F.col("archive_name").isNull(), F.lit("no_archive")))
    return with_archive.select("request_id", reason.alias("reason")) \
        .select("request_id", F.col("reason").isNull().alias("valid"), "reason")


def orphan_archives(requests: DataFrame, archives: DataFrame) -> DataFrame:
    """Stored archives that no request with a full identity refers to."""
    wanted = requests.where(has_identity()).select("bundle_file").distinct()
    listing = archive_listing(archives)
    return listing.join(wanted, listing["archive_name"] == wanted["bundle_file"], "left_anti") \
        .select("path", "length", "modification_time")
