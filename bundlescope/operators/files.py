"""Files of runs: archives unpacked once, whatever number of runs they serve.

The runs that name an archive are attached to its row before it is unpacked,
so nothing that was unpacked ever crosses a shuffle.  Only archives that some
run refers to are unpacked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.functions.columns import archive_name, file_name, folder_name
from bundlescope.functions.text import decoded_text, is_decodable
from bundlescope.operators.joins import MAX_BROADCAST_ROWS, small_side, spread
from bundlescope.operators.runs import RUN_COLUMNS, runs
from bundlescope.sources.archives import KIND_ARCHIVE, KIND_FILE, unpack

DONE = "Done"
DECODE_ERROR = "MalformedInputException: content is not valid UTF-8"


def run_entries(requests: DataFrame, archives: DataFrame, keep_content: bool = True,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Unpacked archive rows (summary and member rows) of every run.

    Columns: the run columns, the unpacking columns of
    :mod:`bundlescope.sources.archives` and ``path`` =
    ``run_key/<member>`` for member rows and ``run_key/<archive name>`` for
    summary rows.
    """
    named = small_side(runs_by(runs(requests), "bundle_file"), max_broadcast_rows)
    targets = archives.join(named, archive_name("path") == F.col("bundle_file"))
    return unpack_runs(spread(targets, "path", source=archives), keep_content)


def runs_by(run_table: DataFrame, key: str) -> DataFrame:
    """``key`` and the array of its runs.  An archive's name holds its uploader
    and upload time, so few runs share one."""
    return run_table.groupBy(key).agg(F.collect_list(F.struct(*RUN_COLUMNS)).alias("runs"))


def unpack_runs(archives: DataFrame, keep_content: bool = True) -> DataFrame:
    """Unpack archives that carry their ``runs``; one row per entry and run."""
    entries = unpack(archives, keep_content=keep_content, keep=["runs"])
    tagged = entries.withColumn("_run", F.explode("runs")).select(
        "_run.*", *[c for c in entries.columns if c != "runs"])
    inner = F.when(F.col("kind") == KIND_FILE, F.col("member")) \
        .otherwise(archive_name("archive_path"))
    return tagged.withColumn("path", F.concat(F.col("run_key"), F.lit("/"), inner))


def extract_rows(entries: DataFrame) -> DataFrame:
    """Rows of the unpack result: a member row per file of a readable archive,
    one error row per archive that cannot be read whole."""
    return entries.where((F.col("kind") == KIND_FILE)
                         | ((F.col("kind") == KIND_ARCHIVE) & ~F.col("readable")))


def bundle_extract(entries: DataFrame) -> DataFrame:
    """run_key, path, size, error per member file or failed archive."""
    return extract_rows(entries).select("run_key", "path", "size", "error")


def member_files(entries: DataFrame) -> DataFrame:
    """Member rows only, with run tags and folder/file names."""
    return entries.where(F.col("kind") == KIND_FILE) \
        .withColumn("folder_name", folder_name("path")) \
        .withColumn("file_name", file_name("path"))


def line_count(text) -> F.Column:
    """Number of lines of a text without building the line array."""
    text = F.col(text) if isinstance(text, str) else text
    breaks = F.regexp_count(text, F.lit(r"\r\n|\r|\n"))
    open_tail = (F.length(text) > 0) & ~text.rlike(r"[\r\n]\z")
    return breaks + F.when(open_tail, F.lit(1)).otherwise(F.lit(0))


def with_decoding(files: DataFrame) -> DataFrame:
    """Add ``valid`` (decodes as UTF-8) and ``total_rows`` (null when not valid)."""
    valid = is_decodable("content")
    return files.withColumn("valid", valid) \
        .withColumn("total_rows", F.when(F.col("valid"), line_count(decoded_text("content")))
                    .cast("bigint"))


STATUS_COLUMNS = ["username", "timestamp", "product", "log_bundle", "folder_name", "file_name",
                  "elapsed_ms", "total_rows", "status", "run_key", "path"]


def file_status(files: DataFrame) -> DataFrame:
    """One audit row per member file: run tags, elapsed_ms, total_rows, status."""
    decoded = with_decoding(files)
    return decoded.select(
        "username", F.col("upload_time").alias("timestamp"), "product", "log_bundle",
        "folder_name", "file_name", F.col("read_ms").cast("bigint").alias("elapsed_ms"),
        "total_rows",
        F.when(F.col("valid"), F.lit(DONE)).otherwise(F.lit(DECODE_ERROR)).alias("status"),
        "run_key", "path")


def file_line_counts(files: DataFrame) -> DataFrame:
    return with_decoding(files).select("path", "total_rows")


def file_errors(files: DataFrame) -> DataFrame:
    return with_decoding(files).where(~F.col("valid")) \
        .select("run_key", "path", F.lit(DECODE_ERROR).alias("error"))


def bundle_status(run_table: DataFrame, entries: DataFrame) -> DataFrame:
    """Per run: archives found, member files, undecodable files and a status.

    ``missing`` without an archive, ``failed`` if any archive failed to
    unpack, else ``Done``.  Aggregated map-side first, so a run with a huge
    archive does not load one task.
    """
    is_file = F.col("kind") == KIND_FILE
    is_archive = F.col("kind") == KIND_ARCHIVE
    bad_file = is_file & ~is_decodable("content")
    per_run = entries.groupBy("run_key").agg(
        F.count_if(is_archive).alias("archives"),
        F.count_if(is_file).alias("files"),
        F.count_if(bad_file).alias("file_errors"),
        F.count_if(is_archive & ~F.col("readable")).alias("failed"))
    joined = run_table.select("run_key").join(per_run, "run_key", "left")
    status = (F.when(F.coalesce(F.col("archives"), F.lit(0)) == 0, F.lit("missing"))
              .when(F.col("failed") > 0, F.lit("failed")).otherwise(F.lit(DONE)))
    return joined.select("run_key",
                         F.coalesce("archives", F.lit(0)).cast("bigint").alias("archives"),
                         F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                         F.coalesce("file_errors", F.lit(0)).cast("bigint").alias("file_errors"),
                         status.alias("status"))


def archive_inventory(entries: DataFrame) -> DataFrame:
    """One row per archive: readable and its counts (null when unreadable)."""
    return entries.where(F.col("kind") == KIND_ARCHIVE).select(
        F.col("archive_path").alias("path"), "readable", "members", "nested_archives",
        "max_depth", "expanded_bytes")


def archive_issues(entries: DataFrame) -> DataFrame:
    """One row per (archive, safety issue)."""
    return entries.where(F.col("kind") == KIND_ARCHIVE).select(
        F.col("archive_path").alias("path"), F.explode("issues").alias("issue"))
