"""Byte-level profiles of files and archives: encodings and exact copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.functions.text import is_decodable


def encoding_report(files: DataFrame) -> DataFrame:
    """Per file: byte-order mark, UTF-8 validity, line-end style, final terminator.

    Judged on the bytes (read as text without decoding), so undecodable
    files are profiled as well.
    """
    raw = F.col("content").cast("string")
    crlf = F.regexp_count(raw, F.lit("\r\n"))
    cr = F.regexp_count(raw, F.lit("\r(?!\n)"))
    lf = F.regexp_count(raw, F.lit("(?<!\r)\n"))
    kinds = (F.when(crlf > 0, 1).otherwise(0) + F.when(cr > 0, 1).otherwise(0)
             + F.when(lf > 0, 1).otherwise(0))
    style = (F.when(kinds == 0, F.lit("none")).when(kinds > 1, F.lit("mixed"))
             .when(crlf > 0, F.lit("crlf")).when(cr > 0, F.lit("cr")).otherwise(F.lit("lf")))
    last = F.substring(F.col("content"), -1, 1)
    final = last.isin(bytearray(b"\n"), bytearray(b"\r"))
    bom = F.substring(F.col("content"), 1, 3) == F.lit(bytearray(b"\xef\xbb\xbf"))
    return files.select("path", bom.alias("has_bom"), is_decodable("content").alias("valid_utf8"),
                        style.alias("line_ends"),
                        F.coalesce(final, F.lit(False)).alias("final_terminator"))


def duplicate_archives(archives: DataFrame) -> DataFrame:
    """Groups of two or more non-empty, byte-identical archives.

    Only the digest and path of each archive cross the shuffle.  The sorted
    path list is the report itself, so it holds one entry per copy.
    """
    digests = archives.where(F.length("content") > 0) \
        .select(F.md5("content").alias("content_md5"), "path")
    groups = digests.groupBy("content_md5").agg(
        F.count("*").alias("archives"), F.sort_array(F.collect_list("path")).alias("paths"))
    return groups.where(F.col("archives") >= 2)


def duplicate_files(files: DataFrame) -> DataFrame:
    """Non-empty file contents that occur in files of at least two runs."""
    digests = files.where(F.length("content") > 0) \
        .select(F.md5("content").alias("content_md5"), "run_key")
    groups = digests.groupBy("content_md5").agg(
        F.count("*").alias("files"), F.count_distinct("run_key").alias("runs"))
    return groups.where(F.col("runs") >= 2)
