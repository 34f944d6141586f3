"""Numbered, tagged log lines of member files.

Lines come from one ``posexplode`` of the split content, so numbering is
exact and needs neither a window nor a shuffle: each file is one row and its
lines are numbered 1..n in the order they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.functions.text import decoded_text, is_decodable, split_lines

RAW_COLUMNS = ["row_index", "username", "timestamp", "product", "log_bundle",
               "folder_name", "file_name", "log_text", "run_key", "path"]


def explode_lines(files: DataFrame, content: str = "content", keep: list[str] | None = None) -> DataFrame:
    """One row per line of every decodable file: ``keep`` columns, row_index, log_text.

    Undecodable files give no rows.
    """
    keep = keep if keep is not None else [c for c in files.columns if c != content]
    lines = F.when(is_decodable(content), split_lines(decoded_text(content)))
    exploded = files.select(*keep, F.posexplode(lines).alias("pos", "log_text"))
    return exploded.withColumn("row_index", (F.col("pos") + 1).cast("bigint")).drop("pos")


def raw_log_lines(files: DataFrame) -> DataFrame:
    """The raw lines table: run tags, file names, row_index and the line text."""
    keep = ["username", "upload_time", "product", "log_bundle", "folder_name", "file_name",
            "run_key", "path"]
    lines = explode_lines(files, keep=keep)
    return lines.select("row_index", "username", F.col("upload_time").alias("timestamp"),
                        "product", "log_bundle", "folder_name", "file_name", "log_text",
                        "run_key", "path")


def numbered_lines(files: DataFrame) -> DataFrame:
    """path, row_index, line for every line of every decodable file."""
    return explode_lines(files, keep=["path"]).select(
        "path", "row_index", F.col("log_text").alias("line"))
