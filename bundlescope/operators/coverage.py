"""What the pattern catalog does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.functions.columns import event_time
from bundlescope.operators.drift import word_template

#: A timed line's level is the word after its 23 characters of time and a space.
LEVEL_SQL = "substring_index(substring(log_text, 25), ' ', 1)"


def unexplained_errors(lines: DataFrame, records: DataFrame) -> DataFrame:
    """product, template, runs, lines, example: the messages of error lines that
    gave no record of any pattern, with the first line in byte order."""
    errors = lines.where(event_time("log_text").isNotNull() & (F.expr(LEVEL_SQL) == "ERROR"))
    left = errors.join(records.select("path", "row_index"), ["path", "row_index"], "left_anti")
    return left.groupBy("product", word_template(F.col("log_text")).alias("template")).agg(
        F.count_distinct("run_key").alias("runs"), F.count("*").alias("lines"), F.min("log_text").alias("example"))
