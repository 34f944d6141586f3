"""Message templates whose share of a product's lines changes from week to week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bundlescope.functions.columns import upload_ts
from bundlescope.operators.timeline import MONTHS

_VARIABLE = rf"(?<![^ ])(?:[^ 0-9]*+[0-9][^ ]*+|{'|'.join(MONTHS)})(?![^ ])"


def word_template(text: Column) -> Column:
    """The line's words, joined by single spaces, with ``*`` for each word that
    holds a digit or is a short month name."""
    words = F.trim(F.regexp_replace(text, r"[ \t]+", " "))
    return F.regexp_replace(words, _VARIABLE, "*")


def template_drift(lines: DataFrame, k: int = 10) -> DataFrame:
    """product, week_start, prev_week_start, rank, template, prev_share, share:
    the ``k`` templates whose share of the product's lines changed most since
    the last earlier week with lines.

    Each count goes to its own week and to the next one with lines, so weeks are
    compared by one aggregation.  Within a week all shares have the same
    denominators, so changes are ranked by whole numbers.
    """
    week = F.date_trunc("week", upload_ts("timestamp")).cast("date")
    counts = lines.select("product", week.alias("week_start"),
                          word_template(F.col("log_text")).alias("template")) \
        .where(F.col("week_start").isNotNull()) \
        .groupBy("product", "week_start", "template").agg(F.count("*").alias("n")).checkpoint()
    in_turn = Window.partitionBy("product").orderBy("week_start")
    weeks = counts.groupBy("product", "week_start").agg(F.sum("n").alias("total")).select(
        "product", "week_start", "total", F.lead("week_start").over(in_turn).alias("next_week"),
        F.lag("week_start").over(in_turn).alias("prev_week_start"),
        F.lag("total").over(in_turn).alias("prev_total"))
    now = counts.withColumn("prev_n", F.lit(0))
    before = counts.join(weeks.where(F.col("next_week").isNotNull()), ["product", "week_start"]) \
        .select("product", F.col("next_week").alias("week_start"), "template",
                F.lit(0).alias("n"), F.col("n").alias("prev_n"))
    both = now.unionByName(before).groupBy("product", "week_start", "template") \
        .agg(F.sum("n").alias("n"), F.sum("prev_n").alias("prev_n")) \
        .join(weeks.where(F.col("prev_total").isNotNull()), ["product", "week_start"])
    exact = "decimal(19,0)"
    change = F.abs(F.col("n").cast(exact) * F.col("prev_total").cast(exact)
                   - F.col("prev_n").cast(exact) * F.col("total").cast(exact))
    place = Window.partitionBy("product", "week_start").orderBy(F.desc("change"), "template")
    return both.withColumn("change", change).where(F.col("change") > 0) \
        .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select(
            "product", "week_start", "prev_week_start", F.col("rank").cast("bigint"), "template",
            (F.col("prev_n") / F.col("prev_total")).alias("prev_share"),
            (F.col("n") / F.col("total")).alias("share"))
