"""Bounded training samples that are the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _draw(key: Column) -> Column:
    """A number from 0 to 1 that depends on nothing but the key."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, rows: int, by: str | None = None) -> DataFrame:
    """About ``rows`` rows, and never more, for each value of ``by`` (or in
    all), with all columns.  ``by`` is a label with few values, such as a language.

    Keys are taken in the order of a hash until there are enough rows; of a key
    that repeats too often, some rows are left out.  A first cut by hash leaves
    little more than enough keys of each value, so that the exact cut never sees
    a frequent value whole.  Keys are chosen from the key columns alone; the wide
    columns are read only for the chosen rows, whose keys are few enough to broadcast.
    Rows without a key are not chosen.
    """
    group = F.lit(0) if by is None else F.col(by)
    keys = df.select(F.col(key).alias("chosen"), group.alias("stratum"), _draw(F.col(key)).alias("draw"))
    there = keys.groupBy("stratum").agg(F.approx_count_distinct("draw", 0.02).alias("there"))
    near = keys.join(F.broadcast(there), keys.stratum.eqNullSafe(there.stratum)).drop(there.stratum) \
        .where(F.col("draw") * F.col("there") < 1.2 * rows + 100)
    before = F.sum("n").over(Window.partitionBy("stratum").orderBy("draw", "chosen")) - F.col("n")
    chosen = near.groupBy("stratum", "draw", "chosen").agg(F.count("*").alias("n")) \
        .withColumn("before", before).where(F.col("before") < rows).select("chosen").distinct()
    found = df.join(F.broadcast(chosen), F.col(key) == F.col("chosen"), "left_semi")
    order = Window.partitionBy(group).orderBy(_draw(F.col(key)), F.xxhash64(*df.columns))
    return found.select(F.struct("*").alias("row"), F.row_number().over(order).alias("place")) \
        .where(F.col("place") <= rows).select("row.*")
