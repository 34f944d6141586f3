"""Numbering rows in a given order without gathering a group in one task.

Rows already lie in order, in parts; each carries its place, an id that grows by
one from row to row within a part.  Counting the rows of every group in every
part gives the number at which the group goes on in the next part.  Only these
counts, one row for each group and part, are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundlescope.operators.joins import small_side


def number_rows(rows: DataFrame, group: str, part: str, place: str, name: str) -> DataFrame:
    """rows with ``name``, from 1 in each ``group``, instead of part and place.
    ``part`` puts a group's parts in order; group values must not be null."""
    spans = rows.groupBy(group, part).agg(F.min(place).alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(group, part, (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                         - F.col("_first") + 1).alias("_shift")).checkpoint()
    return rows.join(small_side(offsets), [group, part]) \
        .withColumn(name, (F.col(place) + F.col("_shift")).cast("bigint")) \
        .drop(part, place, "_shift")


def number_sorted(df: DataFrame, group: str, order: list, name: str) -> DataFrame:
    """df with ``name``, the place of each row within its group by ``order``.

    Rows are sorted by ranges of (group, order), so a large group is spread over
    many tasks.  The sorted rows are checkpointed: places must not change
    between counting and numbering.
    """
    place = F.monotonically_increasing_id()
    rows = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order) \
        .withColumn("_place", place).checkpoint()
    return number_rows(rows.withColumn("_part", F.shiftright("_place", 33)), group, "_part",
                       "_place", name)
