"""Join helpers that broadcast a side only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count broadcast to every executor.  The sides broadcast here
#: are metadata (runs, archive names, catalogs) of at most a few hundred
#: bytes a row, so this bounds a broadcast to a few hundred MB.  Larger
#: sides fall back to a shuffle join, which AQE may still convert at runtime.
MAX_BROADCAST_ROWS = 500_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Counting runs the side's plan once; use it only on metadata-sized inputs
    whose plans are cheap (catalogs, request tables, archive listings).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def spread(df: DataFrame, key: str, source: DataFrame | None = None) -> DataFrame:
    """Hash-spread rows over the cluster when their scan gives too few tasks.

    A Parquet row group cannot be split, so a table of a few large rows
    (archives, loose files) may arrive as one partition and leave every core
    but one idle.  When ``source`` (the plain scan behind ``df``) has fewer
    partitions than the default parallelism, rows are hash-partitioned on
    ``key``; a large scan that already fills the cluster is left as it is,
    so no shuffle is added at scale.
    """
    spark = df.sparkSession
    want = spark.sparkContext.defaultParallelism
    have = (source if source is not None else df).rdd.getNumPartitions()
    return df.repartition(want, key) if have < want else df
