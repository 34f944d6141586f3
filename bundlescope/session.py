"""Session settings the jobs are tuned for, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs rely on.  AQE re-plans joins and coalesces small shuffle
#: partitions at runtime and splits skewed join partitions; Arrow batches are
#: kept small because one row can hold a whole archive.  Stored tables have a folder
#: for each run; by default Spark lists each of them in a task of its own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, submit with spark-submit and set ``spark.checkpoint.dir`` to
    a shared folder instead; this helper is for local runs and tests.
    """
    builder = (SparkSession.builder.master(master)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder, so that a
    lost executor never takes the only copy with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/") if root else None


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/bundlescope/{purpose}-{uuid.uuid4().hex[:12]}"
