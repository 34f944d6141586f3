"""Sketch, similarity, clustering and learning jobs.

Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.operators import files as fo
from bundlescope.operators import graph
from bundlescope.operators import lines as lo
from bundlescope.operators import mining as mn
from bundlescope.operators import sketches as sk
from bundlescope.operators.joins import spread
from bundlescope.plans.analysis import pattern_records
from bundlescope.plans.ingest import member_files
from bundlescope.session import scratch_dir
from bundlescope.sources import catalogs, tables
from bundlescope.sources import store as st
from bundlescope.sources.archives import unpack

#: Number of run clusters (capped by the number of runs with records).
RUN_CLUSTERS = 6


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lo.raw_log_lines(member_files(spark, tables_dir))


def distinct_lines_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.distinct_lines(_lines(spark, tables_dir))


def line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.line_length_quantiles(_lines(spark, tables_dir))


def frequent_messages_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.frequent_lines(_lines(spark, tables_dir))


def similar_files_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.similar_files(_lines(spark, tables_dir))


def run_share_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.run_clusters(member_files(spark, tables_dir))


def log_template_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.template_counts(_lines(spark, tables_dir))


def line_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.anomaly_scores(_lines(spark, tables_dir))


def run_fault_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = pattern_records(spark, tables_dir)
    folder = scratch_dir(spark, "records")
    records.select("run_key", "pattern_name").write.mode("overwrite").parquet(folder)
    records = spark.read.parquet(folder)
    names = sorted(r.pattern_name for r in
                   catalogs.read_pattern_catalog(spark, tables_dir)
                   .where(F.col("pattern_name").isNotNull())
                   .select("pattern_name").distinct().collect())
    profiles = mn.run_profiles(records, names).cache()
    runs = profiles.count()
    return mn.cluster_runs(profiles, k=max(1, min(RUN_CLUSTERS, runs)))


HELD_OUT = ("0", "1", "2")


def held_out(path_col: str = "path") -> F.Column:
    """Labels kept out of training: lower-hex MD5 of the path starts with 0, 1 or 2."""
    return F.substring(F.md5(F.col(path_col)), 1, 1).isin(*HELD_OUT)


def bundle_triage_model(spark: SparkSession, tables_dir: str,
                        store: st.Store | None = None) -> DataFrame:
    """Train a verdict classifier on non-held-out labels, report held-out
    accuracy, save the model and predict a verdict for every readable archive."""
    store = store or st.default_store(spark)
    archives = tables.bundle_archives(spark, tables_dir)
    entries = unpack(spread(archives, "path"))
    readable = entries.where((F.col("kind") == "archive") & F.col("readable")) \
        .select(F.col("archive_path").alias("path"))
    files = entries.where(F.col("kind") == "file").select(
        F.col("archive_path").alias("path"), "content")
    lines = lo.explode_lines(files, keep=["path"])
    folder = scratch_dir(spark, "triage-features")
    mn.hashed_features(lines, "path").write.mode("overwrite").parquet(folder)
    features = spark.read.parquet(folder)
    labels = tables.bundle_triage(spark, tables_dir).select("path", "verdict")
    train = labels.where(~held_out())
    model = mn.train_triage(features, train)
    model.write().overwrite().save(f"{store.root}/models/bundle_triage")
    predictions = mn.predict_triage(model, mn.with_features(readable, features, "path"))
    test = predictions.join(labels.where(held_out()), "path")
    accuracy = test.agg(F.avg((F.col("predicted_verdict") == F.col("verdict")).cast("double"))
                        .alias("accuracy"), F.count("*").alias("labels"))
    store.overwrite("bundle_triage_accuracy", accuracy)
    return predictions
