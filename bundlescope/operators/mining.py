"""Log mining: message templates, rarity scores, run clusters, triage model.

Templates mask the variable parts of a line (times, addresses, hex values,
numbers) with built-in ``regexp_replace``; models use Spark ML, which trains
on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.operators.joins import small_side
from bundlescope.session import scratch_dir

#: Masks applied in order: (regex, placeholder).
MASKS = [
    (r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:[.,]\d+)?", "<TS>"),
    (r"\b[A-Z][a-z]{2} [ 0-9]\d \d{2}:\d{2}:\d{2}\b", "<TS>"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b", "<IP>"),
    (r"\b(?:[0-9a-fA-F]{2}:){5}[0-9a-fA-F]{2}\b", "<MAC>"),
    (r"\b0x[0-9a-fA-F]+\b", "<HEX>"),
    (r"\b[0-9a-fA-F]{8,}\b", "<HEX>"),
    (r"[-+]?\b\d+(?:\.\d+)?\b", "<NUM>"),
]

#: Width of the hashed token space of the triage features.
FEATURE_DIM = 4096


def template(text) -> F.Column:
    col = F.col(text) if isinstance(text, str) else text
    for pattern, placeholder in MASKS:
        col = F.regexp_replace(col, pattern, placeholder)
    return col


def template_counts(lines: DataFrame) -> DataFrame:
    """run_key, product, template, lines."""
    return lines.groupBy("run_key", "product", template("log_text").alias("template")) \
        .agg(F.count("*").alias("lines"))


def anomaly_scores(lines: DataFrame) -> DataFrame:
    """Each line with -log2 of its template's share of the product's lines.

    Templates are written once and then counted, as masking takes most of the time."""
    folder = scratch_dir(lines.sparkSession, "templates")
    lines.select("run_key", "path", "row_index", "product", template("log_text").alias("template")) \
        .write.parquet(folder)
    templated = lines.sparkSession.read.parquet(folder)
    counts = templated.groupBy("product", "template").agg(F.count("*").alias("c"))
    totals = counts.groupBy("product").agg(F.sum("c").alias("n"))
    freq = counts.join(totals, "product") \
        .select("product", "template", (-F.log2(F.col("c") / F.col("n"))).alias("score"))
    return templated.join(small_side(freq), ["product", "template"]).select(
        "run_key", "path", "row_index", "product", "template", "score")


def run_profiles(records: DataFrame, names: list[str]) -> DataFrame:
    """run_key, features: log(1 + records) per pattern, in ``names`` order."""
    counts = records.groupBy("run_key").pivot("pattern_name", names).agg(F.count(F.lit(1)))
    vec = F.array(*[F.log1p(F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("double")) for n in names])
    return counts.select("run_key", array_to_vector(vec).alias("features"))


def cluster_runs(profiles: DataFrame, k: int, seed: int = 7) -> DataFrame:
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    return model.transform(profiles).select("run_key", F.col("cluster").cast("bigint"))


def hashed_features(lines: DataFrame, key: str) -> DataFrame:
    """``key``, features: log(1 + count) of hashed template words per ``key``."""
    words = lines.select(key, F.explode(F.split(F.lower(template("log_text")), r"[^a-z<>_]+"))
                         .alias("w")).where(F.length("w") > 1)
    counts = words.groupBy(key, F.pmod(F.xxhash64("w"), F.lit(FEATURE_DIM)).alias("i")) \
        .agg(F.log1p(F.count("*").cast("double")).alias("v"))
    per_key = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("i", "v")))
                                      .alias("m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(FEATURE_DIM - 1)).cast("array<bigint>"),
                        lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
    return per_key.select(key, array_to_vector(dense).alias("features"))


def with_features(rows: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Every row with its features; rows without any word get zeros."""
    none = array_to_vector(F.array_repeat(F.lit(0.0), FEATURE_DIM))
    return rows.join(features, key, "left").withColumn("features", F.coalesce("features", none))


def train_triage(features: DataFrame, labels: DataFrame) -> PipelineModel:
    """Multinomial logistic regression from archive features to verdicts."""
    data = features.join(labels, "path")
    indexer = StringIndexer(inputCol="verdict", outputCol="label")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.01, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[indexer, lr]).fit(data)


def predict_triage(model: PipelineModel, features: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.stages[1].transform(features)
    back = IndexToString(inputCol="prediction", outputCol="predicted_verdict", labels=labels)
    return back.transform(scored).select("path", "predicted_verdict")
