"""From raw documents to token ids: a pipeline over the corpus operators.

Each stage takes (spark, docs, tables_dir) and returns the documents it leaves;
``run`` applies all stages to the ``documents`` table and writes every result to
the shared checkpoint folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.llm import mixing, near_duplicates, personal_data, pieces, quality
from bundlescope.llm.queries import piece_model_path
from bundlescope.session import scratch_dir
from bundlescope.sources.tables import read_table


#: Columns that the operators read.
READ = ["doc_id", "text", "lang", "source"]


def _set_aside(docs: DataFrame) -> DataFrame:
    """docs with all columns that no operator reads in one, so that their names
    cannot clash with those of an operator."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*(c for c in READ if c in docs.columns), F.struct(F.lit(True).alias("-"), *others).alias("others"))


def _put_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs, in their order."""
    return found.select(*(F.col(c) if c in READ else F.col("others").getField(c).alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    labelled = quality.describe(docs.select("doc_id", "text")).join(labels, "doc_id")
    scored = quality.score_quality(_set_aside(docs), labelled)
    return _put_back(scored.where(F.col("quality_score") >= 0.5), docs)


def keep_first_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest
    doc_id.  Rows without a doc_id come last, and rows that share one are told
    apart."""
    folder = scratch_dir(spark, "rows")
    _set_aside(docs).withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicates.near_duplicates(rows.select("row_key", "text"), key="row_key")
    first = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")).alias("first"))
    return _put_back(rows.join(first.select("first.row_key"), "row_key", "left_semi"), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; a column n_chars gives the
    new length."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that rare sources, languages and topics weigh more."""
    by_topic = _set_aside(docs).withColumn("topic", mixing.topic_of(F.col("text")))
    return _put_back(mixing.mix(by_topic, ["source", "lang", "topic"]), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return pieces.encode_documents(docs, piece_model_path()).select(
        "doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [("keep_good", keep_good), ("keep_first_copy", keep_first_copy),
          ("mask_personal_data", mask_personal_data), ("mix_sources", mix_sources),
          ("encode", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
