"""The corpus operators applied to a folder of tables.

Each function takes (spark, tables_dir) and runs one operator over the whole of
its table: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), or ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.llm import (fingerprints, languages, likelihood, mixing, near_duplicates,
                             neighbours, personal_data, pieces, quality, repeated_passages,
                             source_terms, vector_codes)
from bundlescope.llm.text import remainder
from bundlescope.session import scratch_dir
from bundlescope.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike is each document to an edited form of it and to the next one."""
    found = fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("text_length", "n_chars")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which language is each document in; a quarter of them is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    found = languages.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document hold e-mail and IP addresses, cards and phones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    counts = [F.col("personal_data.counts")[i].alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(F.col("personal_data.base"), 256).alias("base_sha256"),
                        F.col("personal_data.spans").alias("spans"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each whole document; a tenth of them is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 10) == 0
    return likelihood.score_likelihood(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = piece_model_path()
    found = pieces.decode_documents(pieces.encode_documents(docs, path), path)
    return found.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                        F.col("decoded_text").eqNullSafe(F.col("text")).alias("decodes"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is each document; a third of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out)
    score = F.col("quality_score")
    return quality.score_quality(docs, quality.describe(docs.where(~held_out)).join(labels, "doc_id")).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix that lifts rare sources, languages and topics."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mixing.mix(docs.withColumn("topic", mixing.topic_of(F.col("text"))),
                       ["source", "lang", "topic"])
    return mixed.select("doc_id", "source", "lang", "topic", F.col("mix_tokens").alias("n_tokens"),
                        F.col("mix_probability").alias("probability"))


def document_source_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far do the sources of each language differ, and in which terms."""
    return source_terms.compare_sources(read_table(spark, tables_dir, "documents"))


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short code of every vector, and what is lost by it, also per label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.learn_codebooks(vectors)
    folder = scratch_dir(spark, "codes")
    vectors.select("vec_id", "label", vector_codes.coder(codebooks)("embedding").alias("found")) \
        .where("found IS NOT NULL").write.parquet(folder)
    coded = spark.read.parquet(folder).select("vec_id", "label", "found.*")
    losses = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    spelled = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(losses, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", spelled.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the long passages that occur twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    key, spaced = repeated_passages.text_key("text"), repeated_passages.single_spaced("text")
    kept = F.col("kept_text")
    shortened = repeated_passages.remove_repeats(docs).select(
        "text_key", repeated_passages.word_count(kept).alias("n_kept"), F.sha2(kept, 256).alias("new_sha256"))
    whole = docs.select("doc_id", key.alias("text_key"), repeated_passages.word_count(spaced).alias("n_words"),
                        F.sha2(spaced, 256).alias("old_sha256"))
    return whole.join(shortened, "text_key", "left").select(
        "doc_id", "n_words", (F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
        F.coalesce("new_sha256", "old_sha256").alias("kept_sha256"))
