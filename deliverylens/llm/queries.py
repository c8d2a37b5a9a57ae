"""Corpus operators applied to the whole tables of a folder.

Each function takes (spark, folder) and returns one row a document or vector.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm import (
    byte_bpe,
    decontamination,
    language,
    licenses,
    pseudo_likelihood,
    quality,
    sharding,
    simhash,
    token_files,
    vectors,
)
from deliverylens.sources.staging import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """Fold of a document, by a checksum of its id; rows without an id are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts that share one mixture of sources."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "source")


def language_model(documents: DataFrame) -> language.LanguageModel:
    """Trigram statistics of the documents outside the held-out fold."""
    return language.train(documents.where(_fold("doc_id", 5) != 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    found = language.detect(F.col("text"), language_model(documents))
    return (documents.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))


def quality_weights(spark: SparkSession, folder: str, documents: DataFrame) -> np.ndarray:
    """Quality model of ``documents``, from the labels outside the held-out fold."""
    labels = (_table(spark, folder, "labels").where(_fold("doc_id", 3) != 1).where(F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    return quality.train(documents.select("doc_id", "text").join(labels, "doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    scored = quality.score(F.col("text"), quality_weights(spark, folder, documents))
    return (documents
            .select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), scored.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=3, distance=2)


def word_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    documents = _table(spark, folder, "documents")
    vocabulary = pseudo_likelihood.count_words(documents)
    return (pseudo_likelihood.score(documents, vocabulary, pseudo_likelihood.train(documents, vocabulary))
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states, with the places of the statements."""
    found = _table(spark, folder, "documents").select("doc_id", licenses.licenses(F.col("text")).alias("statements"))
    return found.select("doc_id", F.size("statements").alias("n_statements"),
                        F.array_sort(F.array_distinct("statements.license")).alias("licenses"), "statements")


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of every embedding."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.95)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(documents, _table(spark, folder, "benchmark"))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def word_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in files of compressed token ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as definition:
        path = new_folder(spark, "tokens")
        token_files.write_tokens(_table(spark, folder, "documents"), path, definition.read())
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def byte_ranks(tokenizer_dir: str | None = None) -> byte_bpe.Ranks:
    """The byte-level vocabulary in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return byte_bpe.Ranks.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with byte-level BPE and decoded again, as digests."""
    found = _table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), byte_ranks(), spark).alias("found"))
    return found.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"))
