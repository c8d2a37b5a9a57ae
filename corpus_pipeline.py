"""Turn a folder of raw documents into token ids ready for training.

The stages run in order; each gets every document that the one before it kept:
identify the language, score the quality, leave one of each group of near copies,
remove documents that quote benchmarks, and encode the rest.

Null, empty and blank texts and those without letters go in the first stage. Long texts are
read whole. Repeated rows are copies of each other, of which one stays. All stages but the last
keep the columns as they are, whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm import byte_bpe, decontamination, language, quality, queries, simhash
from deliverylens.sources.staging import staged

#: A document whose main language has a smaller share than this is a jumble, not prose.
LEAST_SHARE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, those in which no language prevails, and those that fit no
    language better than random letters do. Without any labelled text nothing can be known, and all go."""
    found = language.detect(F.col("text"), queries.language_model(docs))
    return (docs.select(F.struct("*").alias("row"), found.alias("found"))
            .where((F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.proportions")[0] >= LEAST_SHARE)
                   & (F.col("found.fit") > 0))
            .select("row.*"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor."""
    weights = queries.quality_weights(spark, sf_dir, docs)
    return docs.where(quality.score(F.col("text"), weights) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave the document with the smallest id of each group of near copies."""
    return simhash.keep_one(docs, words=3, distance=2)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.find_leaks(docs.select(F.struct("*").alias("row")), benchmark, text_col="row.text")
    return found.where(F.size("leaks.spans") == 0).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: one row a document with its ids and their number."""
    ids = byte_bpe.encode(F.col("text"), queries.byte_ranks(), spark)
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
