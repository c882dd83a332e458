"""Preprocess raw documents into token ids for training.

Each stage consumes the output of the previous stage. All but the last preserve the input columns,
and handle nulls, duplicate rows and empty tables as described in `paysieve.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.batches import configure_arrow_batch_size
from paysieve.llm.bpe import BytePairEncoding, tokenize
from paysieve.llm.decontamination import drop_contaminated
from paysieve.llm.language import LanguageIdentifier, filter_by_language
from paysieve.llm.personal_data import sanitise
from paysieve.llm.simhash import GridJoinSettings, drop_near_duplicates
from paysieve.scratch import Workspace
from paysieve.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents, and drop texts with no letters or no matching language."""
    configure_arrow_batch_size(spark)
    return filter_by_language(docs, LanguageIdentifier.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the row with the lowest id in each group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs, shingle_words=4, join=GridJoinSettings(max_distance=4)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them, and recompute `n_chars`. No rows are dropped."""
    configure_arrow_batch_size(spark)
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    configure_arrow_batch_size(spark)
    return tokenize(docs, BytePairEncoding(spark)).drop("token_offsets")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with Workspace(spark) as workspace:
            docs = workspace.keep(stage(spark, docs, sf_dir))
    return docs
