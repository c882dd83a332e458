"""Named queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.bpe import BytePairEncoding, tokenize
from paysieve.llm.decontamination import find_contamination
from paysieve.llm.identifiers import IDENTIFIER_KINDS
from paysieve.llm.language import LanguageIdentifier
from paysieve.llm.licences import UNKNOWN, scan_licences, train_licence_classifier
from paysieve.llm.likelihood import score_documents
from paysieve.llm.page_templates import extract_articles
from paysieve.llm.personal_data import find_personal_data
from paysieve.llm.quality import evaluate_quality
from paysieve.llm.simhash import find_near_duplicates
from paysieve.sources.tables import read_table


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifiers by kind, and list all spans that would be redacted."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.size(filter_spans("term")).cast("bigint").alias("n_revealing_terms"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the quality rules and its host's failure rate."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = [
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    ]
    return results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", *reason_cols
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence families and the paragraphs that declare them."""
    documents = read_table(spark, data_dir, "documents")
    scanned = scan_licences(documents, train_licence_classifier(documents))
    licence = F.when(F.size("families") > 0, F.array_join("families", ",")).otherwise(
        UNKNOWN
    )
    return scanned.select(
        "doc_id",
        licence.alias("licence"),
        "unknown_probability",
        "n_paragraphs",
        "notices",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using its host's template."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with word-count and subword-lattice models, trained with one of seven folds held out."""
    held_out = _is_held_out(folds=7)
    scored = score_documents(
        read_table(spark, data_dir, "documents"), is_training=~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a classifier trained with one of four folds held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    classifier = LanguageIdentifier.fit(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), classifier.predict().alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram that also occurs in a benchmark item."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the SimHash of their four-word shingles, within Hamming distance 4."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and the digests of both results."""
    tokenized = tokenize(
        read_table(spark, data_dir, "documents"), BytePairEncoding(spark)
    )
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _is_held_out(folds: int, held_out_fold: int = 2) -> Column:
    """Return whether `doc_id` hashes to the held-out fold. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(held_out_fold)
