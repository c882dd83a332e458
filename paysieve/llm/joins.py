"""Joins that avoid shuffling most of a corpus. All broadcasts are bounded in size."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.scratch import materialize

# An 8 MB filter is effective for about ten million keys. Beyond that, joins get slower but stay exact.
BLOOM_FILTER_WORDS = 1 << 20
_BIT_FIELDS = (58, 52, 46)


def document_key() -> Column:
    """Build a join key that identifies a document, even if its id is null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


class BlockedBloomFilter:
    """A blocked Bloom filter of 64-bit hashes, with no false negatives and a low false positive rate.

    The low bits of a hash select one of `BLOOM_FILTER_WORDS` words, and three high bit fields select bits within it.
    """

    def __init__(self, rows: DataFrame, key_hash: Column) -> None:
        rows_by_word = rows.groupBy(self._word(key_hash).alias("_word"))
        self._words = materialize(
            rows_by_word.agg(F.bit_or(self._bits(key_hash)).alias("_bits"))
        )

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        joined = rows.join(
            F.broadcast(self._words), self._word(key_hash) == F.col("_word"), "left"
        )
        is_candidate = (
            F.col("_bits")
            .bitwiseAND(self._bits(key_hash))
            .eqNullSafe(self._bits(key_hash))
        )
        return joined.filter(is_candidate).drop("_word", "_bits"), joined.filter(
            ~is_candidate
        ).drop("_word", "_bits")

    def for_tasks(self) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the filter and return a function that tasks can use to test unsigned hashes for possible membership."""
        word_table = self._words.toArrow()
        words = np.zeros(BLOOM_FILTER_WORDS, np.uint64)
        words[word_table["_word"].to_numpy()] = (
            word_table["_bits"].to_numpy().view(np.uint64)
        )
        broadcast_words = self._words.sparkSession.sparkContext.broadcast(words)

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            masks = reduce(
                np.bitwise_or,
                (np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_FIELDS),
            )
            return (
                broadcast_words.value[hashes & (BLOOM_FILTER_WORDS - 1)] & masks
                == masks
            )

        return might_contain

    @staticmethod
    def _word(key_hash: Column) -> Column:
        return key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1)

    @staticmethod
    def _bits(key_hash: Column) -> Column:
        bit_positions = [
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_FIELDS
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ]
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def with_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Wrap each row in a `document` struct and left-join it to materialized `findings` (one row per `document_key`).

    Only documents that pass a Bloom filter of the findings' keys are shuffled.
    """
    rows = documents.select(F.struct("*").alias("document"), document_key())
    candidates, unmatched = BlockedBloomFilter(findings, F.xxhash64("key")).split(
        rows, F.xxhash64("key")
    )
    joined = candidates.join(findings.hint("merge"), "key", "left")
    return joined.unionByName(unmatched, allowMissingColumns=True).drop("key")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `document_key` is not in the `key` column of `rejected` (an anti-join)."""
    findings = materialize(
        rejected.select("key", F.lit(True).alias("rejected")).distinct()
    )
    return (
        with_findings(documents, findings)
        .filter(F.isnull("rejected"))
        .select("document.*")
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, is_hot_key: Column
) -> DataFrame:
    """Left-join `rows` to a materialized lookup table with unique keys. Rows with hot or null keys are not shuffled.

    Lookup rows for hot keys are broadcast, so `is_hot_key` must bound their count, e.g. with a minimum share of rows.
    """
    hot_lookup = F.broadcast(
        lookup.filter(is_hot_key).withColumn("_heavy", F.lit(True))
    )
    broadcast_joined = rows.join(hot_lookup, join_key, "left")
    is_hot_or_null = F.isnotnull("_heavy") | F.isnull(join_key)
    shuffle_joined = (
        broadcast_joined.filter(~is_hot_or_null)
        .select(*rows.columns)
        .join(lookup.filter(~is_hot_key), join_key, "left")
    )
    return (
        broadcast_joined.filter(is_hot_or_null)
        .drop("_heavy")
        .unionByName(shuffle_joined)
    )
