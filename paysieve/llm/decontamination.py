"""Detect benchmark contamination in a training corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, only the k-gram with the minimum hash is kept as a fingerprint.
Identical windows select the same k-gram at the same offset, so joining document and benchmark
fingerprints finds every shared window. Each fingerprint includes a few words of context, used to
extend and verify a match word by word, so the full texts are never shuffled.

A fixed-size Bloom filter discards most document fingerprints map-side. The benchmark itself is
an ordinary table of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    ALPHANUMERIC,
    TextBatch,
    Words,
    as_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
    xxhash64,
)
from paysieve.llm.expressions import let
from paysieve.llm.joins import BlockedBloomFilter, document_key, exclude_documents
from paysieve.operators.joins import join_lookup
from paysieve.scratch import materialize, materialize_with_metrics

# `before` (in reverse order) and `after` hold the context words that can share a window with the k-gram.
_FINGERPRINTS_SCHEMA = """n_words bigint, fingerprints array<struct<
    hash: bigint, window: int, position: int, gram: string, before: array<string>, after: array<string>>>"""
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WinnowingSettings:
    """Every match of `window` consecutive words is found. `gram` only trades fingerprint count against false candidates."""

    window: int = 10
    gram: int = 7

    def __post_init__(self) -> None:
        if min(self.window, self.gram) < 1:
            raise ValueError("Windows and k-grams need at least one word.")

    def of_items(self, batch: TextBatch) -> pa.Array:
        """Compute all fingerprints of benchmark items. An item shorter than `window` is treated as a single window."""
        words = batch.words(ALPHANUMERIC)
        item_windows = np.minimum(words.counts(), self.window)[words.owners()]
        return self._winnow(
            words,
            np.unique(item_windows).tolist(),
            lambda window, starts, _: item_windows[starts] == window,
        )

    def of_documents(
        self, window_sizes: Sequence[int], might_contain: Callable, batch: TextBatch
    ) -> pa.Array:
        """Compute document fingerprints for each window size, keeping those whose hash passes `might_contain`."""
        return self._winnow(
            batch.words(ALPHANUMERIC),
            window_sizes,
            lambda _, __, hashes: might_contain(hashes),
        )

    def _winnow(
        self, words: Words, window_sizes: Sequence[int], predicate: Callable
    ) -> pa.Array:
        codes, vocabulary = words.coded()
        word_hashes = xxhash64(as_bytes(vocabulary)).take(codes)
        remaining = words.remaining()
        selected = [np.empty((3, 0), np.int64)]
        for window in window_sizes:
            starts, hashes = _winnow_kgrams(
                word_hashes, remaining, window, min(self.gram, window)
            )
            mask = predicate(window, starts, hashes)
            selected.append(
                np.stack(
                    [
                        starts[mask],
                        np.full(mask.sum(), window),
                        hashes[mask].view(np.int64),
                    ]
                )
            )
        selected = np.hstack(selected)
        starts, window, hashes = selected[:, np.argsort(selected[0], kind="stable")]
        row_offsets = np.searchsorted(starts, words.offsets)
        positions = starts - np.repeat(words.offsets[:-1], np.diff(row_offsets))
        gram_sizes = np.minimum(window, self.gram)
        fingerprints = to_struct_array(
            hash=hashes,
            window=window.astype(np.int32),
            position=positions.astype(np.int32),
            gram=pc.binary_join(_slice_words(words, starts, gram_sizes, 1), " "),
            before=_slice_words(
                words, starts - 1, np.minimum(window - gram_sizes, positions), -1
            ),
            after=_slice_words(
                words,
                starts + gram_sizes,
                np.minimum(window, remaining[starts]) - gram_sizes,
                1,
            ),
        )
        return to_struct_array(
            n_words=words.counts(),
            fingerprints=to_list_array(row_offsets, fingerprints),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Find the spans of each document that match a window of an item in `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, the matched word `spans` (`start`, exclusive `end`), the matched word count
    `n_hit`, and the sorted `item_ids`. Words are runs of letters, digits and non-ASCII characters, with
    A-Z lowercased. Items without words never match. Item ids are deduplicated; an item with a null id
    can match but is omitted from `item_ids`.
    """
    return _compute_contamination(documents, benchmark, winnowing).select(
        "key.doc_id", "n_words", "n_hit", "spans", "item_ids"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Drop the documents for which `find_contamination` reports a match."""
    return exclude_documents(
        documents,
        _compute_contamination(documents, benchmark, winnowing).filter(
            F.col("n_hit") > 0
        ),
    )


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, winnowing: WinnowingSettings
) -> DataFrame:
    item_fingerprints = benchmark.select(
        "item_id",
        map_texts(winnowing.of_items, _FINGERPRINTS_SCHEMA, "text").alias("winnowed"),
    )
    item_fingerprints, metrics = materialize_with_metrics(
        item_fingerprints.select("item_id", F.inline("winnowed.fingerprints"))
        .drop("position")
        .distinct(),
        windows=F.collect_set("window"),
    )
    winnow = partial(
        winnowing.of_documents,
        sorted(metrics["windows"]),
        BlockedBloomFilter(item_fingerprints, F.col("hash")).for_tasks(),
    )
    doc_fingerprints = documents.select(
        document_key(),
        map_texts(winnow, _FINGERPRINTS_SCHEMA, "text").alias("winnowed"),
    )
    doc_fingerprints = materialize(doc_fingerprints.select("key", "winnowed.*"))

    matches = _extend_matches(
        doc_fingerprints.select("key", F.inline("fingerprints")),
        item_fingerprints,
        winnowing.gram,
    )
    matches_by_doc = matches.groupBy("key").agg(
        _merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    joined = doc_fingerprints.select("key", "n_words").join(
        matches_by_doc, "key", "left"
    )
    filled = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    zero = F.lit(0).cast("bigint")
    return filled.withColumn(
        "n_hit",
        F.aggregate("spans", zero, lambda acc, span: acc + span.end - span.start),
    )


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame, gram_size: int
) -> DataFrame:
    """Extend each k-gram match in both directions and keep those that span at least a full window."""

    def count_matching_words(side: str) -> Column:
        is_equal = F.zip_with(
            side,
            f"item_{side}",
            lambda doc_word, item_word: F.coalesce(doc_word == item_word, F.lit(False)),
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    item_fingerprints = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    candidates = join_lookup(
        doc_fingerprints,
        item_fingerprints,
        ["hash", "window", "gram"],
        spread="key",
        how="inner",
    )
    start = F.col("position") - count_matching_words("before")
    end = (
        F.col("position")
        + F.least("window", F.lit(gram_size))
        + count_matching_words("after")
    )
    return candidates.filter(end - start >= F.col("window")).select(
        "key", "item_id", start.alias("start"), end.alias("end")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends sorted separately, an end before the next start is a gap."""

    def split_at_gaps(bounds: Column) -> Column:
        starts = F.filter(
            bounds.starts,
            lambda start, i: start > F.coalesce(F.get(bounds.ends, i - 1), start - 1),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: end < F.coalesce(F.get(bounds.starts, i + 1), end + 1),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans.start).alias("starts"),
            F.sort_array(spans.end).alias("ends"),
        ),
        split_at_gaps,
    )


def _winnow_kgrams(
    word_hashes: np.ndarray, remaining: np.ndarray, window: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each k-gram with the minimum hash in some window, taking the rightmost on ties."""
    n_words = len(word_hashes)
    padded = np.pad(word_hashes, (0, window + gram_size))
    hashes = np.full(n_words + window, window, np.uint64)
    for offset in range(gram_size):
        hashes = (hashes + padded[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
    min_hashes = hashes[:n_words]
    argmin_offsets = np.zeros(n_words, np.int32)
    for offset in range(1, window - gram_size + 1):
        shifted_hashes = hashes[offset : offset + n_words]
        argmin_offsets = np.maximum(
            argmin_offsets, (shifted_hashes <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, shifted_hashes)
    is_selected = np.zeros(n_words, bool)
    is_selected[(np.arange(n_words) + argmin_offsets)[remaining >= window]] = True
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions]


def _slice_words(
    words: Words, starts: np.ndarray, lengths: np.ndarray, direction: int
) -> pa.Array:
    """Return lists of consecutive words, read forwards (1) or backwards (-1) from each index in `starts`."""
    offsets = lengths_to_offsets(lengths)
    steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    return to_list_array(
        offsets, words.values.take(np.repeat(starts, lengths) + direction * steps)
    )
