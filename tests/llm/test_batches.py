"""Tests for text batch processing and the shared join helpers."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    ALPHANUMERIC,
    BATCH_BYTES,
    BATCH_ROWS,
    NON_SPACE,
    batch_slices,
    map_texts,
    configure_arrow_batch_size,
    merge_partial_counts,
    xxhash64,
)
from paysieve.llm.joins import BlockedBloomFilter, skew_join
from paysieve.session import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import ascii_lower, create_text_batch


@pytest.mark.parametrize(
    ("in_word", "pattern"),
    [
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@given(
    texts=st.lists(
        st.text("aZ9 \t\x0b\n_.É 🙂\x00\x1c", max_size=12), min_size=1, max_size=6
    )
)
def test_word_tokenization_matches_regex(in_word, pattern, texts):
    words = create_text_batch(texts).words(in_word)
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [re.findall(pattern, ascii_lower(text)) for text in texts]


def test_batches_are_bounded_and_cover_all_rows():
    sizes = np.array([0] * 5000 + [3 * BATCH_BYTES] + [BATCH_BYTES // 3] * 7)
    slices = list(batch_slices(sizes))
    assert np.array_equal(
        np.concatenate([sizes[row_slice] for row_slice in slices]), sizes
    )
    assert all(
        len(sizes[row_slice]) == 1 or sizes[row_slice].sum() <= BATCH_BYTES
        for row_slice in slices
    )
    assert max(len(sizes[row_slice]) for row_slice in slices) == BATCH_ROWS


@pytest.mark.parametrize(
    ("most_bytes", "counts"), [(BATCH_BYTES, [12, 6]), (0, [4, 2] * 3)]
)
def test_merges_partial_counts_within_memory_limit(most_bytes, counts):
    batch = pa.record_batch({"word": ["a", "b", "a"], "n": [1, 2, 3]})
    totals = pa.Table.from_batches(
        merge_partial_counts([batch, batch[:0], batch, batch], most_bytes)
    )
    assert totals.to_pydict() == {"word": ["a", "b"] * (len(counts) // 2), "n": counts}
    assert not list(merge_partial_counts([]))


def test_sets_arrow_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == str(4 * BATCH_BYTES)
    session.conf.set(config_key, "9m")
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == "9m"


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    corrupted = F.unhex(F.lit("61ff62")).cast("string")
    [row] = (
        spark.range(1)
        .select(map_texts(lambda batch: batch.strings(), "string", corrupted))
        .collect()
    )
    assert row[0] == "a�b"


def test_bloom_filter_matches_inserted_keys_in_spark_and_python(spark):
    df = spark.range(20_000)
    key_hash = F.xxhash64(F.col("id").cast("string"))
    bloom_filter = BlockedBloomFilter(df.filter("id < 5000"), key_hash)
    matched_df, unmatched_df = bloom_filter.split(df, key_hash)
    matched_ids = np.flatnonzero(
        bloom_filter.for_tasks()(xxhash64(b"%d" % n for n in range(20_000)))
    ).tolist()
    assert [row[0] for row in collect_sorted_rows(matched_df)] == matched_ids
    assert matched_ids[:5000] == list(range(5000)) and len(matched_ids) < 5010
    assert unmatched_df.count() == 20_000 - len(matched_ids)


def test_skew_join_handles_hot_cold_unmatched_and_null_keys(spark, as_if_large):
    df = create_local_dataframe(
        spark,
        [("big", 1), ("big", 1), ("small", 2), ("new", 3), (None, 4)],
        "host string, n int",
    )
    lookup_df = create_local_dataframe(
        spark, [("big", 0.9), ("small", 0.1)], "host string, share double"
    )
    assert collect_sorted_rows(
        skew_join(df, lookup_df, "host", F.col("share") > 0.5)
    ) == collect_sorted_rows(df.join(lookup_df, "host", "left"))
