"""Tests for winnowing-based decontamination, using brute-force n-gram matching as the reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from paysieve.llm.decontamination import (
    WinnowingSettings,
    drop_contaminated,
    find_contamination,
)
from paysieve.llm.queries import benchmark_contamination
from paysieve.session import create_local_dataframe
from paysieve.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_text_batch,
    collect_by_id,
    create_documents_df,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def build_ngram_index(items: list[tuple]) -> dict:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    return ngram_index


def find_ngram_matches(text: str | None, ngram_index: dict) -> tuple[set, set]:
    words = tokenize_words(text)
    positions = set()
    item_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if matched_ids := ngram_index.get(words[start : start + length]):
                positions.update(range(start, start + length))
                item_ids |= matched_ids
    return positions, item_ids - {None}


def test_sample_document_contamination_matches_reference(spark, medium_dir):
    ngram_index = build_ngram_index(
        collect_sorted_rows(read_table(spark, medium_dir, "benchmark"))
    )
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        positions, item_ids = find_ngram_matches(text, ngram_index)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(positions),
                len(item_ids),
                digest,
                bool(positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(benchmark_contamination(spark, medium_dir)) == expected


@pytest.mark.parametrize("gram", [3, 7, 10])
def test_finds_all_ngram_matches_despite_hash_ties_and_near_misses(
    spark, as_if_large, gram
):
    rng = random.Random(gram)

    def generate_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,"], k=n_words))

    items = [
        (item_id, generate_repetitive_text(length))
        for item_id, length in enumerate([6, 8, 9, 10, 11, 14, 30])
    ]
    items += [
        (3, generate_repetitive_text(12)),
        items[4],
        (None, generate_repetitive_text(10)),
        (20, None),
        (21, "?!"),
        (22, "x"),
        (23, "a " * 15),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 40,
        "a " * 9,
        *(generate_repetitive_text(rng.randrange(90)) for _ in range(150)),
    ]
    benchmark = create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    actual = collect_by_id(
        find_contamination(
            create_documents_df(spark, texts), benchmark, WinnowingSettings(gram=gram)
        )
    )
    for doc_id, text in enumerate(texts):
        (positions, item_ids), row = (
            find_ngram_matches(text, build_ngram_index(items)),
            actual[doc_id],
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            positions
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(tokenize_words(text)),
            len(positions),
            sorted(item_ids),
        )


def test_fingerprint_density_is_within_expected_range():
    [winnowed] = (
        WinnowingSettings()
        .of_items(create_text_batch([generate_text(1, 5000)]))
        .to_pylist()
    )
    assert 0.35 < len(winnowed["fingerprints"]) / 5000 < 0.45


def test_drops_long_document_with_trailing_match_but_keeps_nine_word_overlap(spark):
    words = generate_text(1, 30).split()
    texts = [
        f"{generate_text(2, 300_000)} {' '.join(words[5:15]).upper()}",
        " ".join(words[5:14]),
        " ".join(words[14:20]),
    ]
    benchmark = create_local_dataframe(spark, [(1, " ".join(words))], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(
        drop_contaminated(create_documents_df(spark, texts), benchmark), "doc_id"
    ) == [(1,), (2,)]


def test_handles_many_disjoint_matches_in_one_document(spark):
    actual = find_contamination(
        create_documents_df(spark, ["yes no " * 60_000]),
        create_local_dataframe(spark, [(1, "Yes")], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(actual.selectExpr("n_hit", "size(spans)")) == [
        (60_000, 60_000)
    ]


def test_empty_benchmark_produces_no_matches(spark):
    actual = find_contamination(
        create_documents_df(spark, ["one two"]),
        create_local_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(actual) == [(0, 2, 0, [], [])]
