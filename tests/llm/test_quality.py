"""Test quality signals against reference counts, and shrinkage of host failure rates."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from paysieve.llm.expressions import host_name
from paysieve.llm.quality import beta_priors, evaluate_quality, text_signals
from paysieve.llm.queries import host_quality
from paysieve.session import create_local_dataframe
from paysieve.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_document_quality_matches_reference_counts_and_labels(spark, medium_dir):
    rows = collect_by_id(host_quality(spark, medium_dir))
    for doc_id, text in collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        row = rows[doc_id]
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_expected_counts(
            text
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    high_quality_rows = [
        rows[doc_id]
        for doc_id, quality, _ in collect_sorted_rows(
            read_table(spark, medium_dir, "labels")
        )
        if quality
    ]
    assert (
        np.mean([row.kept for row in high_quality_rows if not row.base_failed]) > 0.98
    )


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a", "b", "A ", " ", "\n", "\r", "#"], k=rng.randrange(60))
        )
        for _ in range(300)
    ]
    # Include enough distinct trigrams to cause 32-bit hash collisions.
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(map(str, range(250_000))),
        "la " * 50_000,
    ]
    signals_df = (
        create_documents_df(spark, texts)
        .select("doc_id", text_signals("text").alias("s"))
        .select("doc_id", "s.*")
    )
    assert collect_sorted_rows(signals_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *compute_expected_counts(text)) for n, text in enumerate(texts)
    ]


def test_shrinkage_drops_large_host_but_keeps_small_host_with_same_failure_rate(
    spark, as_if_large
):
    host_counts = {f"good{n}": (40, 2 + n % 5) for n in range(40)} | {
        "farm": (40, 30),
        "tiny": (4, 3),
        None: (30, 29),
    }
    rows = [
        (host, "junk" if n < failures else generate_text(n, 60))
        for host, (size, failures) in host_counts.items()
        for n in range(size)
    ]
    documents_df = create_local_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id int, source string, text string",
    )
    passing_by_host = {
        row.host: row
        for row in evaluate_quality(documents_df)
        .filter("size(failed_rules) = 0")
        .collect()
    }
    assert {host for host, row in passing_by_host.items() if not row.kept} == {"farm"}
    assert passing_by_host["good0"].host_failure_rate > 2 / 40
    assert (
        passing_by_host["tiny"].host_failure_rate
        < 0.5
        < passing_by_host["farm"].host_failure_rate
        < 0.75
    )
    assert passing_by_host[None].host_failure_rate is None


def test_single_host_at_failure_rate_threshold_passes(spark):
    quality_df = evaluate_quality(
        create_documents_df(spark, ["junk", generate_text(1, 50)])
    )
    assert collect_sorted_rows(quality_df, "doc_id", "host_failure_rate", "kept") == [
        (0, 0.5, False),
        (1, 0.5, True),
    ]


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(5, 200, 4000)
    rows = [
        ("varied", int(n), int(k))
        for n, k in zip(sizes, rng.binomial(sizes, rng.beta(2, 8, len(sizes))))
    ]
    rows += [("never", 10, 0), ("never", 20, 0), ("even", 10, 1), ("even", 20, 2)]
    priors = collect_by_id(
        beta_priors(
            create_local_dataframe(spark, rows, "rule string, n int, failures int"),
            2.0,
            1000.0,
        )
    )
    assert priors["varied"][1:3] == pytest.approx((2, 8), rel=0.1)
    assert priors["never"][1:3] == (0, 2) and priors["even"][1:3] == pytest.approx(
        (100, 900)
    )


def test_host_name_parses_urls_and_source_names(spark):
    expected_hosts = {
        "https://jo@WWW.Example.org:8080/a?b": "example.org",
        "//a.b#c": "a.b",
        "Src1": "src1",
    }
    expected_hosts |= {"": None, None: None}
    sources_df = create_local_dataframe(
        spark, [(source,) for source in expected_hosts], "source string"
    )
    assert (
        dict(sources_df.select("source", host_name("source")).collect())
        == expected_hosts
    )
