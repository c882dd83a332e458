"""Test lattice likelihoods against brute-force segmentation, and base scores against reference token counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.llm.lattice import Lattice, PieceIndex
from paysieve.llm.likelihood import (
    DEFAULT_SENTENCEPIECE_MODEL,
    SubwordModel,
    score_documents,
)
from paysieve.llm.queries import document_likelihoods
from paysieve.llm.vocabularies import read_piece_probabilities, vocabulary_path
from paysieve.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_text_batch,
    collect_by_id,
    create_documents_df,
    generate_text,
)

PIECE_PROBABILITIES = {bytes([byte]): 0.001 for byte in range(256)} | {
    b" a": 0.2,
    b"ab": 0.1,
    b"ba": 0.05,
    b"aaa": 0.15,
    b" abab": 0.1,
    "é".encode(): 0.144,
}


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def enumerate_segmentations(data: bytes) -> Iterator[list[bytes]]:
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in PIECE_PROBABILITIES:
            yield from (
                [data[:length], *rest]
                for rest in enumerate_segmentations(data[length:])
            )


def brute_force_expectations(data: bytes, probabilities: dict) -> tuple[float, Counter]:
    """Return the marginal probability of `data` and the expected count of each piece."""
    paths = [
        (math.prod(map(probabilities.get, path)), path)
        for path in enumerate_segmentations(data)
    ]
    marginal = sum(weight for weight, _ in paths)
    expected_counts = Counter()
    for weight, path in paths:
        for piece in path:
            expected_counts[piece] += weight / marginal
    return marginal, expected_counts


@given(words=st.lists(st.text("aab é", min_size=1, max_size=8), min_size=1, max_size=5))
def test_lattice_marginals_and_expected_counts_match_brute_force(words):
    lattice = Lattice(PieceIndex(list(PIECE_PROBABILITIES)), create_text_batch(words))
    log_probs = np.log(list(PIECE_PROBABILITIES.values()))
    marginals, piece_counts = zip(
        *[
            brute_force_expectations(word.encode(), PIECE_PROBABILITIES)
            for word in words
        ]
    )
    assert lattice.log_marginals(log_probs) == pytest.approx(np.log(marginals))
    expected = [
        sum(weight * counts[piece] for weight, counts in enumerate(piece_counts))
        for piece in PIECE_PROBABILITIES
    ]
    assert lattice.expected_uses(log_probs, np.arange(len(words))) == pytest.approx(
        expected
    )


def test_single_em_step_on_edge_case_texts_with_rare_and_frequent_words(
    spark, as_if_large
):
    texts = [
        "ABAB aaa abab",
        "abab é ba",
        "aaaa " * 3,
        *EDGE_CASE_TEXTS,
        "x" * 70,
        "unseen abab",
    ]
    weights = {**PIECE_PROBABILITIES, None: 1 / len(PIECE_PROBABILITIES)}
    prior = {piece: weight / sum(weights.values()) for piece, weight in weights.items()}
    expected_counts = Counter(
        {piece: 5 * probability for piece, probability in prior.items()}
    )
    for token in (token for text in texts[:-1] for token in tokenize(text)):
        expected_counts.update(
            brute_force_expectations(b" " + token, prior)[1] if token else [None]
        )
    fitted_probs = {
        piece: count / expected_counts.total()
        for piece, count in expected_counts.items()
    }
    settings = {
        "model": SubwordModel.of(PIECE_PROBABILITIES),
        "fitting_steps": 1,
        "prior_pieces": 5,
        "frequent_words": 2,
    }
    rows = collect_by_id(
        score_documents(
            create_documents_df(spark, texts),
            F.col("doc_id") < len(texts) - 1,
            **settings,
        )
    )
    for doc_id, text in enumerate(texts):
        token_probs = [
            (
                brute_force_expectations(b" " + token, fitted_probs)[0]
                if token
                else fitted_probs[None]
            )
            for token in tokenize(text)
        ]
        assert rows[doc_id].score == pytest.approx(sum(map(math.log10, token_probs)))
    assert (rows[len(texts) - 1].n_tokens, rows[len(texts) - 1].n_known) == (3, 2)


def test_sample_document_base_scores_match_reference(spark, medium_dir):
    tokens_by_id = {
        row.doc_id: tokenize(row.text)
        for row in read_table(spark, medium_dir, "documents").collect()
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in tokens_by_id}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if not held_out[doc_id]
        for token in tokens
    )
    total = counts.total()
    rows = collect_by_id(document_likelihoods(spark, medium_dir))
    assert rows.keys() == tokens_by_id.keys()
    for doc_id, tokens in tokens_by_id.items():
        row = rows[doc_id]
        assert row[1:5] == (
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        expected_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert (
            row.base_score == pytest.approx(expected_score, rel=1e-10)
            and -math.inf < row.score < 0
        )


def test_fitting_lowers_perplexity_of_held_out_in_domain_text(spark):
    texts = [
        generate_text(1, 300),
        generate_text(2, 300, "fr"),
        "ab" * 100_000,
        *(generate_text(seed, 300) for seed in range(3, 100)),
    ]
    documents_df = create_documents_df(spark, texts)
    fitted, unfitted = (
        collect_by_id(
            score_documents(documents_df, F.col("doc_id") > 2, fitting_steps=n)
        )
        for n in (2, 0)
    )
    assert fitted[0].perplexity < min(unfitted[0].perplexity, fitted[1].perplexity) / 10
    assert math.isfinite(fitted[2].score) and fitted[2].n_tokens == 2


def test_vocabulary_is_normalised_and_covers_every_byte():
    probabilities = read_piece_probabilities(
        vocabulary_path(DEFAULT_SENTENCEPIECE_MODEL)
    )
    assert sum(probabilities.values()) == pytest.approx(1) and all(
        probabilities[bytes([byte])] > 0 for byte in range(256)
    )
    assert probabilities[b" the"] > probabilities[b" Harbor"]
