"""Tests for byte-level BPE, using the pre-tokenizer regex and tiktoken as references."""

from __future__ import annotations

import hashlib
import struct
import sys
from base64 import b64encode
from itertools import accumulate

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from paysieve.llm.bpe import DEFAULT_RANKS_FILE, BytePairEncoding, merge_pairs
from paysieve.llm.pretokenizer import build_pretokenizer
from paysieve.llm.queries import byte_pair_round_trip
from paysieve.llm.vocabularies import read_ranks, vocabulary_path
from paysieve.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_text_batch,
    collect_by_id,
    create_documents_df,
    generate_text,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(DEFAULT_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return build_pretokenizer()


@pytest.fixture(scope="module")
def encoding(spark):
    return BytePairEncoding(spark, cached_pieces=100)


@settings(max_examples=1500, deadline=None)
@given(
    texts=st.lists(
        st.text("'''  srvelltSx1½!\n\t \x1cé🙂", max_size=14), min_size=1, max_size=4
    )
)
def test_pretokenizer_matches_regex(pretokenizer, texts):
    expected = [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert (
        pretokenizer.pieces(create_text_batch(texts)).strings().to_pylist() == expected
    )


@settings(deadline=None)
@given(word=st.text("aeinst漢é", min_size=1, max_size=40))
def test_merges_pairs_by_rank_then_position(ranks, library, word):
    assert merge_pairs(word.encode(), ranks) == library.encode_ordinary(word)


def test_encoding_matches_tiktoken_across_unicode_planes(encoding, library):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 97)]
    texts = [f"a{chr(cp)} {chr(cp)}'s 1{chr(cp)}\n\n{chr(cp)}" for cp in code_points]
    ids, _ = encoding.encode_batch(create_text_batch(texts)).flatten()
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_token_ids_offsets_and_round_trip_for_edge_case_and_long_texts(
    spark, encoding, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> we'll",
        "a" * 20_001,
        " " * 5000 + "x",
        "'" * 3001 + "s",
        generate_text(1, 250_000),
    ]
    encoded = (
        create_documents_df(spark, texts)
        .select("doc_id", encoding.encode().alias("coded"))
        .select("doc_id", "coded.*")
    )
    rows = collect_by_id(encoded.withColumn("decoded", encoding.decode("token_ids")))
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        ids = library.encode_ordinary(text or "")
        assert row.token_ids == ids
        assert (
            row.token_offsets
            == list(accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0))[
                :-1
            ]
        )
        assert row.decoded == (text or "").encode()


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(spark, encoding):
    assert (
        spark.range(1)
        .select(encoding.decode(F.lit(None).cast("array<int>")))
        .first()[0]
        == b""
    )
    with pytest.raises(PythonException, match="out of bounds"):
        spark.range(1).select(encoding.decode(F.lit([1, 99_999]))).collect()


def test_supports_vocabulary_with_non_contiguous_ranks(spark, tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 300}
    (tmp_path / "ranks").write_bytes(
        b"".join(b"%s %d\n" % (b64encode(token), rank) for token, rank in ranks.items())
    )
    encoded = BytePairEncoding(spark, str(tmp_path / "ranks")).encode_batch(
        create_text_batch(["cabc"])
    )
    assert encoded.to_pylist() == [
        {"token_ids": [99, 300, 99], "token_offsets": [0, 1, 3]}
    ]


def test_sample_document_digests_match_reference(spark, small_dir, library):
    rows = collect_by_id(byte_pair_round_trip(spark, small_dir))
    for document in read_table(spark, small_dir, "documents").collect():
        ids = library.encode_ordinary(document.text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (packed, document.text.encode())
        ]
        assert tuple(rows.pop(document.doc_id)) == (document.doc_id, len(ids), *digests)
    assert not rows
