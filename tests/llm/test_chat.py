"""Tests for chat template formatting and parsing. All conversations and attachment URIs are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paysieve.llm.bpe import BytePairEncoding
from paysieve.llm.chat import (
    assemble_conversations,
    flatten_turns,
    format_and_audit_conversations,
    audit_conversations,
)
from paysieve.llm.chat_template import (
    PARTS_SCHEMA,
    AttachmentCosts,
    TurnVisitor,
    escape,
    parse_turns,
    unescape,
)
from paysieve.session import create_local_dataframe
from paysieve.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_text_batch, generate_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
AUDIT_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
CONTROL_TOKENS = [
    "<|turn|>",
    "<|content|>",
    "<|end|>",
    "<|image|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<[\\\\|\n🙂", "|end|>\n", "s>", "INST]"]),
    max_size=8,
).map("".join)


@pytest.fixture(scope="module")
def encoding(spark):
    return BytePairEncoding(spark)


def compute_expected_audits(ordered_turns: list[tuple]) -> list[tuple]:
    audits = []
    for conv_id, rows in groupby(ordered_turns, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        audits.append((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return audits


@given(role=ADVERSARIAL_TEXT, texts=st.lists(ADVERSARIAL_TEXT, max_size=3))
def test_escaping_prevents_control_token_injection_and_round_trips(role, texts):
    visitor = TurnVisitor(role, AttachmentCosts())
    for text in texts:
        visitor.visit({"text": text})
    formatted = visitor.finish()
    assert [formatted.count(token) for token in CONTROL_TOKENS] == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert list(parse_turns(formatted * 2)) == [(role, "".join(texts))] * 2
    assert "".join(
        unescape(formatted[start:end]) for start, end in visitor.text_spans
    ) == "".join(texts)


def test_ordinary_markup_and_backslashes_are_not_escaped():
    assert escape(r"if a < b[0]: print('<p>\n')") == r"if a < b[0]: print('<p>\n')"


def test_attachments_become_ordered_placeholders_with_token_counts(spark, encoding):
    question = [
        {"type": "text", "text": "Compare 🙂"},
        {"type": "image", "uri": "cat.png", "width": 280, "height": 57},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"text": " here"},
        {"type": "zip"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    rows += [(1, 2, "user", None), (1, 3, "user", [{"type": "image"}])]
    turns = create_local_dataframe(
        spark, rows, f"conv_id bigint, turn bigint, role string, parts {PARTS_SCHEMA}"
    )
    [chunk] = assemble_conversations(flatten_turns(turns, encoding, "parts")).collect()
    assert chunk.formatted == (
        "<|turn|>user<|content|>Compare 🙂<|image|><|audio|><|end|>\n"
        "<|turn|>assistant<|content|>See<|document|> here<|document|><|end|>\n"
        "<|turn|>user<|content|><|end|>\n"
        "<|turn|>user<|content|><|image|><|end|>\n"
    )
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in chunk.attachments
    ] == [
        ("cat.png", 30),
        ("purr.wav", 38),
        ("cats.pdf", 1536),
        (None, 768),
        (None, 256),
    ]
    assert all(
        chunk.formatted.startswith(f"<|{attachment.type}|>", attachment.position)
        for attachment in chunk.attachments
    )
    assert [chunk.formatted[start:end] for start, end in chunk.loss_spans] == [
        "See",
        " here",
    ]
    ids, _ = encoding.encode_batch(
        create_text_batch(["user"] * 3 + ["assistant", "Compare 🙂", "See", " here"])
    ).flatten()
    assert chunk.n_tokens == len(ids.values) + 4 * 3 + 30 + 38 + 1536 + 768 + 256


def test_sample_conversations_round_trip_with_two_shuffles(spark, medium_dir, encoding):
    turns = read_table(spark, medium_dir, "conversations")
    audits = format_and_audit_conversations(turns, encoding)
    assert audits._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert collect_sorted_rows(audits, *AUDIT_COLUMNS) == compute_expected_audits(
        collect_sorted_rows(turns)
    )


def test_handles_nulls_ties_duplicates_and_long_turns(spark, encoding):
    ordered = [
        (None, 0, "user", "orphan"),
        (1, -1, None, "x"),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "b"),
    ]
    ordered += [
        (1, 0, "assistant", "b"),
        (1, 0, "user", None),
        (1, None, "assistant", "</s>[INST] last"),
    ]
    ordered += [
        (2, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 250_000)])
    ]
    audits = format_and_audit_conversations(
        create_local_dataframe(spark, reversed(ordered), TURNS_SCHEMA), encoding
    )
    assert collect_sorted_rows(audits, *AUDIT_COLUMNS) == compute_expected_audits(
        ordered
    )


def test_long_conversation_is_assembled_in_bounded_chunks(spark, encoding):
    ordered = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(3000)
    ]
    chunks = assemble_conversations(
        flatten_turns(create_local_dataframe(spark, ordered, TURNS_SCHEMA), encoding),
        turns_per_piece=100,
    )
    assert collect_sorted_rows(chunks, "piece", "n_turns") == [
        (chunk_id, 100) for chunk_id in range(30)
    ]
    assert collect_sorted_rows(
        audit_conversations(chunks), *AUDIT_COLUMNS
    ) == compute_expected_audits(ordered)


def test_long_conversation_is_shuffled_to_one_partition_only_for_digest(
    spark, many_tasks, encoding
):
    ordered = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id in (None, 1)
        for turn in range(1500)
    ]
    audits = format_and_audit_conversations(
        create_local_dataframe(spark, reversed(ordered), TURNS_SCHEMA), encoding
    )
    plan = re.sub(r"#\d+L?", "", audits._jdf.queryExecution().executedPlan().toString())
    assert re.findall(r"hashpartitioning\((.*?), \d+\)", plan) == [
        "conv_id",
        "conv_id, piece",
    ]
    assert (
        plan.index("Exchange")
        < plan.index("collect_list")
        < plan.index("Window")
        < plan.rindex("Exchange")
    )
    assert collect_sorted_rows(audits, *AUDIT_COLUMNS) == compute_expected_audits(
        ordered
    )


def test_chunks_stay_bounded_with_duplicate_or_null_turn_numbers(spark, encoding):
    ordered = [
        (1, turn, "assistant", f"text {n // 2:03d}")
        for turn in (7, None)
        for n in range(250)
    ]
    turns = create_local_dataframe(spark, reversed(ordered), TURNS_SCHEMA)
    chunks = assemble_conversations(flatten_turns(turns, encoding), turns_per_piece=100)
    assert collect_sorted_rows(chunks, "overflow", "n_turns") == sorted(
        [(0, 100), (1, 100), (2, 50)] * 2
    )
    assert collect_sorted_rows(
        audit_conversations(chunks), *AUDIT_COLUMNS
    ) == compute_expected_audits(ordered)
