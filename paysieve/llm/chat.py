"""Format multimodal conversations (text, images, audio and documents) as training sequences.

Each turn is flattened independently by `chat_template.TurnVisitor`, and Spark then concatenates the
turns. Long conversations are split into pieces that are assembled by separate tasks.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    BATCH_ROWS,
    TextBatch,
    arrow_type,
    map_texts,
    text_batches,
    to_valid_utf8,
)
from paysieve.llm.bpe import BytePairEncoding
from paysieve.llm.chat_template import (
    AttachmentCosts,
    TurnVisitor,
    escape,
    parse_turns,
    unescape,
)

_MARKERS_PER_TURN = 3
_FLATTENED_TURN_SCHEMA = """formatted string, loss_spans array<struct<start: int, end: int>>,
    attachments array<struct<type: string, uri: string, position: int, n_tokens: bigint>>, n_tokens bigint"""
_AUDIT_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_tokens bigint, n_attachments bigint"""


def text_parts(text: Column | str = "text") -> Column:
    """Build the parts array for a text-only turn."""
    return F.array(
        F.struct(F.lit("text").alias("type"), to_valid_utf8(text).alias("text"))
    )


def flatten_turns(
    turns: DataFrame,
    encoding: BytePairEncoding,
    parts: Column | str | None = None,
    costs: AttachmentCosts = AttachmentCosts(),
    learned_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Apply the chat template to each row of `conv_id`, `turn`, `role` and `parts` (default: the `text` column).

    Returns each turn's `formatted` text, the `loss_spans` covering its text if its role is in `learned_roles`,
    its `attachments` in placeholder order, and `n_tokens` including attachment tokens. Null roles, texts
    and parts are treated as empty.
    """
    flatten = partial(
        _flatten_batch,
        encoding,
        costs,
        frozenset(learned_roles),
        arrow_type(_FLATTENED_TURN_SCHEMA),
    )
    flattened_col = map_texts(
        flatten,
        _FLATTENED_TURN_SCHEMA,
        "role",
        text_parts() if parts is None else parts,
    )
    return turns.select("conv_id", "turn", flattened_col.alias("flat")).select(
        "conv_id", "turn", "flat.*"
    )


def assemble_conversations(
    flattened_turns: DataFrame, turns_per_piece: int = 256
) -> DataFrame:
    """Aggregate the output of `flatten_turns` into one row per `conv_id`, `piece` and `overflow`, with `n_turns`.

    Piece n starts at turn number n * `turns_per_piece`. Null turn numbers come last, in a null piece, and
    null ids are grouped as one conversation. Duplicate turns are kept, and ties on turn number are broken by content.
    Each row holds at most `turns_per_piece` turns; any excess goes into rows with `overflow` 1, 2 and so on.
    """
    piece_window = Window.partitionBy("conv_id", "piece").orderBy(
        "turn", "formatted", "attachments"
    )
    chunked_turns = flattened_turns.withColumn(
        "piece", F.floor(F.col("turn") / turns_per_piece)
    )
    chunked_turns = chunked_turns.withColumn(
        "overflow", F.floor((F.row_number().over(piece_window) - 1) / turns_per_piece)
    )
    turn_struct = F.struct(
        "turn",
        "formatted",
        "loss_spans",
        "attachments",
        F.length("formatted").alias("n_chars"),
    )
    pieces = chunked_turns.groupBy("conv_id", "piece", "overflow").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        F.count("*").alias("n_turns"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return pieces.select(
        "conv_id",
        "piece",
        "overflow",
        "n_turns",
        F.array_join("turns.formatted", "").alias("formatted"),
        _rebase_offsets("loss_spans", "start", "end"),
        _rebase_offsets("attachments", "position"),
        "n_tokens",
    )


def audit_conversations(pieces: DataFrame) -> DataFrame:
    """Parse the output of `assemble_conversations` and compute audit metrics for each conversation.

    `turns_sha256` hashes each turn's role and content, each followed by a newline. `loss_chars` and
    `loss_sha256` describe the unescaped text in the loss spans. Digests must be computed sequentially, so all
    pieces of a conversation stream through one task, which holds only one batch in memory at a time.
    """
    schema = (
        f"conv_id {pieces.schema['conv_id'].dataType.simpleString()}, {_AUDIT_SCHEMA}"
    )
    sorted_pieces = pieces.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("piece"), "overflow"
    )
    return sorted_pieces.mapInArrow(
        partial(_audit_batches, pa.schema(arrow_type(schema))), schema
    )


def format_and_audit_conversations(
    turns: DataFrame, encoding: BytePairEncoding
) -> DataFrame:
    """Flatten, assemble and audit text-only turns. Only the audit processes a whole conversation in one task."""
    return audit_conversations(assemble_conversations(flatten_turns(turns, encoding)))


def _rebase_offsets(array_field: str, *offset_fields: str) -> Column:
    """Concatenate `array_field` across all `turns`, making its `offset_fields` relative to the start of the piece."""

    def rebase_turn(turn: Column, index: Column) -> Column:
        turn_offset = F.aggregate(
            F.slice("turns.n_chars", 1, index),
            F.lit(0),
            lambda acc, length: acc + length,
        )

        def shift_offsets(item: Column) -> Column:
            result = item
            for field in offset_fields:
                result = result.withField(field, item[field] + turn_offset)
            return result

        return F.transform(turn[array_field], shift_offsets)

    return F.flatten(F.transform("turns", rebase_turn)).alias(array_field)


def _flatten_batch(
    encoding: BytePairEncoding,
    costs: AttachmentCosts,
    learned_roles: frozenset[str],
    result_type: pa.DataType,
    roles: TextBatch,
    parts: pa.Array,
) -> pa.Array:
    turns, texts, turn_offsets = [], [], []
    for role, turn_parts in zip(roles.strings().to_pylist(), parts.to_pylist()):
        visitor = TurnVisitor(role, costs)
        for part in filter(None, turn_parts or ()):
            visitor.visit(part)
        formatted = visitor.finish()
        turn_offsets.append(len(texts))
        texts += [
            escape(role),
            *(formatted[start:end] for start, end in visitor.text_spans),
        ]
        turns.append(
            {
                "formatted": formatted,
                "loss_spans": visitor.text_spans if role in learned_roles else [],
                "attachments": visitor.attachments,
                "n_tokens": _MARKERS_PER_TURN
                + sum(map(itemgetter("n_tokens"), visitor.attachments)),
            }
        )
    encoded = (
        encoding.encode_batch(batch).field("token_ids")
        for (batch,) in text_batches(pa.array(texts))
    )
    text_token_counts = np.add.reduceat(
        np.concatenate([ids.value_lengths() for ids in encoded]), turn_offsets
    )
    for turn, n_tokens in zip(turns, text_token_counts.tolist()):
        turn["n_tokens"] += n_tokens
    return pa.array(turns, result_type)


def _audit_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    summaries = (
        {"conv_id": conv_id, **_summarize_conversation(group)}
        for conv_id, group in groupby(pieces, itemgetter("conv_id"))
    )
    for rows in batched(summaries, BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _summarize_conversation(pieces: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for piece in pieces:
        formatted = piece["formatted"]
        parsed_turns = [
            f"{role}\n{content}\n" for role, content in parse_turns(formatted)
        ]
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]])
            for span in piece["loss_spans"]
        )
        turns_hash.update("".join(parsed_turns).encode())
        loss_hash.update(loss_text.encode())
        totals.update(
            n_turns=len(parsed_turns),
            loss_chars=len(loss_text),
            formatted_chars=len(formatted),
        )
        totals.update(
            n_tokens=piece["n_tokens"], n_attachments=len(piece["attachments"])
        )
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
