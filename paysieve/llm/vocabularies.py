"""Readers for pretrained tokenizer vocabularies. Files are read on the driver, not on executors."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path to a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return str(Path(directory, file_name))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_piece_probabilities(path: str) -> dict[bytes, float]:
    """Read each piece's probability from a SentencePiece model, replacing the word-start marker with a space.

    Unigram scores are log probabilities. BPE scores are negated merge ranks, converted to probabilities using
    Zipf's law. Every byte is added as a fallback piece with the minimum weight, so any text can be encoded.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(piece_ids))
    scores_are_ranks = np.array_equal(scores, scores.round())
    weights = (
        1 / (1 + np.minimum(-scores, len(piece_ids)))
        if scores_are_ranks
        else np.exp(scores)
    )
    total_weight = weights.sum() + 256 * weights.min()
    probabilities = defaultdict(
        float, {bytes([byte]): weights.min() / total_weight for byte in range(256)}
    )
    for piece, weight in zip(model.id_to_piece(piece_ids), weights):
        probabilities[piece.replace("\u2581", " ").encode()] += weight / total_weight
    return dict(probabilities)
