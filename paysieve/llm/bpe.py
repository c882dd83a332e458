"""Byte-level BPE column functions that use a pretrained vocabulary and produce the same token ids as tiktoken.

`pretokenizer` splits each batch into pieces. Each distinct piece is encoded once and cached, and
the token ids of all texts are then gathered with vectorized operations. No shuffle is required.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    TextBatch,
    as_bytes,
    batch_slices,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
)
from paysieve.llm.pretokenizer import build_pretokenizer
from paysieve.llm.vocabularies import read_ranks, vocabulary_path

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_MAX_CACHED_PIECE_LENGTH = 64


class BytePairEncoding:
    """A BPE tokenizer loaded from a ranks file. Special tokens are not recognized and are encoded as ordinary text.

    Each task caches the token ids of up to `cached_pieces` pieces.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, cached_pieces: int = 400_000
    ) -> None:
        ranks = read_ranks(path or vocabulary_path(DEFAULT_RANKS_FILE))
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._tokens = spark.sparkContext.broadcast(tokens)
        self._pretokenizer = build_pretokenizer()
        self._cached_pieces = cached_pieces
        self._cache: dict[bytes, bytes] = {}

    def encode(self, text: Column | str = "text") -> Column:
        """Encode a text as a struct of `token_ids` and `token_offsets`, the UTF-8 byte offset of each token.

        Null or empty text produces no tokens.
        """
        return map_texts(
            self.encode_batch, "token_ids array<int>, token_offsets array<int>", text
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null decodes to empty bytes; an out-of-range id raises an error."""

        def decode_arrays(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in arrays:
                for row_slice in batch_slices(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                ):
                    yield self.decode_batch(id_lists[row_slice]).binaries()

        return F.arrow_udf(decode_arrays, "binary")(token_ids)

    def encode_batch(self, batch: TextBatch) -> pa.StructArray:
        """Encode a batch of texts inside a task. See `encode`."""
        pieces = self._pretokenizer.pieces(batch)
        dict_encoded = pieces.binaries().dictionary_encode()
        packed = TextBatch.of(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        ids = packed.data.view(np.int32)
        row_offsets = (
            packed.offsets[np.searchsorted(pieces.offsets, batch.offsets)]
            // ids.itemsize
        )
        token_offsets = lengths_to_offsets(
            pc.binary_length(self._tokens.value).take(ids).to_numpy()
        )[:-1]
        token_offsets -= np.repeat(batch.offsets[:-1], np.diff(row_offsets))
        return to_struct_array(
            token_ids=to_list_array(row_offsets, ids),
            token_offsets=to_list_array(row_offsets, token_offsets.astype(np.int32)),
        )

    def decode_batch(self, token_ids: pa.Array) -> TextBatch:
        """Decode a batch of token id lists inside a task. See `decode`."""
        tokens = TextBatch.of(self._tokens.value.take(token_ids.flatten()))
        return TextBatch(
            tokens.data,
            tokens.offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed into bytes as 32-bit integers."""
        if len(self._cache) > self._cached_pieces:
            # Keep the oldest entries, since a task tends to see the frequent pieces first.
            self._cache = dict(islice(self._cache.items(), self._cached_pieces // 2))
        cache = self._cache
        ranks = self._ranks.value
        packed = []
        for piece in as_bytes(pieces):
            ids = cache.get(piece)
            if ids is None:
                ids = array("i", merge_pairs(piece, ranks)).tobytes()
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                    cache[piece] = ids
            packed.append(ids)
        return pa.array(packed, pa.binary())


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return a piece's token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Uses a linked list of parts and a heap of candidate merges, so very long pieces take O(n log n) time.
    """
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def tokenize(documents: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Encode every document, then decode it so that the round trip can be audited.

    Returns `doc_id`, `n_tokens`, the SHA-256 digests `ids_sha256` (of the ids as little-endian 32-bit integers)
    and `decoded_sha256`, and the fields of `BytePairEncoding.encode`. Null text is treated as empty.
    """

    def compute_digests(batch: TextBatch) -> pa.Array:
        return pa.array(
            [hashlib.sha256(value).hexdigest() for value in as_bytes(batch.binaries())],
            pa.string(),
        )

    def round_trip(batch: TextBatch) -> pa.Array:
        ids, token_offsets = encoding.encode_batch(batch).flatten()
        row_offsets = ids.offsets.to_numpy().astype(np.int64)
        flat_ids = ids.values.to_numpy().astype("<u4")
        return to_struct_array(
            n_tokens=np.diff(row_offsets),
            ids_sha256=compute_digests(
                TextBatch(flat_ids.view(np.uint8), row_offsets * flat_ids.itemsize)
            ),
            decoded_sha256=compute_digests(encoding.decode_batch(ids)),
            token_ids=ids,
            token_offsets=token_offsets,
        )

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string, token_ids array<int>, token_offsets array<int>"
    return documents.select(
        "doc_id", map_texts(round_trip, schema, "text").alias("coded")
    ).select("doc_id", "coded.*")
