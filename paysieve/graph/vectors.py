"""Encode sparse vectors as table rows and aggregate them into NumPy matrices.

Vectors are serialized as binary, so Spark can shuffle and store them without per-element work. `positions` is a bitmap.
Path counts and their ratios repeat often, so entries are dictionary-encoded as distinct `values` and one-byte `codes`.
Vectors with the same destination are shuffled as one batch, with each field compressed across the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VECTOR_BATCH_SCHEMA = (
    "keys binary, positions binary, codes binary, values binary, size bigint"
)

_VALUE_DTYPE = np.dtype("<f8")
# Each run of up to this many vector entries has its own dictionary, so a code always fits in one byte.
_MAX_RUN_LENGTH = 256
# Each batch field is prefixed with its uncompressed length. Short fields gain nothing from compression and are stored raw.
_LENGTH_BYTES = 4
_COMPRESSION_THRESHOLD_BYTES = 48


def encode_sparse_vectors(keys: np.ndarray, matrix: np.ndarray) -> pa.Table:
    """Losslessly encode each matrix row as a sparse vector, skipping all-zero rows."""
    mask = matrix != 0
    entries = matrix.take(np.flatnonzero(mask)).astype(_VALUE_DTYPE, copy=False)
    is_nonzero_row = mask.any(axis=1)
    bitmaps = np.packbits(mask[is_nonzero_row], axis=1)
    offsets, run_starts, run_sizes = _run_bounds(bitmaps)

    run_keys = np.repeat(np.arange(len(run_starts)) * len(entries), run_sizes)
    value_indices = _factorize(run_keys + _factorize(entries))
    values = np.empty(value_indices.max(initial=-1) + 1, _VALUE_DTYPE)
    values[value_indices] = entries
    codes = (value_indices - np.repeat(value_indices[run_starts], run_sizes)).astype(
        np.uint8
    )
    return pa.table(
        {
            "key": keys[is_nonzero_row],
            "positions": _to_binary_array(
                bitmaps.ravel(), np.arange(len(bitmaps) + 1) * bitmaps.shape[1]
            ),
            "codes": _to_binary_array(codes, offsets),
            "values": _to_binary_array(
                values, np.append(value_indices[offsets[:-1]], len(values))
            ),
        }
    )


def sum_by_receiver(
    vectors: pa.Table,
    senders: np.ndarray,
    receivers: np.ndarray,
    target_keys: np.ndarray,
    width: int,
) -> np.ndarray:
    """Add the vector keyed by `senders[i]` to the total for `receivers[i]`, returning one row per receiver in `target_keys`."""
    vector_indices = pc.index_in(senders, vectors["key"])
    row_indices = pc.index_in(receivers, pa.array(target_keys))
    index_pairs = (
        pa.table({"taken": vector_indices, "row": row_indices})
        .drop_null()
        .sort_by("row")
    )
    messages = vectors.select(["positions", "codes", "values"]).take(
        index_pairs["taken"]
    )
    bitmaps = _bits(messages, width)
    totals = np.bincount(
        _flat_indices(bitmaps, index_pairs["row"], width),
        _decode_values(messages, bitmaps),
        len(target_keys) * width,
    )
    return totals.astype(float, copy=False).reshape(len(target_keys), width)


def nonzero_mask(vectors: pa.Table, target_keys: np.ndarray, width: int) -> np.ndarray:
    """Return one boolean row per target key, true wherever any of its vectors is nonzero."""
    row_indices = pc.index_in(vectors["key"], pa.array(target_keys))
    bitmaps = _bits(vectors.select(["positions"]).filter(row_indices.is_valid()), width)
    packed_mask = np.zeros((len(target_keys), bitmaps.shape[1]), np.uint8)
    np.bitwise_or.at(packed_mask, row_indices.drop_null().to_numpy(), bitmaps)
    return np.unpackbits(packed_mask, axis=1, count=width).view(bool)


def to_vector_batches(vectors: pa.Table, batch_offsets: np.ndarray) -> pa.Table:
    """Pack the vectors between each pair of consecutive `batch_offsets` into one row, with the vector count in `size`."""
    parts = {
        "keys": _to_binary_array(
            vectors["key"].to_numpy().astype(np.int64), batch_offsets
        )
    }
    for name in ("positions", "codes", "values"):
        byte_offsets = np.append(0, pc.binary_length(vectors[name]).to_numpy().cumsum())
        parts[name] = _to_binary_array(
            _from_binary_array(vectors[name], np.dtype(np.uint8)),
            byte_offsets[batch_offsets],
        )
    return pa.table(
        {name: _compress_parts(part.to_pylist()) for name, part in parts.items()}
        | {"size": np.diff(batch_offsets)}
    )


def from_vector_batches(batches: pa.Table) -> pa.Table:
    """Unpack one or more batches into vectors. If `values` contains nulls, only keys and positions are restored."""
    keys = _decompress_parts(batches["keys"], np.dtype(np.int64))
    bitmaps = _decompress_parts(batches["positions"], np.dtype(np.uint8)).reshape(
        len(keys), -1
    )
    codes = values = pa.nulls(len(keys), pa.binary())
    if not batches["values"].null_count:
        flat_codes, (offsets, run_starts, _) = _decompress_parts(
            batches["codes"], np.dtype(np.uint8)
        ), _run_bounds(bitmaps)
        value_offsets = np.append(
            0, _dictionary_sizes(flat_codes, run_starts).cumsum()
        )[np.searchsorted(run_starts, offsets)]
        codes = _to_binary_array(flat_codes, offsets)
        values = _to_binary_array(
            _decompress_parts(batches["values"], _VALUE_DTYPE), value_offsets
        )
    positions = _to_binary_array(
        bitmaps.ravel(), np.arange(len(bitmaps) + 1) * bitmaps.shape[1]
    )
    return pa.table(
        {"key": keys, "positions": positions, "codes": codes, "values": values}
    )


def _compress_parts(parts: Iterable[bytes]) -> pa.Array:
    codec = pa.Codec("zstd")

    def compress(part: bytes) -> bytes:
        payload = (
            codec.compress(part, asbytes=True)
            if len(part) > _COMPRESSION_THRESHOLD_BYTES
            else part
        )
        return len(part).to_bytes(_LENGTH_BYTES) + payload

    return pa.array(map(compress, parts), pa.binary())


def _decompress_parts(parts: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    codec = pa.Codec("zstd")

    def decompress(part: bytes) -> bytes:
        size = int.from_bytes(part[:_LENGTH_BYTES])
        payload = part[_LENGTH_BYTES:]
        return (
            codec.decompress(payload, size, asbytes=True)
            if size > _COMPRESSION_THRESHOLD_BYTES
            else payload
        )

    return np.frombuffer(b"".join(map(decompress, parts.to_pylist())), dtype)


def _dictionary_sizes(codes: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return the number of dictionary values in each run."""
    return np.maximum.reduceat(codes, run_starts).astype(np.int64) + 1


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def _count_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _run_bounds(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector offsets, run starts and run sizes within the flattened entries of all vectors."""
    lengths = _count_set_bits(bitmaps)
    offsets = np.append(0, lengths.cumsum())
    run_counts = -(-lengths // _MAX_RUN_LENGTH)
    run_starts = np.repeat(
        offsets[:-1] - _MAX_RUN_LENGTH * (run_counts.cumsum() - run_counts), run_counts
    ) + _MAX_RUN_LENGTH * np.arange(run_counts.sum())
    return offsets, run_starts, np.diff(run_starts, append=offsets[-1])


def _decode_values(vectors: pa.Table, bitmaps: np.ndarray) -> np.ndarray:
    codes, (_, run_starts, run_sizes) = _from_binary_array(
        vectors["codes"], np.dtype(np.uint8)
    ), _run_bounds(bitmaps)
    dictionary_sizes = _dictionary_sizes(codes, run_starts)
    return _from_binary_array(vectors["values"], _VALUE_DTYPE).take(
        np.repeat(dictionary_sizes.cumsum() - dictionary_sizes, run_sizes) + codes
    )


def _bits(vectors: pa.Table, width: int) -> np.ndarray:
    return _from_binary_array(vectors["positions"], np.dtype(np.uint8)).reshape(
        len(vectors), -(-width // 8)
    )


def _flat_indices(
    bitmaps: np.ndarray, row_indices: pa.ChunkedArray, width: int
) -> np.ndarray:
    indices = np.flatnonzero(np.unpackbits(bitmaps, axis=1, count=width).view(bool))
    indices += np.repeat(
        (row_indices.to_numpy() - np.arange(len(bitmaps))) * width,
        _count_set_bits(bitmaps),
    )
    return indices


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _from_binary_array(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    concatenated = pa.concat_arrays([pa.array([], column.type), *column.chunks])
    return np.frombuffer(
        concatenated.buffers()[2],
        dtype,
        concatenated.total_values_length // dtype.itemsize,
    )
