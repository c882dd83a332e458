"""Utilities for passing text to NumPy in size-bounded batches and tokenizing it."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

# Intermediate arrays are tens of times larger than their batch. A text over this limit gets its own batch.
BATCH_BYTES = 1 << 20
BATCH_ROWS = 4096

# Lookup tables for word bytes: either anything but ASCII whitespace, or letters, digits and non-ASCII bytes.
NON_SPACE = np.array([chr(byte) not in string.whitespace for byte in range(256)])
ALPHANUMERIC = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in a contiguous UTF-8 buffer, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def binaries(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def strings(self) -> pa.Array:
        return self.binaries().view(pa.string())

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened code points of all texts and the per-text offsets into them."""
        code_points = np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")
        return code_points, lengths_to_offsets(
            pc.utf8_length(self.strings()).to_numpy()
        )

    def words(self, is_word_byte: np.ndarray) -> Words:
        """Tokenize into maximal runs of the bytes flagged by `is_word_byte`, lowercasing ASCII letters."""
        word_mask = is_word_byte.take(self.data)
        follows_word_byte = np.concatenate([[False], word_mask])
        follows_word_byte[self.offsets] = False
        is_word_start = word_mask & ~follows_word_byte[:-1]
        word_bytes = self.data[word_mask]
        words = TextBatch(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes)),
        )
        return Words(
            pc.ascii_lower(words.strings()),
            np.searchsorted(np.flatnonzero(is_word_start), self.offsets),
        )


@dataclass(frozen=True)
class Words:
    """The words of a batch in order, where the words of text i are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.values))

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Sanitize text for batching by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few times `BATCH_BYTES`, unless the session already sets a limit.

    Spark defaults to 64 MB, and both the JVM and Python hold several copies of each batch off-heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(4 * BATCH_BYTES)))


def batch_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices that split rows of the given sizes into consecutive batches."""
    end_offsets, start = np.cumsum(row_sizes), 0
    while start < len(row_sizes):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                end_offsets[start] - row_sizes[start] + BATCH_BYTES,
                "right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def text_batches(texts: pa.Array, *extra_arrays: pa.Array) -> Iterator[tuple]:
    """Split `texts` into batches, yielding each `TextBatch` with the matching slices of `extra_arrays`."""
    for row_slice in batch_slices(pc.binary_length(texts).to_numpy()):
        yield TextBatch.of(texts[row_slice]), *(
            array[row_slice] for array in extra_arrays
        )


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_columns: Column | str,
) -> Column:
    """Apply `func(batch, *extra_columns)` as an Arrow UDF. It must return one value per text in the `TextBatch`."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for args in text_batches(*array.flatten()):
                yield func(*args)

    # Marked non-deterministic only to stop the optimizer from re-evaluating the UDF in downstream filters.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.struct(to_valid_utf8(text), *extra_columns)
    )


def merge_partial_counts(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 32 * BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Sum a task's partial counts grouped by the first column, buffering about `max_bytes` at a time."""
    buffer, buffered_bytes = [], 0
    for batch in chain(batches, [None]):
        if buffer and (batch is None or buffered_bytes >= max_bytes):
            key, *count_columns = column_names = buffer[0].schema.names
            grouped = pa.Table.from_batches(buffer).group_by(key, use_threads=False)
            yield from grouped.aggregate(
                [(name, "sum") for name in count_columns]
            ).rename_columns(column_names).to_batches()
            buffer, buffered_bytes = [], 0
        if batch:
            buffer.append(batch)
            buffered_bytes += batch.nbytes


def arrow_type(spark_type: str) -> pa.DataType:
    """Convert a Spark DDL type string to the Arrow type a task must return."""
    return to_arrow_type(DataType.fromDDL(spark_type))


def all_characters() -> pa.Array:
    """Return one string per Unicode code point for building lookup tables. Surrogates become question marks."""
    text = "".join(map(chr, range(sys.maxunicode + 1)))
    data = np.frombuffer(text.encode(errors="replace"), np.uint8)
    return TextBatch(data, np.append(character_starts(data), len(data))).strings()


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point in a UTF-8 buffer."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def xxhash64(values: Iterable[bytes]) -> np.ndarray:
    """Return hashes matching Spark's `xxhash64` for the same bytes or strings, as unsigned integers."""
    return np.fromiter(
        map(xxh64_intdigest, values, repeat(_SPARK_HASH_SEED)), np.uint64
    )


def as_bytes(values: pa.Array) -> np.ndarray:
    """Convert a string or binary Arrow array to a NumPy array of Python `bytes`."""
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    return np.unique(keys, return_counts=True)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
