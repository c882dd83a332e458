"""Near-duplicate detection with SimHash (Charikar, 2002), using the popcounts of fingerprint segments.

Each fingerprint maps to a point with one axis per segment, whose coordinate is that segment's popcount.
Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints.

Candidate pairs come from a grid-based range join. With the axes assigned round-robin to blocks, two points
within distance d differ in at most d blocks, and so share a unit cell of the grid that excludes those blocks.
There is one grid for each combination of d blocks. Within a cell, pairs are filtered by Manhattan distance
and then verified by Hamming distance, so the join has no false negatives or false positives.

Fingerprints are deduplicated before the join. To handle skew, oversized cells are split into tiles that are
distributed across tasks, and each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.graph.components import connected_components, find_component_roots
from paysieve.llm.batches import NON_SPACE, TextBatch, map_texts, xxhash64
from paysieve.llm.joins import document_key, with_findings
from paysieve.operators.joins import join_lookup
from paysieve.scratch import Workspace, materialize, materialize_with_metrics

FINGERPRINT_BITS = 64

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class GridJoinSettings:
    """Settings for the fingerprint similarity join. Only `max_distance` affects the result."""

    max_distance: int = 4
    # 1, 2, 4 or 8. Shorter segments preserve more of the fingerprint, and so produce sparser cells.
    segment_bits: int = 2
    # More and finer grids are used when the expected number of unrelated fingerprints per cell exceeds this.
    cell_size: int = 128
    # Larger cells are split into chunks of this size. A tile is a pair of chunks.
    chunk_size: int = 512

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (1, 2, 4, 8)
            or not 0 <= self.max_distance < self.axes
        ):
            raise ValueError(
                "Segments must have 1, 2, 4 or 8 bits, and there must be more of them than max_distance."
            )

    @property
    def axes(self) -> int:
        return FINGERPRINT_BITS // self.segment_bits

    def points(self, fingerprints: np.ndarray) -> np.ndarray:
        """Encode each segment's popcount in unary, so that XOR and popcount give the Manhattan distance."""
        popcounts = _BITS_OF_BYTE.reshape(256, -1, self.segment_bits).sum(
            axis=2, keepdims=True
        )
        unary_lookup = np.packbits(
            (np.arange(self.segment_bits) < popcounts).ravel(), bitorder="little"
        )
        return unary_lookup.take(fingerprints.view(np.uint8)).view(fingerprints.dtype)

    def grids(self, fingerprint_count: int) -> list[int]:
        """Return one signed bitmask per grid, selecting the bits of a point that determine its cell."""
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        for num_blocks in range(min(self.max_distance + 2, self.axes), self.axes + 1):
            if (
                fingerprint_count
                * collision_prob ** (self.axes * (1 - self.max_distance / num_blocks))
                <= self.cell_size
            ):
                break
        bit_to_block = np.arange(FINGERPRINT_BITS) // self.segment_bits % num_blocks
        masks = [
            ~np.isin(bit_to_block, excluded)
            for excluded in combinations(range(num_blocks), self.max_distance)
        ]
        return np.packbits(masks, bitorder="little").view(np.int64).tolist()


def simhash(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has a fingerprint of zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    join: GridJoinSettings = GridJoinSettings(),
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the lowest id in its connected component).

    Texts with no words are duplicates of each other. `component_id` is null only if all ids in the component are.
    """
    canonical_keys = _with_canonical_keys(documents, shingle_words, join)
    return canonical_keys.select(
        "key.doc_id", "fingerprint", F.col("original.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    join: GridJoinSettings = GridJoinSettings(),
) -> DataFrame:
    """Keep exactly one row with the lowest id per `find_near_duplicates` component, even if that row is duplicated."""
    key_counts = (
        _with_canonical_keys(documents, shingle_words, join)
        .groupBy("key", "original")
        .count()
    )
    flagged_keys = key_counts.withColumn("stays", F.col("key") == F.col("original"))
    duplicate_keys = flagged_keys.filter(~F.col("stays") | (F.col("count") > 1)).select(
        "key", "stays", "original"
    )
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys, repeated=F.count_if("stays")
    )
    flagged_docs = with_findings(documents, duplicate_keys)
    deduplicated = flagged_docs.filter(F.isnull("stays")).select("document")
    if metrics["repeated"]:
        canonical_doc = F.min_by("document", F.to_json("document")).alias("document")
        deduplicated = deduplicated.union(
            flagged_docs.filter("stays")
            .groupBy("original")
            .agg(canonical_doc)
            .select("document")
        )
    return deduplicated.select("document.*")


def link_fingerprints(
    fingerprints: DataFrame, join: GridJoinSettings = GridJoinSettings()
) -> DataFrame:
    """Return edges (`src`, `dst`) that give the same connected components as all pairs within `max_distance`.

    The input must be materialized and have distinct `fingerprint` values.
    """

    @F.arrow_udf("bigint")
    def encode_point(values: pa.Array) -> pa.Array:
        return pa.array(join.points(values.to_numpy()))

    points, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint", encode_point("fingerprint").alias("point")),
        count=F.count("*"),
    )
    masks = F.array(
        *[F.lit(mask).cast("bigint") for mask in join.grids(metrics["count"])]
    )
    cells = points.withColumn("grid", F.explode(masks)).select(
        "fingerprint",
        F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid"))).alias("cell"),
    )
    tiles = (
        assign_tiles(cells, join.chunk_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_link_tiles, join), "src bigint, dst bigint"
    ).distinct()


def _with_canonical_keys(
    documents: DataFrame, shingle_words: int, join: GridJoinSettings
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the lowest key in its component as `original`."""

    def min_key(key_col: str) -> Column:
        return F.min_by(
            key_col, F.struct(F.isnull(f"{key_col}.doc_id"), key_col)
        ).alias("original")

    doc_fingerprints = materialize(
        documents.select(
            document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    with Workspace(documents.sparkSession) as workspace:
        distinct = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(
                min_key("key"), F.count("*").alias("copies")
            )
        )
        labels = connected_components(
            materialize(link_fingerprints(distinct, join))
        ).toDF("fingerprint", "label")
        duplicates = distinct.join(labels, "fingerprint", "left").filter(
            F.isnotnull("label") | (F.col("copies") > 1)
        )
        members = materialize(
            duplicates.withColumn("label", F.coalesce("label", "fingerprint"))
        )
        component_keys = materialize(members.groupBy("label").agg(min_key("original")))
        canonical_keys = join_lookup(
            members.select("fingerprint", "label"),
            component_keys,
            ["label"],
            spread="fingerprint",
        )
        canonical_keys = workspace.keep(canonical_keys.drop("label"))
    joined = join_lookup(
        doc_fingerprints, canonical_keys, ["fingerprint"], spread="key"
    )
    return joined.withColumn("original", F.coalesce("original", "key"))


def assign_tiles(cells: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate fingerprints across tiles of bounded size, so that every pair in a cell shares a tile."""
    chunk_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / chunk_size).alias("chunks")
    )
    skewed_cells = materialize(chunk_counts.filter(F.col("chunks") > 2))
    num_chunks = F.coalesce("chunks", F.lit(2))
    chunk_a = F.pmod(F.xxhash64("fingerprint"), num_chunks)
    replicated = join_lookup(
        cells, skewed_cells, ["cell"], spread="fingerprint"
    ).withColumn("step", F.explode(F.sequence(F.lit(1), num_chunks - 1)))
    chunk_b = (chunk_a + F.col("step")) % num_chunks
    return replicated.select(
        "fingerprint",
        F.xxhash64(
            "cell", F.least(chunk_a, chunk_b), F.greatest(chunk_a, chunk_b)
        ).alias("tile"),
    )


def _link_tiles(
    join: GridJoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile. Tiles can span batches, so each batch's last tile is carried over."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        in_last_tile = tiles == tiles[-1:]
        tiles = np.concatenate([tiles[in_last_tile], batch["tile"]])
        fingerprints = np.concatenate(
            [fingerprints[in_last_tile], batch["fingerprint"]]
        )
        roots = fingerprints[
            _find_tile_components(join, tiles, fingerprints.view(np.uint64))
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch(
            {"src": roots[is_non_root], "dst": fingerprints[is_non_root]}
        )


def _find_tile_components(
    join: GridJoinSettings, tiles: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Map each row to a row index of the lowest fingerprint in its component. Iteration n compares rows n apart."""
    _, first_indices, labels = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    points = join.points(fingerprints)
    indices = np.arange(len(tiles))
    offset = 0
    edges = []
    num_pending = 0
    remaining_in_tile = np.searchsorted(tiles, tiles, "right") - indices - 1
    while indices.size:
        offset += 1
        indices = indices[remaining_in_tile[indices] >= offset]
        candidates = indices[
            np.bitwise_count(points[indices] ^ points[indices + offset])
            <= join.max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= join.max_distance
        ]
        matches = matches[labels[matches] != labels[matches + offset]]
        edges.append(np.stack([labels[matches], labels[matches + offset]]))
        num_pending += len(matches)
        if num_pending > len(tiles) or not indices.size:
            labels = find_component_roots(np.hstack(edges), len(first_indices))[labels]
            edges = []
            num_pending = 0
    return first_indices[labels]


def _compute_fingerprints(shingle_words: int, batch: TextBatch) -> pa.Array:
    words = batch.words(NON_SPACE)
    text_indices = words.owners()
    lengths = np.minimum(words.counts(), shingle_words)[text_indices]
    starts = np.flatnonzero(words.remaining() >= lengths)
    delimited = TextBatch.of(pc.binary_join_element_wise(words.values, "", " "))
    shingle_slices = map(
        slice,
        delimited.offsets[starts].tolist(),
        (delimited.offsets[starts + lengths[starts]] - 1).tolist(),
    )
    hashes, text_indices = (
        xxhash64(map(delimited.data.tobytes().__getitem__, shingle_slices)),
        text_indices[starts],
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(batch) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, hashes.itemsize).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(batch))[:, None]
    )
    return pa.array(np.packbits(majority, bitorder="little").view(np.int64))
