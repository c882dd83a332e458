"""Sparse-vector message passing over an undirected graph partitioned into blocks.

Nodes are hash-partitioned into blocks. The edges between a node and its lower-degree neighbours in one block form
a bundle, with a port at either end (the hybrid cut of Chen, Shi, Chen and Chen, 2015). A port sends the sum of
its nodes' vectors and forwards incoming vectors to each of them. A hub therefore exchanges one vector per block
regardless of its degree, and one step over all edges takes a single shuffle. Low-degree nodes are co-located
with other spokes of their smallest hub to reduce the number of bundles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from paysieve.graph.links import with_endpoint_values
from paysieve.graph.vectors import (
    VECTOR_BATCH_SCHEMA,
    from_vector_batches,
    encode_sparse_vectors,
    to_vector_batches,
)
from paysieve.operators.joins import is_small, join_lookup
from paysieve.scratch import materialize, materialize_with_metrics
from paysieve.session import get_shuffle_partitions, create_local_dataframe

# Use all shuffle partitions only if each task gets at least this many edges.
_MIN_EDGES_PER_TASK = 4_000
_NO_BLOCK = -1
# Spokes with at most _SMALL_HUB_COUNT hubs are placed in groups; a block fits at least _GROUPS_PER_BLOCK groups.
_SMALL_HUB_COUNT = 8
_GROUPS_PER_BLOCK = 32


class Block(NamedTuple):
    """A graph partition. Route i connects node `ids[i]` to port `ports[i]`, whose peer is in block `peers[i]`."""

    number: int
    ids: np.ndarray
    ports: np.ndarray
    peers: np.ndarray
    leaves: pa.Table

    def kept(self, kind: str, vectors: pa.Table) -> pa.Table:
        """Tag node vectors with `kind` and this block's number, so they stay local."""
        return _with_kind_and_block(vectors, kind, np.full(len(vectors), self.number))

    def sent(self, kind: str, ports: np.ndarray, matrix: np.ndarray) -> pa.Table:
        """Encode each port's matrix row as a message addressed to its peer port."""
        vectors = encode_sparse_vectors(ports ^ 1, matrix)
        peer_blocks = self.peers[
            pc.index_in(vectors["key"], pa.array(self.ports ^ 1)).to_numpy()
        ]
        return _with_kind_and_block(vectors, kind, peer_blocks).filter(
            peer_blocks != _NO_BLOCK
        )

    def leaf_counts(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the number of leaves adjacent to each given node."""
        return (
            self.leaves["count"]
            .take(pc.index_in(node_ids, self.leaves["id"]))
            .fill_null(0)
            .to_numpy()
        )


class StepResult(NamedTuple):
    """The output of a step: at most `size` vectors, stored in batches that each have a `block` and `kind`."""

    vectors: DataFrame
    size: int


class BlockGraph:
    """A graph of `link_count` materialized edges (`hub`, `spoke`, `is_leaf`), in blocks of about `block_links` edges.

    Leaves are stored only as a count on their hub. Each node in `entrances` gets its own port for starting a search.
    """

    def __init__(
        self,
        links: DataFrame,
        link_count: int,
        entrances: Sequence[int],
        block_links: int,
    ) -> None:
        spark = self.spark = links.sparkSession
        # A hub has one port per block, so the block count must not exceed the capacity of a block.
        self.block_links = max(block_links, math.isqrt(link_count))
        min_blocks = math.ceil(link_count / self.block_links)
        parallelism = min(
            link_count // _MIN_EDGES_PER_TASK, get_shuffle_partitions(spark)
        )
        self._block_count = max(min_blocks, parallelism, 1)
        self._homes = materialize(self._place(links))

        # Bundle ports are numbered upward from 0, and source ports downward from -1.
        source_ports = create_local_dataframe(
            spark,
            [(node, ~index) for index, node in enumerate(entrances)],
            "id bigint, port bigint",
        )
        routing_columns = {
            "block": F.coalesce("block", self._block_of("id")),
            "peer": F.lit(_NO_BLOCK),
        }
        self._doors = materialize(
            join_lookup(source_ports, self._homes, ["id"]).withColumns(routing_columns)
        )
        self._blocks = materialize(self._wire(links))

    def enter(self, entrances: Sequence[int], kind: str) -> StepResult:
        """Build the initial messages: the port of `entrances[i]` gets a one-hot vector with a 1 at position i."""
        source_ports = self._doors.toArrow()
        source_ports = source_ports.take(
            pc.index_in(pa.array(entrances), source_ports["id"])
        )
        vectors = _with_kind_and_block(
            encode_sparse_vectors(
                source_ports["port"].to_numpy(), np.eye(len(source_ports))
            ),
            kind,
            source_ports["block"].to_numpy(),
        )
        return StepResult(
            self.spark.createDataFrame(_serialize_vectors(vectors)), len(vectors)
        )

    def step(
        self,
        step_input: StepResult,
        compute_fn: Callable[[Block, pa.Table], pa.Table],
        *extra_columns: str,
    ) -> StepResult:
        """Shuffle the input vectors to their blocks, apply `compute_fn` to each block, and materialize the output.

        Rows with a `key` and `extra_columns` instead of a vector are stored unchanged.
        """

        def process_block(vector_batches: pa.Table, topology: pa.Table) -> pa.Table:
            routes, leaves = (
                pa.ipc.open_stream(topology[name][0].as_py()).read_all()
                for name in ("wires", "leaves")
            )
            columns = [routes[name].to_numpy() for name in ("id", "port", "peer")]
            output = compute_fn(
                Block(topology["block"][0].as_py(), *columns, leaves),
                _deserialize_vectors(vector_batches),
            )
            is_vector = output["positions"].is_valid()
            output_tables = [
                _serialize_vectors(output.filter(is_vector)),
                output.filter(pc.invert(is_vector)),
            ]
            return pa.concat_tables(output_tables, promote_options="default")

        blocks = self._blocks
        if step_input.size < self._block_count and is_small(step_input.vectors):
            blocks = blocks.join(
                F.broadcast(step_input.vectors.select("block")), "block", "left_semi"
            )
        schema = ", ".join(
            [
                VECTOR_BATCH_SCHEMA,
                "kind string",
                "block int",
                "key bigint",
                *extra_columns,
            ]
        )
        output_df = (
            self._by_block(step_input.vectors)
            .cogroup(self._by_block(blocks))
            .applyInArrow(process_block, schema)
        )
        size = F.zeroifnull(F.sum(F.coalesce("size", F.lit(1))))
        materialized_df, metrics = materialize_with_metrics(
            output_df, compact=True, size=size
        )
        return StepResult(materialized_df, metrics["size"])

    def _by_block(self, df: DataFrame) -> GroupedData:
        """Partition and group with one block per task, so a Python worker reads all its input before writing."""
        return df.repartitionById(self._block_count, "block").groupBy("block")

    def _block_of(self, *keys: Column | str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self._block_count)).cast("int")

    def _place(self, links: DataFrame) -> DataFrame:
        """Assign a `block` to each non-leaf `id`. The assignment does not affect the computed sums."""
        hubs = materialize(
            links.groupBy("hub").agg(F.count_if(~F.col("is_leaf")).alias("spokes"))
        )
        non_leaf_edges = join_lookup(
            links.filter("NOT is_leaf"), hubs, ["hub"], spread="spoke", how="inner"
        )
        smallest_hub = F.min(F.struct("spokes", "hub")).alias("smallest")
        spokes = non_leaf_edges.groupBy(F.col("spoke").alias("id")).agg(
            smallest_hub, F.count("*").alias("hubs")
        )
        group_size = max(self.block_links // (_SMALL_HUB_COUNT * _GROUPS_PER_BLOCK), 1)
        group_id = F.pmod(
            F.xxhash64("id"), F.ceil(F.col("smallest.spokes") / group_size)
        )
        group_block = F.when(
            F.col("hubs") <= _SMALL_HUB_COUNT, self._block_of("smallest.hub", group_id)
        )
        nodes = spokes.join(hubs.selectExpr("hub AS id"), "id", "full")
        return nodes.select(
            "id", group_block.otherwise(self._block_of("id")).alias("block")
        )

    def _wire(self, links: DataFrame) -> DataFrame:
        """Build one row per block with its routing table (`wires`) and `leaves`. Lists are bounded by block size."""
        non_leaf_edges = links.filter("NOT is_leaf").selectExpr(
            "hub AS src", "spoke AS dst"
        )
        endpoint_blocks = with_endpoint_values(non_leaf_edges, self._homes, "block")
        assigned_edges = endpoint_blocks.selectExpr(
            "src AS hub",
            "dst AS spoke",
            "src_block AS hub_block",
            "dst_block AS spoke_block",
        )
        bundles = assigned_edges.groupBy("hub", "hub_block", "spoke_block").agg(
            F.collect_list("spoke").alias("spokes")
        )
        # The two ports of a bundle differ only in the least significant bit, which is 1 on the spoke side.
        ports = materialize(
            bundles.withColumn("port", 2 * F.monotonically_increasing_id())
        ).selectExpr(
            "stack(2, hub_block, port, spoke_block, array(hub), spoke_block, port + 1, hub_block, spokes)"
            " AS (block, port, peer, ids)"
        )
        routes = (
            ports.withColumn("id", F.explode("ids"))
            .drop("ids")
            .unionByName(self._doors)
        )
        leaves = (
            links.filter("is_leaf")
            .groupBy(F.col("hub").alias("id"))
            .count()
            .join(self._homes, "id")
        )
        block_entries = routes.select(
            "block", F.struct("id", "port", "peer").alias("wire")
        ).unionByName(
            leaves.select("block", F.struct("id", "count").alias("leaf")),
            allowMissingColumns=True,
        )
        list_aggs = F.sort_array(F.collect_list("wire")).alias("wires"), F.collect_list(
            "leaf"
        ).alias("leaves")
        return (
            block_entries.groupBy("block")
            .agg(*list_aggs)
            .mapInArrow(_compress_lists, "block int, wires binary, leaves binary")
        )


def is_spoke_port(ports: np.ndarray) -> np.ndarray:
    """Return whether each port is on the spoke side of its bundle, meaning its peer port has a single node."""
    return ports & 1 == 1


def _compress_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block's lists as compressed Arrow tables, since they are shuffled at every step."""

    def compress(entries: pa.ListScalar) -> bytes:
        sink = pa.BufferOutputStream()
        table = pa.RecordBatch.from_struct_array(entries.values)
        with pa.ipc.new_stream(
            sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write(table)
        return sink.getvalue().to_pybytes()

    for batch in batches:
        compressed_columns = {
            name: pa.array(map(compress, batch[name]), pa.binary())
            for name in ("wires", "leaves")
        }
        yield pa.record_batch({"block": batch["block"], **compressed_columns})


def _serialize_vectors(vectors: pa.Table) -> pa.Table:
    """Serialize vectors into one batch per kind and block."""
    sorted_vectors = vectors.sort_by(
        [(name, "ascending") for name in ("kind", "block", "key")]
    ).combine_chunks()
    kind_codes = pc.index_in(
        sorted_vectors["kind"], sorted_vectors["kind"].unique()
    ).to_numpy()
    offsets = np.flatnonzero(
        np.diff(kind_codes, prepend=-1)
        | np.diff(sorted_vectors["block"].to_numpy(), prepend=-1)
    )
    vector_batches = to_vector_batches(
        sorted_vectors, np.append(offsets, len(sorted_vectors))
    )
    first_rows = sorted_vectors.take(offsets)
    return vector_batches.append_column("kind", first_rows["kind"]).append_column(
        "block", first_rows["block"]
    )


def _deserialize_vectors(vector_batches: pa.Table) -> pa.Table:
    """Deserialize zero or more batches into vectors, each tagged with its `kind`."""
    kinds = vector_batches["kind"].unique().to_pylist()
    decoded = [
        (
            kind,
            from_vector_batches(
                vector_batches.filter(pc.equal(vector_batches["kind"], kind))
            ),
        )
        for kind in kinds
    ]
    decoded = decoded or [
        ("", encode_sparse_vectors(np.empty(0, np.int64), np.empty((0, 1))))
    ]
    return pa.concat_tables(
        vectors.append_column("kind", pa.repeat(kind, len(vectors)))
        for kind, vectors in decoded
    )


def _with_kind_and_block(vectors: pa.Table, kind: str, blocks: np.ndarray) -> pa.Table:
    tagged_vectors = vectors.append_column("kind", pa.repeat(kind, len(vectors)))
    return tagged_vectors.append_column("block", pa.array(blocks, pa.int32()))
