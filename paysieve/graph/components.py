"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration assigns every node the label of a connected node, and merges nodes with the same
label. Labels are chosen by a fresh random priority, so the graph shrinks geometrically and even
a long chain converges quickly. Each task fully labels its own bounded chunk of edges (Lattanzi
et al., 2011); a chunk can be any set of edges, so high-degree nodes need no special handling.
Iteration stops when the remaining edges fit in a single chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.graph.links import with_endpoint_values
from paysieve.operators.joins import join_lookup
from paysieve.scratch import Workspace, materialize, materialize_with_metrics


def connected_components(edges: DataFrame, chunk_links: int = 500_000) -> DataFrame:
    """Assign each `id` in materialized edges (`src`, `dst`) a `label` that uniquely identifies its component.

    Edge direction is ignored. Each task holds at most about `chunk_links` edges in memory.
    """
    batch_rows = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    batches_per_chunk = math.ceil(chunk_links / batch_rows) if batch_rows > 0 else 1
    with Workspace(edges.sparkSession) as workspace:
        label_mappings, edge_count = [], edges.count()
        while edge_count > chunk_links:
            candidates = _propose_labels(
                edges, len(label_mappings), batches_per_chunk
            ).groupBy("id")
            labels = materialize(
                candidates.agg(
                    F.min_by(
                        "label", _node_priority("label", len(label_mappings))
                    ).alias("label")
                )
            )
            edges, metrics = materialize_with_metrics(
                _contract_edges(edges, labels), links=F.count("*")
            )
            label_mappings.append(labels)
            edge_count = metrics["links"]
        final_labels = _propose_labels(
            edges.coalesce(1), len(label_mappings), batches_per_chunk=max(edge_count, 1)
        )
        for labels in reversed(label_mappings):
            joined = join_lookup(
                labels,
                materialize(final_labels).toDF("label", "later_label"),
                ["label"],
                spread="id",
            )
            final_labels = joined.select(
                "id", F.coalesce("later_label", "label").alias("label")
            )
        return workspace.keep(final_labels)


def _node_priority(node_col: str, iteration: int) -> Column:
    return F.xxhash64(F.lit(iteration), node_col).alias(f"{node_col}_priority")


def _propose_labels(
    edges: DataFrame, iteration: int, batches_per_chunk: int
) -> DataFrame:
    ranked_edges = edges.select(
        "src", "dst", _node_priority("src", iteration), _node_priority("dst", iteration)
    )
    return ranked_edges.mapInArrow(
        partial(_label_chunks, size=batches_per_chunk), "id bigint, label bigint"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    label_cols = ["src_label", "dst_label"]
    cross_label_edges = with_endpoint_values(edges, labels, "label").filter(
        F.col("src_label") != F.col("dst_label")
    )
    return cross_label_edges.select(
        F.least(*label_cols).alias("src"), F.greatest(*label_cols).alias("dst")
    ).distinct()


def _label_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-priority node reachable within its chunk."""
    for chunk in map(pa.Table.from_batches, batched(batches, size)):
        priorities = np.concatenate([chunk["src_priority"], chunk["dst_priority"]])
        _, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([chunk["src"], chunk["dst"]])[first_indices]
        yield pa.record_batch(
            {
                "id": nodes,
                "label": nodes[find_component_roots(ranks.reshape(2, -1), len(nodes))],
            }
        )


def find_component_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Find each node's root using union-find with path compression, attaching higher roots to lower ones."""
    roots = np.arange(node_count)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots
