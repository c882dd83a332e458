"""Betweenness centrality for connected components small enough to fit in a single task.

Block-partitioned BFS runs one Spark job per level, so a single long chain would determine the runtime
for the whole graph. Small components are instead fully traversed in a single step.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.graph.components import connected_components
from paysieve.operators.joins import join_lookup
from paysieve.scratch import materialize


def split_small_components(
    edges: DataFrame, sources: Sequence[int], max_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the materialized edges reachable from `sources` by component size.

    Returns the edges of small components with their `label`, and the remaining edges (None if there are none).
    """
    labels = connected_components(edges)
    source_labels = [row.label for row in labels.filter(_isin("id", sources)).collect()]
    labelled_edges = join_lookup(
        edges, labels.toDF("src", "label"), ["src"], spread="dst", how="inner"
    )
    labelled_edges = materialize(labelled_edges.filter(_isin("label", source_labels)))
    large_labels = [
        label
        for label, edge_count in labelled_edges.groupBy("label").count().collect()
        if edge_count > max_edges
    ]
    large_component_edges = (
        labelled_edges.filter(_isin("label", large_labels)).drop("label")
        if large_labels
        else None
    )
    return labelled_edges.filter(~_isin("label", large_labels)), large_component_edges


def small_component_dependencies(
    labelled_edges: DataFrame, sources: Sequence[int], sources_per_pass: int
) -> DataFrame:
    """Compute the Brandes `dependency` of each `id`, summed over the sources in its component."""
    sources = np.array(sources, np.int64)

    def compute_dependencies(edges: pa.Table) -> pa.Table:
        ids, endpoints = np.unique(
            np.stack([edges["src"], edges["dst"]]), return_inverse=True
        )
        source_batches = batched(
            np.flatnonzero(np.isin(ids, sources)), sources_per_pass
        )
        return pa.table(
            {
                "id": ids,
                "dependency": sum(
                    _brandes_dependencies(endpoints, np.array(batch))
                    for batch in source_batches
                ),
            }
        )

    return labelled_edges.groupBy("label").applyInArrow(
        compute_dependencies, "id bigint, dependency double"
    )


def _isin(column: str, values: Sequence[int]) -> Column:
    """Build an IN predicate like `Column.isin`, without a JVM call per value."""
    return (
        F.expr(f"{column} IN ({', '.join(f'{value:d}' for value in values)})")
        if values
        else F.lit(False)
    )


def _brandes_dependencies(endpoints: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Run Brandes' forward and backward passes for all sources at once, using flat (source, node) indices."""
    arcs = np.hstack([endpoints, endpoints[::-1]])
    tails, heads = arcs[:, np.argsort(arcs[0])]
    degrees = np.bincount(tails)
    node_count = len(degrees)
    arc_end_offsets = np.cumsum(degrees)
    path_counts, dependencies = np.zeros((2, len(sources) * node_count))
    frontier = np.arange(len(sources)) * node_count + sources
    levels = []
    path_counts[frontier] = 1
    while frontier.size:
        frontier_degrees = degrees[frontier % node_count]
        parents = np.repeat(frontier, frontier_degrees)
        arc_indices = np.arange(len(parents)) + np.repeat(
            arc_end_offsets[frontier % node_count] - np.cumsum(frontier_degrees),
            frontier_degrees,
        )
        children = parents + heads[arc_indices] - tails[arc_indices]
        is_unvisited = path_counts[children] == 0
        parents = parents[is_unvisited]
        children = children[is_unvisited]
        np.add.at(path_counts, children, path_counts[parents])
        frontier = np.unique(children)
        levels.append((parents, children))
    for parents, children in reversed(levels[1:]):
        np.add.at(
            dependencies,
            parents,
            path_counts[parents] / path_counts[children] * (1 + dependencies[children]),
        )
    return dependencies.reshape(-1, node_count).sum(axis=0)
