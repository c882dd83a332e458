"""Betweenness centrality from sampled sources (Brandes, 2001; Brandes and Pich, 2007).

Breadth-first searches (BFS) from hundreds of sources run together, with one shuffle per level. A node's state at
each level is a sparse vector indexed by source. In the forward phase it holds shortest-path counts. In the backward
phase it holds the target contributions per path, and is propagated only to predecessors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.graph.blocks import Block, BlockGraph, StepResult, is_spoke_port
from paysieve.graph.islands import small_component_dependencies, split_small_components
from paysieve.graph.links import with_endpoint_values
from paysieve.graph.vectors import nonzero_mask, encode_sparse_vectors, sum_by_receiver
from paysieve.operators.joins import union_all
from paysieve.scratch import Workspace, materialize, materialize_with_metrics
from paysieve.session import create_local_dataframe

# Vector kinds: path counts sent to a port or stored at a node, and their backward-phase counterparts.
_ARRIVING, _PATHS = "arriving", "paths"
_RETURNING = "returning"
_DEPENDENCY = "dependency"
# Peak task memory per edge in the block, per source in the pass.
_BYTES_PER_EDGE_PER_SOURCE = 64


def betweenness(
    edges: DataFrame,
    sources: Sequence[int],
    block_links: int = 16_000,
    task_bytes: int = 512 * 2**20,
) -> DataFrame:
    """Compute `betweenness` for each `id` in materialized edges (`src`, `dst`), treated as undirected and unweighted.

    The score is the fraction of shortest paths through the node, averaged over all source-target pairs.
    It is exact when every node is a source. Sources are batched into passes to limit each task's arrays
    to about `task_bytes`. Components that fit in one block are processed separately, in a single step.
    """
    spark = edges.sparkSession
    with Workspace(spark) as workspace:
        undirected_edges = materialize(
            edges.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            ).distinct()
        )
        degrees = (
            undirected_edges.selectExpr("stack(2, src, dst) AS id")
            .groupBy("id")
            .agg(F.count("*").alias("degree"))
        )
        source_flags = F.broadcast(
            create_local_dataframe(
                spark, [(source, 1) for source in sources], "id bigint, is_source int"
            )
        )
        nodes, node_metrics = materialize_with_metrics(
            degrees.join(source_flags, "id", "left").fillna(0), nodes=F.count("*")
        )

        small_components, large_components = split_small_components(
            undirected_edges, sources, block_links
        )
        dependencies = [nodes.select("id", F.lit(0.0).alias("dependency"))]
        dependencies.append(
            small_component_dependencies(
                small_components, sources, sources_per_pass(block_links, task_bytes)
            )
        )
        if large_components is not None:
            oriented_edges, edge_metrics = materialize_with_metrics(
                _orient_edges(large_components, nodes),
                links=F.count_if(~F.col("is_leaf")),
            )
            graph = BlockGraph(
                oriented_edges, edge_metrics["links"], sources, block_links
            )
            source_batches = batched(
                sources, sources_per_pass(graph.block_links, task_bytes)
            )
            dependencies += [
                _run_brandes_pass(graph, source_batch)
                for source_batch in source_batches
            ]
        totals = (
            union_all(dependencies)
            .groupBy("id")
            .agg(F.sum("dependency").alias("dependency"))
            .join(source_flags, "id", "left")
        )
        pair_count = (len(sources) - F.zeroifnull("is_source")) * float(
            node_metrics["nodes"] - 2
        )
        centrality = F.zeroifnull(F.try_divide("dependency", pair_count))
        return workspace.keep(totals.select("id", centrality.alias("betweenness")))


def sources_per_pass(block_links: int, task_bytes: int) -> int:
    """Return how many sources can be searched together over one block within the task memory budget."""
    return max(task_bytes // (_BYTES_PER_EDGE_PER_SOURCE * block_links), 1)


def _orient_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Orient each edge from its higher-degree endpoint (`hub`) to the other endpoint (`spoke`).

    A non-source leaf is never the start or an interior node of a path, so it only needs to be counted as a target.
    """
    ranks = nodes.select("id", F.col("degree") + F.col("is_source"))
    return with_endpoint_values(edges, ranks, "rank").selectExpr(
        "if(src_rank > dst_rank, src, dst) AS hub",
        "if(src_rank > dst_rank, dst, src) AS spoke",
        "least(src_rank, dst_rank) = 1 AS is_leaf",
    )


def _run_brandes_pass(graph: BlockGraph, sources: Sequence[int]) -> DataFrame:
    """Compute node dependencies for one batch of sources, then delete the large intermediate path counts."""
    with Workspace(graph.spark) as workspace:
        levels = _count_shortest_paths(
            graph, graph.enter(sources, _ARRIVING), len(sources)
        )
        return workspace.keep(_accumulate_dependencies(graph, levels, len(sources)))


def _count_shortest_paths(
    graph: BlockGraph, initial_step: StepResult, width: int
) -> list[StepResult]:
    """Return the per-node shortest-path counts and outgoing messages for each BFS level, starting at 0."""
    levels = [graph.step(initial_step, partial(_forward_step, width))]
    while levels[-1].size:
        # In an undirected graph, any previously visited neighbour is in one of the last two levels.
        visited = [
            _select_vectors(level, _PATHS, with_values=False) for level in levels[-2:]
        ]
        levels.append(
            graph.step(
                _union_steps(_select_vectors(levels[-1], _ARRIVING), *visited),
                partial(_forward_step, width),
            )
        )
    return levels


def _accumulate_dependencies(
    graph: BlockGraph, levels: Sequence[StepResult], width: int
) -> DataFrame:
    """Traverse the BFS levels in reverse and sum each node's dependency over its shortest-path descendants."""
    *visited_levels, empty_level = levels
    backward_steps = [
        StepResult(empty_level.vectors.withColumn("dependency", F.lit(0.0)), 0)
    ]
    for level, parent_level in pairwise(reversed(visited_levels)):
        forward_messages = _select_vectors(parent_level, _ARRIVING, with_values=False)
        step_input = _union_steps(
            _select_vectors(backward_steps[-1], _RETURNING),
            _select_vectors(level, _PATHS),
            forward_messages,
        )
        backward_steps.append(
            graph.step(step_input, partial(_backward_step, width), "dependency double")
        )
    dependencies = union_all(step.vectors for step in backward_steps).filter(
        F.col("kind") == _DEPENDENCY
    )
    return dependencies.groupBy(F.col("key").alias("id")).agg(
        F.sum("dependency").alias("dependency")
    )


def _forward_step(width: int, block: Block, vectors: pa.Table) -> pa.Table:
    """Count the paths to each node from sources that have not yet visited it, and propagate the counts."""
    incoming = _filter_by_kind(vectors, _ARRIVING)
    node_ids = np.unique(block.ids[np.isin(block.ports, incoming["key"])])
    path_counts = sum_by_receiver(incoming, block.ports, block.ids, node_ids, width)
    path_counts[nonzero_mask(_filter_by_kind(vectors, _PATHS), node_ids, width)] = 0
    frontier = encode_sparse_vectors(node_ids, path_counts)

    ports = np.unique(block.ports[np.isin(block.ids, frontier["key"])])
    outgoing = sum_by_receiver(frontier, block.ids, block.ports, ports, width)
    # A hub that sent path counts for a source is already visited for that source, so send nothing back.
    outgoing[nonzero_mask(incoming, ports, width) & is_spoke_port(ports)[:, None]] = 0
    return pa.concat_tables(
        [block.kept(_PATHS, frontier), block.sent(_ARRIVING, ports, outgoing)]
    )


def _backward_step(width: int, block: Block, vectors: pa.Table) -> pa.Table:
    """Compute node dependencies for one level, and send the per-path contributions to the parent level."""
    level = _filter_by_kind(vectors, _PATHS)
    forward_messages = _filter_by_kind(vectors, _ARRIVING)
    node_ids = level["key"].to_numpy()
    path_weights = sum_by_receiver(level, node_ids, node_ids, node_ids, width)
    rows, cols = np.nonzero(path_weights != 0)
    successor_sums = sum_by_receiver(
        _filter_by_kind(vectors, _RETURNING), block.ports, block.ids, node_ids, width
    )[rows, cols]
    dependencies = (
        path_weights[rows, cols] * successor_sums + block.leaf_counts(node_ids)[rows]
    )
    totals = pa.table(
        {
            "key": node_ids,
            "dependency": np.bincount(rows, dependencies, len(node_ids)).astype(float),
        }
    )

    path_weights[rows, cols] = (1 + dependencies) / path_weights[rows, cols]
    ports = forward_messages["key"].to_numpy()
    outgoing = sum_by_receiver(
        encode_sparse_vectors(node_ids, path_weights),
        block.ids,
        block.ports,
        ports,
        width,
    )
    outgoing *= nonzero_mask(forward_messages, ports, width)
    results = [block.kept(_DEPENDENCY, totals), block.sent(_RETURNING, ports, outgoing)]
    return pa.concat_tables(results, promote_options="default")


def _filter_by_kind(vectors: pa.Table, kind: str) -> pa.Table:
    return vectors.filter(pc.equal(vectors["kind"], kind))


def _select_vectors(
    step: StepResult, kind: str, with_values: bool = True
) -> StepResult:
    value_exprs = [
        name if with_values else f"binary(NULL) AS {name}"
        for name in ("codes", "values")
    ]
    selected = step.vectors.filter(f"kind = '{kind}'").selectExpr(
        "block", "kind", "keys", "positions", *value_exprs
    )
    return StepResult(selected, step.size)


def _union_steps(*steps: StepResult) -> StepResult:
    return StepResult(
        union_all(step.vectors for step in steps), sum(step.size for step in steps)
    )
