"""Test PageRank, betweenness and connected components against brute-force implementations."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from paysieve.graph import vectors
from paysieve.graph.betweenness import betweenness, sources_per_pass
from paysieve.graph.blocks import BlockGraph
from paysieve.graph.components import connected_components
from paysieve.graph.pagerank import pagerank
from paysieve.scratch import materialize
from paysieve.session import session_settings, create_local_dataframe
from tests import brute_force


def materialize_edges(spark, edges, files=3):
    return materialize(
        create_local_dataframe(
            spark, edges, "src bigint, dst bigint, weight bigint"
        ).repartition(files)
    )


def build_mixed_graph():
    """Build a random graph with a hub, leaves and a two-node rank sink, plus a disconnected cycle, chain and star."""
    rng = Random(3)
    pairs = {tuple(rng.sample(range(40), 2)) for _ in range(70)}
    pairs |= {(node, 0) for node in range(1, 60, 2)} | {(0, 70), (70, 71), (71, 70)}
    pairs |= {(100 + n, 100 + (n + 1) % 6) for n in range(6)} | {
        (200 + n, 201 + n) for n in range(4)
    }
    pairs |= {(300 + n, 300) for n in range(1, 5)}
    return [(source, target, rng.randint(1, 50)) for source, target in sorted(pairs)]


def group_nodes_by_label(labels_df):
    nodes_by_label = defaultdict(set)
    for node, label in labels_df.collect():
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_pagerank_on_chain(spark):
    ranks = dict(pagerank(materialize_edges(spark, [(1, 2, 1), (2, 3, 1)])).collect())
    assert ranks == pytest.approx({1: 0.184417, 2: 0.341171, 3: 0.474412}, abs=1e-6)


def test_pagerank_converges_to_fixed_point(spark, as_if_large):
    ranks = dict(pagerank(materialize_edges(spark, build_mixed_graph())).collect())
    assert ranks == pytest.approx(brute_force.pagerank(build_mixed_graph()), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-12)


def test_pagerank_on_cycle_with_high_in_degree_node(spark):
    edges = [(n, (n + 1) % 7, 1) for n in range(7)] + [
        (buyer, 0, 1) for buyer in range(10, 900)
    ]
    assert dict(pagerank(materialize_edges(spark, edges)).collect()) == pytest.approx(
        brute_force.pagerank(edges), rel=1e-3
    )


def test_pagerank_on_long_chain_with_high_in_degree_node(spark):
    edges = [(n, n + 1, 1) for n in range(25)] + [
        (buyer, 0, 1) for buyer in range(100, 900)
    ]
    assert dict(pagerank(materialize_edges(spark, edges)).collect()) == pytest.approx(
        brute_force.pagerank(edges), rel=1e-3
    )


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        pagerank(materialize_edges(spark, build_mixed_graph()), max_steps=3)


def test_betweenness_on_four_node_cycle(spark):
    cycle_df = materialize_edges(
        spark, [(0, 1, 1), (1, 0, 1), (1, 2, 9), (2, 3, 1), (3, 0, 1)]
    )
    assert dict(betweenness(cycle_df, [0, 1, 2, 3]).collect()) == pytest.approx(
        dict.fromkeys(range(4), 1 / 6)
    )


@pytest.mark.parametrize("block_links", [5, 6])
def test_betweenness_accumulates_across_memory_limited_passes(spark, block_links):
    diamond_edges = [(0, 1, 1), (0, 2, 1), (1, 2, 1), (1, 3, 1), (2, 3, 1), (1, 4, 1)]
    assert sources_per_pass(block_links, task_bytes=1200) == 3
    actual = dict(
        betweenness(
            materialize_edges(spark, diamond_edges),
            range(5),
            block_links,
            task_bytes=1200,
        ).collect()
    )
    assert actual == pytest.approx(
        brute_force.betweenness(diamond_edges, range(5)), rel=1e-9
    )


def test_long_disconnected_chain_adds_no_supersteps(spark):
    edges = [(0, leaf, 1) for leaf in range(1, 300)] + [
        (1000 + n, 1001 + n, 1) for n in range(200)
    ]
    sources = [0, 5, 1000, 1077]
    with patch.object(
        BlockGraph, "step", autospec=True, side_effect=BlockGraph.step
    ) as step_spy:
        actual = dict(
            betweenness(
                materialize_edges(spark, edges), sources, block_links=250
            ).collect()
        )
    assert actual == pytest.approx(brute_force.betweenness(edges, sources), rel=1e-9)
    assert 0 < step_spy.call_count <= 6


def test_spokes_of_low_degree_hub_share_one_bundle(spark):
    edges_df = materialize(
        spark.range(1000).selectExpr(
            "-1 - id DIV 4 AS hub", "id AS spoke", "false AS is_leaf"
        )
    )
    graph = BlockGraph(
        edges_df, link_count=8 * 1024, entrances=[-1, -2, -3], block_links=1024
    )

    def emit_source_ports(block, messages):
        source_ids = block.ids[np.isin(block.ports, messages["key"])]
        ports = block.ports[np.isin(block.ids, source_ids)]
        return block.sent("sent", ports, np.ones((len(ports), 1)))

    assert graph.step(graph.enter([-1, -2, -3], "start"), emit_source_ports).size == 3


def test_betweenness_on_single_edge(spark):
    assert dict(
        betweenness(materialize_edges(spark, [(0, 1, 1)]), [0, 1]).collect()
    ) == {0: 0, 1: 0}


def test_betweenness_from_source_subset_with_hubs_spanning_blocks(spark, many_tasks):
    sources = [0, 3, 8, 21, 59, 71, 102, 200, 202, 300]
    actual = dict(
        betweenness(
            materialize_edges(spark, build_mixed_graph()), sources, block_links=6
        ).collect()
    )
    assert actual == pytest.approx(
        brute_force.betweenness(build_mixed_graph(), sources), rel=1e-9
    )


@pytest.mark.parametrize("block_links", [2, 100])
def test_betweenness_on_star_with_centre_as_only_source(spark, block_links):
    star_df = materialize_edges(spark, [(0, leaf, 1) for leaf in range(1, 5)])
    assert dict(betweenness(star_df, [0], block_links).collect()) == dict.fromkeys(
        range(5), 0
    )


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, min_side=0),
        elements=st.sampled_from([0, 0, 1, 0.1, 1e300]),
    )
)
def test_sparse_vector_sums_match_dense_sums(matrix):
    keys = np.arange(len(matrix)) * -7
    width = matrix.shape[1]
    encoded = vectors.encode_sparse_vectors(keys, matrix)
    chunked = pa.concat_tables([encoded[1:], encoded[:1]])
    assert np.array_equal(vectors.nonzero_mask(chunked, keys, width), matrix != 0)
    totals = vectors.sum_by_receiver(
        chunked, keys, keys % 2, np.array([1, 0, 5]), width
    )
    assert np.allclose(
        totals, [matrix[1::2].sum(axis=0), matrix[::2].sum(axis=0), np.zeros(width)]
    )


def test_encoding_is_lossless_and_compresses_repeated_values():
    rng = np.random.default_rng(2)
    keys = np.arange(40)
    counts = rng.integers(1, 6, (40, 500)).astype(float)
    fractions = rng.random((40, 700)) * (
        rng.random((40, 700)) < np.linspace(0, 1, 40)[:, None]
    )
    assert vectors.encode_sparse_vectors(keys, counts).nbytes < 1.5 * counts.size
    for matrix in (counts, fractions):
        assert np.array_equal(
            vectors.sum_by_receiver(
                vectors.encode_sparse_vectors(keys, matrix),
                keys,
                keys,
                keys,
                matrix.shape[1],
            ),
            matrix,
        )


def test_connected_components_with_small_edge_chunks(spark, many_tasks):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        labels_df = connected_components(
            materialize_edges(spark, build_mixed_graph()), chunk_links=4
        )
    assert group_nodes_by_label(labels_df) == brute_force.components(
        build_mixed_graph()
    )


@pytest.mark.parametrize("chunk_links", [2000, 500_000])
def test_connected_components_on_long_chains(spark, chunk_links):
    edges = [(n, n + 1, 1) for n in range(20_000) if n != 12_345]
    labels_df = connected_components(
        materialize_edges(spark, edges, files=8), chunk_links
    )
    assert group_nodes_by_label(labels_df) == {
        frozenset(range(12_346)),
        frozenset(range(12_346, 20_001)),
    }


def test_vector_batches_compress_and_round_trip():
    rng = np.random.default_rng(3)
    keys = np.arange(-5, 295)
    matrix = rng.integers(1, 4, (300, 600)) / 3 * (rng.random((300, 600)) < 0.05)
    matrix[7] = rng.random(600)
    encoded = vectors.encode_sparse_vectors(keys, matrix)
    batches = vectors.to_vector_batches(encoded, np.array([0, 1, 100, 300]))
    assert (
        batches["size"].to_pylist() == [1, 99, 200]
        and batches.nbytes < 0.6 * encoded.nbytes
    )
    assert vectors.from_vector_batches(batches).equals(encoded)
    without_values = batches.select(["keys", "positions"]).append_column(
        "values", pa.nulls(3, pa.binary())
    )
    assert np.array_equal(
        vectors.nonzero_mask(vectors.from_vector_batches(without_values), keys, 600),
        matrix != 0,
    )


def test_superstep_stores_one_row_per_destination_block(spark):
    edges_df = materialize(
        spark.range(100).selectExpr("-1 - id AS hub", "id AS spoke", "false AS is_leaf")
    )
    graph = BlockGraph(edges_df, link_count=100, entrances=[-1], block_links=1024)
    step = graph.step(
        graph.enter([-1], "start"),
        lambda block, _: block.sent("sent", block.ports, np.ones((201, 1))),
    )
    assert (step.size, step.vectors.count()) == (200, 1)
