"""Brute-force reference implementations of the graph metrics, for small graphs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np


def pagerank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank for (source, target, weight) edges by solving the linear system."""
    nodes, weights = _adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, ranks))


def betweenness(edges: Sequence[tuple], sources: Collection) -> dict:
    """Compute normalized betweenness centrality by checking every (source, node, target) triple."""
    nodes, distances, path_counts = _shortest_paths(edges)
    totals = np.zeros(len(nodes))
    for source in map(nodes.index, sources):
        on_path = (distances[source][:, None] + distances == distances[source]) & (
            path_counts[source] > 0
        )
        np.fill_diagonal(on_path, False)
        on_path[source] = False
        totals += (
            on_path
            * path_counts[source][:, None]
            * path_counts
            / np.maximum(path_counts[source], 1)
        ).sum(axis=1)
    pair_counts = {
        node: (len(sources) - (node in sources)) * (len(nodes) - 2) for node in nodes
    }
    return {
        node: total / pair_counts[node] if pair_counts[node] else 0.0
        for node, total in zip(nodes, totals)
    }


def components(edges: Sequence[tuple]) -> set[frozenset]:
    nodes, _, path_counts = _shortest_paths(edges)
    return {
        frozenset(nodes[index] for index in np.flatnonzero(reachable))
        for reachable in path_counts
    }


def _adjacency_matrix(edges: Sequence[tuple]) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    return nodes, weights


def _shortest_paths(edges: Sequence[tuple]) -> tuple[list, np.ndarray, np.ndarray]:
    """Compute undirected distances and shortest-path counts from powers of the adjacency matrix."""
    nodes, weights = _adjacency_matrix(edges)
    adjacency = ((weights + weights.T) > 0).astype(float)
    distances = np.full(adjacency.shape, np.inf)
    path_counts = np.zeros(adjacency.shape)
    walks, length = np.eye(len(nodes)), 0
    while walks.any():
        distances[walks > 0] = length
        path_counts += walks
        walks = (walks @ adjacency) * (path_counts == 0)
        length = length + 1
    return nodes, distances, path_counts
