"""Subword segmentation lattices (Kudo, 2018) for a batch of words, stored as arrays of arcs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from paysieve.llm.batches import (
    TextBatch,
    lengths_to_offsets,
    offsets_to_parent_indices,
)


class PieceIndex:
    """A trie over distinct pieces. Nodes are numbered in breadth-first order, and edge i leads to node i + 1."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._edges = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(self, words: TextBatch) -> Iterator[np.ndarray]:
        """Yield all piece matches within words as one array per length, with rows of starts, ends and piece ids."""
        word_ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
        starts = np.arange(len(words.data))
        nodes = np.zeros(len(words.data), np.int64)
        length = 0
        while starts.size:
            edge_keys = nodes * 256 + words.data[starts + length]
            edge_indices = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges.take(edge_indices, mode="clip") == edge_keys
            starts = starts[has_edge]
            nodes = edge_indices[has_edge] + 1
            length = length + 1
            piece_ids = self._piece_at[nodes]
            yield np.stack(
                [starts, starts + length, piece_ids], dtype=np.int32
            ).compress(piece_ids >= 0, axis=1)
            has_next_byte = starts + length < word_ends[starts]
            starts = starts[has_next_byte]
            nodes = nodes[has_next_byte]


class Lattice:
    """A segmentation lattice with a vertex per byte boundary of each word and an arc per matching piece.

    Arcs are sorted by start offset within their word, so each vectorized step advances all words at once.
    """

    def __init__(self, index: PieceIndex, words: TextBatch) -> None:
        starts, ends, piece_ids = np.hstack(list(index.occurrences(words)))
        word_indices = offsets_to_parent_indices(words.offsets)[starts]
        depths = starts - words.offsets[word_indices]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._owners = word_indices[order]
        self._pieces = piece_ids[order]
        self._sources, self._targets = (
            starts[order] + self._owners,
            ends[order] + self._owners,
        )
        self._steps = lengths_to_offsets(np.bincount(depths))
        first_vertices = words.offsets + np.arange(len(words.offsets))
        self._firsts = first_vertices[:-1]
        self._lasts = first_vertices[1:] - 1

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all its segmentations."""
        return self._forward(log_probabilities[self._pieces])[self._lasts]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the segmentation posterior, weighting words by `word_counts`."""
        weights = log_probabilities[self._pieces]
        forward = self._forward(weights)
        backward = self._backward(weights)
        log_posterior = (
            forward[self._sources]
            + weights
            + backward[self._targets]
            - forward[self._lasts][self._owners]
        )
        return np.bincount(
            self._pieces,
            np.exp(log_posterior) * word_counts[self._owners],
            len(log_probabilities),
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        steps = (slice(start, end) for start, end in pairwise(self._steps))
        return self._sweep(self._firsts, self._sources, self._targets, weights, steps)

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        steps = (slice(start, end) for end, start in pairwise(self._steps[::-1]))
        return self._sweep(self._lasts, self._targets, self._sources, weights, steps)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        steps: Iterator[slice],
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from `origins` to each vertex."""
        log_totals = np.full(self._lasts[-1] + 1, -np.inf)
        log_totals[origins] = 0
        for arcs in steps:
            np.logaddexp.at(
                log_totals, targets[arcs], log_totals[sources[arcs]] + weights[arcs]
            )
        return log_totals
