"""Isolation forest for one numeric column (Liu, Ting and Zhou, 2008).

With a single column, every tree splits the number line into intervals, and so does the whole
forest. The model is therefore a step function of bounded size: scoring is one binary search,
and flagging only needs a few range checks, which run in the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import (
    DEFAULT_SEED,
    to_exact_fraction,
    deterministic_uniform,
)

Range = tuple[float, float]


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest, where `scores[i]` is the isolation score for values in `[edges[i], edges[i + 1])`."""

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        key: str,
        num_trees: int = 100,
        sample_size: int = 256,
        seed: int = DEFAULT_SEED,
    ) -> IsolationForest:
        """Fit the trees in parallel, each on its own sample of `sample_size` rows. `column` must be non-null."""
        row_count = df.count()
        sample_size = min(sample_size, row_count)
        if sample_size < 2:
            return cls(np.array([-np.inf, np.inf]), np.array([0.5]))

        def fit_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["tree"][0].as_py()
            sample = np.sort(
                candidates.sort_by("draw")["value"].to_numpy()[:sample_size]
            )
            lower_edges, path_lengths = zip(
                *_build_tree_leaves(sample, np.random.default_rng([seed, tree_id]))
            )
            return pa.table(
                {"tree": [tree_id], "starts": [lower_edges], "lengths": [path_lengths]}
            )

        candidates_df = _sample_rows_per_tree(
            df, column, key, num_trees, (2 * sample_size + 64) / row_count, seed
        )
        schema = "tree bigint, starts array<double>, lengths array<double>"
        trees = sorted(
            candidates_df.groupBy("tree").applyInArrow(fit_tree, schema).collect()
        )
        lower_edges = np.unique(np.concatenate([tree.starts for tree in trees]))
        path_lengths = [
            np.array(tree.lengths)[
                np.searchsorted(tree.starts, lower_edges, side="right") - 1
            ]
            for tree in trees
        ]
        return cls(
            np.append(lower_edges, np.inf),
            2.0 ** (-np.mean(path_lengths, axis=0) / _mean_path_length(sample_size)),
        )

    def score(self, value: Column) -> Column:
        """Return the isolation score, in (0, 1]; higher is more anomalous."""
        lower_edges, scores = self.edges[:-1], self.scores

        @F.pandas_udf("double")
        def isolation_score(values: pd.Series) -> pd.Series:
            return pd.Series(
                scores[
                    np.searchsorted(lower_edges, values.to_numpy(), side="right") - 1
                ]
            )

        return isolation_score(value.cast("double"))

    def anomalous_ranges(
        self, df: DataFrame, column: str, contamination: float
    ) -> list[Range]:
        """Return the value ranges that score strictly above the (1 - contamination) quantile of the rows' scores."""
        # Safe to collect: the number of distinct scores is bounded by the number of leaves in the forest.
        score_counts = (
            df.groupBy(self.score(F.col(column)).alias("score"))
            .count()
            .toArrow()
            .sort_by("score")
        )
        if not score_counts.num_rows:
            return []
        cumulative_counts = np.cumsum(score_counts["count"].to_numpy())
        quantile_rank = (1 - to_exact_fraction(contamination)) * (
            int(cumulative_counts[-1]) - 1
        )
        neighbour_indices = np.searchsorted(
            cumulative_counts,
            [math.floor(quantile_rank), math.ceil(quantile_rank)],
            side="right",
        )
        lower_score, upper_score = score_counts["score"].to_numpy()[neighbour_indices]
        is_anomalous = self.scores > lower_score + (upper_score - lower_score) * float(
            quantile_rank % 1
        )
        range_bounds = self.edges[
            np.flatnonzero(np.diff(is_anomalous, prepend=False, append=False))
        ].tolist()
        return list(zip(range_bounds[::2], range_bounds[1::2]))


def within_ranges(value: Column, ranges: list[Range]) -> Column:
    """Check whether the value lies in one of the sorted, half-open ranges."""
    if not ranges:
        return F.lit(False)
    middle = len(ranges) // 2
    low, high = ranges[middle]
    return F.when(value < low, within_ranges(value, ranges[:middle])).otherwise(
        (value < high) | within_ranges(value, ranges[middle + 1 :])
    )


def _sample_rows_per_tree(
    df: DataFrame,
    column: str,
    key: str,
    num_trees: int,
    sample_fraction: float,
    seed: int,
) -> DataFrame:
    """Sample rows for each tree with probability `sample_fraction`, downsampling first to keep the explode small."""
    pool_fraction = min(1.0, sample_fraction * num_trees)
    pool_df = df.where(deterministic_uniform("forest pool", seed, key) < pool_fraction)
    exploded_df = pool_df.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1)))
    )
    candidates_df = exploded_df.select(
        "tree",
        F.col(column).cast("double"),
        deterministic_uniform("tree", seed, key, "tree"),
    )
    return candidates_df.toDF("tree", "value", "draw").where(
        F.col("draw") < sample_fraction / pool_fraction
    )


def _build_tree_leaves(
    sample: np.ndarray, rng: np.random.Generator
) -> list[tuple[float, float]]:
    """Build a random tree from a sorted sample and return each leaf's lower edge and path length, left to right."""
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    leaves, stack = [], [(-math.inf, sample, 0)]
    while stack:
        lower_edge, values, depth = stack.pop()
        if depth == max_depth or values[0] == values[-1]:
            leaves.append((lower_edge, depth + _mean_path_length(len(values))))
            continue
        split_value = max(
            rng.uniform(values[0], values[-1]), math.nextafter(values[0], math.inf)
        )
        split_index = np.searchsorted(values, split_value)
        stack += [
            (split_value, values[split_index:], depth + 1),
            (lower_edge, values[:split_index], depth + 1),
        ]
    return leaves


def _mean_path_length(size: int) -> float:
    """Return the expected depth at which a random tree isolates one of `size` values."""
    if size <= 2:
        return float(size - 1)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
