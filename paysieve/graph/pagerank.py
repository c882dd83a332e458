"""Weighted PageRank using iterative joins.

When dangling nodes redistribute their rank uniformly, PageRank is the solution of
`mass = 1 + damping * (mass received over edges)`, normalized to sum to 1 (Del Corso, Gulli and Romani,
2005). This form needs no global aggregation between iterations, so several run in one Spark job. It also
fixes the mass of nodes without incoming edges at 1, so those nodes, which include most buyers, are
excluded from the iteration.

Mass in a cycle of accounts converges slowly. Each job therefore starts from the optimal linear combination of the
previous job's iterates (reduced rank extrapolation; Sidi, 2008), which roughly halves the number of shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import join_lookup, prepare_iterative_join
from paysieve.scratch import Workspace, materialize, materialize_with_metrics

DAMPING = 0.85
MAX_ITERATIONS = 200

_ITERATIONS_PER_JOB = 6


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 5e-4,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute `pagerank` per `id` from materialized edges (`src`, `dst`, `weight`) with positive weights and no self-loops.

    Stops when no node's estimated remaining change exceeds `tolerance` relative to its rank. A relative
    criterion is equally strict at any graph size.
    """
    with Workspace(edges.sparkSession) as workspace:
        nodes, metrics = materialize_with_metrics(
            _nodes(edges), unpaid=F.count_if(~F.col("is_paid"))
        )
        receiver_masses, total_receiver_mass = _iterate_to_convergence(
            materialize(_build_transitions(edges, nodes, damping)),
            damping,
            tolerance,
            max_steps,
        )
        all_masses = (
            nodes.filter(~F.col("is_paid"))
            .select("id", F.lit(1.0).alias("mass"))
            .union(receiver_masses)
        )
        rank = F.try_divide("mass", F.lit(total_receiver_mass + metrics["unpaid"]))
        return workspace.keep(all_masses.select("id", rank.alias("pagerank")))


def _nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, src, weight, false, dst, NULL, true) AS (id, weight, is_paid)"
    )
    return endpoints.groupBy("id").agg(
        F.sum("weight").alias("outflow"), F.bool_or("is_paid").alias("is_paid")
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the transitions for the update `mass(dst) = sum(fixed + share * mass(src))` over nodes with incoming edges.

    Each such node gets one self-loop row, which holds the constant contribution from nodes without incoming edges.
    """
    enriched_edges = join_lookup(
        edges, nodes.withColumnRenamed("id", "src"), ["src"], spread="dst", how="inner"
    )
    shares = enriched_edges.withColumn(
        "share", damping * F.col("weight") / F.col("outflow")
    )
    transitions = shares.filter("is_paid").select(
        "src", "dst", "share", F.lit(0.0).alias("fixed")
    )
    fixed_contribution = F.sum(F.when(F.col("is_paid"), 0.0).otherwise(F.col("share")))
    self_loops = shares.groupBy("dst").agg((1 + fixed_contribution).alias("fixed"))
    return transitions.unionByName(
        self_loops.withColumns({"src": F.col("dst"), "share": F.lit(0.0)})
    )


def _iterate_to_convergence(
    transitions: DataFrame, damping: float, tolerance: float, max_steps: int
) -> tuple[DataFrame, float]:
    """Return the converged mass of each node with incoming edges, and the sum of those masses."""
    join_transitions = prepare_iterative_join(transitions, ["src"], spread="dst")
    masses = transitions.filter("src = dst").selectExpr("src", "fixed AS mass_0")
    use_extrapolation, previous_delta = True, np.inf
    for completed_steps in range(0, max_steps, _ITERATIONS_PER_JOB):
        mass_columns = [
            f"mass_{step}"
            for step in range(min(_ITERATIONS_PER_JOB, max_steps - completed_steps) + 1)
        ]
        for step in range(1, len(mass_columns)):
            masses = _run_iteration(
                join_transitions, masses, mass_columns[:step], mass_columns[step]
            )
        deltas = [
            f"({after} - {before}) / {mass_columns[-1]}"
            for before, after in pairwise(mass_columns)
        ]
        delta_products = [
            f"sum({first} * {second})"
            for first, second in combinations_with_replacement(deltas, 2)
        ]
        masses, metrics = materialize_with_metrics(
            masses,
            total=F.zeroifnull(F.sum(mass_columns[-1])),
            last_move=F.zeroifnull(F.expr(f"max(abs({deltas[-1]}))")),
            products=F.expr(f"array({', '.join(delta_products)})"),
        )
        # Deltas shrink by at least the damping factor, so a geometric series bounds the remaining change.
        if metrics["last_move"] * damping / (1 - damping) <= tolerance:
            return masses.select("src", mass_columns[-1]), metrics["total"]
        # Extrapolation slows convergence on long chains, so use it only while it outperforms plain iteration.
        use_extrapolation &= metrics["last_move"] < previous_delta * damping ** len(
            deltas
        )
        previous_delta = metrics["last_move"]
        initial_mass = (
            _extrapolate_masses(mass_columns[1:], metrics["products"])
            if use_extrapolation
            else F.col(mass_columns[-1])
        )
        masses = masses.select("src", initial_mass.alias("mass_0"))
    raise RuntimeError(f"PageRank did not converge within {max_steps} steps.")


def _run_iteration(
    join_transitions: Callable[[DataFrame], DataFrame],
    masses: DataFrame,
    previous_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add the next iteration's mass as `output_column`, carrying `previous_columns` forward via each node's self-loop row."""
    previous_masses = [
        F.expr(f"max(if(src = dst, {column}, NULL)) AS {column}")
        for column in previous_columns
    ]
    next_mass = F.expr(
        f"sum(fixed + share * {previous_columns[-1]}) AS {output_column}"
    )
    return (
        join_transitions(masses)
        .groupBy(F.expr("dst AS src"))
        .agg(*previous_masses, next_mass)
    )


def _extrapolate_masses(
    mass_columns: Sequence[str], delta_products: Sequence[float]
) -> Column:
    """Return the weighted mean of `mass_columns`, using the weights that minimize the norm of their combined deltas."""
    steps = len(mass_columns)
    gram_matrix = np.zeros((steps, steps))
    gram_matrix[np.triu_indices(steps)] = gram_matrix.T[np.triu_indices(steps)] = (
        delta_products
    )
    # Regularize the diagonal to keep the system solvable when the deltas are collinear.
    weights = np.linalg.solve(
        gram_matrix + 1e-10 * np.diag(np.diag(gram_matrix)), np.ones(steps)
    )
    extrapolated_mass = sum(
        weight * F.col(column)
        for weight, column in zip((weights / weights.sum()).tolist(), mass_columns)
    )
    return F.greatest(extrapolated_mass, F.lit(1.0))
