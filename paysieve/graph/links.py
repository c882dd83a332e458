"""Helpers for the edge lists used by the graph algorithms: one row per edge, with numeric `src` and `dst` ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysieve.operators.joins import Lookup, join_lookups


def with_endpoint_values(
    edges: DataFrame, node_values: DataFrame, name: str
) -> DataFrame:
    """Add `src_<name>` and `dst_<name>` by joining a two-column (node, value) lookup table to both endpoints."""
    lookups = [
        Lookup(
            node_values.toDF(endpoint, f"{endpoint}_{name}"),
            [endpoint],
            spread=other_endpoint,
            how="inner",
        )
        for endpoint, other_endpoint in (("src", "dst"), ("dst", "src"))
    ]
    return join_lookups(edges, lookups)
