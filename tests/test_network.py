"""Tests for network queries that depend on PageRank or betweenness."""

from __future__ import annotations
from unittest.mock import patch

import pytest

from paysieve.graph.edges import label_edges
from paysieve.operators.labels import with_fraud_label
from paysieve.plans import network, warehouse
from paysieve.schemas import AMOUNT, NETWORK_NODES
from tests.comparison import collect_sorted_rows


def assert_same_accounts(actual_df, expected_rows):
    """Assert that both inputs contain the same accounts and match on all shared columns."""
    expected_by_node = {row["node"]: row for row in expected_rows}
    actual_rows = [row.asDict() for row in actual_df.collect()]
    assert sorted(row["node"] for row in actual_rows) == sorted(expected_by_node)
    tolerances = {"pagerank": 1e-3, "betweenness": 1e-9, "avg_fraud_prob": 1e-9}
    for row in actual_rows:
        expected = expected_by_node[row["node"]]
        for name in row.keys() & expected.keys():
            assert row[name] == (
                pytest.approx(expected[name], rel=tolerances[name])
                if name in tolerances
                else expected[name]
            )


def test_label_edges_shuffles_only_pairs_with_flagged_party(spark, as_if_large):
    totals_df = spark.range(100).selectExpr(
        "string(id) AS buyer_id", "string(id + 1) AS seller_id", "2 AS tx_count"
    )
    with patch(
        "paysieve.graph.edges.with_fraud_label", side_effect=with_fraud_label
    ) as label_spy:
        labelled_df = label_edges(
            totals_df, spark.range(7, 9).selectExpr("string(id) AS company_id")
        )
    assert collect_sorted_rows(labelled_df, "buyer_id", "fraud_count") == sorted(
        (str(n), 2 * (6 <= n <= 8)) for n in range(100)
    )
    assert label_spy.call_args.args[0].count() == 3
