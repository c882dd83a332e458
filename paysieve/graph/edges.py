"""Aggregate scored payments into the edges and accounts of the network.

Edges are stored as additive totals, so edges from different batches can be merged exactly.
Means and rates are derived only for presentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions import measures
from paysieve.functions.numbers import fraction, indicator
from paysieve.operators.joins import (
    is_small,
    materialize_unless_small,
    split_by_keys,
    union_all,
)
from paysieve.operators.labels import with_fraud_label
from paysieve.schemas import PAIR_KEYS
from paysieve.scratch import materialize


def edge_totals(scored_payments: DataFrame) -> DataFrame:
    """Aggregate labelled, scored payments by ordered pair: amount, payment count, fraud count and probability sum."""
    return scored_payments.groupBy(*PAIR_KEYS).agg(
        measures.total_amount().alias("weight"),
        measures.payment_count().alias("tx_count"),
        measures.fraud_count().alias("fraud_count"),
        measures.probability_sum().alias("probability_sum"),
    )


def unlabelled_edge_totals(scored_payments: DataFrame) -> DataFrame:
    """Compute `edge_totals` for unlabelled payments, treating all of them as non-fraud."""
    return edge_totals(scored_payments.withColumn("is_fraud", F.lit(0)))


def label_edges(totals: DataFrame, flagged_companies: DataFrame) -> DataFrame:
    """Count all payments of a pair as fraud if either party is flagged; cheaper than labelling each payment."""
    flagged_companies = materialize_unless_small(flagged_companies)
    if is_small(flagged_companies):
        labelled_edges = with_fraud_label(totals, flagged_companies)
    else:
        # These joins require a shuffle, so prefilter to the pairs that may have a flagged party.
        unmatched_edges = materialize(totals, compact=True)
        candidate_dfs = []
        for party_col in PAIR_KEYS:
            flagged_hashes = flagged_companies.select(
                F.xxhash64(
                    F.col("company_id").try_cast(totals.schema[party_col].dataType)
                ).alias("id")
            )
            matched_edges, unmatched_edges = split_by_keys(
                unmatched_edges, F.xxhash64(party_col), flagged_hashes
            )
            candidate_dfs.append(matched_edges)
        labelled_edges = with_fraud_label(
            union_all(candidate_dfs), flagged_companies
        ).unionByName(unmatched_edges.withColumn("is_fraud", F.lit(0)))
    return labelled_edges.withColumn(
        "fraud_count", F.col("tx_count") * F.col("is_fraud")
    ).drop("is_fraud")


def with_edge_metrics(totals: DataFrame) -> DataFrame:
    """Return edges with their mean fraud probability and their fraud rate as a fraction."""
    payment_count = F.col("tx_count")
    return totals.select(
        *PAIR_KEYS,
        "weight",
        "tx_count",
        "fraud_count",
        fraction(F.col("probability_sum"), payment_count).alias("fraud_prob_avg"),
        fraction(F.col("fraud_count"), payment_count).alias("fraud_rate"),
    )


def top_edges_by_payment_count(edges: DataFrame, limit: int = 5_000) -> DataFrame:
    """Return the top edges by payment count, limited to a number the dashboard can render."""
    return edges.orderBy(F.desc("tx_count"), *PAIR_KEYS).limit(limit)


def account_totals(edges: DataFrame) -> DataFrame:
    """Aggregate edge totals by account: payments received and made, and fraud exposure as buyer or seller."""
    endpoints = edges.selectExpr(
        "stack(2, buyer_id, 0L, tx_count, seller_id, tx_count, 0L) AS (node, received, made)",
        "tx_count",
        "fraud_count",
        "probability_sum",
    )
    return endpoints.groupBy("node").agg(
        F.sum("received").alias("in_degree"),
        F.sum("made").alias("out_degree"),
        F.sum("tx_count").alias("payment_count"),
        F.sum("fraud_count").alias("fraud_count"),
        fraction(F.sum("probability_sum"), F.sum("tx_count")).alias("avg_fraud_prob"),
        indicator(F.sum("fraud_count") > 0).alias("is_fraud_node"),
    )
