"""Standard analyst queries that summarize the warehouse's tables, views and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions import measures
from paysieve.functions.numbers import (
    fraction,
    money_in_units,
    rounded_ratio,
    widened_sum,
)
from paysieve.operators.ordering import top_n
from paysieve.operators.views import HIGH_RISK_PAIR
from paysieve.schemas import PAIR_KEYS

MILLION = 10**6
BILLION = 10**9


def fraud_overview(predictions: DataFrame) -> DataFrame:
    """Return overall payment counts, the fraud rate, and the total and fraud amounts in billions."""
    return predictions.agg(
        measures.payment_count().alias("total_transactions"),
        measures.fraud_count().alias("fraud_count"),
        measures.rounded_fraud_pct().alias("fraud_rate_pct"),
        money_in_units(measures.total_amount(), BILLION).alias("total_amount_billion"),
        money_in_units(measures.fraud_amount(), BILLION).alias("fraud_amount_billion"),
    )


def risk_level_distribution(predictions: DataFrame) -> DataFrame:
    """Aggregate payment counts and amounts by risk level, highest risk first."""
    level = F.col("risk_level")
    payment_count = measures.payment_count()
    # The window runs after the aggregation, over at most four rows.
    total_count = F.sum(payment_count).over(Window.partitionBy())
    level_stats = predictions.groupBy(level).agg(
        payment_count.alias("tx_count"),
        rounded_ratio(payment_count * 100, total_count, "decimal(5,2)").alias("pct"),
        (measures.rounded_mean_probability() * 100)
        .cast("decimal(6,2)")
        .alias("avg_fraud_prob_pct"),
        money_in_units(measures.total_amount(), MILLION).alias("total_amount_million"),
        F.when(level == "High", 1)
        .when(level == "Medium", 2)
        .otherwise(3)
        .alias("sort_order"),
    )
    return level_stats.orderBy("sort_order", level.asc_nulls_last())


def top_high_risk_pairs(fraud_pairs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top high-risk pairs, ranked by fraud rate and then payment count."""
    high_risk = fraud_pairs.filter(F.col("pair_risk_label") == HIGH_RISK_PAIR)
    return top_n(
        high_risk, [F.desc("fraud_rate"), F.desc("tx_count"), *PAIR_KEYS], limit
    ).select(
        *PAIR_KEYS,
        "tx_count",
        "fraud_count",
        rounded_ratio(
            F.col("fraud_count") * 100, F.col("tx_count"), "decimal(5,2)"
        ).alias("fraud_rate_pct"),
        money_in_units(F.col("total_amount"), MILLION).alias("total_amount_million"),
        "pair_risk_label",
        "position",
    )


def flagged_account_summary(flagged_accounts: DataFrame) -> DataFrame:
    """Return the count, mean age and mean fraud probability of flagged companies by account status."""
    age = F.col("company_age_days")
    probability = F.col("avg_fraud_prob")
    return flagged_accounts.groupBy("account_status").agg(
        F.count("*").alias("account_count"),
        rounded_ratio(F.sum(age), F.count(age), "decimal(10,0)")
        .cast("int")
        .alias("avg_age_days"),
        fraction(widened_sum(probability), F.count(probability)).alias(
            "avg_fraud_prob"
        ),
    )


def rank_company_types_by_fraud_rate(
    risk_by_type: DataFrame, min_payments: int = 10
) -> DataFrame:
    """Sort company-type groups by descending fraud rate, excluding those too small for a meaningful rate."""
    eligible_groups = risk_by_type.filter(F.col("total_tx") >= min_payments)
    return eligible_groups.orderBy(F.desc("fraud_rate_pct"), "buyer_type", "buyer_kyc")


def top_promotion_misusers(misuse_report: DataFrame, limit: int = 20) -> DataFrame:
    """Return the buyers with the most payments in the promotion misuse report."""
    return top_n(misuse_report, [F.desc("promo_usage_count"), "buyer_id"], limit)


def top_high_risk_accounts(accounts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top high-risk accounts, ranked by rounded mean fraud probability and then payment count."""
    return top_n(
        accounts,
        [F.desc("avg_fraud_prob"), F.desc("total_tx"), "account_id", "role"],
        limit,
    )


def top_pagerank_accounts(nodes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top accounts by PageRank, with their mean fraud probability as a percentage."""
    fraud_prob_pct = (
        (F.col("avg_fraud_prob").cast("decimal(6,4)") * 100)
        .cast("decimal(6,2)")
        .alias("avg_fraud_prob_pct")
    )
    top_nodes = nodes.orderBy(F.desc("pagerank"), "node").limit(limit)
    return top_nodes.select(
        "node",
        "pagerank",
        "in_degree",
        "out_degree",
        "fraud_count",
        fraud_prob_pct,
        "is_fraud_node",
    )
