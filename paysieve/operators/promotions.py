"""Promotion cashback costs and their exposure to fraud and self-payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions import measures
from paysieve.operators.cleaning import NO_PROMOTION
from paysieve.operators.joins import join_lookup
from paysieve.operators.keys import first_per_key


def cashback_exposure(labelled_payments: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compute total, fraud and self-payment usage counts and cashback for each promotion used.

    Cashback per use comes from the promotion's first exported row and is null for unknown promotions.
    """
    join_key = "dpt_promotion_id"
    cashback = F.col("cashback_per_use")
    usage_counts = (
        labelled_payments.filter(F.col(join_key) != NO_PROMOTION)
        .groupBy(join_key)
        .agg(
            measures.payment_count().alias("usage_count"),
            measures.fraud_count().alias("fraud_count"),
            F.count_if(F.col("buyer_id") == F.col("seller_id")).alias(
                "self_payment_count"
            ),
        )
    )
    promotion_lookup = first_per_key(promotions, join_key, "row_no").select(
        join_key,
        "promotion_name",
        F.col("transaction_promo_cashback_amount").alias("cashback_per_use"),
    )
    return join_lookup(usage_counts, promotion_lookup, [join_key]).withColumns(
        {
            "total_cashback": F.col("usage_count") * cashback,
            "fraud_cashback": F.col("fraud_count") * cashback,
            "self_payment_cashback": F.col("self_payment_count") * cashback,
        }
    )
