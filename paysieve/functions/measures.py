"""Aggregate expressions over scored payments, shared by the network, reports and dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.numbers import fraction, percentage, rounded_ratio, widened_sum
from paysieve.schemas import AMOUNT


def payment_count() -> Column:
    """Count all payments."""
    return F.count("*")


def fraud_count() -> Column:
    """Count the payments labelled as fraud."""
    return F.count_if(F.col("is_fraud") == 1)


def fraud_pct() -> Column:
    """Return the percentage of payments labelled as fraud."""
    return percentage(fraud_count(), payment_count())


def rounded_fraud_pct() -> Column:
    """Return `fraud_pct` rounded to 2 decimal places."""
    return rounded_ratio(fraud_count() * 100, payment_count(), "decimal(5,2)")


def total_amount() -> Column:
    """Sum all payment amounts. The result is null if there are no payments."""
    return F.sum(AMOUNT)


def fraud_amount() -> Column:
    """Sum the fraud amounts. The result is 0 if no payment is fraudulent, and null if there are no payments."""
    return F.sum(F.when(F.col("is_fraud") == 1, F.col(AMOUNT)).otherwise(0))


def probability_sum() -> Column:
    """Sum the fraud probabilities. Means are derived from this sum because Spark's decimal `avg` loses precision."""
    return widened_sum(F.col("fraud_probability"))


def mean_probability() -> Column:
    """Return the mean fraud probability."""
    return fraction(probability_sum(), payment_count())


def rounded_mean_probability() -> Column:
    """Return the mean of the fraud probabilities (decimal scale 5), rounded to 4 decimal places."""
    return rounded_ratio(probability_sum(), payment_count(), "decimal(6,4)")


def risk_count(level: str) -> Column:
    """Count the payments at the given risk level."""
    return F.count_if(F.col("risk_level") == level)
