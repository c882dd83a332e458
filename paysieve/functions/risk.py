"""Map fraud probabilities to predicted labels and risk bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.numbers import indicator

# Exclusive lower bounds on the probability for medium risk, predicted fraud and high risk.
MEDIUM_RISK_THRESHOLD = 0.3
FRAUD_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.6

# Display names for labels 0 and 1 in reports.
CLASS_NAMES = ("Normal", "Fraud")


def fraud_predicted(probability: Column) -> Column:
    """Return 1 where the probability exceeds `FRAUD_THRESHOLD`, and 0 otherwise."""
    return indicator(probability > FRAUD_THRESHOLD)


def risk_band(probability: Column) -> Column:
    """Return 'High' or 'Medium' above the corresponding threshold, and 'Low' otherwise."""
    is_high = probability > HIGH_RISK_THRESHOLD
    is_medium = probability > MEDIUM_RISK_THRESHOLD
    return F.when(is_high, "High").when(is_medium, "Medium").otherwise("Low")


def risk_level(probability: Column) -> Column:
    """Return the risk band for a probability in (0, 1], or null for exactly 0 and out-of-range values."""
    return F.when((probability > 0) & (probability <= 1), risk_band(probability))


def prediction_columns(probability: Column) -> dict[str, Column]:
    """Return the three prediction columns added to every scored payment."""
    return {
        "fraud_probability": probability,
        "fraud_predicted": fraud_predicted(probability),
        "risk_level": risk_level(probability),
    }
