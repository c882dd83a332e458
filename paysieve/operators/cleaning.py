"""Cleaning of payments, companies and promotions.

Amounts keep their input data type, so decimal amounts sum exactly in all downstream steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.calendar import days_floored, timestamp_ntz_literal
from paysieve.functions.numbers import DEFAULT_SEED, to_exact_fraction, indicator
from paysieve.operators.isolation import IsolationForest, Range, within_ranges
from paysieve.operators.keys import first_per_key, deduplicate_by_key
from paysieve.operators.quantiles import exact_quantiles
from paysieve.schemas import AMOUNT, COMPANY_FLAGS, REGISTERED
from paysieve.scratch import Workspace, materialize
from paysieve.session import run_concurrently

NO_PROMOTION = "No Promotion"
UNKNOWN = "Unknown"

# Default values for nulls, by table and column.
PAYMENT_DEFAULTS = {
    "dpt_promotion_id": NO_PROMOTION,
    AMOUNT: 0,
    "payment_method_name": UNKNOWN,
    "payment_provider_name": UNKNOWN,
}
COMPANY_DEFAULTS = {"company_type_group": UNKNOWN, **dict.fromkeys(COMPANY_FLAGS, 0)}
PROMOTION_DEFAULTS = {
    "dpt_promotion_id": UNKNOWN,
    "promotion_code": UNKNOWN,
    "promotion_name": NO_PROMOTION,
}

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
# The fraction of payments that the isolation forest flags as anomalies.
CONTAMINATION = 0.05


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with `defaults`, ignoring columns that are not in `df`."""
    return df.fillna(
        {name: value for name, value in defaults.items() if name in df.columns}
    )


def deduplicate_valid_payments(
    payments: DataFrame, minimize_shuffle: bool = False
) -> DataFrame:
    """Drop payments with a null buyer or seller and deduplicate by id, treating duplicates as redeliveries.

    The result is partitioned by id. If that is not needed, `minimize_shuffle` shuffles little more than the duplicates.
    """
    valid_payments = payments.filter(
        F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull()
    )
    return (
        deduplicate_by_key(valid_payments, "dpt_id")
        if minimize_shuffle
        else valid_payments.dropDuplicates(["dpt_id"])
    )


def prepare_payments(payments: DataFrame, minimize_shuffle: bool = False) -> DataFrame:
    """Run the cleaning steps that need no statistics: `deduplicate_valid_payments`, then `fill_defaults`."""
    return fill_defaults(
        deduplicate_valid_payments(payments, minimize_shuffle), PAYMENT_DEFAULTS
    )


def exclude_self_payments(payments: DataFrame) -> DataFrame:
    """Keep payments whose buyer and seller differ. Self-payments are not modelled."""
    return payments.filter(F.col("buyer_id") != F.col("seller_id"))


class IqrBounds(NamedTuple):
    """Outlier bounds for the IQR rule. Both are None when there are no values."""

    lower: float | None
    upper: float | None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, iqr_multiplier: float = IQR_MULTIPLIER
    ) -> IqrBounds:
        """Compute the fences `iqr_multiplier` interquartile ranges below `q1` and above `q3`."""
        if q1 is None:
            return cls(None, None)
        margin = to_exact_fraction(iqr_multiplier) * (
            to_exact_fraction(q3) - to_exact_fraction(q1)
        )
        return cls(
            float(to_exact_fraction(q1) - margin), float(to_exact_fraction(q3) + margin)
        )

    def flag(self, value: Column) -> Column:
        """Return an indicator that is 1 for values strictly outside the bounds."""
        return indicator((value < F.lit(self.lower)) | (value > F.lit(self.upper)))


class AmountOutlierRules(NamedTuple):
    """Outlier thresholds for amounts, fitted on a set of payments."""

    fences: IqrBounds
    anomalous_ranges: list[Range]

    @classmethod
    def learn(
        cls, payments: DataFrame, seed: int = DEFAULT_SEED, is_stored: bool = False
    ) -> AmountOutlierRules:
        """Compute the IQR fences and fit the isolation forest. Set `is_stored` to read materialized input directly."""
        with _materialize_amounts(payments, is_stored) as amounts:
            fences, ranges = run_concurrently(
                payments.sparkSession,
                lambda: _compute_iqr_fences(amounts, IQR_MULTIPLIER),
                lambda: _fit_isolation_forest(amounts, seed).anomalous_ranges(
                    amounts, AMOUNT, CONTAMINATION
                ),
            )
        return cls(fences, ranges)

    def apply(self, payments: DataFrame) -> DataFrame:
        """Add `is_outlier_iqr` and `anomaly`."""
        amount = F.col(AMOUNT).cast("double")
        anomaly = indicator(within_ranges(amount, self.anomalous_ranges))
        return payments.withColumns(
            {"is_outlier_iqr": self.fences.flag(amount), "anomaly": anomaly}
        )


def flag_amount_outliers(
    payments: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add `is_outlier_iqr`: 1 for amounts strictly outside the IQR fences, computed from exact quartiles."""
    with _materialize_amounts(payments) as amounts:
        fences = _compute_iqr_fences(amounts, iqr_multiplier)
    return payments.withColumn(
        "is_outlier_iqr", fences.flag(F.col(AMOUNT).cast("double"))
    )


def flag_amount_anomalies(
    payments: DataFrame, contamination: float = CONTAMINATION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the isolation forest's `anomaly_score`, and an `anomaly` flag for the top `contamination` fraction."""
    with _materialize_amounts(payments) as amounts:
        forest = _fit_isolation_forest(amounts, seed)
        ranges = forest.anomalous_ranges(amounts, AMOUNT, contamination)
    amount = F.col(AMOUNT).cast("double")
    anomaly = indicator(within_ranges(amount, ranges))
    return payments.withColumns(
        {"anomaly_score": forest.score(amount), "anomaly": anomaly}
    )


def clean_payments(payments: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Prepare raw payments and add the `is_outlier_iqr` and `anomaly` flags."""
    prepared = prepare_payments(payments)
    return AmountOutlierRules.learn(prepared, seed).apply(prepared)


def deduplicate_companies(companies: DataFrame) -> DataFrame:
    """Keep the first exported row per company, to prevent fan-out when joining to payments."""
    return first_per_key(companies, "company_id", "row_no").drop("row_no")


def clean_companies(companies: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Deduplicate companies, fill defaults, blacklist those flagged for fraud, and add their age in days at `as_of`."""
    filled = fill_defaults(deduplicate_companies(companies), COMPANY_DEFAULTS)
    typed = filled.withColumns(
        {
            flag: F.col(flag).cast("int")
            for flag in COMPANY_FLAGS
            if flag in filled.columns
        }
    )
    blacklist_flag = F.col("blacklist_account_flag")
    corrected_flag = F.when(
        (F.col("user_fraud_flag") == 1) & (blacklist_flag == 0), 1
    ).otherwise(blacklist_flag)
    age_days = days_floored(F.col(REGISTERED), timestamp_ntz_literal(as_of))
    return typed.withColumns(
        {"blacklist_account_flag": corrected_flag, "company_age_days": age_days}
    )


def clean_promotions(promotions: DataFrame) -> DataFrame:
    """Fill null promotion ids, codes and names with defaults, keeping all rows."""
    return fill_defaults(promotions, PROMOTION_DEFAULTS)


@contextmanager
def _materialize_amounts(
    payments: DataFrame, is_stored: bool = False
) -> Iterator[DataFrame]:
    """Yield only the hashed id and amount (16 bytes per row) for repeated scans, materializing unless `is_stored`."""
    amounts = payments.select(
        F.xxhash64("dpt_id").alias("key"), F.col(AMOUNT).cast("double")
    )
    with Workspace(payments.sparkSession):
        yield amounts if is_stored else materialize(amounts)


def _compute_iqr_fences(amounts: DataFrame, iqr_multiplier: float) -> IqrBounds:
    [(q1, q3)] = exact_quantiles(amounts, [F.col(AMOUNT)], [0.25, 0.75])
    return IqrBounds.around(q1, q3, iqr_multiplier)


def _fit_isolation_forest(amounts: DataFrame, seed: int) -> IsolationForest:
    return IsolationForest.fit(amounts, AMOUNT, "key", seed=seed)
