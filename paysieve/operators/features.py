"""Behavioural features of cleaned payments: relationships, bursts, promotion use and scaling.

All z-scores are computed over payments rather than groups, so a pair with n payments has
weight n. Each `add_` function adds one family of features; `build_features` adds them all
and reuses intermediate results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.calendar import MICROS_PER_MINUTE, elapsed_micros
from paysieve.functions.numbers import OUTLIER_Z_THRESHOLD, fraction, indicator
from paysieve.operators.cleaning import NO_PROMOTION, exclude_self_payments
from paysieve.operators.joins import join_lookup, with_group_totals
from paysieve.operators.labels import build_attribute_lookups, with_label_from_parties
from paysieve.operators.moments import Moments, integer_moments
from paysieve.operators.ordering import top_n, with_previous_time
from paysieve.schemas import AMOUNT, CREATED, PAIR_KEYS, ROLES
from paysieve.scratch import materialize
from paysieve.session import run_concurrently

# A payment made less than this many minutes after the buyer's previous one is part of a burst.
BURST_MINUTES = 15

# Grouping keys for each count feature.
COUNT_KEYS = {
    "transaction_count": PAIR_KEYS,
    "promo_usage_count_buyer": ["buyer_id", "dpt_promotion_id"],
    "promo_usage_count_seller": ["seller_id", "dpt_promotion_id"],
}
GROUP_KEYS = [*PAIR_KEYS, "dpt_promotion_id"]
PROMOTION_COUNTS = [f"promo_usage_count_{role}" for role in ROLES]
PREVIOUS_CREATED = "previous_created_datetime"


class FeatureStatistics(NamedTuple):
    """Fitted statistics used to derive features from a payment's counts, time gap and amount."""

    counts: dict[str, Moments]
    gap: Moments
    amount_range: tuple[float | None, float | None]

    def apply(self, payments: DataFrame) -> DataFrame:
        """Add the remaining features to payments that have the `COUNT_KEYS` columns and `PREVIOUS_CREATED`."""
        columns = {
            **_relationship_columns(
                self.counts["transaction_count"], OUTLIER_Z_THRESHOLD
            ),
            **_burst_columns(BURST_MINUTES, first_is_burst=True),
            **_gap_score_columns(self.gap, OUTLIER_Z_THRESHOLD),
            **_promotion_columns(self.counts, OUTLIER_Z_THRESHOLD),
            "transaction_amount_scaled": _min_max_scaled(*self.amount_range),
        }
        return (
            add_self_payment_flag(payments).withColumns(columns).drop(PREVIOUS_CREATED)
        )


def build_features(
    payments: DataFrame, companies: DataFrame | None = None
) -> DataFrame:
    """Add all sixteen behavioural features without adding or removing rows.

    If cleaned `companies` are given, also add the `label_payments` columns, with no extra join on the payments.
    """
    return fit_features(materialize_timeline(payments), companies)[0]


def materialize_timeline(payments: DataFrame) -> DataFrame:
    """Add the timestamp of the buyer's previous payment and materialize the result for reuse."""
    return materialize(_with_previous_payment_time(payments), compact=True)


def fit_features(
    timeline: DataFrame,
    companies: DataFrame | None = None,
    extra_attributes: Sequence[str] = (),
) -> tuple[DataFrame, FeatureStatistics]:
    """Build features from a materialized timeline and return them with the statistics needed for new payments.

    The company columns in `extra_attributes` are added for both parties, with no extra join on the payments.
    """
    amount = F.col(AMOUNT).cast("double")
    (counts_df, count_moments), gap_moments, amount_range = run_concurrently(
        timeline.sparkSession,
        lambda: _compute_counts_and_moments(
            timeline, list(COUNT_KEYS), companies, extra_attributes
        ),
        lambda: _gap_moments(timeline),
        lambda: tuple(timeline.agg(F.min(amount), F.max(amount)).first()),
    )
    statistics = FeatureStatistics(count_moments, gap_moments, amount_range)
    return statistics.apply(_join_counts(timeline, counts_df)), statistics


def add_self_payment_flag(payments: DataFrame) -> DataFrame:
    """Add `is_self_transaction`: 1 where an account pays itself."""
    return payments.withColumn(
        "is_self_transaction", indicator(F.col("buyer_id") == F.col("seller_id"))
    )


def add_counts(payments: DataFrame, *count_names: str) -> DataFrame:
    """Add the named `COUNT_KEYS` columns, without their z-scores."""
    return _join_counts(payments, _build_count_table(payments, count_names))


def add_relationship_scores(
    payments: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Add the buyer-seller pair's transaction count, its z-score and a flag for unusually high counts."""
    pair_counts, moments = _compute_counts_and_moments(payments, ["transaction_count"])
    return _join_counts(payments, pair_counts).withColumns(
        _relationship_columns(moments["transaction_count"], z_threshold)
    )


def add_burst_flags(
    payments: DataFrame,
    burst_minutes: float = BURST_MINUTES,
    first_is_burst: bool = True,
) -> DataFrame:
    """Add the minutes since the buyer's previous payment, a burst flag and a burst intensity.

    A buyer's first payment and payments with a null timestamp have a gap of 0. They count as bursts
    unless `first_is_burst` is false.
    """
    return (
        _with_previous_payment_time(payments)
        .withColumns(_burst_columns(burst_minutes, first_is_burst))
        .drop(PREVIOUS_CREATED)
    )


def add_burst_features(
    payments: DataFrame,
    burst_minutes: float = BURST_MINUTES,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
    first_is_burst: bool = True,
) -> DataFrame:
    """Add the `add_burst_flags` columns, plus the gap's z-score and a flag for unusually long gaps."""
    timeline = materialize_timeline(payments)
    columns = {
        **_burst_columns(burst_minutes, first_is_burst),
        **_gap_score_columns(_gap_moments(timeline), z_threshold),
    }
    return timeline.withColumns(columns).drop(PREVIOUS_CREATED)


def add_promotion_exploitation(
    payments: DataFrame,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
    count_no_promotion: bool = True,
) -> DataFrame:
    """Add the buyer's and seller's usage counts for each payment's promotion, with z-scores and flags.

    By default, "no promotion" is counted like any other promotion. If `count_no_promotion` is false,
    those payments get null counts and scores and are excluded from the statistics.
    """
    included_payments = (
        payments
        if count_no_promotion
        else payments.filter(F.col("dpt_promotion_id") != NO_PROMOTION)
    )
    usage_counts, moments = _compute_counts_and_moments(
        included_payments, PROMOTION_COUNTS
    )
    return _join_counts(payments, usage_counts).withColumns(
        _promotion_columns(moments, z_threshold)
    )


def add_amount_scaling(payments: DataFrame) -> DataFrame:
    """Add the min-max scaled amount and its population z-score; both are null if all amounts are equal."""
    amount = F.col(AMOUNT).cast("double")
    min_amount, max_amount, mean, stddev = payments.agg(
        F.min(amount), F.max(amount), F.avg(amount), F.stddev_pop(amount)
    ).first()
    return payments.withColumns(
        {
            "transaction_amount_scaled": _min_max_scaled(min_amount, max_amount),
            "transaction_amount_standardized": Moments(
                mean, stddev if min_amount != max_amount else None
            ).z_score(amount),
        }
    )


def summarize_relationships(
    payments: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return the volume, burst count, fraud count and relationship score for each buyer-seller pair.

    `payments` must have `is_burst` and `is_fraud` and include self-payments, which contribute to the
    z-score statistics but are excluded from the output.
    """
    pairs = materialize(
        payments.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("transaction_count"),
            F.sum(AMOUNT).cast("double").alias("total_amount"),
            fraction(F.sum(AMOUNT), F.count("*")).alias("avg_amount"),
            F.sum("is_burst").alias("burst_count"),
            F.sum("is_fraud").alias("fraud_count"),
        )
    )
    [moments] = integer_moments(
        pairs, ["transaction_count"], weight="transaction_count"
    )
    return exclude_self_payments(pairs).withColumns(
        _relationship_columns(moments, z_threshold)
    )


def top_anomalous_pairs(
    payments: DataFrame, limit: int = 10, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return the top pairs by transaction count among those whose z-score exceeds `z_threshold`."""
    pair_counts, moments = _compute_counts_and_moments(payments, ["transaction_count"])
    z_score = moments["transaction_count"].z_score(F.col("transaction_count"))
    anomalous_pairs = pair_counts.filter(z_score > z_threshold).select(
        *PAIR_KEYS, "transaction_count"
    )
    return top_n(anomalous_pairs, [F.desc("transaction_count"), *PAIR_KEYS], limit)


def _build_count_table(
    payments: DataFrame,
    count_names: Sequence[str],
    companies: DataFrame | None = None,
    extra_attributes: Sequence[str] = (),
) -> DataFrame:
    """Compute the named counts and a `payments` row count for each combination of their grouping keys.

    Coarser-grained counts and any company attributes are added to this smaller table with one shuffle per party,
    so payments are aggregated once and joined once regardless of how many columns are added.
    """
    keys = [
        key
        for key in GROUP_KEYS
        if any(key in COUNT_KEYS[name] for name in count_names)
    ]
    counts_df, party_lookups = run_concurrently(
        payments.sparkSession,
        lambda: materialize(
            payments.groupBy(*keys).agg(F.count("*").alias("payments")), compact=True
        ),
        lambda: (
            []
            if companies is None
            else build_attribute_lookups(companies, extra_attributes)
        ),
    )
    if len(count_names) == 1 and not party_lookups:
        return counts_df.withColumn(count_names[0], F.col("payments"))
    for party_key in PAIR_KEYS:
        groupings = {
            name: COUNT_KEYS[name]
            for name in count_names
            if COUNT_KEYS[name][0] == party_key
        }
        attribute_tables = [
            lookup.table for lookup in party_lookups if lookup.keys == [party_key]
        ]
        if groupings or attribute_tables:
            counts_df = materialize(
                with_group_totals(
                    counts_df, party_key, "payments", groupings, attribute_tables
                ),
                compact=True,
            )
    counts_df = counts_df.select(
        *keys,
        "payments",
        *count_names,
        *[name for lookup in party_lookups for name in lookup.table.columns[1:]],
    )
    return with_label_from_parties(counts_df) if party_lookups else counts_df


def _compute_counts_and_moments(
    payments: DataFrame,
    count_names: Sequence[str],
    companies: DataFrame | None = None,
    extra_attributes: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, Moments]]:
    counts_df = _build_count_table(payments, count_names, companies, extra_attributes)
    return counts_df, dict(
        zip(count_names, integer_moments(counts_df, count_names, weight="payments"))
    )


def _join_counts(payments: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Join the output of `_build_count_table` to payments, replacing any of its non-key columns they already have."""
    join_keys = [name for name in counts_df.columns if name in GROUP_KEYS]
    added_cols = [
        name for name in counts_df.columns if name not in (*join_keys, "payments")
    ]
    payments = payments.drop(*added_cols)
    return join_lookup(
        payments, counts_df.drop("payments"), join_keys, spread="dpt_id"
    ).select(*payments.columns, *added_cols)


def _with_previous_payment_time(payments: DataFrame) -> DataFrame:
    return with_previous_time(payments, "buyer_id", CREATED, "dpt_id", PREVIOUS_CREATED)


def _gap_micros() -> Column:
    return F.zeroifnull(elapsed_micros(F.col(PREVIOUS_CREATED), F.col(CREATED)))


def _gap_moments(timeline: DataFrame) -> Moments:
    return integer_moments(timeline.select(_gap_micros().alias("gap")), ["gap"])[0]


def _relationship_columns(moments: Moments, z_threshold: float) -> dict[str, Column]:
    z_score = moments.z_score(F.col("transaction_count"))
    return {
        "relationship_score_z": z_score,
        "relationship_anomaly": indicator(z_score > z_threshold),
    }


def _burst_columns(burst_minutes: float, first_is_burst: bool) -> dict[str, Column]:
    gap_minutes = _gap_micros() / MICROS_PER_MINUTE
    is_burst_eligible = F.col(PREVIOUS_CREATED).isNotNull() | F.lit(first_is_burst)
    return {
        "time_diff_minutes": gap_minutes,
        "is_burst": indicator((gap_minutes < burst_minutes) & is_burst_eligible),
        "burst_intensity": F.coalesce(
            F.try_divide(F.lit(1.0), F.log1p(gap_minutes)), F.lit(1.0)
        ),
    }


def _gap_score_columns(moments: Moments, z_threshold: float) -> dict[str, Column]:
    z_score = moments.z_score(_gap_micros())
    return {
        "is_unusual_gap": indicator(z_score > z_threshold),
        "time_diff_minutes_zscore": z_score,
    }


def _promotion_columns(
    moments: Mapping[str, Moments], z_threshold: float
) -> dict[str, Column]:
    columns = {}
    for role, count_name in zip(ROLES, PROMOTION_COUNTS):
        z_score = moments[count_name].z_score(F.col(count_name))
        columns[f"promo_exploit_z_{role}"] = z_score
        columns[f"promo_exploit_{role}"] = indicator(z_score > z_threshold)
    return columns


def _min_max_scaled(min_amount: float | None, max_amount: float | None) -> Column:
    return (
        F.lit(None).cast("double")
        if min_amount == max_amount
        else (F.col(AMOUNT).cast("double") - min_amount) / (max_amount - min_amount)
    )
