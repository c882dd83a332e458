"""Compute amount outlier flags and behavioural features in a single step."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from paysieve.functions.numbers import DEFAULT_SEED
from paysieve.operators.cleaning import AmountOutlierRules
from paysieve.operators.features import (
    GROUP_KEYS,
    FeatureStatistics,
    fit_features,
    materialize_timeline,
)
from paysieve.schemas import AMOUNT, CREATED
from paysieve.session import run_concurrently

# The raw columns that features are computed from.
FEATURE_INPUTS = ["dpt_id", *GROUP_KEYS, AMOUNT, CREATED]


class FeatureSet(NamedTuple):
    """Payments with amount flags and behavioural features, plus their timeline and fitted rules and statistics."""

    payments: DataFrame
    timeline: DataFrame
    amount_rules: AmountOutlierRules
    statistics: FeatureStatistics

    @classmethod
    def learn(
        cls,
        prepared_payments: DataFrame,
        companies: DataFrame | None = None,
        seed: int = DEFAULT_SEED,
        carried: Sequence[str] = (),
    ) -> FeatureSet:
        """Flag amount outliers and build features for the output of `prepare_payments`.

        The outlier rules and feature statistics are fitted concurrently on the same materialized timeline.
        """
        timeline = materialize_timeline(prepared_payments)
        amount_rules, (features_df, statistics) = run_concurrently(
            prepared_payments.sparkSession,
            lambda: AmountOutlierRules.learn(timeline, seed, is_stored=True),
            lambda: fit_features(timeline, companies, carried),
        )
        return cls(amount_rules.apply(features_df), timeline, amount_rules, statistics)
