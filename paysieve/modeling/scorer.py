"""Scoring of new payments with a saved model and the payment history it was trained on.

Features are computed as if each payment were the only upsert into that history: it is counted once in
its groups, replacing its previous version if one exists, and the fitted statistics stay fixed.
Its score therefore does not depend on which other payments are scored, or when.

The history is saved in hash-bucketed tables, one per lookup key. Scoring a small batch reads only the
buckets that contain its keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import indicator
from paysieve.modeling.classifiers import FraudClassifier
from paysieve.modeling.matrix import feature_matrix
from paysieve.operators.cleaning import (
    PAYMENT_DEFAULTS,
    AmountOutlierRules,
    IqrBounds,
    fill_defaults,
)
from paysieve.operators.feature_set import FeatureSet
from paysieve.operators.features import (
    COUNT_KEYS,
    GROUP_KEYS,
    PREVIOUS_CREATED,
    FeatureStatistics,
)
from paysieve.operators.joins import (
    Lookup,
    is_small,
    join_lookup,
    join_lookups,
    split_by_keys,
)
from paysieve.operators.labels import PARTY_ATTRIBUTES, label_payments
from paysieve.operators.moments import Moments
from paysieve.operators.ordering import with_preceding_max
from paysieve.schemas import CREATED, PAIR_KEYS
from paysieve.scratch import materialize
from paysieve.session import run_concurrently
from paysieve.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from paysieve.sources.store import TableStore

_SCORER_ARTIFACT_NAME = "scorer"
_PAYMENTS_PER_BUCKET = 2_000_000
# Key columns of each history table. The first is the bucketing key.
_TABLE_KEYS = {
    "versions": ["dpt_id"],
    "timeline": ["buyer_id", "dpt_id"],
    "companies": ["company_id"],
    **COUNT_KEYS,
}


@dataclass(frozen=True)
class PaymentHistory:
    """The statistics and lookup tables used to compute features for new payments."""

    amount_rules: AmountOutlierRules
    statistics: FeatureStatistics
    # Returns a table by name. Given a DataFrame with the table's bucketing key, it may prune non-matching rows.
    table: Callable[[str, DataFrame | None], DataFrame]

    @classmethod
    def of(cls, features: FeatureSet, companies: DataFrame) -> PaymentHistory:
        """Build the history from a feature set and the cleaned companies."""
        history = features.timeline
        tables = {
            "versions": history.select(
                "dpt_id", F.struct(*GROUP_KEYS).alias("earlier")
            ),
            "timeline": history.select(
                "buyer_id", "dpt_id", CREATED, PREVIOUS_CREATED
            ).dropna(subset=CREATED),
            "companies": companies.select("company_id", *PARTY_ATTRIBUTES),
            **{
                name: history.groupBy(*keys).agg(F.count("*").alias(name))
                for name, keys in COUNT_KEYS.items()
            },
        }
        return cls(
            features.amount_rules, features.statistics, lambda name, _: tables[name]
        )

    def save_tables(self, store: TableStore) -> None:
        """Write the lookup tables, scaling the bucket count with the size of the history."""
        num_buckets = max(
            DEFAULT_BUCKETS,
            self.table("versions", None).count() // _PAYMENTS_PER_BUCKET,
        )
        tables = [
            KeyedTable(store, name, keys, num_buckets)
            for name, keys in _TABLE_KEYS.items()
        ]
        run_concurrently(
            store.spark,
            *[partial(table.replace, self.table(table.name, None)) for table in tables],
        )

    def features(self, payments: DataFrame, key: str) -> DataFrame:
        """Build the `feature_matrix` for raw payments, which must be materialized and unique on `key`."""
        with_counts = materialize(
            self._with_counts(fill_defaults(payments, PAYMENT_DEFAULTS), key)
        )
        with_previous_times = with_counts.join(
            self._previous_times(payments, key), key, "left"
        )
        features_df = materialize(
            self.amount_rules.apply(self.statistics.apply(with_previous_times))
        )
        company_ids = features_df.select(
            F.explode(F.array(*PAIR_KEYS)).alias("company_id")
        )
        return feature_matrix(
            label_payments(features_df, self.table("companies", company_ids)), key
        )

    def _with_counts(self, payments: DataFrame, key: str) -> DataFrame:
        versions = self.table("versions", payments)
        if not is_small(versions):
            key_hash = F.xxhash64(
                F.col("dpt_id").try_cast(versions.schema["dpt_id"].dataType)
            )
            versions, _ = split_by_keys(
                versions, key_hash, payments.select(key_hash.alias("key_hash"))
            )
        joined = materialize(join_lookup(payments, versions, ["dpt_id"], spread=key))
        with_counts = join_lookups(
            joined,
            [
                Lookup(self.table(name, joined), keys, key)
                for name, keys in COUNT_KEYS.items()
            ],
        )
        for name, keys in COUNT_KEYS.items():
            already_counted = reduce(
                and_, [F.col("earlier")[column] == F.col(column) for column in keys]
            )
            with_counts = with_counts.withColumn(
                name, F.zeroifnull(name) + 1 - indicator(already_counted)
            )
        return with_counts.drop("earlier")

    def _previous_times(self, payments: DataFrame, key: str) -> DataFrame:
        """Look up the buyer's previous payment time with an as-of join: union with the history, then forward-fill."""
        timestamped = payments.filter(F.col(CREATED).isNotNull()).select(
            key, "buyer_id", CREATED, "dpt_id"
        )
        buyers = timestamped.select("buyer_id").distinct()
        history = self.table("timeline", timestamped)
        buyer_history = join_lookup(
            history, buyers, ["buyer_id"], spread="dpt_id", how="left_semi"
        )
        combined = timestamped.unionByName(
            buyer_history.withColumn("is_entry", F.lit(True)), allowMissingColumns=True
        )
        history_entry = F.when(
            F.col("is_entry"), F.struct(CREATED, "dpt_id", PREVIOUS_CREATED)
        )
        forward_filled = with_preceding_max(
            combined, ["buyer_id"], [CREATED, "dpt_id", key], {"latest": history_entry}
        )
        latest = F.col("latest")
        previous_time = F.when(
            latest["dpt_id"] == F.col("dpt_id"), latest[PREVIOUS_CREATED]
        ).otherwise(latest[CREATED])
        return forward_filled.filter(F.col("is_entry").isNull()).select(
            key, previous_time.alias(PREVIOUS_CREATED)
        )


@dataclass(frozen=True)
class PaymentScorer:
    """A classifier and the payment history it was trained on."""

    classifier: FraudClassifier
    history: PaymentHistory

    def save(self, store: TableStore) -> None:
        """Publish the model, tables and statistics as one artifact, so that their versions always match."""
        self.fit_and_save(lambda: self.classifier, self.history, store)

    @staticmethod
    def fit_and_save(
        fit: Callable[[], FraudClassifier], history: PaymentHistory, store: TableStore
    ) -> None:
        """Like `save`, but write the tables concurrently with `fit`, whose many short jobs leave cores idle."""
        metadata = {
            "amount_rules": history.amount_rules,
            "statistics": history.statistics,
        }

        def write_artifact(path: str) -> None:
            classifier, _ = run_concurrently(
                store.spark,
                fit,
                partial(history.save_tables, TableStore(store.spark, path)),
            )
            classifier.model.save(f"{path}/model")
            metadata["class_rows"] = list(classifier.class_rows.items())

        store.publish(_SCORER_ARTIFACT_NAME, write_artifact, metadata)

    @staticmethod
    def is_saved(store: TableStore) -> bool:
        """Return whether the store contains a complete scorer."""
        return store.find(_SCORER_ARTIFACT_NAME) is not None

    @classmethod
    def load(cls, store: TableStore) -> PaymentScorer:
        """Load the scorer published by `save`."""
        version = store.current(_SCORER_ARTIFACT_NAME)
        metadata = store.describe(version)
        history_store = TableStore(store.spark, version.path)
        (fences, ranges), (counts, gap, amount_range) = (
            metadata["amount_rules"],
            metadata["statistics"],
        )
        count_moments = {
            feature: Moments(*moments) for feature, moments in counts.items()
        }
        history = PaymentHistory(
            AmountOutlierRules(
                IqrBounds(*fences), [tuple(bounds) for bounds in ranges]
            ),
            FeatureStatistics(count_moments, Moments(*gap), tuple(amount_range)),
            lambda name, keys_df: KeyedTable(
                history_store, name, _TABLE_KEYS[name]
            ).read(keys_df),
        )
        return cls(
            FraudClassifier(
                PipelineModel.load((version / "model").path),
                dict(metadata["class_rows"]),
            ),
            history,
        )

    def score(self, payments: DataFrame, key: str) -> DataFrame:
        """Compute `PaymentHistory.features` and add the classifier's predictions."""
        return self.classifier.score(self.history.features(payments, key))
