"""Input tables and the base payment datasets shared by the queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.graph.edges import label_edges, unlabelled_edge_totals
from paysieve.graph.network import PaymentNetwork
from paysieve.operators import cleaning, labels, warehouse
from paysieve.operators.feature_set import FEATURE_INPUTS, FeatureSet
from paysieve.schemas import AMOUNT, LIVE_SCORE, PAIR_KEYS
from paysieve.scratch import scratch_path
from paysieve.sources.store import TableStore
from paysieve.sources.tables import read_table

# Compute company ages as of the end of the reporting period so results do not depend on the run date.
AS_OF = datetime(2024, 7, 1)


def output_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Return the store for a query's output tables, defaulting to a scratch directory."""
    return TableStore(spark, output_dir or scratch_path(spark, "output"))


def filter_screened(payments: DataFrame) -> DataFrame:
    """Filter to screened payments. Requires `LIVE_SCORE`; call after computing features over all payments."""
    return labels.with_screening_prediction(cleaning.exclude_self_payments(payments))


class Inputs:
    """Lazy reader for input tables. DataFrames passed by keyword override the same-named tables in `data_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: datetime = AS_OF,
        **given: DataFrame,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._as_of = as_of
        self._given = given

    def table(self, name: str) -> DataFrame:
        """Return the named raw table, or its override if one was provided."""
        return (
            self._given[name]
            if name in self._given
            else read_table(self._spark, self._data_dir, name)
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Raw payments, including redelivered duplicates."""
        return self.table("payments")

    @cached_property
    def companies(self) -> DataFrame:
        """Raw company export, including duplicate IDs."""
        return self.table("companies")

    @cached_property
    def scores(self) -> DataFrame:
        """Payment fraud probabilities from external screening models."""
        return self.table("screening_scores")

    def clean_companies(self) -> DataFrame:
        """Return the cleaned companies used for analysis and the dashboard."""
        return cleaning.clean_companies(self.companies, self._as_of)

    def dim_company(self) -> DataFrame:
        """Build the warehouse company dimension."""
        return warehouse.build_company_dimension(
            cleaning.deduplicate_companies(self.companies), self._as_of
        )

    def flagged(self) -> DataFrame:
        """Return the IDs of companies whose payments are labelled as fraud."""
        return labels.get_flagged_company_ids(
            cleaning.deduplicate_companies(self.companies)
        )

    def prepared(self, *columns: str) -> DataFrame:
        """Return deduplicated payments with non-null buyer and seller IDs and defaults filled in.

        Selects the payment, buyer and seller IDs plus `columns`, which may be `payments` columns or `LIVE_SCORE`.
        """
        return self._prepare(self.payments, columns)

    def modelled(self, *columns: str) -> DataFrame:
        """Return the `prepared` payments, excluding self-payments."""
        return self._prepare(cleaning.exclude_self_payments(self.payments), columns)

    def screened(self, *columns: str) -> DataFrame:
        """Return the `modelled` payments that have a live score, with the screening prediction."""
        return labels.with_screening_prediction(self.modelled(LIVE_SCORE, *columns))

    def feature_inputs(self, *columns: str) -> DataFrame:
        """Return the `prepared` payments with the feature input columns, shuffling by ID only to join scores."""
        return self._prepare(
            self.payments,
            [*FEATURE_INPUTS, *columns],
            in_place=LIVE_SCORE not in columns,
        )

    def features(self, *columns: str) -> DataFrame:
        """Return the `prepared` payments with all features, reading only the feature inputs and `columns`."""
        return FeatureSet.learn(self.feature_inputs(*columns)).payments

    def labelled_features(self, *columns: str) -> DataFrame:
        """Return `features` with buyer and seller attributes and the fraud label."""
        return FeatureSet.learn(
            self.feature_inputs(*columns), self.clean_companies()
        ).payments

    def described_features(
        self, source: DataFrame, attributes: Mapping[str, str], *columns: str
    ) -> DataFrame:
        """Return `labelled_features` enriched with extra buyer and seller attributes.

        `attributes` maps each attribute name to its column in the `source` company table.
        """
        lookup = source.select(
            "company_id",
            *[F.col(column).alias(name) for name, column in attributes.items()],
        )
        companies = self.clean_companies().join(lookup, "company_id", "left")
        return FeatureSet.learn(
            self.feature_inputs(*columns), companies, carried=list(attributes)
        ).payments

    def labelled(self, payments: DataFrame) -> DataFrame:
        """Add the `is_fraud` label to the given payments."""
        return labels.with_fraud_label(payments, self.flagged())

    def unlabelled_edges(self) -> DataFrame:
        """Aggregate screened payments into edges, for metrics that do not need fraud labels."""
        return unlabelled_edge_totals(self.screened(AMOUNT))

    def edges(self) -> DataFrame:
        """Aggregate screened payments into edges with fraud counts."""
        return label_edges(self.unlabelled_edges(), self.flagged())

    def network(self) -> PaymentNetwork:
        """Build the network of screened payments."""
        return PaymentNetwork(self.edges())

    def _prepare(
        self, payments: DataFrame, columns: Sequence[str], in_place: bool = False
    ) -> DataFrame:
        prepared = cleaning.prepare_payments(payments, in_place)
        if LIVE_SCORE in columns:
            prepared = labels.with_live_score(prepared, self.scores)
        return prepared.select(*dict.fromkeys(["dpt_id", *PAIR_KEYS, *columns]))
