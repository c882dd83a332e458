"""Append-only streaming jobs that label or score each incoming payment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysieve.modeling.scorer import PaymentScorer
from paysieve.operators.cleaning import exclude_self_payments
from paysieve.operators.features import add_self_payment_flag
from paysieve.operators.labels import with_fraud_label
from paysieve.schemas import PREDICTION_COLUMNS
from paysieve.sources.keyed import AppendOnlyTable
from paysieve.sources.store import TableStore
from paysieve.streaming.arrivals import deduplicate_stream, prepare_payment_stream
from paysieve.streaming.job import StreamJob


class LabelledPayments(StreamJob):
    """Clean each new payment and add a fraud label based on `flagged_companies`."""

    def __init__(self, store: TableStore, flagged_companies: DataFrame) -> None:
        super().__init__(AppendOnlyTable(store, "labelled_payments"))
        self._flagged = flagged_companies

    def new_rows(self, payments: DataFrame) -> DataFrame:
        return add_self_payment_flag(prepare_payment_stream(payments))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(with_fraud_label(batch_df, self._flagged), batch_id)


class ScoredUpdates(StreamJob):
    """Score each new or corrected payment once per `update_id`, excluding self-payments."""

    reads = ("payment_updates",)

    def __init__(self, store: TableStore, scorer: PaymentScorer) -> None:
        super().__init__(AppendOnlyTable(store, "update_scores"))
        self._scorer = scorer

    def new_rows(self, updates: DataFrame) -> DataFrame:
        return deduplicate_stream(exclude_self_payments(updates), "update_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scored = self._scorer.score(batch_df, key="update_id")
        self.table.append(
            scored.select("update_id", "dpt_id", "is_fraud", *PREDICTION_COLUMNS),
            batch_id,
        )
