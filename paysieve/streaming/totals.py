"""Streaming jobs that maintain running totals per day and per buyer-seller pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions import measures
from paysieve.graph.edges import label_edges, with_edge_metrics, unlabelled_edge_totals
from paysieve.operators.cleaning import exclude_self_payments
from paysieve.operators.joins import is_small, join_lookup, split_by_keys
from paysieve.operators.labels import with_fraud_label, with_screening_prediction
from paysieve.operators.profiling import flag_spikes
from paysieve.schemas import AMOUNT, CREATED, LIVE_SCORE, PAIR_KEYS
from paysieve.scratch import materialize
from paysieve.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from paysieve.sources.store import TableStore
from paysieve.streaming.arrivals import prepare_payment_stream
from paysieve.streaming.job import StreamJob


class DailyFraudTotals(StreamJob):
    """Aggregate payment and fraud counts and amounts by creation date, and flag volume spikes."""

    def __init__(self, store: TableStore, flagged_companies: DataFrame) -> None:
        super().__init__(KeyedTable(store, "daily_fraud_totals", ["payment_date"]))
        self._flagged = flagged_companies

    def new_rows(self, payments: DataFrame) -> DataFrame:
        timestamped = payments.select("dpt_id", *PAIR_KEYS, AMOUNT, CREATED).filter(
            F.col(CREATED).isNotNull()
        )
        return prepare_payment_stream(exclude_self_payments(timestamped))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        by_day = with_fraud_label(batch_df, self._flagged).groupBy(
            F.col(CREATED).cast("date").alias("payment_date")
        )
        deltas = by_day.agg(
            measures.payment_count().alias("payment_count"),
            measures.total_amount().alias("total_amount"),
            measures.fraud_count().alias("fraud_count"),
            measures.fraud_amount().alias("fraud_amount"),
        )
        stored = (
            self.table.read() if self.table.exists() else flag_spikes(deltas).limit(0)
        )
        # New totals shift the spike threshold, so the flag can also change for days without new payments.
        daily_totals = flag_spikes(
            materialize(_merge_totals(stored, deltas, self.table.keys))
        )
        self.table.upsert(
            daily_totals.join(stored, daily_totals.columns, "left_anti"),
            batch_id=batch_id,
        )


class NetworkEdges(StreamJob):
    """Maintain payment network edges by joining payments to their scores, which may arrive in either order.

    Unmatched rows are buffered in a table and deleted once matched. Spark's stream-stream join would
    retain both sides indefinitely, because it cannot evict state without a watermark.
    """

    reads = ("payments", "screening_scores")

    def __init__(
        self,
        store: TableStore,
        flagged_companies: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(KeyedTable(store, "network_edges", PAIR_KEYS, buckets))
        self.waiting = KeyedTable(store, "unmatched_arrivals", ["dpt_id"], buckets)
        self._flagged = flagged_companies

    def new_rows(self, payments: DataFrame, scores: DataFrame) -> DataFrame:
        cleaned = prepare_payment_stream(
            exclude_self_payments(payments.select("dpt_id", *PAIR_KEYS, AMOUNT))
        )
        return cleaned.unionByName(
            scores.select("dpt_id", LIVE_SCORE).dropna(), allowMissingColumns=True
        )

    def is_applied(self, batch_id: int) -> bool:
        return self.waiting.has_batch(batch_id)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        joined = materialize(self._paired(batch_df), compact=True)
        is_matched = F.col("buyer_id").isNotNull() & F.col(LIVE_SCORE).isNotNull()
        # Commit edges first, so a retry after a failure between the two commits sees the same buffered rows.
        if not self.table.has_batch(batch_id):
            self.table.upsert(
                self._changed_edges(joined.filter(is_matched)), batch_id=batch_id
            )
        keys_to_delete = joined.filter(is_matched & F.col("has_waited")).select(
            "dpt_id"
        )
        self.waiting.upsert(
            joined.filter(~is_matched).select(*batch_df.columns),
            keys_to_delete,
            batch_id,
        )

    def read(self) -> DataFrame:
        return with_edge_metrics(self.table.read())

    def _paired(self, batch_df: DataFrame) -> DataFrame:
        """Full outer join payments and scores, including buffered rows, into one row per `dpt_id` in the batch."""
        combined = batch_df.withColumn("has_waited", F.lit(False))
        if self.waiting.exists():
            buffered = self.waiting.read(near=batch_df)
            key_hash = F.xxhash64("dpt_id")
            if not is_small(buffered):
                buffered, _ = split_by_keys(
                    buffered, key_hash, batch_df.select(key_hash.alias("key_hash"))
                )
            matches = join_lookup(
                buffered, batch_df.select("dpt_id"), ["dpt_id"], how="left_semi"
            )
            combined = combined.unionByName(
                materialize(matches, compact=True).withColumn("has_waited", F.lit(True))
            )
        is_score = F.col(LIVE_SCORE).isNotNull()
        by_payment = combined.filter(is_score).groupBy("dpt_id")
        scores = by_payment.agg(
            F.max(LIVE_SCORE).alias(LIVE_SCORE),
            F.bool_or("has_waited").alias("score_has_waited"),
        )
        joined = (
            combined.filter(~is_score).drop(LIVE_SCORE).join(scores, "dpt_id", "full")
        )
        return joined.withColumn(
            "has_waited", F.col("has_waited") | F.col("score_has_waited")
        )

    def _changed_edges(self, matched: DataFrame) -> DataFrame:
        deltas = label_edges(
            unlabelled_edge_totals(with_screening_prediction(matched)), self._flagged
        )
        if not self.table.exists():
            return deltas
        deltas = materialize(deltas, compact=True)
        stored = self.table.read(near=deltas)
        key_hash = F.xxhash64(*PAIR_KEYS)
        if not is_small(stored):
            stored, _ = split_by_keys(
                stored, key_hash, deltas.select(key_hash.alias("key_hash"))
            )
        totals = _merge_totals(
            stored.withColumn("changes", F.lit(0)),
            deltas.withColumn("changes", F.lit(1)),
            PAIR_KEYS,
        )
        return totals.filter("changes > 0").drop("changes")


def _merge_totals(stored: DataFrame, deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the non-key columns of `deltas` across both DataFrames by key, preserving their data types."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in deltas.dtypes
        if name not in keys
    ]
    return deltas.unionByName(stored.select(*deltas.columns)).groupBy(*keys).agg(*sums)
