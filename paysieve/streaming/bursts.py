"""Incrementally sessionize each buyer's payments to detect bursts, allowing for out-of-order arrival.

Payments are pre-aggregated by buyer and fixed time bucket. Buckets are as wide as the session gap, so
payments in the same bucket always share a session. This bounds each buyer to one partial aggregate
and one stored session per time bucket, about 35,000 a year, so per-buyer windows are safe from skew.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.calendar import (
    MICROS_PER_MINUTE,
    elapsed_micros,
    floor_divide,
    timestamp_ntz_literal,
)
from paysieve.functions.numbers import indicator
from paysieve.operators.features import BURST_MINUTES
from paysieve.operators.joins import join_lookup
from paysieve.schemas import AMOUNT, CREATED, PAIR_KEYS
from paysieve.scratch import materialize
from paysieve.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from paysieve.sources.store import TableStore
from paysieve.streaming.arrivals import prepare_payment_stream
from paysieve.streaming.job import StreamJob


class BuyerBursts(StreamJob):
    """Track bursts (sessions of two or more payments). Single payments are stored too, as late data may extend them."""

    def __init__(
        self,
        store: TableStore,
        burst_minutes: float = BURST_MINUTES,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(
            KeyedTable(store, "buyer_runs", ["buyer_id", "burst_start"], buckets)
        )
        self._gap = round(burst_minutes * MICROS_PER_MINUTE)

    def new_rows(self, payments: DataFrame) -> DataFrame:
        timestamped = payments.select("dpt_id", *PAIR_KEYS, AMOUNT, CREATED).filter(
            F.col(CREATED).isNotNull()
        )
        return prepare_payment_stream(timestamped).select("buyer_id", AMOUNT, CREATED)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partials = self._slot_pieces(batch_df).withColumn("is_new", F.lit(True))
        if self.table.exists():
            partials = partials.unionByName(
                self._runs_within_reach(batch_df).withColumn("is_new", F.lit(False))
            )
        sessions = materialize(self._changed_runs(partials))
        superseded_keys = sessions.select(
            "buyer_id", F.explode("stored_starts").alias("burst_start")
        )
        self.table.upsert(sessions.drop("stored_starts"), superseded_keys, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().filter(F.col("payment_count") > 1)

    def _slot_pieces(self, payments: DataFrame) -> DataFrame:
        time_bucket = floor_divide(
            elapsed_micros(timestamp_ntz_literal(datetime(1970, 1, 1)), F.col(CREATED)),
            self._gap,
        )
        partials = payments.groupBy("buyer_id", time_bucket.alias("slot")).agg(
            F.min(CREATED).alias("burst_start"),
            F.max(CREATED).alias("burst_end"),
            F.count("*").alias("payment_count"),
            F.sum(AMOUNT).alias("total_amount"),
        )
        return partials.drop("slot")

    def _runs_within_reach(self, payments: DataFrame) -> DataFrame:
        """Return stored sessions the payments could merge with, pruning unrelated table buckets and older history."""
        gap = F.lit(timedelta(microseconds=self._gap))
        recent = self.table.read(near=payments).filter(
            F.col("burst_end") > payments.agg(F.min(CREATED) - gap).scalar()
        )
        return join_lookup(
            recent,
            payments.select("buyer_id").distinct(),
            ["buyer_id"],
            how="left_semi",
        )

    def _changed_runs(self, partials: DataFrame) -> DataFrame:
        """Merge partial sessions and return those with new data. `stored_starts` lists the sessions each replaces."""
        window = Window.partitionBy("buyer_id").orderBy("burst_start", "is_new")
        latest_end = F.max("burst_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_start = indicator(
            elapsed_micros(latest_end, F.col("burst_start")) >= self._gap
        )
        sessionized = partials.withColumn("starts_run", is_start).withColumn(
            "run", F.sum("starts_run").over(window)
        )
        sessions = sessionized.groupBy("buyer_id", "run").agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("total_amount")
            .cast(partials.schema["total_amount"].dataType)
            .alias("total_amount"),
            F.collect_list(F.when(~F.col("is_new"), F.col("burst_start"))).alias(
                "stored_starts"
            ),
            F.bool_or("is_new").alias("is_changed"),
        )
        return sessions.filter("is_changed").drop("run", "is_changed")
