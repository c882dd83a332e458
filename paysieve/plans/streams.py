"""Streaming job backfills that replay stored tables in micro-batches and return the final output table.

Rerunning with the same `output_dir` resumes a backfill where it stopped, and `paysieve stream` continues it live.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.training import train_scorer
from paysieve.modeling.classifiers import DEFAULT_TRAINING, TrainingSettings
from paysieve.modeling.scorer import PaymentScorer
from paysieve.plans.inputs import AS_OF, Inputs, output_store
from paysieve.schemas import AMOUNT, cast_to_double
from paysieve.scratch import materialize
from paysieve.sources.store import TableStore
from paysieve.sources.tables import table_path
from paysieve.streaming.bursts import BuyerBursts
from paysieve.streaming.job import StreamJob
from paysieve.streaming.payments import LabelledPayments, ScoredUpdates
from paysieve.streaming.totals import DailyFraudTotals, NetworkEdges

# Streaming job factories. Each takes the static inputs, the output store and the store holding a saved scorer.
JOBS: dict[str, Callable[[Inputs, TableStore, TableStore], StreamJob]] = {
    "labels": lambda inputs, store, _: LabelledPayments(
        store, materialize(inputs.flagged())
    ),
    "bursts": lambda inputs, store, _: BuyerBursts(store),
    "days": lambda inputs, store, _: DailyFraudTotals(
        store, materialize(inputs.flagged())
    ),
    "edges": lambda inputs, store, _: NetworkEdges(
        store, materialize(inputs.flagged())
    ),
    "scores": lambda inputs, store, model_store: ScoredUpdates(
        store, PaymentScorer.load(model_store)
    ),
}


def stream_labelled_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and label payments as they arrive, appending each exactly once."""
    return cast_to_double(
        _backfill("labels", data_dir, output_store(spark, output_dir)), AMOUNT
    )


def stream_buyer_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of rapid payments per buyer in the payment stream."""
    return cast_to_double(
        _backfill("bursts", data_dir, output_store(spark, output_dir)), "total_amount"
    )


def stream_daily_fraud_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily payment and fraud totals and spike flags from the payment stream."""
    return cast_to_double(
        _backfill("days", data_dir, output_store(spark, output_dir)),
        "total_amount",
        "fraud_amount",
    )


def stream_network_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the payment and score streams and incrementally update the edge table."""
    return cast_to_double(
        _backfill("edges", data_dir, output_store(spark, output_dir)), "weight"
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Score the payment update stream, first training and saving a model on the stored payments if none exists."""
    inputs = Inputs(spark, data_dir, as_of)
    store = output_store(spark, output_dir)
    if not PaymentScorer.is_saved(store):
        train_scorer(
            inputs.payments, inputs.clean_companies(), store, settings=settings
        )
    return _backfill("scores", data_dir, store)


def _backfill(name: str, data_dir: str, store: TableStore) -> DataFrame:
    inputs = Inputs(store.spark, data_dir)
    job = JOBS[name](inputs, store, store)
    feeds = {table: job.feed(table, inputs.table(table).schema) for table in job.reads}
    job.start(
        *[feed.replaying(table_path(data_dir, table)) for table, feed in feeds.items()]
    ).awaitTermination()
    return job.read()
