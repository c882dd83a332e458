"""Single-pass approximate aggregations with known error bounds, for exploring very large tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.calendar import month_key, month_start
from paysieve.operators.cleaning import IQR_MULTIPLIER
from paysieve.operators.distributions import QUARTILES
from paysieve.schemas import AMOUNT, CREATED, PAIR_KEYS
from paysieve.scratch import materialize_with_metrics

WHOLE_PERIOD = "all"

_QUANTILES = {**QUARTILES, "p99": 0.99}
_DISTINCT_COUNTS = {
    "unique_buyers": ["buyer_id"],
    "unique_sellers": ["seller_id"],
    "unique_pairs": PAIR_KEYS,
}


def monthly_amount_quantiles(
    payments: DataFrame, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate amount quartiles, the 99th percentile and IQR outlier fences per creation month and overall."""
    estimates = F.percentile_approx(
        F.col(AMOUNT).cast("double"), list(_QUANTILES.values()), round(1 / rank_error)
    )
    period_stats = _aggregate_by_period(
        payments.withColumn("month", month_start(F.col(CREATED))),
        F.count("*").alias("payment_count"),
        *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )
    iqr_margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return period_stats.withColumns(
        {
            "lower_fence": F.col("q1") - iqr_margin,
            "upper_fence": F.col("q3") + iqr_margin,
        }
    )


def monthly_distinct_parties(payments: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimate distinct buyer, seller and pair counts per creation month and overall.

    The overall estimate merges the monthly HyperLogLog sketches. The default sketch size has a 0.6% standard error.
    """
    monthly_sketches = payments.groupBy(month_start(F.col(CREATED)).alias("month")).agg(
        F.count("*").alias("payment_count"),
        *[
            F.hll_sketch_agg(F.xxhash64(*keys), lg_config_k).alias(name)
            for name, keys in _DISTINCT_COUNTS.items()
        ],
    )
    return _aggregate_by_period(
        monthly_sketches,
        F.sum("payment_count").alias("payment_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNTS
        ],
    )


def find_heavy_hitter_pairs(
    payments: DataFrame, min_support: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Return all pairs with a relative frequency of at least `min_support`, and none below `min_support - max_error`.

    Uses lossy counting (Manku and Motwani, 2002): each batch emits only pairs that make up more than
    `max_error` of that batch. Counts are therefore underestimated by at most `max_error` times the total
    row count, regardless of row order, and the long tail of rare pairs is never shuffled.
    """

    def count_frequent_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(PAIR_KEYS, use_threads=False)
                .aggregate([([], "count_all")])
            )
            frequent_pairs = counts.filter(
                pc.field("count_all") > max_error * batch.num_rows
            )
            pruned_row_count = (
                batch.num_rows
                - pc.sum(frequent_pairs["count_all"], min_count=0).as_py()
            )
            yield from frequent_pairs.to_batches()
            yield pa.RecordBatch.from_pylist(
                [{"count_all": pruned_row_count}], frequent_pairs.schema
            )

    pairs = payments.select(*PAIR_KEYS).dropna()
    partial_counts = pairs.mapInArrow(
        count_frequent_pairs, "buyer_id string, seller_id string, count_all bigint"
    )
    estimates, totals = materialize_with_metrics(
        partial_counts.groupBy(*PAIR_KEYS).agg(
            F.sum("count_all").alias("estimated_count")
        ),
        rows=F.zeroifnull(F.sum("estimated_count")),
    )
    heavy_hitters = estimates.dropna().filter(
        F.col("estimated_count") >= (min_support - max_error) * totals["rows"]
    )
    return heavy_hitters.withColumn("total_rows", F.lit(totals["rows"]).cast("bigint"))


def _aggregate_by_period(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by `month` and overall. Rows with a null month contribute only to the overall result."""
    period = F.when(F.grouping("month") == 1, WHOLE_PERIOD).otherwise(
        month_key(F.col("month"))
    )
    return (
        df.rollup("month")
        .agg(period.alias("period"), *agg_exprs)
        .drop("month")
        .dropna(subset="period")
    )
