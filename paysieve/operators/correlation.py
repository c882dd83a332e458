"""Pairwise Pearson correlations for a list of columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-column statistics over pairwise-complete rows, mapped to the aggregate that merges them across batches.
_COLUMN_AGGREGATES = {"sum": F.sum, "squares": F.sum, "low": F.min, "high": F.max}
_PAIR_AGGREGATES = {
    "rows": F.sum,
    "products": F.sum,
    **{
        f"{name}_{suffix}": agg_func
        for suffix in "ab"
        for name, agg_func in _COLUMN_AGGREGATES.items()
    },
}


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one correlation row per ordered pair of columns, computed over rows where both are non-null.

    The correlation is null where either column is constant on those rows. Each Arrow batch is reduced
    by a few matrix products, which is far cheaper than one Spark aggregate per pair. `df` is scanned twice.
    """
    values = [F.col(name).cast("double") for name in columns]
    means = df.agg(*[F.zeroifnull(F.avg(value)) for value in values]).first()
    centred = df.select(
        *[
            (value - mean).alias(name)
            for name, value, mean in zip(columns, values, means)
        ]
    )
    schema = ", ".join(
        [
            "feature_a string",
            "feature_b string",
            *(f"{name} double" for name in _PAIR_AGGREGATES),
        ]
    )
    pair_stats = (
        centred.mapInArrow(_compute_pair_statistics, schema)
        .groupBy("feature_a", "feature_b")
        .agg(
            *[agg_func(name).alias(name) for name, agg_func in _PAIR_AGGREGATES.items()]
        )
    )
    # `pair_stats` has one row per pair of columns, or no rows if the input is empty.
    names = F.explode(F.lit(list(columns)))
    pairs = (
        df.sparkSession.range(1, numPartitions=1)
        .select(names.alias("feature_a"))
        .withColumn("feature_b", names)
    )
    return pairs.join(
        F.broadcast(pair_stats), ["feature_a", "feature_b"], "left"
    ).select("feature_a", "feature_b", _pearson_correlation().alias("correlation"))


def _pearson_correlation() -> Column:
    def compute_comoment(
        products_col: str, left_sum_col: str, right_sum_col: str
    ) -> Column:
        return F.col(products_col) - F.try_divide(
            F.col(left_sum_col) * F.col(right_sum_col), "rows"
        )

    sum_squares_product = compute_comoment(
        "squares_a", "sum_a", "sum_a"
    ) * compute_comoment("squares_b", "sum_b", "sum_b")
    correlation = F.try_divide(
        compute_comoment("products", "sum_a", "sum_b"), F.sqrt(sum_squares_product)
    )
    clamped = F.when(
        (correlation > 1) | (F.col("feature_a") == F.col("feature_b")), 1.0
    ).when(correlation < -1, -1.0)
    both_non_constant = (F.col("low_a") < F.col("high_a")) & (
        F.col("low_b") < F.col("high_b")
    )
    return F.when(both_non_constant, clamped.otherwise(correlation))


def _compute_pair_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        filled = np.where(is_valid, values, 0.0)
        indicators = is_valid.astype(float)
        valid_subsets = [values if mask.all() else values[:, mask] for mask in is_valid]
        column_stats = {
            "sum": filled @ indicators.T,
            "squares": filled**2 @ indicators.T,
            "low": np.stack(
                [
                    np.fmin.reduce(subset, axis=1, initial=np.inf)
                    for subset in valid_subsets
                ],
                axis=1,
            ),
            "high": np.stack(
                [
                    np.fmax.reduce(subset, axis=1, initial=-np.inf)
                    for subset in valid_subsets
                ],
                axis=1,
            ),
        }
        yield pa.record_batch(
            {
                "feature_a": np.repeat(names, len(names)),
                "feature_b": np.tile(names, len(names)),
                "rows": (indicators @ indicators.T).ravel(),
                "products": (filled @ filled.T).ravel(),
                **{
                    f"{name}_a": matrix.ravel() for name, matrix in column_stats.items()
                },
                **{
                    f"{name}_b": matrix.T.ravel()
                    for name, matrix in column_stats.items()
                },
            }
        )
