"""Window operations that scale to groups of any size.

A plain window sends a whole group to one task, so it is used only on tables that pass `is_small`.
Larger tables are first range-partitioned evenly by the sort order. The window runs within each
partition, and groups that span several partitions carry over a small summary of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.functions.numbers import DEFAULT_SEED, deterministic_uniform
from paysieve.operators.joins import (
    MIN_SHARD_ROWS,
    SHARDS_PER_TASK,
    is_small,
    materialize_unless_small,
)
from paysieve.scratch import materialize
from paysieve.session import get_shuffle_partitions

Order = Sequence[Column | str]


def top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows in the given order, with a 1-based `position` column."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_position(
    df: DataFrame, order_by: Order, output_col: str = "position", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers to a DataFrame of any size. `order_by` must not produce ties."""
    numbered_df = with_preceding_sum(df, [], order_by, {output_col: F.lit(1)})
    return numbered_df.withColumn(output_col, F.col(output_col) + start)


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value's sum over the group's preceding rows, or 0 for the first row. Group keys must be non-null."""
    return _with_preceding_aggregate(
        df,
        group_cols,
        order_by,
        values,
        F.sum,
        lambda local_sum, offset: F.zeroifnull(local_sum) + F.zeroifnull(offset),
    )


def with_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value's maximum over the group's preceding rows, or null if none. Group keys must be non-null."""
    return _with_preceding_aggregate(
        df, group_cols, order_by, values, F.max, F.greatest
    )


def with_previous_time(
    df: DataFrame, group_col: str, time_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add the timestamp of the group's previous row, ordered by (`time_col`, `id_col`).

    The result is null for a group's first row and for rows with a null timestamp.

    Requires one shuffle. A bounded sample of rows provides inclusive upper boundaries that split each
    group into partitions, so a partition's first row takes its previous timestamp from the preceding boundary.
    """
    timestamp = F.col(time_col)
    if is_small(df):
        previous_time = F.lag(time_col).over(
            Window.partitionBy(group_col).orderBy(time_col, id_col)
        )
        return df.withColumn(output_col, F.when(timestamp.isNotNull(), previous_time))

    max_boundaries = 2 * SHARDS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sort_key = F.struct(time_col, id_col)
    partition_id = F.col("_stretch")
    boundaries = _sample_partition_boundaries(
        df.filter(timestamp.isNotNull()).select(group_col, time_col, id_col),
        id_col,
        max_boundaries,
    )
    boundaries_by_group = boundaries.groupBy(group_col).agg(
        F.sort_array(F.collect_list(sort_key)).alias("_cuts")
    )
    partitioned_df = df.join(
        F.broadcast(boundaries_by_group), group_col, "left"
    ).withColumn("_stretch", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_id = partition_id + 2**bit
        partitioned_df = partitioned_df.withColumn(
            "_stretch",
            F.when(F.get("_cuts", candidate_id - 1) < sort_key, candidate_id).otherwise(
                partition_id
            ),
        )
    partitioned_df = partitioned_df.withColumn(
        "_stretch",
        F.when(timestamp.isNotNull(), partition_id).otherwise(F.hash(id_col)),
    )
    previous_in_partition = F.lag(time_col).over(
        Window.partitionBy(group_col, "_stretch").orderBy(time_col, id_col)
    )
    return partitioned_df.withColumn(
        "_cut_time", F.get("_cuts", F.greatest(partition_id, F.lit(0)) - 1)[time_col]
    ).select(
        *df.columns,
        F.when(
            timestamp.isNotNull(), F.coalesce(previous_in_partition, "_cut_time")
        ).alias(output_col),
    )


def _sample_partition_boundaries(
    df: DataFrame, id_col: str, max_boundaries: int
) -> DataFrame:
    """Uniformly sample up to `max_boundaries` rows. The sample affects only the partitioning, not the final result."""
    random_value = deterministic_uniform("cuts", DEFAULT_SEED, id_col) * MIN_SHARD_ROWS
    candidates_df = materialize(df.filter(random_value < 1))
    return (
        candidates_df.filter(random_value * candidates_df.count() < max_boundaries)
        .orderBy(random_value)
        .limit(max_boundaries)
    )


def _with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    df = materialize_unless_small(df)
    if is_small(df):
        window = _preceding_rows_window(group_cols, order_by)
        return df.withColumns(
            {
                name: combine(aggregate(value).over(window), F.lit(None))
                for name, value in values.items()
            }
        )

    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_stretch", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, compact=True)
    partition_cols = [*group_cols, "_stretch"]
    carryover_cols = {name: f"_carried_{name}" for name in values}
    # Only one group can continue from the previous partition, so this has at most one row per partition.
    carryover_df = (
        materialized_df.groupBy(*partition_cols)
        .agg(
            *[
                aggregate(value).alias(carryover_cols[name])
                for name, value in values.items()
            ]
        )
        .withColumns(
            {
                name: aggregate(F.col(name)).over(
                    _preceding_rows_window(group_cols, ["_stretch"])
                )
                for name in carryover_cols.values()
            }
        )
        .dropna(how="all", subset=list(carryover_cols.values()))
    )
    result_cols = [
        combine(
            aggregate(value).over(_preceding_rows_window(partition_cols, order_by)),
            F.col(carryover_cols[name]),
        ).alias(name)
        for name, value in values.items()
    ]
    return materialized_df.join(
        F.broadcast(carryover_df), partition_cols, "left"
    ).select(*df.columns, *result_cols)


def _preceding_rows_window(
    partition_cols: Sequence[str], order_by: Order
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
