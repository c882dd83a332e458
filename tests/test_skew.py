"""Tests for joins, windows and quantiles on skewed tables where one key accounts for a third of the rows."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from paysieve.operators import joins, ordering
from paysieve.operators.joins import (
    Lookup,
    can_broadcast,
    find_hot_keys,
    is_small,
    join_lookup,
    join_lookups,
)
from paysieve.operators.keys import deduplicate_by_key
from paysieve.operators.quantiles import exact_quantiles
from paysieve.scratch import materialize
from paysieve.session import session_settings, create_local_dataframe
from tests.comparison import collect_sorted_rows

NUM_ROWS = 240_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with hot key 0, half of whose rows share a timestamp. An eighth of all timestamps are null."""
    return materialize(
        spark.range(NUM_ROWS).selectExpr(
            "id",
            "if(id % 3 = 0, 0, pmod(hash(id), 5000)) AS key",
            "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, 0, "
            "CASE WHEN id % 8 = 1 THEN NULL WHEN id % 2 = 0 THEN 500 ELSE pmod(hash(id, 1), 1000) END) AS time",
        )
    )


def assert_same_rows(actual_df, expected_df):
    assert (
        actual_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(actual_df))
        .isEmpty()
    )


def test_salts_only_hot_key_and_limits_partition_skew(spark, skewed, many_tasks):
    unique_salting, hot_salting = find_hot_keys(
        skewed, [(["id"], "key"), (["key"], "id")]
    )
    assert len(hot_salting.shards) == 1 and not unique_salting.shards
    partition_sizes_df = (
        hot_salting.join(skewed, spark.range(5000).toDF("key"))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], "id", how),
        skewed.join(lookup_df, "key", how),
    )


def test_lookups_with_different_hot_keys_match_plain_joins(spark, skewed, as_if_large):
    key_lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "-id AS value")
    time_lookup_df = materialize(skewed.groupBy("time").count())
    salted_df = join_lookups(
        skewed,
        [Lookup(key_lookup_df, ["key"], "id"), Lookup(time_lookup_df, ["time"], "id")],
    )
    assert_same_rows(
        salted_df,
        skewed.join(key_lookup_df, "key", "left").join(time_lookup_df, "time", "left"),
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_input_with_large_lookup_matches_plain_join(spark, skewed, how):
    small_df = create_local_dataframe(spark, [(5,), (5,), (None,), (-1,)], "id bigint")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert collect_sorted_rows(
            join_lookup(small_df, skewed, ["id"], how=how)
        ) == collect_sorted_rows(small_df.join(skewed, "id", how))


def test_small_file_with_long_repeated_text_is_not_broadcast(
    spark, skewed, store, plan_of
):
    notes_df = store.write(
        "notes",
        spark.range(1, 3000, numPartitions=1).selectExpr(
            "id", "repeat('x', 2000) AS note"
        ),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert (
            is_small(notes_df)
            and not can_broadcast(notes_df)
            and can_broadcast(notes_df.select("id"))
        )
        joined_df = join_lookup(skewed, notes_df, ["id"])
        assert "Broadcast" not in plan_of(joined_df)
        assert joined_df.agg(F.count("note")).first()[0] == 2999


def test_group_totals_match_plain_joins_and_limit_partition_skew(
    spark, skewed, many_tasks
):
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "-id AS value")
    groups = {"total": ["key", "time"]}
    totals_df = materialize(
        skewed.groupBy("key", "time").agg(F.sum("id").alias("total"))
    )
    expected_df = skewed.join(totals_df, ["key", "time"], "left").join(
        lookup_df, "key", "left"
    )
    actual_df = joins.with_group_totals(skewed, "key", "id", groups, [lookup_df])
    actual_df = materialize(
        actual_df.select(*expected_df.columns, F.spark_partition_id().alias("task"))
    )
    assert_same_rows(actual_df.drop("task"), expected_df)
    assert (
        actual_df.groupBy("task").count().agg(F.max("count")).first()[0] < NUM_ROWS / 4
    )


def test_group_totals_and_lookup_share_one_input_shuffle(spark, as_if_large, plan_of):
    input_df = materialize(
        spark.range(100).selectExpr(
            "id", "id % 10 AS key", "id % 3 AS a", "id % 7 AS b"
        )
    )
    lookup_df = materialize(spark.range(10).selectExpr("id AS key", "-id AS value"))
    actual_df = joins.with_group_totals(
        input_df, "key", "id", {"by_a": ["key", "a"], "by_b": ["key", "b"]}, [lookup_df]
    )
    assert plan_of(actual_df).count("Arguments: hashpartitioning") == 2


@pytest.mark.parametrize("bitmap_words", [1, 2**19])
def test_removes_duplicates_without_shuffling_unique_rows(
    spark, as_if_large, monkeypatch, bitmap_words
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", bitmap_words)
    key_expr = "string(CASE WHEN id < 1000 THEN 0 WHEN id < 1005 THEN NULL WHEN id < 1100 THEN id DIV 2 ELSE id END) AS key"
    input_df = spark.range(3000, numPartitions=3).selectExpr("id", key_expr)
    actual_rows = (
        deduplicate_by_key(input_df, "key")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.key for row in actual_rows), key=str) == sorted(
        {row.key for row in input_df.collect()}, key=str
    )
    if bitmap_words > 1:
        assert {row.task - row.id // 1000 for row in actual_rows if row.id >= 1100} == {
            0
        }


def test_previous_time_matches_plain_window(skewed, many_tasks):
    previous_time = F.lag("time").over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("time"), "id")
    )
    expected_df = skewed.withColumn(
        "previous", F.when(F.col("time").isNotNull(), previous_time)
    )
    assert_same_rows(
        ordering.with_previous_time(skewed, "key", "time", "id", "previous"),
        expected_df,
    )


def test_running_aggregates_match_plain_window(skewed, many_tasks):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums_df = ordering.with_preceding_sum(
        skewed, ["key"], [F.desc("id")], {"total": F.col("id")}
    )
    assert_same_rows(
        sums_df,
        skewed.withColumn("total", F.zeroifnull(F.sum("id").over(preceding_window))),
    )
    maxima_df = ordering.with_preceding_max(
        skewed, ["key"], [F.desc("id")], {"latest": F.col("time")}
    )
    assert_same_rows(
        maxima_df, skewed.withColumn("latest", F.max("time").over(preceding_window))
    )


def test_positions_have_no_gaps(skewed, many_tasks):
    numbered_df = ordering.with_position(skewed, [F.desc("id")])
    assert_same_rows(numbered_df, skewed.withColumn("position", NUM_ROWS - F.col("id")))


def test_quantiles_match_numpy_for_tied_and_closely_spaced_values(skewed):
    value_exprs = [F.col("key"), 1e12 + F.col("id") / 64, -F.exp(F.col("id") / 1e4)]
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    columns = skewed.select(*value_exprs).toPandas().to_numpy(float).T
    for actual, column in zip(
        exact_quantiles(skewed, value_exprs, probabilities), columns
    ):
        assert actual == pytest.approx(np.quantile(column, probabilities), rel=1e-14)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.integers(-3, 3).map(float) | st.floats(-1e15, 1e15), max_size=30
    )
)
def test_quantiles_match_numpy_for_arbitrary_values(spark, values):
    non_null_values = [value for value in values if value is not None]
    probabilities = [0.25, 0.5, 0.95]
    [actual] = exact_quantiles(
        create_local_dataframe(spark, zip(values), "x double"),
        [F.col("x")],
        probabilities,
    )
    assert actual == (
        pytest.approx(np.quantile(non_null_values, probabilities), rel=1e-9, abs=1e-9)
        if non_null_values
        else [None] * 3
    )
