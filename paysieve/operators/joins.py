"""Joins that handle data skew by broadcasting small tables and salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from paysieve.functions.numbers import DEFAULT_SEED, deterministic_uniform
from paysieve.scratch import materialize, reads_only_scratch
from paysieve.session import (
    run_concurrently,
    get_shuffle_partitions,
    create_local_dataframe,
)

# Hot keys are split into shards of about a quarter of an average task's rows, subject to a minimum size.
SHARDS_PER_TASK = 4
MIN_SHARD_ROWS = 10_000

# Fraction of rows sampled to estimate key frequencies. The estimate only affects partitioning;
# every row takes part in the join.
_SAMPLE_FRACTION = 0.01
# The broadcast threshold is meant for compressed files, so allow this multiple of it in memory.
_MAX_EXPANSION_FACTOR = 8
_FIELD_BYTES = 8
# Maximum number of 64-bit words in a broadcast bitmap of keys.
_BITMAP_WORDS = 2**19


def is_small(table: DataFrame) -> bool:
    """Whether the table's planned size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(table)


def can_broadcast(table: DataFrame) -> bool:
    """Check whether the table passes `is_small` and is still small enough to broadcast when uncompressed.

    External files with repetitive text can have any compression ratio, so their uncompressed size is measured.
    """
    max_bytes = _MAX_EXPANSION_FACTOR * _get_broadcast_threshold(table)
    return is_small(table) and (
        reads_only_scratch(table) or _estimate_uncompressed_bytes(table) <= max_bytes
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_uncompressed_bytes(table: DataFrame) -> int:
    fixed_width_types = (BooleanType, DatetimeType, NumericType)
    variable_width_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    byte_lengths = [
        F.zeroifnull(F.octet_length(table[name].cast("string"))).cast("bigint")
        for name in variable_width_cols
    ]
    return (
        table.agg(
            F.sum(sum(byte_lengths, F.lit(_FIELD_BYTES * (len(table.columns) + 1))))
        ).first()[0]
        or 0
    )


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize the table to get accurate size statistics, unless it is already known to be small."""
    return table if is_small(table) else materialize(table)


class Lookup(NamedTuple):
    """A join against a lookup table with one row per key; `how` is left, inner, left_semi or left_anti.

    `spread` is the left-side column used to salt hot keys, and must vary within a key. Omit it when the
    keys cannot be skewed.
    """

    table: DataFrame
    keys: list[str]
    spread: str | None = None
    how: str = "left"


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a single lookup table. See `join_lookups`."""
    return join_lookups(rows, [Lookup(table, list(keys), spread, how)])


def join_lookups(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join `rows`, which must contain all the join keys, to each lookup table in turn.

    If either side of a join can be broadcast, the other is not shuffled. Otherwise the hot keys
    of `rows` are salted; they are detected in a single pass for all the joins.
    """
    large_indices = [
        index for index, lookup in enumerate(lookups) if not can_broadcast(lookup.table)
    ]
    can_broadcast_rows = bool(large_indices) and can_broadcast(rows)
    skew_prone_indices = [
        index
        for index in large_indices
        if lookups[index].spread and not can_broadcast_rows
    ]
    groupings = [
        (lookups[index].keys, lookups[index].spread) for index in skew_prone_indices
    ]
    hot_keys = dict(zip(skew_prone_indices, find_hot_keys(rows, groupings)))
    joined_df = rows
    for index, (table, keys, _, how) in enumerate(lookups):
        if index not in large_indices:
            table = F.broadcast(table)
        elif can_broadcast_rows:
            table = table.join(
                F.broadcast(rows.select(*keys).distinct()), keys, "left_semi"
            )
        if index in large_indices and is_small(table):
            # Force a sort-merge join, or Spark would broadcast the table based on its compressed file size.
            table = table.hint("merge")
        joined_df = (
            hot_keys[index].join(joined_df, table, how)
            if index in hot_keys
            else joined_df.join(table, keys, how)
        )
    return joined_df


def split_by_keys(
    rows: DataFrame, key_hash: Column, target_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose 64-bit `key_hash` may be in `target_hashes` and the rest.

    `target_hashes` must have one column and is broadcast as a bitmap of bounded size. The first result can
    contain false positives, which become more frequent as the bitmap fills up.
    """

    def word_index(hash_value: Column) -> Column:
        return F.pmod(F.shiftright(hash_value, 6), F.lit(_BITMAP_WORDS))

    def bit_mask(hash_value: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(hash_value, F.lit(64)).cast("int"),
        )

    [target_hash] = map(F.col, target_hashes.columns)
    bitmap = materialize(
        target_hashes.groupBy(word_index(target_hash).alias("_word")).agg(
            F.bit_or(bit_mask(target_hash)).alias("_bits")
        )
    )
    joined_df = rows.join(
        F.broadcast(bitmap), word_index(key_hash) == F.col("_word"), "left"
    )
    is_bit_set = F.zeroifnull("_bits").bitwiseAND(bit_mask(key_hash)) != 0
    return joined_df.filter(is_bit_set).drop(*bitmap.columns), joined_df.filter(
        ~is_bit_set
    ).drop(*bitmap.columns)


def with_group_totals(
    rows: DataFrame,
    key: str,
    value_col: str,
    groupings: Mapping[str, list[str]],
    lookup_tables: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add the sum of `value_col` for each named grouping, and left join `lookup_tables` on `key`.

    `rows` must be distinct and materialized. Every grouping must include `key`, so they all share one shuffle.
    Only hot keys, which would skew a window partition, use a salted join per grouping and lookup table.
    The total is null if any grouping column is null.
    """
    rows_with_salt = rows.withColumn("_spread", F.xxhash64(*rows.columns))
    [hot_keys] = find_hot_keys(rows_with_salt, [([key], "_spread")])
    is_hot = hot_keys.key_hash.isin(list(hot_keys.shards))
    totals = {
        name: F.when(
            reduce(and_, map(F.isnotnull, keys)),
            F.sum(value_col).over(Window.partitionBy(*keys)),
        )
        for name, keys in groupings.items()
    }
    unskewed_df = rows.filter(~is_hot).repartition(key).withColumns(totals)
    for table in lookup_tables:
        unskewed_df = unskewed_df.join(
            F.broadcast(table) if can_broadcast(table) else table.hint("merge"),
            key,
            "left",
        )
    if not hot_keys.shards:
        return unskewed_df
    skewed_df = rows_with_salt.filter(is_hot)
    lookups = [
        Lookup(skewed_df.groupBy(keys).agg(F.sum(value_col).alias(name)), keys)
        for name, keys in groupings.items()
    ]
    lookups += [Lookup(table.filter(is_hot), [key]) for table in lookup_tables]
    materialized_tables = run_concurrently(
        rows.sparkSession, *[partial(materialize, lookup.table) for lookup in lookups]
    )
    salted_lookups = [
        Lookup(table, lookup.keys, "_spread")
        for table, lookup in zip(materialized_tables, lookups)
    ]
    return unskewed_df.unionByName(
        join_lookups(skewed_df, salted_lookups).drop("_spread")
    )


def prepare_iterative_join(
    rows: DataFrame, keys: list[str], spread: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner joins the materialized `rows` to a different lookup table on each iteration."""
    if can_broadcast(rows):
        return partial(F.broadcast(rows).join, on=keys)
    [hot_keys] = find_hot_keys(rows, [(keys, spread)])
    return partial(hot_keys.join, rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


class HotKeys(NamedTuple):
    """Join keys with too many rows for one task; `shards` maps each hot key's hash to its shard count."""

    keys: list[str]
    spread: str
    key_hash: Column
    shards: dict[int, int]

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted join, distributing each hot key's rows across shards and replicating its lookup row to each.

        All other keys use a single shard.
        """
        if not self.shards:
            return rows.join(table, self.keys, how)
        salted_df = self._with_shard_count(rows).withColumn(
            "_shard", F.pmod(F.hash(self.spread), "_shards")
        )
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        replicated_df = self._with_shard_count(table).withColumn("_shard", shard_ids)
        return (
            salted_df.drop("_shards")
            .join(replicated_df.drop("_shards"), [*self.keys, "_shard"], how)
            .drop("_shard")
        )

    def _with_shard_count(self, rows: DataFrame) -> DataFrame:
        shard_counts = create_local_dataframe(
            rows.sparkSession, self.shards.items(), "_key_hash bigint, _shards int"
        )
        joined_df = rows.join(
            F.broadcast(shard_counts), self.key_hash == F.col("_key_hash"), "left"
        )
        return joined_df.withColumn("_shards", F.coalesce("_shards", F.lit(1))).drop(
            "_key_hash"
        )


def find_hot_keys(
    rows: DataFrame, groupings: Sequence[tuple[list[str], str]]
) -> list[HotKeys]:
    """Detect the hot keys for each (keys, spread) grouping from a sample of the rows.

    A hot key has more rows than fit in one shard, so each grouping has fewer hot keys than the target shard count.
    """
    if not groupings:
        return []
    target_shards = SHARDS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    # Cast so that equal keys hash identically on both sides, even if one is an int and the other a bigint.
    key_hashes = [
        F.xxhash64(*[F.col(key).try_cast(rows.schema[key].dataType) for key in keys])
        for keys, _ in groupings
    ]
    random_value = deterministic_uniform(
        "hot keys", DEFAULT_SEED, *sorted({spread for _, spread in groupings})
    )
    sample_df = rows.filter(random_value < _SAMPLE_FRACTION).select(
        F.posexplode(F.array(*key_hashes)).alias("grouping", "key_hash")
    )
    key_counts = sample_df.groupingSets(
        [sample_df.columns, []], *sample_df.columns
    ).count()
    top_counts = key_counts.orderBy(F.desc("count"), "grouping").take(
        len(groupings) * target_shards + 1
    )
    # The first row is the grand total, which counts each sampled row once per grouping.
    sample_size = top_counts.pop(0)["count"] / len(groupings) if top_counts else 0
    shard_size = max(sample_size / target_shards, MIN_SHARD_ROWS * _SAMPLE_FRACTION)
    hot_keys = [
        HotKeys(keys, spread, key_hash, {})
        for (keys, spread), key_hash in zip(groupings, key_hashes)
    ]
    for grouping_index, key_hash, row_count in top_counts:
        if row_count > shard_size:
            hot_keys[grouping_index].shards[key_hash] = math.ceil(
                row_count / shard_size
            )
    return hot_keys
