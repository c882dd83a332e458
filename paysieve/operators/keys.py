"""Choosing one row per key, and finding keys that are not unique.

These are aggregates rather than windows, so the copies of a much-repeated key collapse
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import (
    is_small,
    join_lookup,
    materialize_unless_small,
    split_by_keys,
)

# Why a primary key refuses a row.
NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"


def first_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the lowest value of the unique column `order` for each key.

    Columns are chosen one by one, so those that are not used later are never read.
    """
    return rows.groupBy(key).agg(
        *[F.min_by(name, order).alias(name) for name in rows.columns if name != key]
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """As `dropDuplicates([key])`, for wide rows that are cheap to scan again.

    Only the hashes of all keys are shuffled. A row whose hash occurs once has no copy, and can stay where it is.
    """
    if is_small(rows):
        return rows.dropDuplicates([key])
    repeated = (
        rows.groupBy(F.xxhash64(key).alias("key_hash"))
        .count()
        .filter(F.col("count") > 1)
    )
    suspects, singles = split_by_keys(
        rows, F.xxhash64(key), repeated.select("key_hash")
    )
    return singles.unionByName(suspects.dropDuplicates([key]))


def last_per_key(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The whole row with the highest `order` for each key."""
    values = F.struct(*[name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(values, order).alias("_row"))
        .select(*keys, "_row.*")
    )


def with_key_rejection_reason(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add `reason`: null for the row of lowest unique `order` of each key, and otherwise why the key refuses it.

    Only repeated keys are joined back. They are usually few, and the rows then stay where they are.
    """
    counted = rows.groupBy(key).agg(
        F.min(order).alias("_first"), F.count("*").alias("_copies")
    )
    repeated = materialize_unless_small(
        counted.filter(F.col("_copies") > 1).select(key, "_first")
    )
    reason = F.when(F.col(key).isNull(), NULL_KEY).when(
        F.col(order) > F.col("_first"), REPEATED_KEY
    )
    return join_lookup(rows, repeated, [key], spread=order).select(
        *rows.columns, reason.alias("reason")
    )


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Null and repeated keys, with their number of rows and of different rows."""
    versions = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    groups = versions.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("version_count")
    )
    is_null = F.col("key_value").isNull()
    return groups.filter(is_null | (F.col("row_count") > 1)).select(
        "key_value",
        F.when(is_null, NULL_KEY).otherwise(REPEATED_KEY).alias("violation"),
        "row_count",
        "version_count",
    )
