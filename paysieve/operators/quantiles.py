"""Exact order statistics without a global sort or collecting a column on a single node.

Spark's `percentile` collects every distinct value in one task. Instead, each pass here builds a
histogram with a bounded number of buckets, and the next pass refines only the bucket containing
the target rank. Two passes are enough for millions of rows and four for trillions. The input is
scanned once per pass, so it should be cheap to rescan.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import to_exact_fraction

_BUCKETS_PER_LOG_UNIT = 128
_BUCKETS_PER_PASS = 8_192


class OrderStatistics(NamedTuple):
    """A column's non-null count and its values at the requested zero-based ranks."""

    size: int
    at: dict[int, float]


class _Bucket(NamedTuple):
    """A histogram bucket of `size` column values in [`low`, `high`], beginning at rank `start`."""

    column: int
    start: int
    size: float
    low: float
    high: float

    def settles(self, rank: int) -> bool:
        return self.low == self.high or rank in (self.start, self.start + self.size - 1)

    def part_of(self, value: Column) -> Column:
        """Return an order-preserving key that splits this bucket into a bounded number of sub-buckets."""
        if self.size == math.inf:
            return F.floor(
                F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT
            )
        if self.size <= _BUCKETS_PER_PASS:
            return value
        return F.floor((value - self.low) / (self.high - self.low) * _BUCKETS_PER_PASS)


def order_statistics(
    df: DataFrame, exprs: Sequence[Column], get_ranks: Callable[[int], Iterable[int]]
) -> list[OrderStatistics]:
    """Return each expression's values at ranks `get_ranks(n)`, where n is its count of non-null, non-NaN values."""
    roots = [
        _Bucket(column_index, 0, math.inf, -math.inf, math.inf)
        for column_index in range(len(exprs))
    ]
    children = _split_buckets(df, exprs, roots)
    results = [
        OrderStatistics(sum(child.size for child in children[root]), {})
        for root in roots
    ]
    pending = {
        (root, rank)
        for root, (size, _) in zip(roots, results)
        if size
        for rank in get_ranks(size)
    }
    while pending:
        unresolved = set()
        for bucket, rank in pending:
            child = children[bucket][
                bisect_right(children[bucket], rank, key=lambda b: b.start) - 1
            ]
            if child.settles(rank):
                results[child.column].at[rank] = (
                    child.low if rank == child.start else child.high
                )
            else:
                unresolved.add((child, rank))
        pending = unresolved
        children = _split_buckets(df, exprs, sorted({bucket for bucket, _ in pending}))
    return results


def exact_quantiles(
    df: DataFrame, exprs: Sequence[Column], probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Return each expression's quantiles, linearly interpolated at position p(n - 1); each is None if n is 0."""
    exact_probs = [to_exact_fraction(probability) for probability in probabilities]

    def get_ranks(size: int) -> list[int]:
        return [
            round_fn(prob * (size - 1))
            for prob in exact_probs
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, prob: Fraction) -> float | None:
        if not stats.size:
            return None
        position = prob * (stats.size - 1)
        lower = to_exact_fraction(stats.at[math.floor(position)])
        upper = to_exact_fraction(stats.at[math.ceil(position)])
        return float(lower + (upper - lower) * (position % 1))

    return [
        [interpolate(stats, prob) for prob in exact_probs]
        for stats in order_statistics(df, exprs, get_ranks)
    ]


def _split_buckets(
    df: DataFrame, exprs: Sequence[Column], buckets: Sequence[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split all buckets into their non-empty sub-buckets in a single scan."""
    if not buckets:
        return {}
    assignments = []
    for index, bucket in enumerate(buckets):
        value = exprs[bucket.column].cast("double")
        child_key = bucket.part_of(value).cast("double")
        entry = F.struct(
            F.lit(index).alias("bucket"), child_key.alias("part"), value.alias("value")
        )
        assignments.append(F.when(value.between(bucket.low, bucket.high), entry))
    histogram = (
        df.select(F.inline(F.array(*assignments)))
        .filter(F.col("value").isNotNull())
        .groupBy("bucket", "part")
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    children: dict[_Bucket, list[_Bucket]] = {bucket: [] for bucket in buckets}
    for index, _, size, low, high in sorted(histogram.collect()):
        bucket, siblings = buckets[index], children[buckets[index]]
        start = siblings[-1].start + siblings[-1].size if siblings else bucket.start
        siblings.append(_Bucket(bucket.column, start, size, low, high))
    return children
