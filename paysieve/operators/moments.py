"""Means and standard deviations for computing z-scores."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT_BASE = 10**9


class Moments(NamedTuple):
    """A mean and a standard deviation; `deviation` is None if it is zero or undefined."""

    mean: float | None
    deviation: float | None

    def z_score(self, value: Column) -> Column:
        """Return the z-score of `value`, or null if `deviation` is None."""
        return ((value - F.lit(self.mean)) / F.lit(self.deviation)).cast("double")


def integer_moments(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> list[Moments]:
    """Compute sample moments of non-negative integer columns, with `weight` as an optional frequency weight.

    The sums are exact, so results are identical regardless of row order and a model trained on
    the z-scores is reproducible. Each value is split into high and low parts in base 10**9 before
    squaring, which keeps the sums within Spark's 38-digit decimal precision.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    sum_exprs = []
    for value in map(F.col, columns):
        high = F.call_function("div", value, F.lit(_SPLIT_BASE))
        low = value % _SPLIT_BASE
        terms = (value, high * high, high * low, low * low)
        sum_exprs.append(
            F.array(*[F.sum(term * row_weight.cast("decimal(18,0)")) for term in terms])
        )
    size, *column_sums = df.agg(F.sum(row_weight), *sum_exprs).first()
    return [
        _moments_from_sums(size, *map(int, sums)) if size else Moments(None, None)
        for sums in column_sums
    ]


def _moments_from_sums(
    size: int,
    total: int,
    sum_high_squared: int,
    sum_high_low: int,
    sum_low_squared: int,
) -> Moments:
    sum_of_squares = (
        sum_high_squared * _SPLIT_BASE**2
        + 2 * sum_high_low * _SPLIT_BASE
        + sum_low_squared
    )
    variance_numerator = size * sum_of_squares - total**2
    return Moments(
        total / size,
        (
            math.sqrt(Fraction(variance_numerator, size * (size - 1)))
            if variance_numerator
            else None
        ),
    )
