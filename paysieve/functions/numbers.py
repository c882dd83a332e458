"""Indicators, ratios and deterministic pseudorandom numbers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
# A value strictly more than this many standard deviations above the mean is an outlier.
OUTLIER_Z_THRESHOLD = 3


def to_exact_fraction(number: float) -> Fraction:
    """Convert a float's decimal representation to a Fraction, so that arithmetic on 0.1 or 0.99 is exact."""
    return Fraction(repr(number))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def fraction(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is zero. Decimals are divided before the cast."""
    return F.try_divide(numerator, denominator).cast("double")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `fraction` as a percentage."""
    return fraction(numerator * 100, denominator)


def rounded_ratio(numerator: Column, denominator: Column, decimal_type: str) -> Column:
    """Divide a count or score sum by a count, rounding half away from zero without floating-point error."""
    return F.try_divide(
        numerator.cast("decimal(21,5)"), denominator.cast("decimal(15,0)")
    ).cast(decimal_type)


def money_in_units(amount: Column, unit: int) -> Column:
    """Convert an amount (decimal scale 2) to millions, billions or another `unit`, rounding once to 2 places."""
    return (amount.cast("decimal(26,2)") / F.lit(unit)).cast("decimal(38,2)")


def widened_sum(score: Column) -> Column:
    """Sum a low-precision decimal over trillions of rows without overflow; by default Spark adds only ten digits."""
    return F.sum(score * F.lit(1).cast("decimal(1,0)"))


def clip_upper(value: Column, upper_bound: float | None) -> Column:
    """Clip values to `upper_bound`. Unlike `least`, this preserves nulls."""
    return F.when(value > F.lit(upper_bound), F.lit(upper_bound)).otherwise(value)


def deterministic_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) that depends only on the arguments.

    Unlike `rand`, the result is stable across repartitioning and task retries. Different
    salts give independent draws.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 11) / float(
        2**53
    )
