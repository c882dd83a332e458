"""Arithmetic and formatting for timestamps without a time zone (`timestamp_ntz`).

Spark's `timestamp_diff`, `date_trunc` and `date_format` convert through the session time zone,
which distorts times near a daylight-saving transition. These expressions avoid that problem.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def timestamp_ntz_literal(timestamp: datetime | None = None) -> Column:
    """Return a `timestamp_ntz` literal, defaulting to the current wall-clock time."""
    return F.lit((timestamp or datetime.now()).isoformat()).cast("timestamp_ntz")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def floor_divide(micros: Column, unit: int) -> Column:
    """Divide `micros` by `unit` using integer arithmetic, rounding toward negative infinity."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def days_floored(start: Column, end: Column) -> Column:
    """Count 24-hour periods from `start` to `end`, rounding down: -12 hours gives -1."""
    return floor_divide(elapsed_micros(start, end), MICROS_PER_DAY).cast("int")


def days_truncated(start: Column, end: Column) -> Column:
    """Count 24-hour periods from `start` to `end`, truncating toward zero: -12 hours gives 0."""
    return F.extract(F.lit("DAY"), end - start).cast("int")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.trunc(timestamp.cast("date"), "month").cast("timestamp_ntz")


def month_key(timestamp: Column) -> Column:
    """Format a timestamp as a month key, e.g. '2023-06'."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp as a month label, e.g. 'Jun 2023'."""
    return F.date_format(timestamp.cast("date"), "MMM yyyy")


def weekday_name(timestamp: Column) -> Column:
    """Return the full weekday name, e.g. 'Sunday'."""
    return F.date_format(timestamp.cast("date"), "EEEE")


def weekday_number(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1
