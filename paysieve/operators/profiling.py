"""Counts and rates that show what a table holds: missing values, frequencies, flags and daily spikes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import OUTLIER_Z_THRESHOLD, percentage
from paysieve.operators.joins import union_all
from paysieve.operators.ordering import top_n, with_position
from paysieve.schemas import AMOUNT, CREATED, PAIR_KEYS
from paysieve.scratch import materialize_with_metrics

RISK_FLAGS = ["user_fraud_flag", "blacklist_account_flag", "testing_account_flag"]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Position, type and number of missing values of every column, with the shape of its table. NaN is missing."""
    return union_all(_profile_table(name, table) for name, table in tables.items())


def value_counts(rows: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """The non-null values of a column by descending frequency, or only the `limit` most frequent.

    `share_pct` is a share of the non-null rows, and `null_pct` that of the null rows among all.
    """
    value, count = F.col("value"), F.col("count")
    counts, totals = materialize_with_metrics(
        rows.groupBy(F.col(column).alias("value")).count(),
        known=F.zeroifnull(F.sum(F.when(value.isNotNull(), count))),
        rows=F.zeroifnull(F.sum(count)),
    )
    known = counts.filter(value.isNotNull())
    order = [count.desc(), value]
    ranked = (
        with_position(known, order) if limit is None else top_n(known, order, limit)
    )
    return ranked.select(
        value,
        count,
        percentage(count, F.lit(totals["known"])).alias("share_pct"),
        F.col("position").cast("int"),
        percentage(
            F.lit(float(totals["rows"] - totals["known"])), F.lit(totals["rows"])
        ).alias("null_pct"),
    )


def channel_counts(payments: DataFrame, providers: int = 10) -> DataFrame:
    """The frequency of every payment method and of the busiest providers."""
    dimensions = {
        "method": value_counts(payments, "payment_method_name"),
        "provider": value_counts(payments, "payment_provider_name", providers),
    }
    stacked = union_all(
        counts.withColumn("dimension", F.lit(name))
        for name, counts in dimensions.items()
    )
    return stacked.select(
        "dimension",
        "value",
        F.col("count").alias("payment_count"),
        "share_pct",
        "position",
    )


def promotion_usage(payments: DataFrame, count: int = 10) -> DataFrame:
    """The most used promotions of raw payments, and the share of payments made without one."""
    return value_counts(payments, "dpt_promotion_id", count).select(
        F.col("value").alias("promotion_id"),
        F.col("count").alias("usage_count"),
        "position",
        F.col("null_pct").alias("no_promotion_pct"),
    )


def pair_counts(payments: DataFrame) -> DataFrame:
    """The number of rows of each ordered pair of named parties."""
    return (
        payments.dropna(subset=PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("payment_count"))
    )


def top_pairs(pairs: DataFrame, count: int = 10) -> DataFrame:
    """The most frequent of `pair_counts`."""
    return top_n(pairs, [F.desc("payment_count"), *PAIR_KEYS], count)


def flag_rates(rows: DataFrame, flags: Sequence[str]) -> DataFrame:
    """How often each 0/1 column is 1, as a share of all rows and of the rows where it is known."""
    tallies = [
        F.struct(
            F.lit(flag).alias("flag"),
            F.count_if(F.col(flag) == 1).alias("flagged_count"),
            F.count(flag).alias("known_count"),
            F.count("*").alias("total_rows"),
        )
        for flag in flags
    ]
    flagged = F.col("flagged_count")
    return (
        rows.agg(F.array(*tallies).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("pct_of_all", percentage(flagged, F.col("total_rows")))
        .withColumn("pct_of_known", percentage(flagged, F.col("known_count")))
    )


def detect_daily_spikes(
    payments: DataFrame, sigmas: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """The total amount of each day that has payments, and whether it is suspiciously high."""
    days = (
        payments.filter(F.col(CREATED).isNotNull())
        .groupBy(F.col(CREATED).cast("date").alias("payment_date"))
        .agg(F.zeroifnull(F.sum(AMOUNT)).cast("double").alias("total_amount"))
    )
    return flag_spikes(days, sigmas)


def flag_spikes(days: DataFrame, sigmas: float = OUTLIER_Z_THRESHOLD) -> DataFrame:
    """Add `suspicious_spike`: whether `total_amount` is more than `sigmas` sample deviations above the mean day."""
    total = F.col("total_amount").cast("double")
    limit = days.agg(
        F.when(
            F.min(total) < F.max(total), F.avg(total) + sigmas * F.stddev_samp(total)
        )
    ).scalar()
    return days.withColumn("suspicious_spike", F.coalesce(total > limit, F.lit(False)))


def _profile_table(table_name: str, table: DataFrame) -> DataFrame:
    # Positional names keep dots and backticks in the real ones from being parsed.
    numbered = table.toDF(
        *[f"column_{position}" for position in range(1, len(table.columns) + 1)]
    )
    columns = []
    for position, (name, kind) in enumerate(table.dtypes, start=1):
        value = F.col(f"column_{position}")
        missing = (
            value.isNull() | F.isnan(value)
            if kind in ("float", "double")
            else value.isNull()
        )
        columns.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(kind).alias("data_type"),
                F.count("*").alias("row_count"),
                F.lit(len(table.columns)).alias("column_count"),
                F.count_if(missing).alias("null_count"),
            )
        )
    return numbered.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
