"""Statistics for distribution charts: summaries, histograms, density curves and box plots.

The functions compute several named series in a few shared scans, so pass a DataFrame that is cheap
to rescan. Nulls are excluded from every series. Broadcast tables have one row per bin, point or box,
regardless of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import indicator
from paysieve.operators.cleaning import IqrBounds
from paysieve.operators.quantiles import exact_quantiles
from paysieve.session import create_local_dataframe

Series = Mapping[str, Column]

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Binning resolution for KDE. Values in the same cell share a kernel, which changes a density by under 0.02%.
_CELLS_PER_BANDWIDTH = 256
# Kernels are truncated where their combined tails contribute less than this fraction of a single kernel's peak.
_NEGLIGIBLE_TAIL = 1e-6


class _SeriesStats(NamedTuple):
    size: int
    low: float
    high: float
    deviation: float | None


def plain_and_log_scales(value: Column) -> dict[str, Column]:
    """Return a long-tailed column on linear and log scales. The log scale is ln(1 + value), for values above -1."""
    return {"plain": value, "log": F.log1p(value)}


def describe(df: DataFrame, series: Series, label: str = "series") -> DataFrame:
    """Compute count, mean, sample stddev, min, max, exact quartiles, and bias-corrected skewness and excess kurtosis."""
    values = [value.cast("double") for value in series.values()]
    summaries = []
    for name, value, quartiles in zip(
        series, values, exact_quantiles(df, values, list(QUARTILES.values()))
    ):
        n = F.count(value).cast("double")
        is_constant = F.min(value) == F.max(value)
        skewness = F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2)
        kurtosis = ((n + 1) * F.kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3))
        summary = F.struct(
            F.lit(name).alias(label),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"),
            F.min(value).alias("minimum"),
            *[
                F.lit(quartile).cast("double").alias(column)
                for column, quartile in zip(QUARTILES, quartiles)
            ],
            F.max(value).alias("maximum"),
            F.when(n < 3, None)
            .when(is_constant, 0.0)
            .otherwise(skewness)
            .alias("skewness"),
            F.when(n < 4, None)
            .when(is_constant, 0.0)
            .otherwise(kurtosis)
            .alias("kurtosis"),
        )
        summaries.append(summary)
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def compute_histograms(
    df: DataFrame, series: Series, bins: int | Mapping[str, int], label: str = "series"
) -> DataFrame:
    """Count values in equal-width bins from minimum to maximum, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. A constant series gets a range of width 1.
    """
    bin_rows, bin_exprs = [], []
    for name, (_, low, high, _) in _compute_series_stats(df, series).items():
        num_bins = bins if isinstance(bins, int) else bins[name]
        if low == high:
            low, high = low - 0.5, high + 0.5
        edges = [
            *(low + index * (high - low) / num_bins for index in range(num_bins)),
            high,
        ]
        bin_rows += [
            (name, index, edges[index], edges[index + 1]) for index in range(num_bins)
        ]
        index = _bin_index(series[name].cast("double"), low, high, num_bins)
        bin_exprs.append(F.struct(F.lit(name).alias(label), index.alias("bin")))
    all_bins = create_local_dataframe(
        df.sparkSession,
        bin_rows,
        f"{label} string, bin int, lower_edge double, upper_edge double",
    )
    if not bin_rows:
        return all_bins.withColumn("value_count", F.lit(0).cast("bigint"))
    counts = (
        df.select(F.inline(F.array(*bin_exprs)))
        .groupBy(label, "bin")
        .agg(F.count("*").alias("value_count"))
    )
    return all_bins.join(F.broadcast(counts), [label, "bin"], "left").fillna(
        {"value_count": 0}
    )


def estimate_densities(
    df: DataFrame, series: Series, num_points: int = 200, label: str = "series"
) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth, at evenly spaced points from minimum to maximum.

    Values are first binned into narrow cells, and each cell contributes only to nearby points, so the cost
    per value does not depend on `num_points`. Series with fewer than two distinct values are omitted.
    """
    series_stats = {
        name: stats
        for name, stats in _compute_series_stats(df, series).items()
        if stats.low < stats.high
    }
    grid, offset_exprs = [], []
    for name, (size, low, high, stddev) in series_stats.items():
        step = (high - low) / (num_points - 1)
        bandwidth = stddev * size**-0.2
        scale = 1 / (size * bandwidth * math.sqrt(2 * math.pi))
        grid += [
            (name, point, low + point * (high - low) / (num_points - 1), scale)
            for point in range(num_points)
        ]
        offset = (series[name].cast("double") - low) / bandwidth
        offset_exprs.append(
            F.struct(
                F.lit(name).alias(label),
                F.lit(step / bandwidth).alias("step"),
                offset.alias("offset"),
            )
        )
    all_points = create_local_dataframe(
        df.sparkSession, grid, f"{label} string, point int, x double, unit double"
    )
    if not series_stats:
        return all_points.withColumnRenamed("unit", "density")
    cutoff = math.sqrt(
        2
        * math.log(
            max(stats.size for stats in series_stats.values()) / _NEGLIGIBLE_TAIL
        )
    )
    kernel_sums = _sum_kernels(
        df.select(F.inline(F.array(*offset_exprs))).dropna(), label, num_points, cutoff
    )
    density = F.zeroifnull("kernel_sum") * F.col("unit")
    return all_points.join(F.broadcast(kernel_sums), [label, "point"], "left").select(
        label, "point", "x", density.alias("density")
    )


def box_statistics(
    df: DataFrame, value: Column, by: str, groups: Sequence[int] = (0, 1)
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of `value` for the non-empty `groups` of column `by`."""
    group_values = [F.when(F.col(by) == group, value) for group in groups]
    boxes = [
        (group, q1, median, q3, *IqrBounds.around(q1, q3))
        for group, (q1, median, q3) in zip(
            groups, exact_quantiles(df, group_values, list(QUARTILES.values()))
        )
    ]
    schema = (
        f"{by} int, q1 double, median double, q3 double, lower double, upper double"
    )
    values = df.select(by, value.alias("value")).dropna()
    with_bounds = values.join(
        F.broadcast(create_local_dataframe(df.sparkSession, boxes, schema)), by
    )
    is_low_outlier = F.col("value") < F.col("lower")
    is_high_outlier = F.col("value") > F.col("upper")
    return with_bounds.groupBy(by).agg(
        F.count("*").alias("value_count"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.min(F.when(~is_low_outlier, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(~is_high_outlier, F.col("value"))).alias("upper_whisker"),
        F.count_if(is_low_outlier).alias("low_outliers"),
        F.count_if(is_high_outlier).alias("high_outliers"),
    )


def _compute_series_stats(df: DataFrame, series: Series) -> dict[str, _SeriesStats]:
    """Return the count, min, max and sample standard deviation of each non-empty series."""
    values = [value.cast("double") for value in series.values()]
    stats_row = df.agg(
        *[F.struct(F.count(x), F.min(x), F.max(x), F.stddev_samp(x)) for x in values]
    ).first()
    return {
        name: _SeriesStats(*stats) for name, stats in zip(series, stats_row) if stats[0]
    }


def _bin_index(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Compute the bin index from the nearest edge, so that floating-point error cannot misplace a value on an edge."""
    nearest_edge = F.floor((value - low) * num_bins / (high - low) + 0.5)
    in_previous_bin = (nearest_edge == num_bins) | (
        value < low + nearest_edge * (high - low) / num_bins
    )
    return (nearest_edge - indicator(in_previous_bin)).cast("int")


def _sum_kernels(
    values: DataFrame, label: str, num_points: int, cutoff: float
) -> DataFrame:
    """Sum unit-height kernels at each grid point. `offset`, `step` and `cutoff` are in units of bandwidth."""
    offset, step = F.col("offset"), F.col("step")
    cells = values.groupBy(label, "step", F.floor(offset * _CELLS_PER_BANDWIDTH)).agg(
        F.avg(offset).alias("offset"), F.count("*").alias("size")
    )
    first_point = F.greatest(F.floor((offset - cutoff) / step), F.lit(0)).cast("int")
    last_point = F.least(F.ceil((offset + cutoff) / step), F.lit(num_points - 1)).cast(
        "int"
    )
    distance = F.col("point") * step - offset
    return (
        cells.withColumn("point", F.explode(F.sequence(first_point, last_point)))
        .groupBy(label, "point")
        .agg(F.sum(F.col("size") * F.exp(-distance * distance / 2)).alias("kernel_sum"))
    )
