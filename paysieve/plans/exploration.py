"""Exploratory queries: raw table profiles and approximate statistics for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs import exploration
from paysieve.operators import profiling, sketches
from paysieve.plans.inputs import Inputs, output_store
from paysieve.schemas import AMOUNT, CREATED
from paysieve.scratch import materialize
from paysieve.sources.tables import read_datasets


def raw_data_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables and return the summary of findings."""
    return exploration.profile_raw_data(
        read_datasets(spark, data_dir), output_store(spark, output_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, column types and null counts of the four raw tables."""
    return profiling.profile_columns(read_datasets(spark, data_dir)._asdict())


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for raw amounts, including exact quartiles, skewness and kurtosis."""
    return exploration.amount_statistics(Inputs(spark, data_dir).payments)


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw amounts with 50 equal-width bins, on linear and log scales."""
    return exploration.amount_histograms(Inputs(spark, data_dir).payments)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of raw amounts on linear and log scales."""
    return exploration.amount_densities(Inputs(spark, data_dir).payments)


def daily_amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts by day and flag unusually high totals."""
    return profiling.detect_daily_spikes(Inputs(spark, data_dir).payments)


def payment_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments for every payment method and for the top ten providers."""
    return profiling.channel_counts(Inputs(spark, data_dir).payments)


def company_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud, blacklist and testing flag rates over the raw company rows."""
    return profiling.flag_rates(Inputs(spark, data_dir).companies, profiling.RISK_FLAGS)


def top_pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyer-seller pairs by raw row count."""
    return profiling.top_pairs(profiling.pair_counts(Inputs(spark, data_dir).payments))


def pair_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of raw row counts per buyer-seller pair, with 40 equal-width bins."""
    return exploration.pair_count_histogram(
        materialize(profiling.pair_counts(Inputs(spark, data_dir).payments))
    )


def top_promotion_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used promotions and the percentage of payments with no promotion."""
    return profiling.promotion_usage(Inputs(spark, data_dir).payments)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles, the 99th percentile and IQR outlier fences per month and overall."""
    return sketches.monthly_amount_quantiles(
        Inputs(spark, data_dir).prepared(AMOUNT, CREATED)
    )


def approx_monthly_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer, seller and pair counts per month and overall."""
    return sketches.monthly_distinct_parties(Inputs(spark, data_dir).modelled(CREATED))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for heavy-hitter pairs, each making up about 0.2% or more of the raw rows."""
    return sketches.find_heavy_hitter_pairs(Inputs(spark, data_dir).payments)
