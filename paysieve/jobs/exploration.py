"""Exploratory profiling of the raw tables, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import percentage
from paysieve.operators import distributions, profiling
from paysieve.operators.quantiles import exact_quantiles
from paysieve.schemas import AMOUNT, CREATED
from paysieve.scratch import Workspace, materialize
from paysieve.sources.store import TableStore
from paysieve.sources.tables import Datasets

AMOUNT_BINS = 50
PAIR_COUNT_BINS = 40


def amount_statistics(payments: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the non-null amounts."""
    return distributions.describe(payments, {AMOUNT: F.col(AMOUNT)}).drop("series")


def amount_histograms(payments: DataFrame) -> DataFrame:
    """Compute equal-width histograms of payment amounts on linear and log scales."""
    return distributions.compute_histograms(
        payments,
        distributions.plain_and_log_scales(F.col(AMOUNT)),
        AMOUNT_BINS,
        "scale",
    )


def amount_densities(payments: DataFrame) -> DataFrame:
    """Estimate the density curves to overlay on `amount_histograms`."""
    return distributions.estimate_densities(
        payments, distributions.plain_and_log_scales(F.col(AMOUNT)), label="scale"
    )


def pair_count_histogram(pair_counts: DataFrame) -> DataFrame:
    """Compute a histogram of payment counts per buyer-seller pair."""
    return distributions.compute_histograms(
        pair_counts, {"pairs": F.col("payment_count")}, PAIR_COUNT_BINS
    ).drop("series")


def profile_raw_data(raw: Datasets, store: TableStore) -> DataFrame:
    """Write the source tables for the exploration charts and return a single-row summary."""
    payments = raw.payments
    with Workspace(store.spark):
        pair_counts = materialize(profiling.pair_counts(payments))
        chart_tables = store.build_all(
            {
                "column_profile": lambda: profiling.profile_columns(raw._asdict()),
                "amount_statistics": lambda: amount_statistics(payments),
                "amount_histograms": lambda: amount_histograms(payments),
                "amount_densities": lambda: amount_densities(payments),
                "daily_totals": lambda: profiling.detect_daily_spikes(payments),
                "channel_counts": lambda: profiling.channel_counts(payments),
                "promotion_usage": lambda: profiling.promotion_usage(payments),
                "company_flag_rates": lambda: profiling.flag_rates(
                    raw.companies, profiling.RISK_FLAGS
                ),
                "busiest_pairs": lambda: profiling.top_pairs(pair_counts),
                "pair_count_histogram": lambda: pair_count_histogram(pair_counts),
                "pair_count_density": lambda: distributions.estimate_densities(
                    pair_counts, {"pairs": F.col("payment_count")}
                ),
            }
        )
        return store.write("summary", _build_summary(raw, pair_counts, chart_tables))


def _build_summary(
    raw: Datasets, pair_counts: DataFrame, chart_tables: dict[str, DataFrame]
) -> DataFrame:
    [[median_pair_count]] = exact_quantiles(
        pair_counts, [F.col("payment_count")], [0.5]
    )
    amount_stats = chart_tables["amount_statistics"]
    flag_rates = chart_tables["company_flag_rates"]
    metrics = {
        "total_transactions": F.count("*"),
        "total_companies": raw.companies.agg(F.count("*")).scalar(),
        "total_promotions": raw.promotions.agg(F.count("*")).scalar(),
        "total_requests": raw.payment_requests.agg(F.count("*")).scalar(),
        "first_date": F.min(CREATED).cast("date"),
        "last_date": F.max(CREATED).cast("date"),
        "mean_amount": amount_stats.select("mean").scalar(),
        "median_amount": amount_stats.select("median").scalar(),
        "fraud_flag_pct": flag_rates.filter(F.col("flag") == "user_fraud_flag")
        .select("pct_of_known")
        .scalar(),
        "blacklist_pct": flag_rates.filter(F.col("flag") == "blacklist_account_flag")
        .select("pct_of_known")
        .scalar(),
        "pair_count": pair_counts.agg(F.count("*")).scalar(),
        "max_pair_count": pair_counts.agg(F.max("payment_count")).scalar(),
        "median_pair_count": F.lit(median_pair_count).cast("double"),
        "no_promotion_pct": percentage(
            F.count_if(F.col("dpt_promotion_id").isNull()), F.count("*")
        ),
        "spike_days": chart_tables["daily_totals"]
        .agg(F.count_if("suspicious_spike"))
        .scalar(),
    }
    return raw.payments.agg(*[value.alias(name) for name, value in metrics.items()])
