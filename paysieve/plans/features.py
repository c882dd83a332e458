"""Plans for data cleaning, behavioural features, fraud labels and feature review tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.graph.edges import account_totals
from paysieve.jobs import preparation
from paysieve.operators import cleaning, feature_review, features, labels
from paysieve.operators.correlation import correlation_matrix
from paysieve.operators.distributions import box_statistics, estimate_densities
from paysieve.operators.joins import union_all
from paysieve.operators.promotions import cashback_exposure
from paysieve.operators.sampling import sample_rows
from paysieve.plans.inputs import AS_OF, Inputs, output_store
from paysieve.schemas import (
    AMOUNT,
    CREATED,
    FEATURED_PAYMENTS,
    PAIR_KEYS,
    PAYMENTS,
    cast_to_double,
    conform_to_schema,
    conform_existing_columns,
)
from paysieve.scratch import materialize
from paysieve.session import run_concurrently
from paysieve.sources.tables import read_datasets


def clean_all_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Clean and write the four raw tables, and return a report of dropped rows and filled values."""
    return preparation.clean_all(
        read_datasets(spark, data_dir), output_store(spark, output_dir), as_of
    )


def feature_build_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Clean raw payments, add features and fraud labels, and write the three exports."""
    labelled_df = Inputs(spark, data_dir, as_of).labelled_features(*PAYMENTS)
    return conform_to_schema(
        preparation.export_features(labelled_df, output_store(spark, output_dir)),
        FEATURED_PAYMENTS,
    )


def feature_review_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features once, write the source tables for all feature charts, and return the label breakdown."""
    labelled_df = materialize(Inputs(spark, data_dir).labelled_features(), compact=True)
    return preparation.review_features(labelled_df, output_store(spark, output_dir))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments, drop those missing a buyer or seller, fill defaults and flag IQR amount outliers."""
    prepared_df = cleaning.prepare_payments(Inputs(spark, data_dir).payments)
    return _conform_to_feature_schema(cleaning.flag_amount_outliers(prepared_df))


def clean_companies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per company, with null flags filled, blacklist status reconciled and company age added."""
    return Inputs(spark, data_dir, as_of).clean_companies()


def amount_isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an isolation score for each amount and flag roughly the top 5% as anomalies."""
    flagged_df = cleaning.flag_amount_anomalies(
        Inputs(spark, data_dir).prepared(AMOUNT).drop(*PAIR_KEYS)
    )
    return cast_to_double(flagged_df, AMOUNT)


def amount_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment amounts with their min-max scaled values and z-scores."""
    amounts_df = materialize(Inputs(spark, data_dir).prepared(AMOUNT).drop(*PAIR_KEYS))
    return cast_to_double(features.add_amount_scaling(amounts_df), AMOUNT)


def pair_relationship_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment by how anomalous its buyer-seller payment frequency is, and flag self-payments."""
    payments_df = materialize(Inputs(spark, data_dir).prepared())
    return features.add_relationship_scores(features.add_self_payment_flag(payments_df))


def buyer_burst_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since each buyer's previous payment, and flag bursts and unusually long gaps."""
    payments_df = Inputs(spark, data_dir).prepared(CREATED).drop("seller_id")
    return _conform_to_feature_schema(
        features.add_burst_features(payments_df).drop(CREATED)
    )


def promotion_exploitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment's buyer and seller for unusually frequent use of its promotion."""
    scored_df = features.add_promotion_exploitation(
        Inputs(spark, data_dir).prepared("dpt_promotion_id")
    )
    return _conform_to_feature_schema(scored_df.drop(*PAIR_KEYS))


def label_payments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Enrich each payment with buyer and seller company attributes and a fraud label."""
    inputs = Inputs(spark, data_dir, as_of)
    return _conform_to_feature_schema(
        labels.label_payments(inputs.prepared(), inputs.clean_companies())
    )


def buyer_seller_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment volume, bursts, fraud and relationship score per buyer-seller pair."""
    inputs = Inputs(spark, data_dir)
    return features.summarize_relationships(
        features.add_burst_flags(inputs.labelled(inputs.prepared(AMOUNT, CREATED)))
    )


def payment_sample(
    spark: SparkSession, data_dir: str, size: int = 100_000
) -> DataFrame:
    """Return a deterministic uniform sample of labelled payments, small enough to plot."""
    inputs = Inputs(spark, data_dir)
    return cast_to_double(
        inputs.labelled(
            sample_rows(materialize(inputs.prepared(AMOUNT)), "dpt_id", size)
        ),
        AMOUNT,
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of pair counts, payment gaps and promotion usage, with long tails capped."""
    features_df = _build_behavioural_features(spark, data_dir)
    return feature_review.feature_histograms(
        materialize(features_df.select(*feature_review.CHART_BINS))
    )


def feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for pair counts, their z-scores, payment gaps, promotion usage and account degrees."""

    def estimate_payment_densities() -> DataFrame:
        features_df = _build_behavioural_features(spark, data_dir).select(
            *feature_review.CHART_BINS, "relationship_score_z"
        )
        return feature_review.feature_densities(materialize(features_df))

    def estimate_degree_densities() -> DataFrame:
        degrees_df = materialize(
            account_totals(Inputs(spark, data_dir).unlabelled_edges()).select(
                "payment_count"
            )
        )
        degree_exprs = {
            "degree": F.col("payment_count"),
            "log_degree": F.log1p("payment_count"),
        }
        return estimate_densities(degrees_df, degree_exprs, label="feature")

    return union_all(
        run_concurrently(spark, estimate_payment_densities, estimate_degree_densities)
    )


def feature_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trigger rate of each behavioural warning flag."""
    return feature_review.warning_flag_rates(
        _build_behavioural_features(spark, data_dir)
    )


def relationship_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment-level summary statistics for the pair count, its z-score and its anomaly flag."""
    scored_df = pair_relationship_scores(spark, data_dir).select(
        *feature_review.RELATIONSHIP_FEATURES
    )
    return feature_review.relationship_statistics(materialize(scored_df))


def promotion_cashback_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cashback cost per promotion, including the portions paid on fraud and on self-payments."""
    inputs = Inputs(spark, data_dir)
    return cashback_exposure(
        inputs.labelled(inputs.prepared("dpt_promotion_id")), inputs.table("promotions")
    )


def top_anomalous_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyer-seller pairs by payment count among those with anomalous payment frequency."""
    return features.top_anomalous_pairs(Inputs(spark, data_dir).prepared())


def feature_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return correlations between rule-based features. The written matrix also includes the model's anomaly flag."""
    feature_cols = feature_review.CORRELATED_FEATURES
    features_df = materialize(Inputs(spark, data_dir).features().select(*feature_cols))
    matrix_df = output_store(spark, output_dir).write(
        "feature_correlations", correlation_matrix(features_df, feature_cols)
    )
    return matrix_df.filter(
        (F.col("feature_a") != "anomaly") & (F.col("feature_b") != "anomaly")
    )


def label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the modelling data left after excluding self-payments, and break down fraud labels by company flag."""
    inputs = Inputs(spark, data_dir)
    return labels.label_breakdown(
        labels.label_payments(inputs.prepared(), inputs.clean_companies())
    )


def amount_box_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log-transformed amounts, grouped by fraud label."""
    inputs = Inputs(spark, data_dir)
    amounts_df = materialize(
        inputs.labelled(inputs.prepared(AMOUNT)).select("is_fraud", AMOUNT)
    )
    return box_statistics(amounts_df, F.log1p(AMOUNT), by="is_fraud")


def _build_behavioural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_features(
        Inputs(spark, data_dir).prepared("dpt_promotion_id", AMOUNT, CREATED)
    )


def _conform_to_feature_schema(rows: DataFrame) -> DataFrame:
    return conform_existing_columns(rows, FEATURED_PAYMENTS)
