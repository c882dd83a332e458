"""The feature matrix for classifier training, and class weights that correct for class imbalance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numbers import fraction
from paysieve.operators.cleaning import exclude_self_payments
from paysieve.operators.sampling import TEST_SHARE
from paysieve.schemas import MODEL_FEATURES


def model_features(df: DataFrame) -> list[str]:
    """Return the `MODEL_FEATURES` present in `df`, in feature vector order."""
    available_columns = set(df.columns)
    return [name for name in MODEL_FEATURES if name in available_columns]


def feature_matrix(features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the id, model features (nulls filled with 0), `passthrough_cols` and label, excluding self-payments."""
    feature_cols = model_features(features_df)
    return (
        exclude_self_payments(features_df)
        .select("dpt_id", *feature_cols, *passthrough_cols, "is_fraud")
        .fillna(0, feature_cols)
    )


def class_weights(
    labelled_df: DataFrame, test_fraction: float = TEST_SHARE
) -> DataFrame:
    """Return two weights and the training row count for each observed class, after holding out `test_fraction`.

    `balanced_weight` gives all classes the same total weight. `boosting_weight` does so by
    keeping non-fraud payments at 1 and upweighting fraud.
    """
    class_rows = F.col("class_rows")
    train_rows = F.col("train_rows")
    is_non_fraud = F.col("is_fraud") == 0
    test_rows = F.round(class_rows * F.lit(test_fraction).cast("decimal(9,8)")).cast(
        "bigint"
    )
    class_counts = labelled_df.groupBy("is_fraud").agg(F.count("*").alias("class_rows"))
    global_window = Window.partitionBy()
    balanced_weight = fraction(
        F.sum(train_rows).over(global_window),
        F.count("*").over(global_window) * train_rows,
    )
    boosting_weight = fraction(
        F.sum(F.when(is_non_fraud, train_rows).otherwise(0)).over(global_window),
        train_rows,
    )
    return class_counts.withColumn("train_rows", class_rows - test_rows).withColumns(
        {"balanced_weight": balanced_weight, "boosting_weight": boosting_weight}
    )
