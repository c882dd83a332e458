"""Queries that evaluate the external screening models against the fraud labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.modeling import metrics
from paysieve.plans.inputs import Inputs
from paysieve.schemas import PREDICTION_COLUMNS

# Maps each screening model to its score column in `screening_scores`.
SCORE_COLUMNS = {
    "live": "live_score",
    "trial_a": "trial_a_score",
    "trial_b": "trial_b_score",
}


def risk_banding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's fraud probability, predicted label and risk level for each screened payment."""
    return Inputs(spark, data_dir).screened().select("dpt_id", *PREDICTION_COLUMNS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.confusion_matrix(
        _load_labelled_scores(spark, data_dir), list(SCORE_COLUMNS)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and its per-class and averaged precision, recall and F1."""
    return metrics.classification_report(
        _load_labelled_scores(spark, data_dir), list(SCORE_COLUMNS)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true and false positive rates at every threshold."""
    return metrics.roc_curve(_load_labelled_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every threshold."""
    return metrics.precision_recall_curve(_load_labelled_scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on payments scored by all of them, and flag the best model."""
    return metrics.compare_models(
        _load_labelled_scores(spark, data_dir, scored_by_all=True), list(SCORE_COLUMNS)
    )


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, scored_by_all: bool = False
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    scores = (
        inputs.scores.dropna(subset=list(SCORE_COLUMNS.values()))
        if scored_by_all
        else inputs.scores
    )
    return metrics.stack_models(
        inputs.labelled(inputs.modelled().join(scores, "dpt_id")), SCORE_COLUMNS
    )
