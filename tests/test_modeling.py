"""Tests for data splitting, oversampling, and classifier training, evaluation and scoring."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from paysieve.modeling import scorer
from paysieve.modeling.matrix import class_weights
from tests.comparison import collect_sorted_rows


def create_labelled_df(spark, num_normal, num_fraud):
    columns = [
        "string(id) AS dpt_id",
        "double(id * id) AS transaction_amount",
        f"int(id >= {num_normal}) AS is_fraud",
    ]
    return spark.range(num_normal + num_fraud).selectExpr(*columns)


def compute_holdout_auc(scores):
    holdout = scores[scores.split == "test"]
    fraud_scores, normal_scores = (
        holdout.fraud_probability[holdout.is_fraud == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(fraud_scores[:, None] - normal_scores).mean() + 1) / 2


def compute_distances(points, index):
    return np.linalg.norm(points - points[index], axis=1)


def test_class_weights(spark):
    assert collect_sorted_rows(class_weights(create_labelled_df(spark, 100, 25))) == [
        (0, 100, 80, 0.625, 1),
        (1, 25, 20, 2.5, 4),
    ]
