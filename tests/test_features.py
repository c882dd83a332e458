"""Test the anomaly detection and payment sampling feature plans."""

from __future__ import annotations

import numpy as np
import pytest

from paysieve.operators import features
from paysieve.operators.warehouse import build_company_dimension
from paysieve.plans import features as plans
from paysieve.plans.inputs import Inputs
from paysieve.schemas import AMOUNT
from tests.comparison import assert_same_table, collect_sorted_rows


def column(df, column_name):
    return [value for _, value in collect_sorted_rows(df, df.columns[0], column_name)]


def test_isolation_forest_flags_outliers(spark, medium_dir):
    scored_pdf = plans.amount_isolation_anomalies(spark, medium_dir).toPandas()
    amounts = scored_pdf[AMOUNT]
    scores = scored_pdf.anomaly_score
    is_anomaly = scored_pdf.anomaly == 1
    assert scores.between(0, 1, inclusive="right").all()
    assert (is_anomaly == (scores > np.quantile(scores, 0.95))).all()
    assert 0.04 <= is_anomaly.mean() <= 0.0501
    assert is_anomaly[amounts >= amounts.quantile(0.99)].all()
    assert not is_anomaly[amounts.between(*amounts.quantile([0.25, 0.75]))].any()
    assert (scored_pdf.groupby(AMOUNT).anomaly_score.nunique() == 1).all()


def test_sample_has_exact_size_and_is_deterministic_and_representative(
    spark, medium_dir
):
    population_pdf = plans.payment_sample(spark, medium_dir).toPandas()
    sample_df, rerun_df = (
        plans.payment_sample(spark, medium_dir, size=10_000) for _ in range(2)
    )
    assert_same_table(sample_df, rerun_df)
    sample_pdf = sample_df.toPandas()
    assert len(population_pdf) == Inputs(spark, medium_dir).prepared().count()
    assert (
        len(sample_pdf)
        == sample_pdf.dpt_id.nunique()
        == len(sample_pdf.merge(population_pdf))
        == 10_000
    )
    for column_name in ("is_fraud", "seller_id"):
        proportions = [
            pdf[column_name].value_counts(normalize=True)
            for pdf in (sample_pdf, population_pdf)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.01
