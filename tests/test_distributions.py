"""Test summary statistics, distributions and approximate aggregates against NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysieve.operators import distributions, sketches
from paysieve.operators.correlation import correlation_matrix
from paysieve.plans import exploration
from paysieve.plans.inputs import Inputs
from paysieve.schemas import AMOUNT, CREATED
from paysieve.session import create_local_dataframe
from tests.comparison import collect_sorted_rows


def values(spark, numbers):
    return create_local_dataframe(spark, zip(numbers), "x double"), {"x": F.col("x")}


def group_by_period(payments_df):
    pdf = payments_df.toPandas()
    return {"all": pdf, **dict(iter(pdf.groupby(pdf[CREATED].dt.strftime("%Y-%m"))))}


@pytest.mark.parametrize(
    ("numbers", "shape"),
    [
        ([1, 2, 3, 4, 100, None], (43.617657, 2.232396, 4.986866)),
        ([0.1] * 4, (0, 0, 0)),
        ([0.1] * 3, (0, 0, None)),
        ([1, 3], (1.414214, None, None)),
        ([1], (None, None, None)),
    ],
)
def test_shape_statistics_require_minimum_sample_size(spark, numbers, shape):
    [actual] = collect_sorted_rows(
        distributions.describe(*values(spark, numbers)),
        "stddev",
        "skewness",
        "kurtosis",
    )
    assert actual == pytest.approx(shape, abs=1e-6)


def test_value_on_bin_edge_is_assigned_to_upper_bin(spark):
    edges = [round(2.4 * index, 1) for index in range(51)]
    counts = collect_sorted_rows(
        distributions.compute_histograms(*values(spark, edges), bins=50),
        "bin",
        "value_count",
    )
    assert counts == [*((index, 1) for index in range(49)), (49, 2)]


def test_constant_column_has_unit_histogram_range_and_no_density(spark):
    constant_input = values(spark, [7, 7])
    assert collect_sorted_rows(
        distributions.compute_histograms(*constant_input, bins=2)
    ) == [("x", 0, 6.5, 7, 0), ("x", 1, 7, 7.5, 2)]
    assert distributions.estimate_densities(*constant_input).isEmpty()


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"a": rng.normal(1e9, 1, 300), "constant": 0.1, "absent": np.nan}
    )
    pdf["b"] = (pdf.a + rng.normal(size=300)).mask(pdf.index % 3 == 0)
    pdf["constant_beside_b"] = np.where(pdf.b.isna(), pdf.a, 0.3)
    actual = correlation_matrix(
        spark.createDataFrame(pdf).repartition(4).replace(np.nan, None), list(pdf)
    ).collect()
    expected_matrix = pdf.corr()
    assert len(actual) == 25
    for left_column, right_column, correlation in actual:
        expected = expected_matrix[left_column][right_column]
        assert correlation == (
            None if np.isnan(expected) else pytest.approx(expected, abs=1e-6)
        )


def test_approximate_quantiles_are_within_rank_error(spark, medium_dir):
    payments_by_period = group_by_period(
        Inputs(spark, medium_dir).prepared(AMOUNT, CREATED)
    )
    estimates = exploration.approx_amount_quantiles(spark, medium_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(payments_by_period)
    for row in estimates:
        amounts = payments_by_period[row.period][AMOUNT].to_numpy(float)
        assert row.payment_count == len(amounts)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.99), (row.q1, row.median, row.q3, row.p99)
        ):
            assert (amounts < estimate).sum() <= (probability + 0.001) * len(
                amounts
            ) + 1
            assert (amounts <= estimate).sum() >= (probability - 0.001) * len(
                amounts
            ) - 1


def test_finds_evenly_distributed_and_clustered_heavy_hitter_pairs(spark):
    buyer_id_expr = "if(id % 490 = 0, 'even', if(id < 230, 'clumped', if(id < 320, 'light', string(id))))"
    payments_df = spark.range(100_000).selectExpr(
        f"{buyer_id_expr} AS buyer_id", "if(id < 99000, 's', NULL) AS seller_id"
    )
    assert collect_sorted_rows(sketches.find_heavy_hitter_pairs(payments_df)) == [
        ("clumped", "s", 229, 99_000),
        ("even", "s", pytest.approx(203, abs=50), 99_000),
    ]
