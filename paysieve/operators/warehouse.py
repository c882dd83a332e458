"""Transformations that conform results to the warehouse table schemas.

The warehouse preserves company records as exported. Unlike the cleaning step, it does not fill missing
types or blacklist fraud-flagged companies, so reports can show where the two flags disagree. An input
with a subset of a table's columns keeps that subset, which lets reports skip measures they do not use.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.functions.calendar import days_truncated, timestamp_ntz_literal
from paysieve.schemas import (
    AMOUNT,
    COMPANY_FLAGS,
    CREATED,
    MODEL_FEATURES,
    REGISTERED,
    conform_to_schema,
    conform_existing_columns,
)

# The partition column of the two payment-level tables.
CREATED_MONTH = "created_month"

# Columns of the prediction export file. The amount appears twice: as a model feature and as a fact measure.
PREDICTION_EXPORT_COLUMNS = [
    *MODEL_FEATURES,
    "dpt_id",
    "buyer_id",
    "seller_id",
    AMOUNT,
    CREATED,
    "is_fraud",
    "fraud_probability",
    "fraud_predicted",
    "risk_level",
]


def build_company_dimension(
    companies: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build the dimension from deduplicated companies: null flags as 0, age in days at `as_of` truncated toward zero."""
    with_age = companies.withColumn(
        "company_age_days",
        days_truncated(F.col(REGISTERED), timestamp_ntz_literal(as_of)),
    )
    return conform_to_schema(with_age.fillna(0, COMPANY_FLAGS), schemas.DIM_COMPANY)


def build_prediction_export(predictions: DataFrame) -> DataFrame:
    """Select the export columns from scored payments, filling null model features with 0."""
    return predictions.fillna(0, MODEL_FEATURES).select(*PREDICTION_EXPORT_COLUMNS)


def parse_prediction_export(staged: DataFrame) -> DataFrame:
    """Cast the export's string columns to the warehouse schema. Integers may be formatted as decimals, e.g. 12.0."""
    integer_columns = [
        name
        for name, dtype in schemas.FRAUD_PREDICTIONS.items()
        if dtype.endswith("int")
    ]
    parsed = staged.withColumns(
        {name: F.col(name).cast("decimal(19,0)") for name in integer_columns}
    )
    return _nullify_negative_seller_ages(
        conform_to_schema(parsed, schemas.FRAUD_PREDICTIONS)
    )


def build_prediction_table(
    predictions: DataFrame, passthrough_columns: Collection[str] = ()
) -> DataFrame:
    """Conform scored payments to match an export round trip, keeping any `passthrough_columns` unchanged."""
    filled = predictions.fillna(
        0, [name for name in predictions.columns if name in MODEL_FEATURES]
    )
    passthrough_schema = {
        name: dtype for name, dtype in predictions.dtypes if name in passthrough_columns
    }
    return _nullify_negative_seller_ages(
        conform_existing_columns(
            filled, {**schemas.FRAUD_PREDICTIONS, **passthrough_schema}
        )
    )


def build_node_table(accounts: DataFrame) -> DataFrame:
    """Conform accounts to the network node schema, rounding mean probability to 5 decimal places."""
    return conform_existing_columns(accounts, schemas.NETWORK_NODES)


def build_edge_table(edges: DataFrame) -> DataFrame:
    """Conform edges to the network edge schema, rounding amount to 2 decimals and rate and mean probability to 5."""
    return conform_to_schema(edges, schemas.NETWORK_EDGES)


def with_created_month(payments: DataFrame) -> DataFrame:
    """Add the `created_month` partition column (first day of the creation month) unless it already exists."""
    if CREATED_MONTH in payments.columns:
        return payments
    return payments.withColumn(
        CREATED_MONTH, F.trunc(F.col(CREATED).cast("date"), "month")
    )


def _nullify_negative_seller_ages(predictions: DataFrame) -> DataFrame:
    """Set negative seller ages to null. These occur when a seller registered after the as-of time."""
    age_column = "seller_company_age_days"
    if age_column not in predictions.columns:
        return predictions
    return predictions.withColumn(
        age_column, F.when(F.col(age_column) >= 0, F.col(age_column))
    )
