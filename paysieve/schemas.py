"""Schemas of the raw, feature and warehouse tables, as ordered mappings of column name to type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

TableSchema = Mapping[str, str]

AMOUNT = "transaction_amount"
CREATED = "transaction_created_datetime"
UPDATED = "transaction_updated_datetime"
REGISTERED = "company_registered_datetime"
LIVE_SCORE = "live_score"
PAIR_KEYS = ["buyer_id", "seller_id"]
ROLES = ["buyer", "seller"]
PREDICTION_COLUMNS = ["fraud_probability", "fraud_predicted", "risk_level"]

# Data type for monetary totals in the warehouse.
MONEY = "decimal(38,2)"

COMPANY_FLAGS = [
    "company_phone_verified_flag",
    "company_email_verified_flag",
    "user_fraud_flag",
    "testing_account_flag",
    "blacklist_account_flag",
]

PAYMENTS = {
    "dpt_id": "string",
    "dpt_promotion_id": "string",
    "buyer_id": "string",
    "seller_id": "string",
    AMOUNT: "double",
    "payment_method_name": "string",
    "payment_provider_name": "string",
    CREATED: "timestamp_ntz",
    UPDATED: "timestamp_ntz",
}

# Exports encode flags as either 1 or 1.0, so they are read as doubles and cast to integers during cleaning.
COMPANIES = {
    "company_id": "string",
    "company_kyc_status_name": "string",
    "company_kyb_status_name": "string",
    "company_type_group": "string",
    **dict.fromkeys(COMPANY_FLAGS, "double"),
    "package_active_name": "string",
    REGISTERED: "timestamp_ntz",
}

PROMOTIONS = {
    "dpt_promotion_id": "string",
    "promotion_code": "string",
    "promotion_name": "string",
    "transaction_promo_cashback_amount": "double",
}

# Typical payment request schema. Pass-through jobs accept any columns.
PAYMENT_REQUESTS = {
    "request_id": "bigint",
    "dpt_id": "string",
    "document_type": "string",
    "fee_amount": "double",
    "due_days": "int",
    "requested_datetime": "timestamp_ntz",
    "memo": "string",
}

FEATURED_PAYMENTS = {
    **PAYMENTS,
    "is_outlier_iqr": "int",
    "anomaly": "int",
    "is_self_transaction": "int",
    "transaction_count": "bigint",
    "relationship_score_z": "double",
    "relationship_anomaly": "int",
    "time_diff_minutes": "double",
    "is_burst": "int",
    "is_unusual_gap": "int",
    "burst_intensity": "double",
    "promo_usage_count_buyer": "bigint",
    "promo_usage_count_seller": "bigint",
    "promo_exploit_z_buyer": "double",
    "promo_exploit_buyer": "int",
    "promo_exploit_z_seller": "double",
    "promo_exploit_seller": "int",
    "transaction_amount_scaled": "double",
    "time_diff_minutes_zscore": "double",
    "buyer_user_fraud_flag": "int",
    "seller_user_fraud_flag": "int",
    "buyer_blacklist_account_flag": "int",
    "seller_blacklist_account_flag": "int",
    "buyer_company_kyc_status_name": "string",
    "seller_company_kyc_status_name": "string",
    "buyer_company_kyb_status_name": "string",
    "seller_company_kyb_status_name": "string",
    "buyer_company_age_days": "int",
    "seller_company_age_days": "int",
    "is_fraud": "int",
}

# Classifier features, in vector order. Company flags define the label, so they are excluded to avoid leakage.
MODEL_FEATURES = [
    AMOUNT,
    "transaction_amount_scaled",
    "is_outlier_iqr",
    "anomaly",
    "transaction_count",
    "relationship_score_z",
    "relationship_anomaly",
    "time_diff_minutes",
    "time_diff_minutes_zscore",
    "is_burst",
    "burst_intensity",
    "is_unusual_gap",
    "promo_usage_count_buyer",
    "promo_usage_count_seller",
    "promo_exploit_buyer",
    "promo_exploit_seller",
    "buyer_company_age_days",
    "seller_company_age_days",
]

DIM_COMPANY = {
    **COMPANIES,
    **dict.fromkeys(COMPANY_FLAGS, "smallint"),
    "company_age_days": "int",
}

DIM_PROMOTION = {
    "dpt_promotion_id": "string",
    "promotion_code": "string",
    "promotion_name": "string",
}

FACT_TRANSACTIONS = {**PAYMENTS, AMOUNT: "decimal(20,2)"}

FRAUD_PREDICTIONS = {
    "dpt_id": "string",
    "buyer_id": "string",
    "seller_id": "string",
    AMOUNT: "decimal(20,2)",
    CREATED: "timestamp_ntz",
    "is_fraud": "smallint",
    "fraud_probability": "decimal(6,5)",
    "fraud_predicted": "smallint",
    "risk_level": "string",
    "transaction_count": "bigint",
    "is_burst": "smallint",
    "is_outlier_iqr": "smallint",
    "anomaly": "smallint",
    "promo_usage_count_buyer": "bigint",
    "relationship_score_z": "decimal(10,6)",
    "buyer_company_age_days": "int",
    "seller_company_age_days": "int",
}

# Centrality scores stay doubles: in a large network, a fixed-scale decimal would round them to zero.
NETWORK_NODES = {
    "node": "string",
    "pagerank": "double",
    "in_degree": "bigint",
    "out_degree": "bigint",
    "betweenness": "double",
    "fraud_count": "bigint",
    "avg_fraud_prob": "decimal(6,5)",
    "is_fraud_node": "smallint",
}

NETWORK_EDGES = {
    "buyer_id": "string",
    "seller_id": "string",
    "weight": MONEY,
    "tx_count": "bigint",
    "fraud_count": "bigint",
    "fraud_prob_avg": "decimal(6,5)",
    "fraud_rate": "decimal(6,5)",
}


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select, order and cast columns to match `schema`; decimals are rounded half away from zero."""
    return df.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()]
    )


def conform_existing_columns(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Apply `conform_to_schema` using only the schema columns present in `df`."""
    existing_columns = set(df.columns)
    return conform_to_schema(
        df, {name: dtype for name, dtype in schema.items() if name in existing_columns}
    )


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given columns to double, as expected by dashboards and plotting tools."""
    return df.withColumns({name: df[name].cast("double") for name in columns})
