"""Enrich payments with company attributes, fraud labels and scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import indicator, percentage
from paysieve.functions.risk import prediction_columns
from paysieve.operators.joins import Lookup, join_lookups, materialize_unless_small
from paysieve.schemas import LIVE_SCORE, ROLES

PARTY_ATTRIBUTES = [
    "user_fraud_flag",
    "blacklist_account_flag",
    "company_kyc_status_name",
    "company_kyb_status_name",
    "company_age_days",
]
_DEFAULT_ATTRIBUTE_MAPPING = {name: name for name in PARTY_ATTRIBUTES}
# Company attributes that reports group by, keyed by alias.
TYPE_AND_KYC = {"type": "company_type_group", "kyc": "company_kyc_status_name"}


def is_flagged(prefix: str = "") -> Column:
    """Check whether a company, or the party whose columns start with `prefix`, is flagged for fraud or blacklisted."""
    return (F.col(f"{prefix}user_fraud_flag") == 1) | (
        F.col(f"{prefix}blacklist_account_flag") == 1
    )


def join_parties(
    rows: DataFrame,
    companies: DataFrame,
    buyer_cols: Mapping[str, str],
    seller_cols: Mapping[str, str],
    as_view: bool = False,
) -> DataFrame:
    """Left join company attributes to payments or pairs; they are null for unknown companies.

    `companies` must have one row per company. For each role, a mapping such as `{"type": "company_type_group"}`
    adds that column as `buyer_type` or `seller_type`. Defining a view must not trigger a job, so `as_view` skips
    the size and skew checks and leaves broadcasting and skew handling to adaptive query execution.
    """
    companies = companies.select(
        "company_id", *dict.fromkeys([*buyer_cols.values(), *seller_cols.values()])
    )
    if as_view:
        salt_cols = [None, None]
    else:
        companies = materialize_unless_small(companies)
        salt_cols = (
            ["dpt_id", "dpt_id"]
            if "dpt_id" in rows.columns
            else ["seller_id", "buyer_id"]
        )
    lookups = [
        _build_party_lookup(companies, *party_args)
        for party_args in zip(ROLES, (buyer_cols, seller_cols), salt_cols)
    ]
    added_cols = [name for lookup in lookups for name in lookup.table.columns[1:]]
    if as_view:
        joined_df = reduce(
            lambda acc, lookup: acc.join(lookup.table, lookup.keys, lookup.how),
            lookups,
            rows,
        )
    else:
        joined_df = join_lookups(rows, lookups)
    return joined_df.select(*rows.columns, *added_cols)


def join_parties_if_missing(
    rows: DataFrame,
    companies: DataFrame,
    buyer_cols: Mapping[str, str],
    seller_cols: Mapping[str, str],
    as_view: bool = False,
) -> DataFrame:
    """Apply `join_parties` unless `rows` already has all the requested attribute columns."""
    required_cols = {
        f"{role}_{name}"
        for role, names in zip(ROLES, (buyer_cols, seller_cols))
        for name in names
    }
    return (
        rows
        if required_cols <= set(rows.columns)
        else join_parties(rows, companies, buyer_cols, seller_cols, as_view)
    )


def label_payments(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Add both parties' attributes from the cleaned companies, and set `is_fraud` if either party is flagged."""
    return with_label_from_parties(
        join_parties(
            payments, companies, _DEFAULT_ATTRIBUTE_MAPPING, _DEFAULT_ATTRIBUTE_MAPPING
        )
    )


def build_attribute_lookups(
    companies: DataFrame, extra_attributes: Sequence[str] = ()
) -> list[Lookup]:
    """Build the `label_payments` lookups, with any `extra_attributes`, so callers can combine them with other joins."""
    columns = {name: name for name in (*PARTY_ATTRIBUTES, *extra_attributes)}
    attributes = materialize_unless_small(companies.select("company_id", *columns))
    return [
        _build_party_lookup(attributes, role, columns, spread=None) for role in ROLES
    ]


def with_label_from_parties(rows: DataFrame) -> DataFrame:
    """Add `is_fraud` to rows that have both parties' attributes."""
    return rows.withColumn(
        "is_fraud", indicator(is_flagged("buyer_") | is_flagged("seller_"))
    )


def get_flagged_company_ids(companies: DataFrame) -> DataFrame:
    """Return the IDs of flagged companies. `companies` must have one row per company."""
    return companies.filter(is_flagged()).select("company_id")


def with_party_flag(
    rows: DataFrame, companies: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: 1 if the buyer or seller is in `companies`, else 0. Company IDs must be unique."""
    flag_mapping = {"is_listed": "mark"}
    joined_df = join_parties(
        rows, companies.withColumn("mark", F.lit(True)), flag_mapping, flag_mapping
    )
    is_either_listed = indicator(F.col("buyer_is_listed") | F.col("seller_is_listed"))
    return joined_df.withColumn(output_col, is_either_listed).drop(
        "buyer_is_listed", "seller_is_listed"
    )


def with_fraud_label(rows: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add only `is_fraud` to payments or pairs.

    `flagged` is the small output of `get_flagged_company_ids`, not the full company dimension.
    """
    return with_party_flag(rows, flagged, "is_fraud")


def with_live_score(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the external production model's score, which is null for unscored payments.

    Directly after `prepare_payments`, the payments are still partitioned by ID and are not shuffled again.
    """
    return payments.join(scores.select("dpt_id", LIVE_SCORE), "dpt_id", "left")


def with_screening_prediction(payments: DataFrame) -> DataFrame:
    """Filter to payments with a live score and convert it into a probability, predicted label and risk level."""
    score = F.col(LIVE_SCORE)
    return (
        payments.filter(score.isNotNull())
        .withColumns(prediction_columns(score))
        .drop(LIVE_SCORE)
    )


def label_breakdown(labelled_payments: DataFrame) -> DataFrame:
    """Count payments before and after excluding self-payments, and break down the remaining fraud by party flag."""
    is_not_self_payment = F.col("buyer_id") != F.col("seller_id")

    def count_flag(column: str) -> Column:
        return F.count_if(is_not_self_payment & (F.col(column) == 1))

    return labelled_payments.agg(
        F.count("*").alias("rows_before"),
        F.count_if(~is_not_self_payment).alias("rows_dropped"),
        F.count_if(is_not_self_payment).alias("rows_after"),
        count_flag("is_fraud").alias("fraud_count"),
        percentage(count_flag("is_fraud"), F.count_if(is_not_self_payment)).alias(
            "fraud_rate_pct"
        ),
        *[
            count_flag(f"{role}_user_fraud_flag").alias(f"{role}_fraud_count")
            for role in ROLES
        ],
        *[
            count_flag(f"{role}_blacklist_account_flag").alias(
                f"{role}_blacklist_count"
            )
            for role in ROLES
        ],
    )


def _build_party_lookup(
    companies: DataFrame, role: str, columns: Mapping[str, str], spread: str | None
) -> Lookup:
    attributes = [
        F.col(source).alias(f"{role}_{name}") for name, source in columns.items()
    ]
    return Lookup(
        companies.select(F.col("company_id").alias(f"{role}_id"), *attributes),
        [f"{role}_id"],
        spread,
    )
