"""Row factories for building small test input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from paysieve import schemas

START = datetime(2023, 6, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "money": pa.decimal128(18, 4),
    "score": pa.decimal128(6, 5),
    "timestamp_ntz": pa.timestamp("us"),
}
_PAYMENT_SCHEMA = {**schemas.PAYMENTS, schemas.AMOUNT: "money"}
_COMPANY_SCHEMA = {**schemas.COMPANIES, **dict.fromkeys(schemas.COMPANY_FLAGS, "int")}


def at(minutes: float | None) -> datetime | None:
    return None if minutes is None else START + timedelta(minutes=minutes)


def payment(
    dpt_id,
    buyer="a",
    seller="b",
    amount=1,
    minute=0,
    promotion=None,
    updated=None,
    **other,
) -> dict:
    return {
        "dpt_id": str(dpt_id),
        "dpt_promotion_id": promotion,
        "buyer_id": buyer,
        "seller_id": seller,
        schemas.AMOUNT: _to_decimal(amount),
        schemas.CREATED: at(minute),
        schemas.UPDATED: at(updated),
        **other,
    }


def company(company_id, fraud=0, blacklist=0, registered=None, **other) -> dict:
    flags = {"user_fraud_flag": fraud, "blacklist_account_flag": blacklist}
    return {"company_id": company_id, **flags, schemas.REGISTERED: registered, **other}


def score(dpt_id, live, trial_a=None, trial_b=None) -> dict:
    scores = {"live_score": live, "trial_a_score": trial_a, "trial_b_score": trial_b}
    return {
        "dpt_id": str(dpt_id),
        **{name: _to_decimal(value) for name, value in scores.items()},
    }


def build_csv_rows(
    dataset: str, file_name: str, lines: Sequence[str], first_line_no: int = 1
) -> list[dict]:
    numbered = enumerate(lines, start=first_line_no)
    return [
        {"dataset": dataset, "file_name": file_name, "line_no": number, "line": line}
        for number, line in numbered
    ]


def _to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))
