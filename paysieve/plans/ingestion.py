"""Ingestion queries: CSV imports, primary key validation and upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.jobs import ingest
from paysieve.jobs.upserts import LabelBook, PaymentLedger
from paysieve.operators.joins import union_all
from paysieve.operators.keys import find_key_violations
from paysieve.plans.inputs import AS_OF, Inputs, output_store
from paysieve.scratch import scratch_path
from paysieve.sources.csv_lines import unpack_delivery

PRIMARY_KEYS = {
    "payments": "dpt_id",
    "companies": "company_id",
    "promotions": "dpt_promotion_id",
}


def raw_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four raw CSV datasets as typed tables and reconcile the line counts of each file."""
    return ingest.load_raw_csv(
        _unpack_csv_files(spark, data_dir), output_store(spark, output_dir)
    )


def payment_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import payment CSV files into the typed fact table, quarantining lines with type or key violations."""
    return ingest.import_payments(
        _unpack_csv_files(spark, data_dir, "payments"), output_store(spark, output_dir)
    )


def company_csv_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Import company CSV files into the typed company dimension, with integer flags and ages."""
    csv_lines = _unpack_csv_files(spark, data_dir, "companies")
    return ingest.import_companies(csv_lines, output_store(spark, output_dir), as_of)


def request_schema_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the schema of the payment request files and write the requests with that schema."""
    csv_lines = (
        Inputs(spark, data_dir)
        .table("csv_lines")
        .filter(F.col("dataset") == ingest.REQUESTS)
    )
    return ingest.load_requests(csv_lines, output_store(spark, output_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate keys that would violate the warehouse's primary key constraints."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        find_key_violations(inputs.table(name).drop("row_no"), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in PRIMARY_KEYS.items()
    )


def payment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and late-arriving payments and return the merged table.

    The first run on an `output_dir` performs the initial payment load; later runs only merge updates.
    """
    inputs = Inputs(spark, data_dir)
    ledger = PaymentLedger(output_store(spark, output_dir))
    if not ledger.is_loaded():
        ledger.load(inputs.payments)
    ledger.merge(inputs.table("payment_updates"))
    return ledger.read()


def company_upsert_relabel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert company profiles and return the payments whose fraud label changes.

    The first run on an `output_dir` performs the initial company and label load; later runs only merge updates.
    """
    inputs = Inputs(spark, data_dir)
    label_store = LabelBook(output_store(spark, output_dir))
    if not label_store.is_loaded():
        label_store.load(inputs.companies, inputs.payments)
    return label_store.merge(inputs.table("company_updates"))


def _unpack_csv_files(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    csv_lines = Inputs(spark, data_dir).table("csv_lines")
    selected_lines = (
        csv_lines.filter(F.col("dataset") == dataset) if dataset else csv_lines
    )
    return unpack_delivery(selected_lines, scratch_path(spark, "csv"))
