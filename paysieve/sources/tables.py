"""Readers for input tables stored at `<data_dir>/<name>.parquet`, as a single file or a directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Datasets(NamedTuple):
    """The four tables of the payment service, raw or cleaned."""

    payments: DataFrame
    companies: DataFrame
    promotions: DataFrame
    payment_requests: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    """Read the four raw tables."""
    return Datasets(*(read_table(spark, data_dir, name) for name in Datasets._fields))
