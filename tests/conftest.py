"""Shared pytest fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from paysieve.session import build_session, session_settings
from paysieve.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables, such as {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast so every operator uses its large-table code path, as it would on a cluster."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_tasks(spark, as_if_large):
    """Extend `as_if_large` by disabling AQE partition coalescing, so small shuffles still use multiple tasks."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
