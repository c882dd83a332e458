"""Tests for result tables, scratch space and upserts."""

from __future__ import annotations

import csv
import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from paysieve.scratch import Workspace, checkpoint_root, materialize
from paysieve.session import run_concurrently
from tests.failures import stopping_at


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_interrupted_write_leaves_previous_version_readable(spark, store):
    store.write("numbers", spark.range(3))
    with stopping_at("numbers/v00000002"):
        store.write("numbers", spark.range(9))
    assert store.read("numbers").count() == 3
    assert store.write("numbers", store.read("numbers").filter("id > 0")).count() == 2


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="'absent'"):
        store.read("absent")


def test_workspace_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(1))
    with Workspace(spark) as workspace:
        [intermediate_df] = run_concurrently(spark, lambda: materialize(spark.range(2)))
        intermediate_dir = get_table_dir(intermediate_df)
        retained_df = workspace.keep(intermediate_df)
    assert not intermediate_dir.exists()
    assert (existing_df.count(), retained_df.count()) == (1, 2)
    assert get_table_dir(retained_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(mock_spark)
