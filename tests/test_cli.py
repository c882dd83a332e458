"""Test the command-line interface."""

from __future__ import annotations

import shutil

from paysieve.cli import main, get_named_queries
from paysieve.plans import features_sql
from paysieve.schemas import AMOUNT
from tests.builders import at
from tests.comparison import assert_matches_sql


def run_query(store, query_name, data_dir, *options):
    main(
        [
            "query",
            query_name,
            "--input",
            data_dir,
            "--output",
            store.folder.path,
            *options,
        ]
    )
    return store.read(f"{query_name}_result")


def test_list_command_prints_every_query(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())


def test_query_command_prints_and_stores_result(small_dir, store, capsys):
    assert_matches_sql(
        run_query(store, "label_breakdown", small_dir),
        features_sql.LABEL_BREAKDOWN,
        small_dir,
    )
    assert "rows_before" in capsys.readouterr().out
