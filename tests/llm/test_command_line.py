"""Tests for the corpus query CLI."""

from __future__ import annotations

from paysieve.llm.__main__ import main
from paysieve.llm.queries import document_languages
from tests.comparison import assert_same_table


def test_writes_query_result_as_parquet(spark, small_dir, tmp_path):
    main(
        [
            "document_languages",
            "--input",
            small_dir,
            "--output",
            str(tmp_path / "languages"),
        ]
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "languages")),
        document_languages(spark, small_dir),
    )
