"""Versioned storage for named output tables, with atomic overwrites.

Each write creates a numbered version under `<folder>/<name>/` and marks it as published once
it is complete. Readers get the latest published version. An interrupted job therefore leaves the
previous version readable, and a table can be overwritten by a query that reads from it. Cleanup
of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.session import run_concurrently
from paysieve.sources.files import COMPACT_CODEC, Location

_VERSION_NAME = re.compile(r"v(\d{8})")
_METADATA_FILE = "_table.json"
_PUBLISHED_MARKER = "_PUBLISHED"


class TableStore:
    """A store of versioned tables in a job's output directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    def section(self, name: str) -> TableStore:
        """Return a store rooted at the given subdirectory."""
        return TableStore(self.spark, (self.folder / name).path)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `df` as a new Parquet version of the table and read it back."""
        write_fn = partial(
            df.write.parquet, partitionBy=partition_by, compression=COMPACT_CODEC
        )
        self.publish(name, write_fn, {"schema": df.schema.jsonValue()})
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        written_tables = run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_tables))

    def build_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write tables concurrently. Use instead of `write_all` when building them triggers Spark jobs."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *[partial(build_and_write, name) for name in builders]
                ),
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table using its stored schema."""
        version = self.current(name)
        schema = StructType.fromJson(self.describe(version)["schema"])
        return self.spark.read.schema(schema).parquet(version.path)

    def publish(
        self,
        name: str,
        write_fn: Callable[[str], None],
        metadata: Mapping | None = None,
    ) -> Location:
        """Call `write_fn` with the path of a new version, then write its metadata and mark it as published."""
        versions = self._attempts(name)
        version_number = int(versions[0].name[1:]) + 1 if versions else 1
        version = self.folder / name / f"v{version_number:08d}"
        write_fn(version.path)
        (version / _METADATA_FILE).create(json.dumps(metadata or {}))
        (version / _PUBLISHED_MARKER).create()
        return version

    def note(self, name: str, metadata: Mapping) -> Location:
        """Publish a metadata-only version."""
        return self.publish(name, lambda path: None, metadata)

    def describe(self, version: Location) -> dict:
        """Return the metadata of a published version."""
        return json.loads((version / _METADATA_FILE).read_text())

    def find(self, name: str) -> Location | None:
        """Return the latest published version of a table, or None if there is none."""
        return next(
            (
                version
                for version in self._attempts(name)
                if (version / _PUBLISHED_MARKER).exists()
            ),
            None,
        )

    def current(self, name: str) -> Location:
        """Return the latest published version of a table, or raise `FileNotFoundError`."""
        version = self.find(name)
        if version is None:
            raise FileNotFoundError(
                f"No published table {name!r} in {self.folder.path}"
            )
        return version

    def contents(self) -> dict[str, str]:
        """Map each published table's name to the path of its current version."""
        versions = {
            entry.name: self.find(entry.name) for entry in self.folder.children()
        }
        return {name: version.path for name, version in versions.items() if version}

    def _attempts(self, name: str) -> list[Location]:
        """List all versions of a table, including unpublished ones, newest first."""
        return [
            entry
            for entry in reversed((self.folder / name).children())
            if _VERSION_NAME.fullmatch(entry.name)
        ]
