"""Streaming file sources, deduplication and state store configuration."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.operators.cleaning import PAYMENT_DEFAULTS, fill_defaults
from paysieve.schemas import PAIR_KEYS
from paysieve.session import session_settings, get_shuffle_partitions
from paysieve.sources.files import Location
from paysieve.sources.store import TableStore

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Start queries one at a time: threads overriding the same settings concurrently would restore each other's values.
_query_start_lock = Lock()


def read_file_stream(
    spark: SparkSession, source_dir: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from `source_dir`, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per non-null key, regardless of how often or how late duplicates arrive.

    Spark's streaming deduplication sends all rows with the same key to one task, so duplicates
    within each Arrow batch are dropped before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def prepare_payment_stream(stream: DataFrame) -> DataFrame:
    """Drop rows with a null buyer or seller, deduplicate and fill defaults (streaming `prepare_payments`)."""
    return fill_defaults(
        deduplicate_stream(stream.dropna(subset=PAIR_KEYS), "dpt_id"), PAYMENT_DEFAULTS
    )


class StreamSource:
    """A streaming input that unions historical data with a landing directory for new files.

    A checkpoint is tied to its query's sources, so the stream always includes both, using an empty directory
    as a placeholder for an unconfigured source. A job can therefore be backfilled before or after going live
    while keeping its state and batch IDs. Source paths are persisted in `metadata_store`.
    """

    def __init__(self, metadata_store: TableStore, schema: StructType) -> None:
        self._notes, self._schema = metadata_store, schema

    def replaying(self, path: str, num_batches: int = 3) -> DataFrame:
        """Return the stream, replaying the Parquet table at `path` in about `num_batches` micro-batches.

        A table with too few files is split first. This happens only once, so a resumed replay sees the same files.
        """
        if not self._is_known("history", path):
            spark, folder = self._notes.spark, path
            history = spark.read.schema(self._schema).parquet(path)
            if len(history.inputFiles()) < num_batches:
                writer = history.write.option(
                    "maxRecordsPerFile", math.ceil(history.count() / num_batches)
                )
                folder = self._notes.publish("split_history", writer.parquet).path
            num_files = len(
                spark.read.schema(self._schema).parquet(folder).inputFiles()
            )
            self._notes.note(
                "history",
                {
                    "given": path,
                    "folder": folder,
                    "files_per_batch": max(num_files // num_batches, 1),
                },
            )
        return self._source("history").union(self._source("landing"))

    def watching(self, folder: str, files_per_batch: int) -> DataFrame:
        """Return the stream, using `folder` as the landing directory."""
        if not self._is_known("landing", folder):
            self._notes.note(
                "landing",
                {"given": folder, "folder": folder, "files_per_batch": files_per_batch},
            )
        return self._source("history").union(
            read_file_stream(self._notes.spark, folder, self._schema, files_per_batch)
        )

    def _is_known(self, source_name: str, path: str) -> bool:
        version = self._notes.find(source_name)
        if not version and not Location(self._notes.spark, path).exists():
            raise FileNotFoundError(f"There is no {source_name} at {path}.")
        if (
            version
            and (registered_path := self._notes.describe(version)["given"]) != path
        ):
            raise ValueError(
                f"This stream's {source_name} is {registered_path}. Use a new output folder to read {path}."
            )
        return version is not None

    def _source(self, source_name: str) -> DataFrame:
        if version := self._notes.find(source_name):
            metadata = self._notes.describe(version)
            return read_file_stream(
                self._notes.spark,
                metadata["folder"],
                self._schema,
                metadata["files_per_batch"],
            )
        placeholder = self._notes.find("nothing") or self._notes.note("nothing", {})
        return read_file_stream(
            self._notes.spark, placeholder.path, self._schema, files_per_batch=1
        )


@contextmanager
def state_on_disk(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session configures another provider.

    The number of state `partitions` is fixed when a query first starts. It defaults to `spark.sql.shuffle.partitions`.
    """
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            partitions or get_shuffle_partitions(spark)
        )
        with session_settings(spark, settings):
            yield
