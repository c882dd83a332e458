"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet rather than by caching: a written table survives
executor loss, supports column pruning, and provides size statistics for join planning.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paysieve.sources.files import COMPACT_CODEC, Location

# Disabling dictionary encoding speeds up writes and makes file size a better estimate of in-memory size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_PROCESS_FOLDER = f"paysieve-{uuid.uuid4().hex}"
_active_workspace: ContextVar[str | None] = ContextVar("open_workspace", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="paysieve-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path scoped to the innermost active `Workspace`, or to the process if there is none."""
    return f"{_active_workspace.get() or _get_process_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write `rows` to a scratch table and read it back with `reader`, which defaults to the same session.

    A `compact` table uses less disk space, but its file size is not a reliable estimate of its in-memory size.
    """
    path = scratch_path(rows.sparkSession, "compact" if compact else "table")
    rows.write.options(**_WRITE_OPTIONS).parquet(
        path, compression=COMPACT_CODEC if compact else None
    )
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, compact: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with aggregate metrics observed during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return materialize(observed, compact=compact), observation.get


def reads_only_scratch(rows: DataFrame) -> bool:
    """Return whether all input files belong to non-compact scratch tables, whose size estimates are reliable."""
    return all(
        _PROCESS_FOLDER in path and "/table-" in path for path in rows.inputFiles()
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partitioning and row order within partitions."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


class Workspace:
    """Context manager that deletes its scratch tables, such as per-iteration results, on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._enclosing = _active_workspace.get()
        self._folder = Location(spark, scratch_path(spark, "workspace"))

    def keep(self, rows: DataFrame, compact: bool = False) -> DataFrame:
        """Materialize `rows` in the enclosing scope so the result outlives this workspace."""
        _active_workspace.set(self._enclosing)
        try:
            return materialize(rows, compact=compact)
        finally:
            _active_workspace.set(self._folder.path)

    def __enter__(self) -> Workspace:
        _active_workspace.set(self._folder.path)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_workspace.set(self._enclosing)
        self._folder.file_system.delete(self._folder.hadoop_path, True)


def _get_process_folder(spark: SparkSession) -> str:
    folder = Location(spark, checkpoint_root(spark)) / _PROCESS_FOLDER
    if not folder.exists():
        folder.file_system.mkdirs(folder.hadoop_path)
        folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path
