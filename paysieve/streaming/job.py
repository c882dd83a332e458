"""Base class for streaming jobs that apply each micro-batch to a target table exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paysieve.scratch import Workspace, materialize
from paysieve.sources.keyed import AppendOnlyTable, KeyedTable
from paysieve.streaming.arrivals import StreamSource, state_on_disk


class StreamJob(ABC):
    """A streaming job that maintains one table. The checkpoint is stored next to the table to keep them together.

    On restart, Spark replays the unfinished micro-batch. The table commits each batch ID atomically
    with its rows, so an already committed batch is detected and skipped.
    """

    # Input tables passed to `new_rows` as streams. Streaming state tracks the rows of the first one.
    reads: tuple[str, ...] = ("payments",)

    def __init__(self, table: KeyedTable | AppendOnlyTable) -> None:
        self.table = table

    @abstractmethod
    def new_rows(self, *streams: DataFrame) -> DataFrame:
        """Return the deduplicated stream of rows to apply."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the table with one materialized micro-batch of `new_rows`."""

    def is_applied(self, batch_id: int) -> bool:
        """Return whether `apply` has completed for the batch."""
        return self.table.has_batch(batch_id)

    def read(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def feed(self, name: str, schema: StructType) -> StreamSource:
        """Return the streaming source for one of the input tables in `reads`."""
        return StreamSource(
            self.table.store.section(f"{self.table.name}_feeds").section(name), schema
        )

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger `interval` such as '1 minute'.

        `state_partitions` cannot change after the first start, so size it for the stream's expected growth.
        """
        store = self.table.store
        writer = (
            self.new_rows(*streams)
            .writeStream.foreachBatch(self._handle)
            .option(
                "checkpointLocation",
                (store.folder / f"{self.table.name}_checkpoint").path,
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with state_on_disk(store.spark, state_partitions):
            return writer.start()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.table.store.spark
        with Workspace(spark):
            # Evaluate the batch even if it will be skipped, because evaluation commits the streaming state.
            materialized_df = materialize(batch_df, reader=spark, compact=True)
            if not self.is_applied(batch_id):
                self.apply(materialized_df, batch_id)
