"""Base class that manages a streaming job's output folder, checkpoint and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable
from chicane.sources.tables import InputTable


class StreamingJob(ABC):
    """Incrementally updates the tables in one folder from an input stream.

    Records can arrive days late and must still be processed, so no job uses a watermark. Spark
    replays the unfinished micro-batch after a restart, so ``store`` must be idempotent. Recent
    writes are compacted after each micro-batch to keep later batches fast.
    """

    source: InputTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.folder = Folder(spark, target)
        self.tables: list[OutputTable] = []

    def table(
        self, name: str, bucket_by: Sequence[str] = (), **layout: Any
    ) -> OutputTable:
        """Register and return an output table. Bucket it by event if batches look up rows in it."""
        self.tables.append(
            OutputTable(self.folder / name, bucket_by=bucket_by, **layout)
        )
        return self.tables[-1]

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 seconds"``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        checkpoint = (self.folder / "checkpoint").path
        return writer.foreachBatch(self._process).start(checkpointLocation=checkpoint)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)
        for table in self.tables:
            table.merge_recent()
