"""Base classes for streaming jobs.

Rows can arrive arbitrarily late, so no watermark could safely evict data from Spark's state store. Jobs persist
their state in tables instead. Every write is tagged with its batch ID, so replaying a batch after a restart is
idempotent, and results are independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fundloom.sources.storage import join_path


class StreamJob(ABC):
    """A streaming job that consumes the raw table `source` and stores its tables and checkpoint under `folder`."""

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that loads the raw stream into the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job with any Spark trigger, such as `processingTime="1 minute"`."""
        writer = self.sink(stream_df).option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        )
        return writer.trigger(**trigger_options).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


class MergeStreamJob(StreamJob):
    """A streaming job that merges each micro-batch into its tables using `foreachBatch`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw rows into the output tables."""

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.merge)
