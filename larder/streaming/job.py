"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.sources.tables import ParquetTable


class StreamJob(ABC):
    """A streaming query that stores its tables and its checkpoint together in `folder`.

    On restart, Spark replays the unfinished micro-batch with the same batch id. Every table commits
    that id atomically with the batch's rows and skips batches it has already committed, so input is
    processed exactly once.

    Input may arrive days late and must not be dropped, so there are no watermarks. Spark's state
    store would then grow without bound on the executors, so jobs keep their state in tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.apply)
        writer = writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new input since the last run, then stop and return the current result."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply filters and projections to the stream so they can be pushed down to its source."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the input processed so far."""


def is_pending(table: ParquetTable, batch_id: int) -> bool:
    """Return whether the batch has yet to be committed to `table`."""
    last_batch_id = table.pointer.properties.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.folder.root} is ahead of the stream; was the checkpoint lost?"
        )
    return batch_id > last_batch_id


def collect_distinct_days(df: DataFrame, day_col: Column) -> list[date]:
    """Return the sorted distinct days in `df`, used to prune the partitions a batch reads."""
    return sorted(row[0] for row in df.select(day_col).distinct().collect())
