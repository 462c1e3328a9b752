"""File stream readers and the base class for checkpointed micro-batch jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.schemas import SCHEMAS
from salesmart.sources.csv_files import read_records
from salesmart.workspace import materialize, tidy

FILES_PER_BATCH = 1_000


def parquet_arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table's Parquet files from a folder as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def csv_arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table's CSV files from a folder as a stream of records."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return read_records(reader, folder, table)


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``root``; reuse the root to resume.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data in micro-batches and then terminates.
    """

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.interval = interval

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch. Implementations must be idempotent."""

    def _start(
        self, stream_df: DataFrame, output_mode: str = "append"
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with tidy(self.spark):
                self.handle(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def _settled(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch and read it back in the job's own session, where AQE applies."""
        return materialize(batch_df, session=self.spark, compact=True)
