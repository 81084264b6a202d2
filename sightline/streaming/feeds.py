"""A streaming source that reads files as they arrive in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class FileStreamSource:
    """Input, checkpoint and trigger settings for a file stream.

    Attributes:
        path: The input folder for Parquet files.
        checkpoint: A folder on shared storage that tracks processed files. Must be unique to this stream.
        files_per_batch: The maximum number of files per micro-batch.
        interval: The trigger interval, such as ``5 minutes``. If unset, the stream stops after
            processing all available files.
    """

    path: str
    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the input files."""
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.path)
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start ``writer`` from the checkpoint and block until the query terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        ).start().awaitTermination()
