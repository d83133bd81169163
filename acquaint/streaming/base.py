"""Base class for streaming jobs, and a helper that replays a stored table as a stream."""

import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from acquaint.arguments import require_positive
from acquaint.plans.lineage import Workspace, checkpoint
from acquaint.sources.files import (
    reserve_output_dir,
    is_complete,
    glob_paths,
    set_modification_time,
)
from acquaint.sources.tables import create_literal_table, write_table

DEFAULT_BATCHES = 3
REPLAY_FILE_ROWS = 2_000_000


class StreamJob(ABC):
    """A streaming query that writes each micro-batch as a version of the tables in ``output``.

    Spark's checkpoint determines the rows of each batch and table writes are idempotent per
    version, so a job restarted with the same ``output`` processes each row exactly once. No job
    sets a watermark, because late rows must not be dropped. Intermediate data is cleaned up at
    the end of each batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, version: int, batch: DataFrame) -> None:
        """Write the changes from one micro-batch. Versions start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job with a Spark ``trigger``; without one it runs until it is stopped."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch once and move it out of the streaming session, where AQE is disabled.
        with Workspace():
            materialized_batch = create_literal_table(self.spark, batch.schema).union(
                checkpoint(batch)
            )
            self.apply(batch_id + 1, materialized_batch)


def replay_as_stream(
    table: DataFrame, arrival_col: str, staging_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay a table in ``batches`` micro-batches ordered by ``arrival_col``, for backfills.

    The rows are written to ``staging_dir``, whose files Spark reads in modification time order.
    A fully written directory is reused, so that an interrupted backfill can resume.
    """
    require_positive(batches=batches)
    spark = table.sparkSession
    files_per_batch = table.count() // (batches * REPLAY_FILE_ROWS) + 1
    if not is_complete(spark, reserve_output_dir(spark, staging_dir)):
        range_partitioned = table.repartitionByRange(
            batches * files_per_batch, arrival_col, *table.columns
        )
        write_table(range_partitioned, staging_dir)
        files = glob_paths(spark, f"{staging_dir}/part-*")
        for mtime_ms, file in enumerate(
            files, start=int(time.time() * 1000) - len(files)
        ):
            set_modification_time(spark, file, mtime_ms)
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(staging_dir)
