"""File source and exactly-once micro-batch processing shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from timepoint.execution import cached, create_empty_df, scratch_scope
from timepoint.schemas import TABLE_SCHEMAS
from timepoint.sources import files
from timepoint.sources.published import Batch, ConflictError

BatchWriter = Callable[[DataFrame, Batch], None]

_MAX_RETRIES = 5


@dataclass(frozen=True)
class Stream:
    """A stream of Parquet files from ``source_dir``, consumed by a single checkpointed job.

    If ``every`` is a trigger interval such as ``"1 hour"``, the job runs indefinitely. Otherwise it
    processes the available files and stops. Restarting with the same ``progress_dir`` resumes from
    the checkpoint.
    """

    spark: SparkSession
    source_dir: str
    progress_dir: str
    every: str | None = None
    files_per_batch: int | None = None

    def read(self, table_name: str = "bus_arrivals") -> DataFrame:
        """Read the source files as a streaming DataFrame with the schema of ``table_name``."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.source_dir)

    def start(self, df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch's rows and identifier.

        Spark reprocesses interrupted batches. Table writes that pass the identifier are idempotent,
        so each target table commits every batch exactly once. A batch that hits a write conflict
        with another job is retried immediately.
        """
        source_path = files.qualify_path(self.spark, self.source_dir)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # The streaming query's session may disable adaptive query execution, which also
            # disables skew handling. The union rebinds the batch to the main session.
            batch_df = create_empty_df(self.spark, batch_df.schema).union(batch_df)
            batch = Batch(f"stream-{query_id}", batch_id, source_path)
            with scratch_scope(self.spark):
                for _ in range(_MAX_RETRIES):
                    with suppress(ConflictError):
                        return write_batch(batch_df, batch)
                return write_batch(batch_df, batch)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", self.progress_dir)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def start_aggregate(
        self, aggregated_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Like ``start``, but write the aggregation groups updated by each micro-batch."""

        def write_updates(updates_df: DataFrame, batch: Batch) -> None:
            # Evaluating a batch commits its aggregation state, so evaluate it once and in full.
            with cached(updates_df):
                if updates_df.count() or batch.number == 0:
                    write_batch(updates_df, batch)

        return self.start(aggregated_df, write_updates)
