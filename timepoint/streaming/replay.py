"""Replay historical data through a streaming job to backfill its tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from timepoint.execution import scratch_folder, scratch_scope
from timepoint.sources.parquet import write_parquet
from timepoint.streaming.stream import Stream

Job = Callable[[Stream], StreamingQuery]

# Parquet v2 delta-encodes IDs and timestamps, which keeps the batch files small.
_BATCH_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def replay_in_order(
    history: DataFrame, order_by: str, job: Job, num_batches: int = 3
) -> None:
    """Replay all of ``history``, unchanged, in consecutive ranges of the ``order_by`` column.

    Batches are roughly equal in size and may each contain multiple files. The job restarts from its
    checkpoint for each batch, which ensures they are processed in order.
    """
    spark = history.sparkSession
    order_col = col(order_by)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        history.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
    )
    remaining_df = history
    with scratch_scope(spark):
        temp_dir = scratch_folder(spark, "replay")
        for i in range(num_batches):
            # Filter each batch separately, since a partitioned write would sort all rows.
            exceeds_bound = (
                order_col > upper_bounds[i] if i < len(upper_bounds) - 1 else lit(False)
            )
            batch_df = remaining_df.filter(~exceeds_bound | order_col.isNull())
            remaining_df = remaining_df.filter(exceeds_bound)
            write_parquet(batch_df, f"{temp_dir}/landed-{i}", **_BATCH_WRITE_OPTIONS)
            job(
                Stream(spark, f"{temp_dir}/landed-*", f"{temp_dir}/progress")
            ).awaitTermination()
