"""Streaming ingestion jobs that validate or deduplicate rows and append them to stored tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from timepoint.execution import run_concurrently, materialize
from timepoint.operators.keys import with_key_violation
from timepoint.operators.timetable import build_calls_for_date
from timepoint.operators.validation import validate_stop_times
from timepoint.plans.history import (
    append_arrivals,
    append_unstored,
    add_derived_columns,
)
from timepoint.schemas import EVENT_KEY, FOREIGN_KEYS, REPORT_ORDER, STOP_TIMES
from timepoint.sources.published import Batch, Table
from timepoint.sources.store import DATE_COLUMN, Store
from timepoint.sources.tables import read_tables
from timepoint.streaming.stream import Stream


def append_micro_batch(
    arrivals: DataFrame,
    history: Table,
    batch: Batch,
    partitions: Collection[str] | None = None,
) -> None:
    """Append a micro-batch, skipping rows another stream already ingested from the same directory.

    If all of the batch's date ``partitions`` are known, pass them to avoid an extra scan.
    """
    if partitions is None:
        partitions = history.partitions_in(add_derived_columns(arrivals))
    file_snapshot = history.data_files(partitions)
    if history.shares_origin(batch):
        append_unstored(arrivals, history, batch=batch)
    else:
        append_arrivals(arrivals, history, batch, file_snapshot)


def store_arrivals(stream: Stream, store: Store, dimensions_dir: str) -> StreamingQuery:
    """Append arrivals with valid foreign keys to the history table and quarantine the rest.

    Dimension tables are reloaded for each micro-batch, so a new release takes effect immediately.
    """

    def write_batch(arrivals: DataFrame, batch: Batch) -> None:
        foreign_keys = FOREIGN_KEYS["bus_arrivals"]
        dimensions = read_tables(store.spark, dimensions_dir, *foreign_keys.values())
        checked_df = materialize(
            with_key_violation(arrivals, dict(zip(foreign_keys, dimensions)))
        )
        valid_df = checked_df.filter("reason IS NULL").drop("reason")
        invalid_df = add_derived_columns(checked_df.filter("reason IS NOT NULL"))
        run_concurrently(
            store.spark,
            lambda: append_micro_batch(valid_df, store.arrivals(), batch),
            lambda: store.quarantine("bus_arrivals").append(invalid_df, batch),
        )

    return stream.start(stream.read(), write_batch)


def load_timetable(
    stream: Stream, store: Store, dimensions_dir: str, service_date: date
) -> StreamingQuery:
    """Append valid timetable lines to ``planned_calls`` and quarantine the rest."""

    def write_batch(lines: DataFrame, batch: Batch) -> None:
        trips, stops = read_tables(store.spark, dimensions_dir, "trips", "stops")
        validation = validate_stop_times(
            lines, trips, stops, lit(service_date)
        ).stored()
        calls = build_calls_for_date(validation.accepted(), service_date)
        run_concurrently(
            store.spark,
            lambda: store.table("planned_calls").append(calls, batch),
            lambda: store.quarantine("planned_calls").append(
                validation.rejected(), batch
            ),
        )

    return stream.start(stream.read(STOP_TIMES.line_table), write_batch)


def pass_unique_arrivals(stream: Stream, store: Store) -> StreamingQuery:
    """Deduplicate arrivals, appending the first report of each event to ``unique_arrivals``.

    Duplicates can arrive arbitrarily late, so no watermark would be long enough. The target table
    serves as the deduplication state instead, and only the keys in the date partitions affected by
    a micro-batch need to be read.
    """
    table = store.table("unique_arrivals", DATE_COLUMN)

    def write_batch(arrivals: DataFrame, batch: Batch) -> None:
        append_unstored(arrivals, table, EVENT_KEY, batch, first_by=REPORT_ORDER)

    return stream.start(stream.read(), write_batch)
