"""Load the route, stop, trip and calendar dimensions from a release."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from timepoint.execution import run_concurrently, create_local_df
from timepoint.operators.keys import orphans
from timepoint.operators.validation import validate_dimension, validate_trips
from timepoint.schemas import (
    CALENDAR,
    DEPENDENT_TABLES,
    DIMENSION_FILES,
    ROUTES,
    STOPS,
    TRIPS,
    FeedFile,
)
from timepoint.sources.feed import Release
from timepoint.sources.published import Batch, Table
from timepoint.sources.store import Store

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Line counts for one loaded file. Duplicates are valid lines that repeat an earlier key."""

    table_name: str
    lines_read: int
    kept: int
    rejected: int
    duplicates: int


def load_dimensions(
    release: Release, store: Store, batch: Batch | None = None
) -> list[LoadCounts]:
    """Overwrite the four dimension tables from a release.

    All headers are validated before any write. Each table is replaced atomically, so an
    interrupted load can be rerun. With a ``batch``, the rerun skips completed tables.
    """
    release.require(*DIMENSION_FILES)

    def load_sequentially(*feed_files: FeedFile) -> list[LoadCounts]:
        return [
            load_dimension(feed_file, release, store, batch=batch)
            for feed_file in feed_files
        ]

    (route_counts, trip_counts), (stop_counts,), (calendar_counts,) = run_concurrently(
        store.spark,
        partial(load_sequentially, ROUTES, TRIPS),
        partial(load_sequentially, STOPS),
        partial(load_sequentially, CALENDAR),
    )
    return [route_counts, stop_counts, trip_counts, calendar_counts]


def load_dimension(
    feed_file: FeedFile,
    release: Release,
    store: Store,
    *,
    cascade: bool = False,
    batch: Batch | None = None,
) -> LoadCounts:
    """Overwrite one dimension and its quarantine table. Trips are validated against stored routes.

    With ``cascade``, dependent tables are truncated first so that no intermediate state contains
    orphaned rows. The counts are published last, to ``load_counts``, and mark the ``batch`` as
    complete for reruns.
    """
    counts_table = store.load_counts(feed_file.name)
    if counts_table.has_taken(batch) and store.table(feed_file.table).has_taken(batch):
        return LoadCounts(*counts_table.read().first())
    lines = release.lines(feed_file)
    if cascade:
        for dependent in map(store.table, DEPENDENT_TABLES[feed_file.table]):
            if dependent.exists():
                dependent.truncate()
                log.info(
                    "Emptied %s, which refers to %s", dependent.path, feed_file.table
                )
    routes = store.table(ROUTES.table).read() if feed_file == TRIPS else None
    validated = validate_dimension(feed_file, lines, routes).stored()

    def publish(table: Table, df: DataFrame) -> int:
        table.replace(df, batch=batch)
        return table.read().count()

    lines_read, loaded_count, rejected_count = run_concurrently(
        store.spark,
        validated.lines.count,
        partial(publish, store.table(feed_file.table), validated.kept()),
        partial(publish, store.quarantine(feed_file.name), validated.rejected()),
    )
    counts = LoadCounts(
        feed_file.name,
        lines_read,
        loaded_count,
        rejected_count,
        lines_read - rejected_count - loaded_count,
    )
    counts_table.replace(create_local_df(store.spark, [counts._asdict()]), batch=batch)
    log.info("Loaded %s", counts)
    return counts


def merge_new_trips(release: Release, routes: DataFrame, store: Store) -> None:
    """Append trips that are not yet in the store. Existing trips are never updated."""
    table = store.table(TRIPS.table)
    validated = validate_trips(release.lines(TRIPS), routes).stored()
    read_at = table.data_files()
    run_concurrently(
        store.spark,
        lambda: store.quarantine(TRIPS.name).replace(validated.rejected()),
        lambda: table.append(
            orphans(validated.kept(), table.read(), [TRIPS.key]), read_at=read_at
        ),
    )
