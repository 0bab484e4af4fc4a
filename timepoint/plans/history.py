"""Writing, merging and searching the arrival history, which is laid out by scheduled date."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, xxhash64

from timepoint.execution import materialize
from timepoint.functions.clock import in_time_range, utc, utc_date
from timepoint.functions.delays import is_delayed
from timepoint.operators.keys import first_per_key, flag_possible, last_per_key, orphans
from timepoint.operators.statistics import time_column
from timepoint.schemas import EVENT_KEY, REPORT_ORDER
from timepoint.sources.published import Batch, Table
from timepoint.sources.store import DATE_COLUMN

# Rows are sorted by route, so a lookup by route skips row groups by their least and greatest id.
# Lookups by stop or trip skip them by their dictionaries, or by these filters where there is none.
LOOKUP_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.bloom.filter.enabled#stop_id": "true",
    "parquet.bloom.filter.enabled#trip_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#stop_id": "10",
    "parquet.bloom.filter.candidates.number#trip_id": "10",
}


def add_derived_columns(arrivals: DataFrame) -> DataFrame:
    """Add the two columns that are derived on write."""
    return arrivals.withColumns(
        {"is_delayed": is_delayed(), DATE_COLUMN: utc_date("scheduled_time")}
    )


def write_arrivals(
    arrivals: DataFrame,
    table: Table,
    compression: str = "snappy",
    batch: Batch | None = None,
) -> None:
    """Replace the whole history."""
    options = LOOKUP_OPTIONS | {"compression": compression}
    table.replace(_partition_and_sort(arrivals, table), batch=batch, options=options)


def append_arrivals(
    arrivals: DataFrame,
    table: Table,
    batch: Batch | None,
    read_at: Collection[str] | None = None,
) -> None:
    """Add newly loaded rows, each to its own day. A batch is added only once."""
    table.append(_partition_and_sort(arrivals, table), batch, read_at, LOOKUP_OPTIONS)


def append_unstored(
    arrivals: DataFrame,
    table: Table,
    key: Sequence[str] = ("arrival_id", *EVENT_KEY),
    batch: Batch | None = None,
    first_by: Sequence[str] = (),
) -> None:
    """Add the rows whose ``key``, which includes the scheduled time, the table lacks.

    With ``first_by``, only the first in that order is added of the rows that share a key.

    Only the keys of their days are read. Hashes of the keys tell which rows might be repeats, and
    those are compared by the keys themselves. All others are shuffled just once, into their days.
    Nothing is looked up for days that the table lacks.
    """
    arrivals = add_derived_columns(arrivals)
    hashed = {"_hash": _hash_key(key)}
    stored_days = table.partitions()
    if not (stored_days or first_by):
        return append_arrivals(arrivals, table, batch, read_at=())

    suspects = arrivals.withColumns(hashed).select(DATE_COLUMN, "_hash")
    may_repeat = _day_partition_filter(stored_days)
    if first_by:
        suspects = suspects.groupBy(DATE_COLUMN, "_hash").count()
        may_repeat |= col("count") > 1
    suspects = materialize(suspects.filter(may_repeat))
    days = table.partitions_in(suspects) & stored_days if stored_days else set()
    read_at = table.data_files(days)

    stored = table.read(days) if read_at else arrivals.limit(0)
    stored = stored.select(*key).withColumns(hashed)
    repeated = suspects
    if read_at:
        repeated = stored.select("_hash").join(suspects, "_hash", "left_semi")
        if first_by:
            repeated = repeated.union(suspects.filter("count > 1").select("_hash"))
        repeated = materialize(repeated)

    # A caller that asks for first rows expects repeats, so no job is spent on ruling them out.
    if first_by or (read_at and not repeated.isEmpty()):
        flagged = flag_possible(arrivals.withColumns(hashed), repeated, "_hash")
        doubtful = flagged.filter("may_match").select(arrivals.columns)
        if first_by:
            doubtful = first_per_key(doubtful, key, first_by)
        stored = flag_possible(stored, repeated, "_hash").filter("may_match")
        surely_new = flagged.filter("NOT may_match").select(arrivals.columns)
        arrivals = surely_new.union(orphans(doubtful, stored, key))
    return append_arrivals(arrivals, table, batch, read_at)


def _hash_key(key: Sequence[str]) -> Column:
    # Equal numbers hash alike only if they have the same type.
    columns = (
        col(name).cast("bigint") if name == "arrival_id" else name for name in key
    )
    return xxhash64(*columns)


def _day_partition_filter(partitions: Collection[str]) -> Column:
    # The partition of rows without a time is not named after a date.
    return col(DATE_COLUMN).isin(
        [lit(day).try_cast("date") for day in sorted(partitions)]
    )


def _partition_and_sort(arrivals: DataFrame, table: Table) -> DataFrame:
    by_day = table.gathered(add_derived_columns(arrivals))
    return by_day.sortWithinPartitions(DATE_COLUMN, "route_id", "scheduled_time")


def upsert_latest(reports: DataFrame, table: Table) -> None:
    """Merge reports into a table that holds only the newest one of each event.

    An event never changes its day, so only the days of the new reports are rewritten.
    """
    table.merge(
        add_derived_columns(reports),
        lambda stored, new: last_per_key(
            stored.unionByName(new), EVENT_KEY, REPORT_ORDER
        ),
    )


def within(facts: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """The facts from ``start`` to just before ``end``. Other days' folders are not read."""
    facts = facts.filter(in_time_range(time_column(facts), start, end))
    if DATE_COLUMN in facts.columns and start is not None:
        facts = facts.filter(col(DATE_COLUMN) >= utc(start).date())
    if DATE_COLUMN in facts.columns and end is not None:
        facts = facts.filter(
            col(DATE_COLUMN) <= (utc(end) - timedelta(microseconds=1)).date()
        )
    return facts


def scan_arrivals(
    table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    *,
    route_id: str | None = None,
    stop_id: str | None = None,
    trip_id: str | None = None,
    delayed_only: bool = False,
) -> DataFrame:
    """The stored arrivals that meet all the given conditions, newest first."""
    rows = within(table.read(), start, end)
    for column, wanted in {
        "route_id": route_id,
        "stop_id": stop_id,
        "trip_id": trip_id,
    }.items():
        if wanted is not None:
            rows = rows.filter(col(column) == wanted)
    if delayed_only:
        rows = rows.filter(is_delayed())
    return rows.orderBy(desc("scheduled_time"), "arrival_id")
