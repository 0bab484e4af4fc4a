"""Batch jobs that build the arrivals and dated timetable tables from a feed release."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.functions import lit

from timepoint.execution import run_concurrently
from timepoint.operators import timetable
from timepoint.operators.reports import delay_statistics
from timepoint.operators.validation import validate_stop_times
from timepoint.plans.history import write_arrivals
from timepoint.schemas import STOP_TIMES
from timepoint.sources.feed import Release
from timepoint.sources.published import Batch, Table
from timepoint.sources.store import Store
from timepoint.sources.tables import read_tables

log = logging.getLogger(__name__)


class ArrivalLoadResult(NamedTuple):
    """Row counts for a load, with the delay statistics of the output table."""

    inserted: int
    skipped: int
    statistics: Row


def load_arrivals(
    release: Release,
    service_date: date,
    seed: int,
    store: Store,
    *,
    dimensions_dir: str | None = None,
    max_rows: int | None = None,
    batch: Batch | None = None,
) -> ArrivalLoadResult:
    """Overwrite the arrivals table with one service date of the timetable, using simulated delays.

    Lines are validated against the trips and stops in ``dimensions_dir``, which defaults to the
    store path. If ``max_rows`` is set, only the first ``max_rows`` valid lines are loaded. The
    output is deterministic for the same arguments.
    """
    spark = store.spark
    table = store.arrivals()
    quarantine = store.quarantine(STOP_TIMES.name)
    if not (table.has_taken(batch) and quarantine.has_taken(batch)):
        trips, stops = read_tables(
            spark, dimensions_dir or store.path, "trips", "stops"
        )
        validated = validate_stop_times(
            release.lines(STOP_TIMES), trips, stops, lit(service_date)
        )
        validated = validated.stored()
        calls = timetable.build_calls_for_date(validated.accepted(), service_date)
        if max_rows is not None:
            calls = timetable.first_in_file_order(calls, max_rows)
        arrivals = timetable.simulate_arrivals(calls, seed)
        run_concurrently(
            spark,
            lambda: write_arrivals(arrivals, table, batch=batch),
            lambda: quarantine.replace(validated.rejected(), batch=batch),
        )
    statistics, rejected_count = run_concurrently(
        spark, delay_statistics(table.read()).first, quarantine.read().count
    )
    result = ArrivalLoadResult(statistics.total_arrivals, rejected_count, statistics)
    log.info("Loaded %s", result)
    return result


def expand_timetable(
    release: Release,
    first: date,
    last: date,
    store: Store,
    *,
    dimensions_dir: str | None = None,
    only_missing: bool = False,
) -> Table:
    """Write the planned calls from ``first`` to ``last`` inclusive, partitioned by service date.

    Partitions outside the range are unchanged. ``only_missing`` also skips existing partitions.
    """
    table = store.table("timetable", "service_date")
    partitions_to_skip = table.partitions() if only_missing else set()
    dates = [
        day
        for day in timetable.dates_between(first, last)
        if str(day) not in partitions_to_skip
    ]
    if dates:
        trips, stops, calendar = read_tables(
            store.spark,
            dimensions_dir or store.path,
            "trips",
            "stops",
            "service_calendar",
        )
        lines = release.lines(STOP_TIMES)
        valid_lines = validate_stop_times(lines, trips, stops).accepted()
        table.replace(
            timetable.build_dated_timetable(valid_lines, calendar, dates),
            set(map(str, dates)),
        )
    return table
