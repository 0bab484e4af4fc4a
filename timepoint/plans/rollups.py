"""Build and refresh the hourly rollups at route, stop and system level."""

from __future__ import annotations

import logging
import time
from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from timepoint.execution import run_concurrently, materialize
from timepoint.functions.clock import (
    ceil_hour,
    floor_hour,
    in_time_range,
    utc,
    utc_date,
)
from timepoint.operators.keys import with_global_ids
from timepoint.operators.quality import END_OFFSET_HOURS, LOOKBACK_HOURS
from timepoint.operators.statistics import summarize_hourly
from timepoint.plans.history import within
from timepoint.sources.published import Batch
from timepoint.sources.store import DATE_COLUMN, Store

log = logging.getLogger(__name__)

# Grouping keys for each rollup in addition to the hour. Rollups are listed in refresh order.
ROLLUP_KEYS = {"route": ("route_id",), "stop": ("stop_id",), "system": ()}


class RefreshResult(NamedTuple):
    """The hour-aligned range of a refresh (``None`` means unbounded) and its timings."""

    start: datetime | None
    end: datetime | None
    step_secs: dict[str, float]
    total_secs: float


def compute_rollup(facts: DataFrame, name: str) -> DataFrame:
    """Compute the named rollup from arrivals or from a finer-grained rollup."""
    if name not in ROLLUP_KEYS:
        raise ValueError(
            f"Unknown rollup {name!r}; choose from {', '.join(ROLLUP_KEYS)}"
        )
    hourly_stats = summarize_hourly(with_global_ids(facts), *ROLLUP_KEYS[name])
    return hourly_stats.withColumn(DATE_COLUMN, utc_date("hour_bucket"))


def build_rollup(
    facts: DataFrame, store: Store, name: str, batch: Batch | None = None
) -> DataFrame:
    """Fully overwrite the named rollup and return the written table."""
    table = store.rollup(name)
    table.replace(table.gathered(compute_rollup(facts, name)), batch=batch)
    return table.read()


def build_rollups(
    arrivals: DataFrame, store: Store, batch: Batch | None = None
) -> None:
    """Overwrite all three rollups, deriving the system one from the route one to save a scan."""

    def build_route_then_system() -> None:
        build_rollup(
            build_rollup(arrivals, store, "route", batch), store, "system", batch
        )

    run_concurrently(
        store.spark,
        build_route_then_system,
        lambda: build_rollup(arrivals, store, "stop", batch),
    )


def refresh_rollup(
    facts: DataFrame,
    store: Store,
    name: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Recompute the complete hours between ``start`` and ``end``; ``None`` means unbounded.

    Only date partitions overlapping the range are read and rewritten. Hours outside the range
    are preserved, and hours and days in the range that no longer have arrivals are deleted.
    """
    start, end = _align_to_whole_hours(start, end)
    recomputed = compute_rollup(within(facts, start, end), name)
    table = store.rollup(name)
    days = {
        day
        for day in table.partitions()
        if _day_overlaps_range(date.fromisoformat(day), start, end)
    }
    outside_range = ~in_time_range("hour_bucket", start, end)
    table.merge(
        recomputed,
        lambda existing, incoming: incoming.union(existing.filter(outside_range)),
        partitions=days,
    )


def refresh_all(
    arrivals: DataFrame,
    store: Store,
    start: datetime | None = None,
    end: datetime | None = None,
) -> RefreshResult:
    """Refresh the route, stop and system rollups in order, timing each step.

    Each step is idempotent and published independently, so an interrupted refresh can be rerun.
    """
    start, end = _align_to_whole_hours(start, end)
    log.info(
        "Refreshing the rollups from %s until %s",
        start or "the first hour",
        end or "the last",
    )
    step_secs = {}
    for name in ROLLUP_KEYS:
        step_start = time.perf_counter()
        facts = store.rollup("route").read() if name == "system" else arrivals
        refresh_rollup(facts, store, name, start, end)
        step_secs[name] = time.perf_counter() - step_start
        log.info("Refreshed the %s rollup in %.2f s", name, step_secs[name])
    result = RefreshResult(start, end, step_secs, sum(step_secs.values()))
    log.info("Refreshed all rollups in %.2f s", result.total_secs)
    return result


def refresh_recent(
    arrivals: DataFrame,
    store: Store,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=LOOKBACK_HOURS),
    end_offset: timedelta = timedelta(hours=END_OFFSET_HOURS),
) -> RefreshResult:
    """Run the hourly incremental refresh, picking up late-arriving rows in the lookback window.

    The window ends ``end_offset`` before ``as_of``. Only rows loaded before ``as_of`` are
    included, so a later rerun gives the same result.
    """
    as_of = utc(as_of)
    loaded_arrivals = arrivals.filter(col("loaded_at") < as_of)
    return refresh_all(loaded_arrivals, store, as_of - lookback, as_of - end_offset)


def repair_rollup(arrivals: DataFrame, store: Store, name: str) -> DataFrame:
    """Fully refresh a stored rollup and return the groups whose arrival count was incorrect."""
    table = store.rollup(name)
    group_keys = ["hour_bucket", *ROLLUP_KEYS[name]]
    metrics = ("total_arrivals", "delayed_count", "delay_sum")
    before = materialize(table.read().select(*group_keys, *metrics))
    refresh_rollup(arrivals, store, name)
    comparison = before.alias("before").join(
        table.read().alias("after"), group_keys, "full"
    )
    return comparison.selectExpr(
        *group_keys,
        "coalesce(before.total_arrivals, 0) AS arrivals_before",
        "coalesce(after.total_arrivals, 0) AS arrivals_after",
        "coalesce(before.delayed_count, 0) AS delayed_before",
        "coalesce(after.delayed_count, 0) AS delayed_after",
        "before.delay_sum AS delay_sum_before",
        "after.delay_sum AS delay_sum_after",
    ).filter("arrivals_before != arrivals_after")


def combine_rollups(store: Store) -> DataFrame:
    """Union the main metrics of a store's three rollups into one DataFrame."""
    rollup_dfs = (
        store.rollup(name)
        .read()
        .select(
            lit(name).alias("rollup_name"),
            "hour_bucket",
            concat_ws("", *keys).alias("group_id"),
            "total_arrivals",
            "delayed_count",
            "delay_sum",
            "delay_max",
        )
        for name, keys in ROLLUP_KEYS.items()
    )
    return reduce(DataFrame.union, rollup_dfs)


def _align_to_whole_hours(
    start: datetime | None, end: datetime | None
) -> tuple[datetime | None, datetime | None]:
    return start and ceil_hour(start), end and floor_hour(end)


def _day_overlaps_range(
    day: date, start: datetime | None, end: datetime | None
) -> bool:
    day_start = utc(day.isoformat())
    return (start is None or day >= start.date()) and (end is None or day_start < end)
