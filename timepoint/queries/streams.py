"""Replay the stored history through each streaming job and return its final output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from timepoint.operators.statistics import summarize
from timepoint.plans.rollups import combine_rollups
from timepoint.queries.feeds import SERVICE_DATE
from timepoint.schemas import EVENT_KEY, RUN_KEY, STOP_TIMES
from timepoint.sources.store import DATE_COLUMN, Store
from timepoint.sources.tables import read_table
from timepoint.streaming import ingest, monitors, rollups
from timepoint.streaming.replay import replay_in_order


def stream_store_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the arrival stream and return daily counts of stored and quarantined rows."""
    store = _replay_stream(
        spark, data_dir, partial(ingest.store_arrivals, dimensions_dir=data_dir)
    )
    stored_stats = summarize(store.arrivals().read(), DATE_COLUMN)
    quarantine_counts = (
        store.quarantine("bus_arrivals").read().groupBy(DATE_COLUMN).count()
    )
    return stored_stats.join(quarantine_counts, DATE_COLUMN, "full").selectExpr(
        DATE_COLUMN,
        "coalesce(total_arrivals, 0) AS stored_rows",
        "coalesce(count, 0) AS quarantined_rows",
        "coalesce(delayed_count, 0) AS delayed_count",
        "delay_sum",
    )


def stream_hourly_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the three hourly rollups with rows that land within three days."""
    return combine_rollups(_replay_stream(spark, data_dir, rollups.keep_rollups))


def stream_timetable_load(
    spark: SparkSession, data_dir: str, service_date: date = SERVICE_DATE
) -> DataFrame:
    """Return the timetable lines validated and resolved during streaming ingestion."""
    load_job = partial(
        ingest.load_timetable, dimensions_dir=data_dir, service_date=service_date
    )
    planned_calls = (
        _replay_stream(spark, data_dir, load_job, STOP_TIMES.line_table)
        .table("planned_calls")
        .read()
    )
    return planned_calls.select(
        "line_no",
        "scheduled_time",
        "trip_id",
        "stop_id",
        "route_id",
        "stop_sequence",
        "departure_time",
    )


def stream_unique_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the arrival stream, keeping the first record for each event."""
    store = _replay_stream(spark, data_dir, ingest.pass_unique_arrivals)
    events = store.table("unique_arrivals").read()
    return events.select(
        *EVENT_KEY, "arrival_id", "route_id", "delay_seconds", "loaded_at"
    )


def stream_route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest health score and label for each route."""
    store = _replay_stream(
        spark, data_dir, partial(monitors.keep_route_health, dimensions_dir=data_dir)
    )
    return store.table("route_health").read()


def stream_trip_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position and delay for each trip run."""
    store = _replay_stream(spark, data_dir, monitors.keep_trip_board)
    position_columns = (
        "route_id",
        "stop_id",
        "scheduled_time",
        "delay_seconds",
        "is_delayed",
    )
    return (
        store.table("trip_board")
        .read()
        .select(*RUN_KEY, *position_columns, "reports", "peak_delay")
    )


def stream_route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour windows (15-minute slide) where most of a route's arrivals were delayed."""
    store = _replay_stream(spark, data_dir, monitors.raise_route_alerts)
    return store.table("route_alerts").read().drop("span_date")


def stream_stop_delay_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stop session windows containing two or more delayed arrivals."""
    store = _replay_stream(spark, data_dir, monitors.track_delay_spells)
    return (
        store.table("delay_spells").read().filter("delayed_count > 1").drop("end_date")
    )


def stream_delay_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop-to-stop segments where delay increased by more than five minutes."""
    return (
        _replay_stream(spark, data_dir, monitors.track_delay_jumps)
        .table("delay_jumps")
        .read()
    )


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    table: str = "bus_arrivals",
) -> Store:
    store = Store.at(spark)
    history = read_table(spark, data_dir, table)
    order_by = "loaded_at" if "loaded_at" in history.columns else "line_no"
    replay_in_order(history, order_by, partial(job, store=store))
    return store
