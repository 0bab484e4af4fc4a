"""Build and refresh the hourly rollups, and serve reports from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit
from pyspark.sql.types import NumericType

from timepoint.functions.clock import hour_of_day, utc, utc_date
from timepoint.operators import reports, trends
from timepoint.operators.quality import within_lookback
from timepoint.plans import rollups
from timepoint.plans.report_suite import SERVED_REPORTS, serve_reports
from timepoint.sources.store import DATE_COLUMN, Store
from timepoint.sources.tables import read_table


def route_performance_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the hourly rollup of delay statistics per route."""
    return _build_rollup(data_dir, Store.at(spark, output_dir), "route")


def stop_performance_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the hourly rollup of delay statistics per stop."""
    return _build_rollup(data_dir, Store.at(spark, output_dir), "stop")


def system_performance_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the hourly rollup of network-wide delay statistics."""
    return _build_rollup(data_dir, Store.at(spark, output_dir), "system")


def refresh_all_aggregates(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = utc("2024-01-13 12:30"),
    end: datetime | None = utc("2024-01-14 12:30"),
    built_at: datetime = utc("2024-01-13 18:00"),
) -> DataFrame:
    """Build the three rollups as of ``built_at``, refresh a time range, and return them."""
    arrivals = read_table(spark, data_dir, "bus_arrivals")
    store = _build_rollups_as_of(arrivals, built_at)
    rollups.refresh_all(arrivals, store, start, end)
    return rollups.combine_rollups(store)


def refresh_recent(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (utc("2024-01-11 12:30"), utc("2024-01-12 12:30")),
    built_at: datetime = utc("2024-01-09"),
) -> DataFrame:
    """Build the three rollups as of ``built_at``, then refresh recent hours at ``run_times``."""
    arrivals = read_table(spark, data_dir, "bus_arrivals")
    store = _build_rollups_as_of(arrivals, built_at)
    for as_of in run_times:
        rollups.refresh_recent(arrivals, store, as_of)
    return rollups.combine_rollups(store)


def repair_stale_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route-hours left stale by the three-day lookback, before and after a full refresh."""
    arrivals = read_table(spark, data_dir, "bus_arrivals")
    store = Store.at(spark)
    rollups.build_rollup(arrivals.filter(within_lookback()), store, "route")
    return rollups.repair_rollup(arrivals, store, "route")


def worst_routes_from_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the worst-routes report from the route rollup in ``store_dir`` or a new one."""
    rollup = (
        _get_or_create_rollup_store(spark, data_dir, store_dir, "route")
        .rollup("route")
        .read()
    )
    return reports.worst_routes(rollup, read_table(spark, data_dir, "routes"))


def system_summary_from_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each route with the network, using the rollups in ``store_dir`` or new ones."""
    store = _get_or_create_rollup_store(spark, data_dir, store_dir, "route", "system")
    route_rollup = store.rollup("route").read()
    system_rollup = store.rollup("system").read()
    routes = read_table(spark, data_dir, "routes")
    return reports.system_summary(
        route_rollup, routes, limit=None, network_facts=system_rollup
    )


def zone_daily_from_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute daily fare zone punctuality from the stop rollup in ``store_dir`` or a new one."""
    rollup = (
        _get_or_create_rollup_store(spark, data_dir, store_dir, "stop")
        .rollup("stop")
        .read()
    )
    return trends.zone_daily_punctuality(
        rollup.drop(DATE_COLUMN), read_table(spark, data_dir, "stops")
    )


def serve_reports_from_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    wanted: Sequence[str] = tuple(SERVED_REPORTS),
    route_id: str = "R1",
    hour: int = 8,
    stop_limit: int = 15,
    output_dir: str | None = None,
) -> DataFrame:
    """Write standard reports from the rollups alone and return their metrics in long format.

    Reads the rollups from ``store_dir`` if given; otherwise builds them first.
    """
    store = _get_or_create_rollup_store(
        spark, data_dir, store_dir, *rollups.ROLLUP_KEYS
    )
    parameters = {
        "route_health_report": {"route_id": route_id},
        "worst_stops": {"hour": hour, "limit": stop_limit},
    }
    written_reports = serve_reports(
        store, data_dir, wanted, parameters, Store.at(spark, output_dir)
    )
    return reduce(
        DataFrame.union,
        (_unpivot_metrics(*report) for report in written_reports.items()),
    )


def _unpivot_metrics(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report's numeric columns into one row per value."""
    if "hour_bucket" in report.columns:
        day = utc_date("hour_bucket").cast("string")
        row_key = format_string("%s %02d:00", day, hour_of_day("hour_bucket"))
    else:
        row_key = concat_ws("", *{"route_id", "stop_id"}.intersection(report.columns))
    numeric_columns = (
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    )
    metrics = report.select(
        lit(name).alias("report_name"),
        row_key.alias("row_key"),
        *(col(column).cast("double") for column in numeric_columns),
    )
    return metrics.unpivot(["report_name", "row_key"], None, "column_name", "value")


def _get_or_create_rollup_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *names: str
) -> Store:
    """Return the store at ``store_dir`` as is if given, or create one with the named rollups."""
    store = Store.at(spark, store_dir)
    for name in () if store_dir else names:
        if name == "system":
            rollups.build_rollup(store.rollup("route").read(), store, name)
        else:
            _build_rollup(data_dir, store, name)
    return store


def _build_rollup(data_dir: str, store: Store, name: str) -> DataFrame:
    arrivals = read_table(store.spark, data_dir, "bus_arrivals")
    return rollups.build_rollup(arrivals, store, name).drop(DATE_COLUMN)


def _build_rollups_as_of(arrivals: DataFrame, as_of: datetime) -> Store:
    store = Store.at(arrivals.sparkSession)
    rollups.build_rollups(arrivals.filter(col("loaded_at") < utc(as_of)), store)
    return store
