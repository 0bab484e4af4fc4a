"""Publish the standard report suite from the arrivals or their stored rollups."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from timepoint.execution import run_concurrently, materialize
from timepoint.operators import reports, runs
from timepoint.operators.statistics import summarize, summarize_hourly
from timepoint.sources.published import Batch
from timepoint.sources.store import Store
from timepoint.sources.tables import read_tables

log = logging.getLogger(__name__)

# Reports that can be built from hourly statistics, with the rollup and dimensions each requires.
SERVED_REPORTS = {
    "worst_routes": (reports.worst_routes, "route", ["routes"]),
    "hourly_delay_pattern": (reports.hourly_delay_pattern, "system", []),
    "route_delay_ranking": (reports.route_delay_ranking, "route", ["routes"]),
    "stop_hotspots": (reports.stop_hotspots, "stop", ["stops"]),
    "cumulative_delay": (reports.cumulative_delay, "system", []),
    "route_severity_quartiles": (reports.route_severity_quartiles, "route", ["routes"]),
    "system_summary": (reports.system_summary, "route", ["routes"]),
    "route_health_report": (reports.route_health_report, "route", ["routes"]),
    "worst_stops": (reports.worst_stops, "stop", ["stops"]),
    "delay_statistics": (reports.delay_statistics, "system", []),
}


def publish_reports(
    tables_dir: str, store: Store, batch: Batch | None = None
) -> dict[str, int]:
    """Overwrite each report in ``store`` and return the row counts of the written tables.

    The source tables are opened once, so all reports see the same snapshot. Reports at the same
    grain share one aggregation of the arrivals.
    """
    spark = store.spark
    arrivals, routes, stops = read_tables(
        spark, tables_dir, "bus_arrivals", "routes", "stops"
    )
    route_stats, hourly_stats = run_concurrently(
        spark,
        lambda: materialize(summarize(arrivals, "route_id")),
        lambda: materialize(summarize_hourly(arrivals)),
    )
    builders = {
        "worst_routes": partial(reports.worst_routes, route_stats, routes),
        "hourly_delay_pattern": partial(reports.hourly_delay_pattern, hourly_stats),
        "route_delay_ranking": partial(
            reports.route_delay_ranking, route_stats, routes
        ),
        "stop_hotspots": partial(reports.stop_hotspots, arrivals, stops),
        "cumulative_delay": partial(reports.cumulative_delay, hourly_stats),
        "route_severity_quartiles": partial(
            reports.route_severity_quartiles, route_stats, routes
        ),
        "trip_delay_propagation": partial(runs.trip_delay_propagation, arrivals),
        "system_summary": partial(reports.system_summary, route_stats, routes),
    }

    def publish(name: str, build_report: Callable[[], DataFrame]) -> tuple[str, int]:
        table = store.report(name)
        if not table.has_taken(batch):
            table.replace(build_report(), batch=batch)
        return name, table.read().count()

    row_counts = dict(
        run_concurrently(
            spark, *(partial(publish, *entry) for entry in builders.items())
        )
    )
    log.info("Published the reports: %s", row_counts)
    return row_counts


def serve_reports(
    rollup_store: Store,
    dimensions_dir: str,
    report_names: Sequence[str],
    report_params: Mapping[str, Mapping[str, object]],
    output_store: Store,
) -> dict[str, DataFrame]:
    """Build reports from stored rollups, overwrite them in ``output_store`` and read them back.

    ``report_params`` maps report names to their keyword arguments, if any. The arrivals are never
    read and the rollups are not modified. If a required rollup is missing, nothing is written.
    """
    if not report_names or not SERVED_REPORTS.keys() >= set(report_names):
        raise ValueError(f"Choose the reports from {', '.join(SERVED_REPORTS)}")

    def create_publish_task(name: str) -> Callable[[], None]:
        report_fn, rollup_name, dimension_names = SERVED_REPORTS[name]
        facts = rollup_store.rollup(rollup_name).read()
        dimensions = read_tables(rollup_store.spark, dimensions_dir, *dimension_names)
        build_report = partial(
            report_fn, facts, *dimensions, **report_params.get(name, {})
        )
        return lambda: output_store.report(name).replace(build_report())

    run_concurrently(rollup_store.spark, *map(create_publish_task, report_names))
    return {name: output_store.report(name).read() for name in report_names}
