"""Standard punctuality reports, exposed through the DataFrame API and Spark SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from timepoint import sql
from timepoint.operators import local_time, reports, runs
from timepoint.operators.statistics import row_counts
from timepoint.plans.report_suite import publish_reports
from timepoint.sources.store import Store
from timepoint.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def worst_routes(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the routes with the highest mean delay."""
    return reports.worst_routes(
        *read_tables(spark, data_dir, "bus_arrivals", "routes"), limit
    )


def hourly_delay_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and magnitude of delays per hour."""
    return reports.hourly_delay_pattern(read_table(spark, data_dir, "bus_arrivals"))


def route_delay_ranking(
    spark: SparkSession, data_dir: str, limit: int = 30
) -> DataFrame:
    """Rank routes by mean delay within each route type."""
    arrivals, routes = read_tables(spark, data_dir, "bus_arrivals", "routes")
    return reports.route_delay_ranking(arrivals, routes, limit)


def stop_hotspots(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the stops with the highest mean delay, including their coordinates."""
    return reports.stop_hotspots(
        *read_tables(spark, data_dir, "bus_arrivals", "stops"), limit
    )


def cumulative_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of network-wide delay by hour."""
    return reports.cumulative_delay(read_table(spark, data_dir, "bus_arrivals"))


def route_severity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign routes to labelled severity quartiles by mean delay."""
    return reports.route_severity_quartiles(
        *read_tables(spark, data_dir, "bus_arrivals", "routes")
    )


def trip_delay_propagation(
    spark: SparkSession, data_dir: str, max_runs: int | None = None
) -> DataFrame:
    """Return the stop-to-stop change in delay for each frequently delayed trip run."""
    return runs.trip_delay_propagation(
        read_table(spark, data_dir, "bus_arrivals"), max_runs
    )


def system_summary(
    spark: SparkSession, data_dir: str, limit: int | None = 25
) -> DataFrame:
    """Compare the most delayed routes with the network's mean delay and standard deviation."""
    return reports.system_summary(
        *read_tables(spark, data_dir, "bus_arrivals", "routes"), limit
    )


def route_health_report(
    spark: SparkSession, data_dir: str, route_id: str = "R1"
) -> DataFrame:
    """Return the health score and label for one route."""
    arrivals, routes = read_tables(spark, data_dir, "bus_arrivals", "routes")
    return reports.route_health_report(arrivals, routes, route_id)


def worst_stops(
    spark: SparkSession,
    data_dir: str,
    hour: int | None = 8,
    limit: int | None = 15,
    time_zone: str = "UTC",
) -> DataFrame:
    """Return the most delayed stops for an hour of day (default: top 15 in the morning peak)."""
    arrivals, stops = read_tables(spark, data_dir, "bus_arrivals", "stops")
    return reports.worst_stops(arrivals, stops, hour, limit, time_zone=time_zone)


def local_time_reports(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Return hourly and cumulative delay metrics in each operator's local time zone.

    ``time_zone`` overrides the zone for all operators. Operators that fall back to UTC are
    logged in a warning.
    """
    regular_arrivals, seasonal_arrivals, routes, operators = read_tables(
        spark, data_dir, "bus_arrivals", "season_arrivals", "routes", "operators"
    )
    zones = local_time.operator_zones(routes, operators, time_zone)
    fallback_zones = zones.filter("fell_back").orderBy("agency_id")
    if sample_ids := [row.agency_id for row in fallback_zones.take(100)]:
        log.warning(
            "%d operator(s) have no valid time zone and get UTC: %s",
            fallback_zones.count(),
            sample_ids,
        )
    arrivals = regular_arrivals.unionByName(seasonal_arrivals, allowMissingColumns=True)
    return local_time.local_hourly_report(arrivals, routes, zones)


def delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the arrivals table."""
    return reports.delay_statistics(read_table(spark, data_dir, "bus_arrivals"))


def classify_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity label and delayed flag for each arrival."""
    return reports.classify_delays(read_table(spark, data_dir, "bus_arrivals"))


def run_report_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eight standard reports and return their row counts."""
    store = Store.at(spark, output_dir)
    published = {
        name: store.report(name).read() for name in publish_reports(data_dir, store)
    }
    return row_counts(published, "report_name", "row_count")


def sql_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's severity distribution using the SQL function ``classify_delay``."""
    _register_views(spark, data_dir)
    return spark.sql("""
        WITH mix AS (
            SELECT route_id, severity, count(*) AS arrivals,
                   sum(count(*)) OVER (PARTITION BY route_id) AS on_route
            FROM (SELECT route_id, classify_delay(delay_seconds) AS severity FROM bus_arrivals)
            GROUP BY route_id, severity
        )
        SELECT route_id, route_short_name, severity, arrivals,
               DOUBLE(round(CAST(100 * arrivals AS DECIMAL(20, 0)) / on_route, 1)) AS share_pct
        FROM mix JOIN routes USING (route_id)
    """)


def sql_route_health_report(
    spark: SparkSession, data_dir: str, route_id: str = "R1"
) -> DataFrame:
    """Return one route's health using the SQL function ``get_route_health_report``."""
    _register_views(spark, data_dir)
    return spark.sql(
        "SELECT * FROM get_route_health_report(:route)", {"route": route_id}
    )


def sql_worst_stops(
    spark: SparkSession, data_dir: str, hour: int = 8, limit: int = 15
) -> DataFrame:
    """Return the most delayed stops for an hour of day using ``get_worst_stops`` in SQL."""
    _register_views(spark, data_dir)
    return spark.sql(
        "SELECT * FROM get_worst_stops(:hour, :stops)", {"hour": hour, "stops": limit}
    )


def sql_all_route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route's health using the SQL function ``get_route_health_report``."""
    _register_views(spark, data_dir)
    return spark.sql("""
        SELECT report.* FROM routes, LATERAL get_route_health_report(routes.route_id) AS report
    """)


def sql_worst_stops_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most delayed stops per hour of day using ``get_worst_stops`` in SQL."""
    _register_views(spark, data_dir)
    return spark.sql("""
        SELECT hours.hour_of_day, report.*
        FROM (SELECT INT(id) AS hour_of_day FROM range(0, 24, 1, 1)) AS hours,
             LATERAL get_worst_stops(hours.hour_of_day) AS report
        ORDER BY hour_of_day, avg_delay_mins DESC NULLS FIRST, stop_id
    """)


def _register_views(spark: SparkSession, data_dir: str) -> None:
    sql.register(*read_tables(spark, data_dir, "bus_arrivals", "routes", "stops"))
