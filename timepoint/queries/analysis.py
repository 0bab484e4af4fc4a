"""Analytical queries on the arrival history: trends, distributions, trip runs and data quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators import distributions, quality, runs, service, trends
from timepoint.sources.tables import read_table, read_tables


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst hours for each day of the week across the full history."""
    return trends.hour_of_week_profile(read_table(spark, data_dir, "bus_arrivals"))


def route_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's daily and trailing-week health scores."""
    return trends.route_health_trend(
        *read_tables(spark, data_dir, "bus_arrivals", "routes")
    )


def route_quartile_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week changes in route severity quartiles."""
    return trends.route_quartile_shifts(
        *read_tables(spark, data_dir, "bus_arrivals", "routes")
    )


def punctuality_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the punctuality scorecard by operator, route type and day, with all subtotals."""
    return trends.punctuality_subtotals(
        *read_tables(spark, data_dir, "bus_arrivals", "routes")
    )


def route_hour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a route's delay was well above its baseline for that time of day."""
    return trends.route_hour_anomalies(read_table(spark, data_dir, "bus_arrivals"))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail delay percentiles for each route."""
    arrivals, routes = read_tables(spark, data_dir, "bus_arrivals", "routes")
    return distributions.route_delay_percentiles(arrivals, routes)


def approx_stop_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail delay percentiles for each stop."""
    return distributions.approx_stop_delay_percentiles(
        read_table(spark, data_dir, "bus_arrivals")
    )


def approx_delay_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of trips and stops with delays, per operator and period."""
    return distributions.approx_delay_reach(
        *read_tables(spark, data_dir, "bus_arrivals", "routes")
    )


def approx_frequent_late_stops(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the route-stop pairs with the most delayed arrivals."""
    pairs = distributions.frequent_late_stops(
        read_table(spark, data_dir, "bus_arrivals"), limit
    )
    return pairs.withColumnRenamed("delayed_count", "approx_delayed")


def consecutive_late_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of consecutive stops at which a bus was late."""
    return runs.consecutive_late_stops(read_table(spark, data_dir, "bus_arrivals"))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay added or recovered on each stop-to-stop segment."""
    return runs.segment_delay_gain(read_table(spark, data_dir, "bus_arrivals"))


def running_time_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and actual running times between stops to support timetable changes."""
    return distributions.running_time_review(
        read_table(spark, data_dir, "bus_arrivals")
    )


def trip_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip run's start, end and first late stop."""
    return runs.trip_run_summary(read_table(spark, data_dir, "bus_arrivals"))


def fill_missing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing delays from neighbouring stops in the same trip run."""
    return runs.fill_missing_delays(read_table(spark, data_dir, "bus_arrivals"))


def missed_trips(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 1, 14),
) -> DataFrame:
    """Compare scheduled trips with trips that reported any arrival, per route and day."""
    tables = read_tables(spark, data_dir, "bus_arrivals", "trips", "service_calendar")
    return service.missed_trips(*tables, first, last)


def headway_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure headway regularity, bunching and overtaking per route and stop."""
    return service.headway_bunching(
        *read_tables(spark, data_dir, "bus_arrivals", "trips")
    )


def excess_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much longer than scheduled riders wait at a stop due to irregular headways."""
    return service.excess_wait_time(
        *read_tables(spark, data_dir, "bus_arrivals", "trips")
    )


def peak_buses_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled and actual peak number of concurrent buses per operator and day."""
    return service.peak_buses(
        *read_tables(spark, data_dir, "bus_arrivals", "trips", "routes")
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled transfers between routes that were missed due to delays, per stop."""
    return service.missed_connections(read_table(spark, data_dir, "bus_arrivals"))


def arrival_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored arrivals that violate a key constraint or have inconsistent values."""
    tables = read_tables(spark, data_dir, "bus_arrivals", "trips", "stops", "routes")
    return quality.find_arrival_violations(*tables)


def late_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag to evaluate the rollups' end offset and lookback window."""
    return quality.late_data_profile(read_table(spark, data_dir, "bus_arrivals"))


def calibrate_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the assumed delay bands with observed delays for each hour of the day."""
    return quality.calibrate_delay_bands(read_table(spark, data_dir, "bus_arrivals"))
