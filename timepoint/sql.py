"""Expose the tables and reports as Spark SQL temporary views and functions.

::

    SELECT classify_delay(delay_seconds) FROM bus_arrivals;
    SELECT * FROM get_route_health_report('R1');
    SELECT * FROM get_worst_stops(8, 15);

The functions are SQL UDFs, so Spark inlines them and pushes their arguments down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.delays import is_delayed, severity_sql
from timepoint.operators import reports
from timepoint.plans.rollups import ROLLUP_KEYS
from timepoint.sources.store import Store
from timepoint.sources.tables import read_stored_tables

_CLASSIFY_DELAY_DDL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION classify_delay(delay INT)
    RETURNS STRING
    RETURN {severity_sql("delay")}
"""

_TIME_BUCKET_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width INTERVAL DAY TO SECOND, moment TIMESTAMP)
    RETURNS TIMESTAMP
    RETURN timestamp_seconds(unix_seconds(moment) - pmod(unix_seconds(moment), BIGINT(width)))
"""

_ROUTE_HEALTH_REPORT_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION get_route_health_report(route STRING)
    RETURNS TABLE
    RETURN SELECT * FROM route_health WHERE route_id = route
"""

# LIMIT only accepts constants, so the limit is applied as a row_number filter. The arguments are
# validated in a separate UNION ALL branch, which returns no rows but runs even with no arrivals.
_WORST_STOPS_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION get_worst_stops(hour INT, max_stops INT DEFAULT 10)
    RETURNS TABLE
    RETURN
        SELECT * EXCEPT (hour_of_day, place)
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY hour_of_day ORDER BY avg_delay_mins DESC NULLS FIRST, stop_id
            ) AS place
            FROM stops_by_hour_of_day
        )
        WHERE hour_of_day = hour AND place <= coalesce(max_stops, place)
        UNION ALL
        SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
        WHERE CASE
            WHEN hour < 0 OR hour > 23
                THEN raise_error('The hour of the day must be from 0 to 23, not ' || hour)
            WHEN max_stops < 0
                THEN raise_error('The limit must not be negative, but is ' || max_stops)
            ELSE false
        END
        ORDER BY avg_delay_mins DESC NULLS FIRST, stop_id
"""


def register(
    arrivals: DataFrame, routes: DataFrame, stops: DataFrame, **extra_views: DataFrame
) -> None:
    """Register the temporary views and SQL functions, naming ``extra_views`` by their keywords."""
    views = {
        "bus_arrivals": arrivals.withColumn("is_delayed", is_delayed()),
        "routes": routes,
        "stops": stops,
        "route_health": reports.route_health(arrivals, routes),
        "stops_by_hour_of_day": reports.stops_by_hour_of_day(arrivals, stops),
        **extra_views,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for ddl in (
        _CLASSIFY_DELAY_DDL,
        _TIME_BUCKET_DDL,
        _ROUTE_HEALTH_REPORT_DDL,
        _WORST_STOPS_DDL,
    ):
        arrivals.sparkSession.sql(ddl)


def register_folder(spark: SparkSession, folder: str) -> None:
    """Register the SQL functions and views for the tables and any existing rollups in ``folder``."""
    tables = read_stored_tables(spark, folder)
    for rollup in map(Store(spark, folder).rollup, ROLLUP_KEYS):
        if rollup.exists():
            tables[rollup.path.rpartition("/")[2]] = rollup.read()
    register(tables.pop("bus_arrivals"), **tables)
