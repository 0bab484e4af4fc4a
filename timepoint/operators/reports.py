"""The standard punctuality reports.

Each takes ``facts``: raw arrivals, or an hourly rollup at a compatible grain. Facts are aggregated
before any join, so a busy route or stop contributes only one row per task to the shuffle.

A route or stop is included only if its arrival count exceeds ``more_than``. A ``limit`` of
``None`` returns all rows. Reports sorted by descending mean delay put nulls first and break ties
by id, so results are deterministic.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    desc_nulls_first,
    element_at,
    expr,
    lit,
    struct,
)

from timepoint.execution import materialize, materialize_with_metrics
from timepoint.functions.clock import hour_of_day, require_time_zone, to_local_time
from timepoint.functions.delays import is_delayed, severity
from timepoint.functions.rounding import rounded_ratio, rounded_stddev
from timepoint.operators.ordered import OrderedGroups
from timepoint.operators.statistics import (
    delayed_pct,
    health_label,
    health_score,
    mean_delay_mins,
    mean_delay_secs,
    on_time_pct,
    summarize,
    summarize_hourly,
    time_column,
)

log = logging.getLogger(__name__)

# The labels of severity quartiles 1 to 4.
QUARTILE_LABELS = (
    "Critical — worst 25%",
    "High — above average",
    "Moderate — below average",
    "Good — best 25%",
)


def worst_routes(
    facts: DataFrame, routes: DataFrame, limit: int | None = 20, more_than: int = 10
) -> DataFrame:
    """Return the routes with the highest mean delay."""
    report = summarize_by_dimension(facts, routes, "route_id", more_than).select(
        "route_id",
        "route_short_name",
        "route_long_name",
        "total_arrivals",
        col("delayed_count").alias("delayed_arrivals"),
        mean_delay_secs().alias("avg_delay_seconds"),
        mean_delay_mins(1).alias("avg_delay_minutes"),
        col("delay_max").alias("worst_delay_seconds"),
    )
    return _order_and_limit(
        report, limit, desc_nulls_first("avg_delay_seconds"), "route_id"
    )


def hourly_delay_pattern(facts: DataFrame) -> DataFrame:
    """Return the delay rate and the mean and maximum delay for each hour with arrivals."""
    report = summarize_hourly(facts).select(
        "hour_bucket",
        "total_arrivals",
        "delayed_count",
        delayed_pct().alias("delay_pct"),
        mean_delay_secs().alias("avg_delay_secs"),
        rounded_ratio("delay_max", "60", 1).alias("max_delay_mins"),
    )
    return report.orderBy("hour_bucket")


def route_delay_ranking(
    facts: DataFrame, routes: DataFrame, limit: int = 30, more_than: int = 5
) -> DataFrame:
    """Rank routes by mean delay within each route type. The limit applies overall, not per type."""
    route_stats = summarize_by_dimension(facts, routes, "route_id", more_than).select(
        "route_id",
        "route_short_name",
        "route_type",
        "total_arrivals",
        mean_delay_mins(1).alias("avg_delay_mins"),
        mean_delay_secs().alias("avg_delay"),
    )
    # A rank depends only on preceding rows, so it is safe to apply the limit before ranking.
    delay_desc = desc_nulls_first("avg_delay")
    order_by = ("route_type", delay_desc, "route_id")
    rank = F.rank().over(Window.partitionBy("route_type").orderBy(delay_desc))
    ranked = _order_and_limit(route_stats, limit, *order_by).withColumn(
        "delay_rank_in_type", rank.cast("bigint")
    )
    return ranked.orderBy(*order_by).drop("avg_delay")


def stop_hotspots(
    facts: DataFrame, stops: DataFrame, limit: int | None = 20, more_than: int = 5
) -> DataFrame:
    """Return the stops with the highest mean delay, including their coordinates."""
    report = summarize_by_dimension(facts, stops, "stop_id", more_than).select(
        _stop_report_columns(places=1)
    )
    return _order_and_limit(
        report, limit, desc_nulls_first("avg_delay_mins"), "stop_id"
    )


def cumulative_delay(facts: DataFrame) -> DataFrame:
    """Return network-wide delay minutes per hour and a running total of the rounded values."""
    hourly_stats = summarize_hourly(facts).select(
        "hour_bucket",
        col("total_arrivals").alias("arrivals"),
        rounded_ratio("delay_sum", "60").alias("total_delay_mins"),
    )
    # An unpartitioned window is safe here: it has one row per hour, under 9,000 a year.
    cumulative_window = Window.orderBy("hour_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = F.sum("total_delay_mins").over(cumulative_window)
    return hourly_stats.withColumn("cumulative_delay_mins", running_total).orderBy(
        "hour_bucket"
    )


def route_severity_quartiles(
    facts: DataFrame, routes: DataFrame, more_than: int = 5
) -> DataFrame:
    """Assign routes to labelled severity quartiles, sorted by descending mean delay."""
    route_stats = summarize_by_dimension(facts, routes, "route_id", more_than).select(
        "route_id",
        "route_short_name",
        mean_delay_secs().alias("avg_delay"),
        "total_arrivals",
    )
    label = element_at(lit(list(QUARTILE_LABELS)), col("severity_quartile"))
    report = with_severity_quartile(route_stats).withColumn("severity_label", label)
    return report.orderBy(desc_nulls_first("avg_delay"), "route_id")


def with_severity_quartile(route_means: DataFrame, *period_columns: str) -> DataFrame:
    """Add ``severity_quartile`` by ``avg_delay`` within each period, 1 being the worst.

    Equivalent to ``ntile(4)``, but avoids sorting all routes in a single task.
    """
    rows, metrics = materialize_with_metrics(route_means, total=count("*"))
    rows = rows.withColumn("earliness", -col("avg_delay"))
    order_by = ("earliness", "route_id")
    period_groups = OrderedGroups.sized(
        rows, period_columns, order_by, metrics["total"], largest=metrics["total"]
    )
    rows = period_groups.running_sum(rows, "place", lit(1))
    rows = period_groups.total(rows, "routes", lit(1))
    quartile_index_sql = " + ".join(
        f"INT(place > {quartile} * (routes DIV 4) + least({quartile}, routes % 4))"
        for quartile in (1, 2, 3)
    )
    return rows.selectExpr(
        *route_means.columns, f"1 + {quartile_index_sql} AS severity_quartile"
    )


def system_summary(
    facts: DataFrame,
    routes: DataFrame,
    limit: int | None = 25,
    more_than: int = 5,
    network_facts: DataFrame | None = None,
) -> DataFrame:
    """Compare the most delayed routes with the network mean, plus or minus one standard deviation.

    The standard deviation is over individual arrivals, not route means. ``network_facts`` can
    supply the system rollup; otherwise all routes are aggregated, including unknown ones.
    """
    route_stats = summarize(facts, "route_id")
    if network_facts is None:
        network_facts = route_stats = materialize(route_stats)
    network_stats = summarize(network_facts).select(
        struct(
            mean_delay_secs().alias("mean"),
            rounded_stddev("delay_count", "delay_sum", "delay_sum_sq").alias("spread"),
        )
    )
    report = _filter_and_join_dimension(
        route_stats, routes, "route_id", more_than
    ).select(
        "route_id",
        "route_short_name",
        col("total_arrivals").alias("arrivals"),
        col("delayed_count").alias("delayed"),
        delayed_pct().alias("delay_pct"),
        mean_delay_secs().alias("avg_delay"),
    )
    compared = report.withColumn("network", network_stats.scalar()).selectExpr(
        *report.columns,
        """CASE WHEN avg_delay - network.mean > network.spread THEN 'Above average delay'
                WHEN network.mean - avg_delay > network.spread THEN 'Below average delay'
                ELSE 'Within normal range' END AS performance_vs_system""",
        "network.mean AS system_avg_delay",
    )
    return _order_and_limit(compared, limit, desc_nulls_first("avg_delay"), "route_id")


def route_health(facts: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the health score and label of every known route that has arrivals."""
    report = summarize_by_dimension(facts, routes, "route_id").select(
        "route_id",
        "route_short_name",
        "total_arrivals",
        "on_time_count",
        "delayed_count",
        on_time_pct().alias("on_time_pct"),
        mean_delay_mins(2).alias("avg_delay_mins"),
        rounded_ratio("delay_max", "60", 2).alias("max_delay_mins"),
        health_score().alias("health_score"),
    )
    return report.withColumn("health_label", health_label("health_score"))


def route_health_report(
    facts: DataFrame, routes: DataFrame, route_id: str
) -> DataFrame:
    """Return one route's health report. Log a warning and return no rows for an unknown route."""
    route_filter = col("route_id") == route_id
    route = routes.filter(route_filter)
    report = route_health(facts.filter(route_filter), route)
    if route.isEmpty():
        log.warning("There is no route %r, so its health report is empty", route_id)
        return report.limit(0)
    return report


def stops_by_hour_of_day(
    facts: DataFrame, stops: DataFrame, more_than: int = 3, time_zone: str = "UTC"
) -> DataFrame:
    """Aggregate delays by stop and hour of day in ``time_zone``, across all dates."""
    timestamp_column = time_column(facts)
    if time_zone != "UTC":
        facts = facts.withColumn(
            timestamp_column, to_local_time(timestamp_column, lit(time_zone))
        )
        if timestamp_column == "hour_bucket":
            is_hour_aligned = expr("unix_seconds(hour_bucket) % 3600 = 0")
            error_message = (
                f"An hourly rollup cannot be split into the hours of {time_zone}"
            )
            facts = facts.filter(assert_true(is_hour_aligned, error_message).isNull())
    hour = hour_of_day(timestamp_column).alias("hour_of_day")
    stop_stats = _filter_and_join_dimension(
        summarize(facts, hour, "stop_id"), stops, "stop_id", more_than
    )
    return stop_stats.select("hour_of_day", *_stop_report_columns(places=2))


def worst_stops(
    facts: DataFrame,
    stops: DataFrame,
    hour: int | None,
    limit: int | None = 10,
    more_than: int = 3,
    time_zone: str = "UTC",
) -> DataFrame:
    """Return the stops with the highest mean delay in one hour of the day.

    The result is empty if ``hour`` is ``None``.
    """
    if hour is not None and hour not in range(24):
        raise ValueError(f"The hour of the day must be from 0 to 23, not {hour}")
    require_time_zone(facts.sparkSession, time_zone)
    hourly_stats = stops_by_hour_of_day(facts, stops, more_than, time_zone)
    report = hourly_stats.filter(col("hour_of_day") == hour)
    delay_desc = desc_nulls_first("avg_delay_mins")
    return _order_and_limit(report.drop("hour_of_day"), limit, delay_desc, "stop_id")


def delay_statistics(facts: DataFrame) -> DataFrame:
    """Return a single-row summary of all arrivals, as a post-load sanity check."""
    return summarize(facts).select(
        "total_arrivals",
        col("delayed_count").alias("delayed"),
        mean_delay_secs().alias("avg_delay_secs"),
        col("delay_max").alias("max_delay_secs"),
        col("delay_min").alias("min_delay_secs"),
    )


def classify_delays(arrivals: DataFrame) -> DataFrame:
    """Return the delayed flag and severity label of every arrival."""
    return arrivals.select(
        "arrival_id",
        "delay_seconds",
        is_delayed().alias("is_delayed"),
        severity().alias("severity"),
    )


def summarize_by_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, more_than: int = 0
) -> DataFrame:
    """Return dimension rows whose arrival count exceeds ``more_than``, with their statistics."""
    return _filter_and_join_dimension(summarize(facts, key), dimension, key, more_than)


def _filter_and_join_dimension(
    statistics: DataFrame, dimension: DataFrame, key: str, more_than: int
) -> DataFrame:
    return statistics.filter(f"total_arrivals > {more_than:d}").join(dimension, key)


def _stop_report_columns(places: int) -> list[Column | str]:
    return [
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "total_arrivals",
        "delayed_count",
        mean_delay_mins(places).alias("avg_delay_mins"),
        delayed_pct().alias("delay_pct"),
    ]


def _order_and_limit(
    report: DataFrame, limit: int | None, *order_by: Column | str
) -> DataFrame:
    if limit is not None and limit < 0:
        raise ValueError(f"The limit must not be negative, but is {limit}")
    ordered = report.orderBy(*order_by)
    return ordered if limit is None else ordered.limit(limit)
