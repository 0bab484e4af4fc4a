"""Daily and weekly punctuality trends, with breakdowns by agency and fare zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    expr,
    first,
    row_number,
    unix_date,
)

from timepoint.functions.clock import hour_of_day, utc_date
from timepoint.functions.delays import DELAYED_SECS
from timepoint.operators.reports import with_severity_quartile
from timepoint.operators.statistics import (
    delayed_pct,
    health_label,
    health_score,
    mean_delay_secs,
    on_time_pct,
    statistic_aggregates,
    summarize,
    summarize_hourly,
    time_column,
)


def hour_of_week_profile(facts: DataFrame) -> DataFrame:
    """Aggregate all history by weekday (1 is Monday) and hour, ranking each day's hours by delay rate."""
    hourly_stats = summarize_hourly(facts)
    weekday = F.weekday(utc_date("hour_bucket")) + 1
    profile = (
        hourly_stats.groupBy(
            weekday.alias("weekday"), hour_of_day("hour_bucket").alias("hour_of_day")
        )
        .agg(count("*").alias("days_seen"), *statistic_aggregates(hourly_stats))
        .select(
            "weekday",
            "hour_of_day",
            "days_seen",
            "total_arrivals",
            "delayed_count",
            delayed_pct().alias("delay_pct"),
            mean_delay_secs().alias("avg_delay_secs"),
        )
    )
    rank = F.rank().over(Window.partitionBy("weekday").orderBy(desc("delay_pct")))
    return profile.withColumn("rank_in_day", rank.cast("bigint"))


def route_health_trend(arrivals: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day health scores per route and service date."""
    daily_stats = summarize(arrivals, "route_id", "service_date").join(
        routes, "route_id", "left_semi"
    )
    rolling_window = (
        Window.partitionBy("route_id")
        .orderBy(unix_date("service_date"))
        .rangeBetween(-6, 0)
    )
    sum_columns = ("total_arrivals", "delay_count", "delayed_count", "delay_sum")
    rolling_stats = daily_stats.select(
        "route_id",
        "service_date",
        col("total_arrivals").alias("day_arrivals"),
        health_score().alias("day_score"),
        *(F.sum(name).over(rolling_window).alias(name) for name in sum_columns),
    )
    return (
        rolling_stats.withColumns(
            {"week_arrivals": col("total_arrivals"), "week_score": health_score()}
        )
        .withColumn("week_label", health_label("week_score"))
        .drop(*sum_columns)
    )


def route_quartile_shifts(
    arrivals: DataFrame, routes: DataFrame, count_threshold: int = 5
) -> DataFrame:
    """Compare each route's severity quartile and mean delay week over week."""
    week_start = date_sub("service_date", F.weekday("service_date")).alias("week_start")
    weekly_means = (
        summarize(arrivals, week_start, "route_id")
        .filter(col("total_arrivals") > count_threshold)
        .join(routes, "route_id", "left_semi")
        .select("week_start", "route_id", mean_delay_secs().alias("avg_delay"))
    )
    previous_week_window = (
        Window.partitionBy("route_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return with_severity_quartile(weekly_means, "week_start").withColumns(
        {
            "prev_quartile": first("severity_quartile").over(previous_week_window),
            "delay_change": col("avg_delay")
            - first("avg_delay").over(previous_week_window),
        }
    )


def punctuality_subtotals(arrivals: DataFrame, routes: DataFrame) -> DataFrame:
    """Build a punctuality cube by agency, route type and date. A null dimension marks a subtotal."""
    dimensions = ("agency_id", "route_type", "service_date")
    daily_stats = summarize(arrivals, "route_id", "service_date").join(
        routes, "route_id"
    )
    cube = daily_stats.cube(*dimensions).agg(
        count_distinct("route_id").alias("route_count"),
        *statistic_aggregates(daily_stats),
    )
    return cube.select(
        *dimensions,
        "route_count",
        "total_arrivals",
        on_time_pct().alias("on_time_pct"),
        delayed_pct().alias("delay_pct"),
        mean_delay_secs().alias("avg_delay_secs"),
    )


def zone_daily_punctuality(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Aggregate punctuality metrics by fare zone and UTC date."""
    scheduled_date = utc_date(time_column(facts)).alias("scheduled_date")
    daily_stop_stats = summarize(facts, scheduled_date, "stop_id").join(
        stops, "stop_id"
    )
    daily_zone_stats = daily_stop_stats.groupBy("scheduled_date", "zone_id").agg(
        count("*").alias("stops_served"), *statistic_aggregates(daily_stop_stats)
    )
    return daily_zone_stats.select(
        "scheduled_date",
        "zone_id",
        "stops_served",
        "total_arrivals",
        "on_time_count",
        "delayed_count",
        mean_delay_secs().alias("avg_delay_secs"),
        col("delay_max").alias("max_delay_secs"),
    )


def route_hour_anomalies(
    facts: DataFrame,
    count_threshold: int = 5,
    min_peers: int = 5,
    threshold_secs: int = DELAYED_SECS,
) -> DataFrame:
    """Find hours when a route's mean delay is over ``threshold_secs`` above its hour-of-day median."""
    hourly_means = (
        summarize_hourly(facts, "route_id")
        .filter(col("delay_count") > count_threshold)
        .select(
            "route_id",
            "hour_bucket",
            "delay_count",
            mean_delay_secs().alias("avg_delay_secs"),
        )
    )
    # Each window partition has at most one row per date, regardless of route volume.
    rank_window = Window.partitionBy("route_id", "hour_of_day").orderBy(
        "avg_delay_secs"
    )
    peer_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_half_delay = expr("IF(2 * place <= peer_count + 1, avg_delay_secs, NULL)")
    with_baseline = (
        hourly_means.withColumn("hour_of_day", hour_of_day("hour_bucket"))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "peer_count": count("*").over(peer_window),
            }
        )
        .withColumn("usual_delay_secs", F.max(lower_half_delay).over(peer_window))
        .withColumn("excess_secs", expr("avg_delay_secs - usual_delay_secs"))
    )
    is_anomaly = (col("peer_count") >= min_peers) & (
        col("excess_secs") > threshold_secs
    )
    return with_baseline.filter(is_anomaly).drop("hour_of_day", "place")
