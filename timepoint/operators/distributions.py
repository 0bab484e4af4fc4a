"""Percentiles, distinct counts and heavy hitters of delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from timepoint.execution import materialize
from timepoint.functions.clock import seconds_between
from timepoint.functions.delays import is_delayed
from timepoint.operators.ordered import OrderedGroups
from timepoint.operators.runs import build_observed_hops


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``observations`` count and ``value_col`` percentiles, e.g. ``p50_secs``.

    Percentiles use the nearest-rank method, so each is an observed value. They are computed from a
    histogram with one row per group and distinct value, which avoids sorting the input rows.
    """
    histogram = materialize(
        df.dropna(subset=value_col).groupBy(*keys, value_col).count()
    )
    by_value = OrderedGroups.of(histogram, keys, [value_col])
    histogram = by_value.running_sum(histogram, "at_or_below", col("count"))
    histogram = by_value.total(histogram, "observations", col("count"))

    def percentile(pct: int) -> Column:
        reaches_rank = 100 * col("at_or_below") >= pct * col("observations")
        return F.min(when(reaches_rank, col(value_col))).alias(f"p{pct}_secs")

    return histogram.groupBy(*keys, "observations").agg(*map(percentile, percentiles))


def route_delay_percentiles(
    arrivals: DataFrame,
    routes: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Return exact delay percentiles for each route in ``routes``."""
    report = exact_percentiles(arrivals, ["route_id"], "delay_seconds", percentiles)
    matched = report.join(routes, "route_id", "left_semi")
    return matched.withColumnRenamed("observations", "delay_count")


def running_time_review(arrivals: DataFrame, count_threshold: int = 10) -> DataFrame:
    """Return actual running time percentiles per route, stop pair and scheduled running time.

    Planners retime a link to about the median, and size recovery time by the 85th percentile.
    ``shortfall_secs`` is the median minus the scheduled running time.
    """
    link_keys = ("route_id", "from_stop_id", "to_stop_id", "planned_secs")
    hops = build_observed_hops(arrivals, "scheduled_time").withColumns(
        {
            "from_stop_id": col("previous.stop_id"),
            "to_stop_id": col("stop_id"),
            "planned_secs": seconds_between(
                "previous.scheduled_time", "scheduled_time"
            ),
        }
    )
    running_times = hops.withColumn(
        "taken", expr("greatest(planned_secs + delay_change, 0)")
    )
    return (
        exact_percentiles(running_times, link_keys, "taken", (50, 85))
        .filter(col("observations") > count_threshold)
        .withColumn("shortfall_secs", expr("p50_secs - planned_secs"))
    )


def approx_stop_delay_percentiles(
    arrivals: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 500
) -> DataFrame:
    """Estimate delay percentiles per stop from mergeable sketches, with rank error 1/accuracy."""
    quantiles = [pct / 100 for pct in percentiles]
    stop_stats = (
        arrivals.dropna(subset="delay_seconds")
        .groupBy("stop_id")
        .agg(
            count("*").alias("delay_count"),
            percentile_approx("delay_seconds", quantiles, accuracy).alias("estimates"),
        )
    )
    estimates = (f"estimates[{i}] AS p{pct}_secs" for i, pct in enumerate(percentiles))
    return stop_stats.selectExpr("stop_id", "delay_count", *estimates)


def approx_delay_reach(
    arrivals: DataFrame, routes: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct trips and stops with delays per agency, by day and overall (``'all'``).

    The overall counts merge the daily HyperLogLog sketches, so arrivals are scanned once.
    14 bits give a standard error of 0.8%.
    """
    # Hash the ids first because sketches ignore the empty string, which is a valid id.
    daily_sketches = (
        arrivals.filter(is_delayed())
        .join(routes, "route_id")
        .groupBy("agency_id", "service_date")
        .agg(
            count("*").alias("delayed_count"),
            hll_sketch_agg(xxhash64("trip_id"), sketch_bits).alias("trips"),
            hll_sketch_agg(xxhash64("stop_id"), sketch_bits).alias("stops"),
        )
    )
    periods = explode(array(col("service_date").cast("string"), lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("agency_id", "period")
        .agg(
            F.sum("delayed_count").alias("delayed_count"),
            hll_sketch_estimate(hll_union_agg("trips")).alias("approx_trips"),
            hll_sketch_estimate(hll_union_agg("stops")).alias("approx_stops"),
        )
    )


def frequent_late_stops(arrivals: DataFrame, limit: int = 100) -> DataFrame:
    """Return the route and stop pairs with the most delayed arrivals.

    Counts are exact. A route serves few stops, so partial aggregation reduces shuffle volume as
    effectively as a sketch would.
    """
    pair_counts = arrivals.filter(is_delayed()).groupBy("route_id", "stop_id").count()
    sorted_counts = pair_counts.orderBy(desc("count"), "route_id", "stop_id")
    return sorted_counts.limit(limit).withColumnRenamed("count", "delayed_count")
