"""Graph analysis of the stop network, with stops as nodes and observed hops as edges."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from timepoint.execution import run_concurrently, materialize
from timepoint.functions.clock import seconds_between, utc
from timepoint.functions.geo import z_order_index
from timepoint.functions.rounding import rounded_ratio
from timepoint.operators import graph
from timepoint.operators.runs import build_hops, build_observed_hops
from timepoint.operators.statistics import summarize

_EDGE_COLUMNS = ("previous.stop_id AS src", "stop_id AS dst")


def stop_components(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each stop's connected component. An unserved stop forms its own component."""
    links = _filter_links_to_known_stops(
        build_hops(arrivals).selectExpr(*_EDGE_COLUMNS).distinct(), stops
    )
    components = graph.connected_components(stops.selectExpr("stop_id AS node"), links)
    return components.withColumnRenamed("node", "stop_id")


def stop_importance(
    arrivals: DataFrame, stops: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each stop's traffic-weighted PageRank and its number of delayed arrivals."""
    hop_counts = (
        build_hops(arrivals).selectExpr(*_EDGE_COLUMNS).groupBy("src", "dst").count()
    )
    links = materialize(
        _filter_links_to_known_stops(hop_counts, stops).selectExpr(
            "src", "dst", "count AS weight"
        )
    )
    scores = graph.page_rank(stops.selectExpr("stop_id AS node"), links, iterations)
    return (
        scores.toDF("stop_id", "importance")
        .join(summarize(arrivals, "stop_id"), "stop_id", "left")
        .selectExpr(
            "stop_id", "importance", "coalesce(delayed_count, 0) AS delayed_count"
        )
    )


def travel_times(arrivals: DataFrame, stops: DataFrame, origin: str) -> DataFrame:
    """Return the shortest planned and observed travel times from ``origin`` to reachable stops.

    Each link is weighted by its mean hop duration. The two totals may come from different paths.
    """
    hops = build_observed_hops(arrivals, "scheduled_time").withColumn(
        "planned", seconds_between("previous.scheduled_time", "scheduled_time")
    )
    links = (
        hops.selectExpr(
            *_EDGE_COLUMNS, "planned", "greatest(planned + delay_change, 0) AS observed"
        )
        .groupBy("src", "dst")
        .agg(
            rounded_ratio("sum(planned)", "count(*)").alias("planned"),
            rounded_ratio("sum(observed)", "count(*)").alias("observed"),
        )
    )
    source_node = stops.filter(col("stop_id") == origin).selectExpr(
        "stop_id AS node", "0L AS label"
    )
    find_shortest_paths = partial(
        graph.shortest_paths,
        graph.partition_into_blocks(_filter_links_to_known_stops(links, stops)),
        source_node,
    )
    planned, observed = run_concurrently(
        arrivals.sparkSession,
        partial(find_shortest_paths, "planned"),
        partial(find_shortest_paths, "observed"),
    )
    return (
        planned.toDF("stop_id", "planned_secs")
        .join(observed.toDF("stop_id", "observed_secs"), "stop_id")
        .withColumn("lost_secs", expr("observed_secs - planned_secs"))
    )


def earliest_arrivals(
    arrivals: DataFrame, stops: DataFrame, origin: str, start_time: datetime
) -> DataFrame:
    """Return the earliest arrival at each stop reachable from ``origin`` as of ``start_time``.

    Uses actual bus times and assumes unlimited waiting and instantaneous transfers.
    """
    start_micros = unix_micros(lit(utc(start_time)))
    connections = (
        build_hops(arrivals, "actual_time")
        .selectExpr(
            *_EDGE_COLUMNS,
            "unix_micros(previous.actual_time) AS leaves_at",
            "unix_micros(actual_time) - unix_micros(previous.actual_time) AS duration",
        )
        .filter((col("duration") >= 0) & (col("leaves_at") >= start_micros))
        .groupBy("src", "dst", "leaves_at")
        .agg(F.min("duration").alias("duration"))
    )
    source_node = stops.filter(col("stop_id") == origin).select(
        expr("stop_id AS node"), start_micros.alias("label")
    )
    blocks = graph.partition_into_blocks(
        _filter_links_to_known_stops(connections, stops), ["leaves_at"]
    )
    reachable_stops = graph.shortest_paths(
        blocks, source_node, "duration", "leaves_at"
    ).select(
        expr("node AS stop_id"),
        timestamp_micros("label").alias("earliest_time"),
        timestamp_micros(start_micros).alias("start_time"),
    )
    travel_secs = seconds_between("start_time", "earliest_time")
    return reachable_stops.withColumn("travel_secs", travel_secs).drop("start_time")


def _filter_links_to_known_stops(links: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep links between known stops and add ``place``, the Z-order index of one endpoint."""
    indexed_stops = stops.select("stop_id", z_order_index())
    return (
        links.join(indexed_stops.toDF("src", "src_place"), "src")
        .join(indexed_stops.toDF("dst", "dst_place"), "dst")
        .selectExpr(*links.columns, "coalesce(src_place, dst_place, -1) AS place")
    )
