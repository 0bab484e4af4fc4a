"""Spatial aggregation and clustering of stops within walking distance of each other."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, struct

from timepoint.execution import materialize, materialize_result, shuffle_partitions
from timepoint.functions.delays import DELAYED_SECS
from timepoint.functions.geo import (
    cartesian_position,
    chord_length,
    z_order_index,
    has_valid_coordinates,
)
from timepoint.functions.rounding import rounded_ratio
from timepoint.operators.graph import connected_components
from timepoint.operators.statistics import summarize

WALKING_DISTANCE_M = 400

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
_COORDINATE_COLUMNS = ["stop_lat", "stop_lon"]

# Sites are compared pairwise only in cells with at most this many sites.
_SPARSE_CELL_SITES = 32


def neighbourhood_delays(
    arrivals: DataFrame, stops: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return the mean delay of each stop with valid coordinates and its neighbours' pooled mean."""
    sum_columns = ("stops", "total_arrivals", "delay_count", "delay_sum")
    stop_stats = materialize(
        stops.filter(has_valid_coordinates())
        .join(summarize(arrivals, "stop_id"), "stop_id", "left")
        .withColumn("stops", lit(1))
        .select("stop_id", *_COORDINATE_COLUMNS, *sum_columns)
        .fillna(0, sum_columns)
    )
    sites = materialize(_group_stops_into_sites(stop_stats, sum_columns))
    # Area totals include the stop's own site, so the stop's contribution is subtracted below.
    aggregates = [F.sum(name).alias(f"area_{name}") for name in sum_columns]
    area_totals = materialize_result(
        sites.sparkSession,
        lambda: _find_sites_within_radius(sites, radius_m, sum_columns)
        .groupBy("site")
        .agg(*aggregates),
    )
    enriched_stops = stop_stats.join(
        sites.select("site", *_COORDINATE_COLUMNS).join(area_totals, "site"),
        _COORDINATE_COLUMNS,
    )
    nearby_mean = rounded_ratio(
        "area_delay_sum - delay_sum", "area_delay_count - delay_count"
    )
    return enriched_stops.select(
        "stop_id",
        expr("area_stops - 1 AS neighbours"),
        expr("total_arrivals AS own_arrivals"),
        rounded_ratio("delay_sum", "delay_count").alias("own_avg_delay"),
        expr("area_total_arrivals - total_arrivals AS nearby_arrivals"),
        nearby_mean.alias("nearby_avg_delay"),
    )


def hotspot_clusters(
    arrivals: DataFrame,
    stops: DataFrame,
    radius_m: float = WALKING_DISTANCE_M,
    count_threshold: int = 5,
) -> DataFrame:
    """Cluster stops that are delayed on average, transitively linking those within ``radius_m``."""
    hotspot_stops = materialize(
        summarize(arrivals, "stop_id")
        .filter(
            f"delay_count > {count_threshold:d} AND delay_sum > {DELAYED_SECS} * delay_count"
        )
        .join(stops.filter(has_valid_coordinates()), "stop_id")
        .select(
            "stop_id",
            *_COORDINATE_COLUMNS,
            "delay_count",
            "delay_sum",
            z_order_index().alias("place"),
        )
    )
    sites = materialize(_group_stops_into_sites(hotspot_stops))
    stop_to_site_edges = hotspot_stops.join(sites, _COORDINATE_COLUMNS).selectExpr(
        "stop_id AS src", "site AS dst", "place"
    )
    nearby_sites = materialize_result(
        sites.sparkSession, lambda: _find_sites_within_radius(sites, radius_m)
    )
    site_to_site_edges = nearby_sites.join(
        hotspot_stops.selectExpr("stop_id AS site", "place"), "site"
    ).selectExpr("site AS src", "other AS dst", "place")
    cluster_members = connected_components(
        hotspot_stops.withColumnRenamed("stop_id", "node"),
        stop_to_site_edges.unionByName(site_to_site_edges),
    )
    cluster_means = cluster_members.groupBy("component_id").agg(
        rounded_ratio("sum(delay_sum)", "sum(delay_count)").alias("cluster_avg_delay")
    )
    return cluster_members.join(materialize(cluster_means), "component_id").selectExpr(
        "node AS stop_id",
        "component_id AS cluster_id",
        "component_size AS cluster_stops",
        "cluster_avg_delay",
    )


def _group_stops_into_sites(
    stops: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Group stops with identical coordinates into sites, identified by their minimum ``stop_id``."""
    aggregates = (F.sum(name).alias(name) for name in sum_columns)
    sites = stops.groupBy(_COORDINATE_COLUMNS).agg(
        F.min("stop_id").alias("site"), *aggregates
    )
    return sites.withColumns(cartesian_position())


def _find_sites_within_radius(
    sites: DataFrame, radius_m: float, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """For each ``site``, return disjoint groups covering all sites within ``radius_m`` of it.

    Each group has its minimum site ID in ``other``, along with the sums of ``sum_columns``.

    Each site is joined to the grid cells that intersect its search radius. Sites in sparse cells
    are compared pairwise. A dense cell becomes one group if it is entirely within the radius and
    is otherwise split into octants, so only cells on the search boundary are subdivided. No group
    is wider than the radius, so its sites are also within the radius of each other.
    """
    chord_radius = chord_length(radius_m)
    # Cells are slightly wider than the search diameter, so a search spans at most two per axis.
    cell_size = 2.001 * chord_radius
    corner_cell = {f"cell_{axis}": floor(col(axis) / cell_size - 0.5) for axis in _AXES}
    query_sites = sites.withColumns(corner_cell).select(
        "site", struct(*_AXES).alias("at"), *_CELL_COLUMNS
    )
    candidates = sites.selectExpr("site AS other", *_AXES, *sum_columns)

    def is_within_radius(offset_template: str) -> Column:
        """Check that an offset is no longer than the radius. ``{0}`` is the axis placeholder."""
        return (
            expr(
                " + ".join(f"pow({offset_template.format(axis)}, 2)" for axis in _AXES)
            )
            <= chord_radius**2
        )

    is_neighbour = is_within_radius("at.{0} - {0}")
    intersects_bbox = is_within_radius(
        "greatest(low.{0} - at.{0}, at.{0} - high.{0}, 0)"
    )
    diagonal_within_radius = is_within_radius("high.{0} - low.{0}")
    matches_whole_cell = (
        is_within_radius("greatest(at.{0} - low.{0}, high.{0} - at.{0})")
        & diagonal_within_radius
    )

    matches = []
    while True:
        query_sites = _explode_to_adjacent_cells(query_sites)
        candidates = candidates.withColumns(
            {f"cell_{axis}": floor(col(axis) / cell_size) for axis in _AXES}
        )
        dense_cells = materialize(_find_dense_cells(candidates, sum_columns))
        matches.append(
            query_sites.join(
                candidates.join(dense_cells, _CELL_COLUMNS, "left_anti"), _CELL_COLUMNS
            ).filter(is_neighbour)
        )
        if dense_cells.isEmpty():
            break
        intersecting_cells = materialize(
            query_sites.join(dense_cells, _CELL_COLUMNS).filter(intersects_bbox)
        )
        matches.append(intersecting_cells.filter(matches_whole_cell))
        cells_to_split = intersecting_cells.filter(~matches_whole_cell)
        candidates = materialize(
            candidates.join(
                cells_to_split.select(_CELL_COLUMNS).distinct(),
                _CELL_COLUMNS,
                "left_semi",
            )
        )
        query_sites = cells_to_split.selectExpr(
            "site", "at", *(f"2 * {name} AS {name}" for name in _CELL_COLUMNS)
        )
        # These rows fan out in the next joins, so their size underestimates the parallelism needed.
        query_sites = query_sites.repartition(
            shuffle_partitions(sites.sparkSession), "site"
        )
        cell_size /= 2
    return reduce(
        DataFrame.union, (df.select("site", "other", *sum_columns) for df in matches)
    )


def _explode_to_adjacent_cells(query_sites: DataFrame) -> DataFrame:
    """Explode each row into the 2x2x2 block of cells starting at its current cell."""
    offsets = explode(
        lit([list(offset) for offset in product((0, 1), repeat=len(_AXES))])
    )
    shifted_columns = {
        name: col(name) + col("step")[i] for i, name in enumerate(_CELL_COLUMNS)
    }
    return (
        query_sites.withColumn("step", offsets)
        .withColumns(shifted_columns)
        .drop("step")
    )


def _find_dense_cells(candidates: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    cells = candidates.groupBy(_CELL_COLUMNS).agg(
        count("*").alias("sites"),
        F.min("other").alias("other"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return cells.filter(col("sites") > _SPARSE_CELL_SITES)
