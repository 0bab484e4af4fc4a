"""Stop network queries: connectivity, centrality, proximity and travel times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.clock import utc
from timepoint.operators import network, spatial
from timepoint.sources.tables import read_tables


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's connected components to identify isolated areas and unserved stops."""
    return network.stop_components(
        *read_tables(spark, data_dir, "bus_arrivals", "stops")
    )


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's centrality in the bus network alongside its delay metrics."""
    return network.stop_importance(
        *read_tables(spark, data_dir, "bus_arrivals", "stops")
    )


def hub_travel_times(
    spark: SparkSession, data_dir: str, origin: str = "S1"
) -> DataFrame:
    """Compute the shortest scheduled and observed in-vehicle times from the hub to each stop."""
    return network.travel_times(
        *read_tables(spark, data_dir, "bus_arrivals", "stops"), origin
    )


def earliest_arrival_from_hub(
    spark: SparkSession,
    data_dir: str,
    origin: str = "S1",
    start_time: datetime = utc("2024-01-08 07:00"),
) -> DataFrame:
    """Compute the earliest arrival at each stop from the hub, using observed times."""
    arrivals, stops = read_tables(spark, data_dir, "bus_arrivals", "stops")
    return network.earliest_arrivals(arrivals, stops, origin, start_time)


def stop_neighbourhood_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stop's delay with that of stops within walking distance.

    This distinguishes stop-specific problems from area-wide congestion.
    """
    return spatial.neighbourhood_delays(
        *read_tables(spark, data_dir, "bus_arrivals", "stops")
    )


def delay_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring stops with high delays into hotspots."""
    return spatial.hotspot_clusters(
        *read_tables(spark, data_dir, "bus_arrivals", "stops")
    )
