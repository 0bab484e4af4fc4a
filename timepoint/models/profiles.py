"""Cluster routes by their delay severity distribution rather than by mean delay alone."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_distinct, lit

from timepoint.execution import materialize
from timepoint.functions.delays import SEVERITY_LIMITS, WORST_SEVERITY, severity
from timepoint.sources.store import Store

_SEVERITY_LABELS = (*(label for label, _ in SEVERITY_LIMITS), WORST_SEVERITY)
SHARE_COLUMNS = tuple(
    f"{label.lower().replace(' ', '_')}_share" for label in _SEVERITY_LABELS
)
_ROUTES_PER_PARTITION = 250_000


def build_route_profiles(
    arrivals: DataFrame, routes: DataFrame, count_threshold: int = 10
) -> DataFrame:
    """Return severity shares for each route with more than ``count_threshold`` non-null delays."""
    shares = (
        avg((col("severity") == label).cast("int")).alias(name)
        for label, name in zip(_SEVERITY_LABELS, SHARE_COLUMNS)
    )
    return (
        arrivals.dropna(subset="delay_seconds")
        .withColumn("severity", severity())
        .groupBy("route_id")
        .agg(count("*").alias("delay_count"), *shares)
        .filter(col("delay_count") > count_threshold)
        .join(routes, "route_id", "left_semi")
    )


def cluster_routes(
    arrivals: DataFrame,
    routes: DataFrame,
    store: Store,
    num_clusters: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster route profiles with k-means; publish ``route_clusters`` and ``cluster_centres``."""
    profiles = materialize(build_route_profiles(arrivals, routes))
    assignments = store.table("route_clusters")
    assignments.replace(_assign_clusters(profiles, num_clusters, seed))
    centroids = (avg(name).alias(name) for name in SHARE_COLUMNS)
    store.table("cluster_centres").replace(
        assignments.read()
        .groupBy("cluster_no")
        .agg(count("*").alias("routes"), *centroids)
    )
    return assignments.read()


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a 1-based ``cluster_no``, capping the cluster count at the distinct profile count."""
    num_routes, num_distinct = profiles.agg(
        count("*"), count_distinct(*SHARE_COLUMNS)
    ).first()
    if min(num_clusters, num_distinct) < 2:
        return profiles.withColumn("cluster_no", lit(1))
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    vectors = (
        profiles.repartition(1 + num_routes // _ROUTES_PER_PARTITION, "route_id")
        .sortWithinPartitions("route_id")
        .withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    )
    model = KMeans(k=min(num_clusters, num_distinct), seed=seed, maxIter=100).fit(
        vectors
    )
    return model.transform(vectors).selectExpr(
        *profiles.columns, "prediction + 1 AS cluster_no"
    )
