"""Migrate the arrival history to a release with renumbered route and stop IDs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr

from timepoint.execution import run_concurrently
from timepoint.plans.dimensions import load_dimension
from timepoint.plans.history import write_arrivals
from timepoint.schemas import ROUTES, STOPS, FeedFile
from timepoint.sources import files
from timepoint.sources.feed import Release
from timepoint.sources.store import Store
from timepoint.sources.tables import read_table

# Natural keys used to match a route or stop when its ID changes.
NATURAL_KEYS = {
    ROUTES: "struct(agency_id, route_short_name, route_long_name)",
    STOPS: "struct(stop_code, IF(stop_code = '', stop_name, '') AS stop_name)",
}


def detect_id_changes(
    feed_file: FeedFile, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return each ``old_id`` missing from the release, with its ``status`` and any ``new_id``.

    An ID is renumbered if its natural key maps one-to-one to a new ID, dropped if no new ID has
    that key, and ambiguous otherwise. Both sides are counted by natural key, which avoids a
    many-to-many join.
    """
    key = feed_file.key
    natural_key = f"{NATURAL_KEYS[feed_file]} AS identity"
    removed_ids = existing.join(incoming, key, "left_anti").selectExpr(
        natural_key, f"{key} AS old_id"
    )
    added_ids = incoming.join(existing, key, "left_anti").selectExpr(
        natural_key, f"{key} AS new_id"
    )
    matches = removed_ids.unionByName(added_ids, allowMissingColumns=True).groupBy(
        "identity"
    )
    matches = matches.agg(
        expr(
            "IF(count(old_id) = 1 AND count(new_id) = 1, min(new_id), NULL) AS new_id"
        ),
        expr("IF(count(new_id) = 0, 'dropped', 'ambiguous') AS otherwise"),
    )
    return removed_ids.join(matches, "identity").selectExpr(
        f"'{feed_file.table}' AS table_name",
        "old_id",
        "nvl2(new_id, 'renumbered', otherwise) AS status",
        "new_id",
    )


def migrate_history(tables_dir: str, release: Release, store: Store) -> DataFrame:
    """Write the release's routes and stops, ``id_changes``, and the history with remapped IDs.

    Returns the ID changes, with counts of the arrivals remapped from each old ID and of those
    still referencing it. Every table is fully overwritten, so an interrupted migration can be rerun.
    """
    spark = store.spark
    if files.qualify_path(spark, tables_dir) == files.qualify_path(spark, store.path):
        raise ValueError("The carried history needs another folder than the stored one")
    release.require(*NATURAL_KEYS)
    run_concurrently(
        spark,
        *(
            partial(load_dimension, feed_file, release, store)
            for feed_file in NATURAL_KEYS
        ),
    )
    change_dfs = (
        detect_id_changes(
            feed_file,
            read_table(spark, tables_dir, feed_file.table),
            store.table(feed_file.table).read(),
        )
        for feed_file in NATURAL_KEYS
    )
    store.table("id_changes").replace(reduce(DataFrame.union, change_dfs))
    changes = store.table("id_changes").read()

    migrated = arrivals = read_table(spark, tables_dir, "bus_arrivals")
    for feed_file in NATURAL_KEYS:
        id_mapping = changes.filter(col("table_name") == feed_file.table).dropna(
            subset="new_id"
        )
        id_mapping = id_mapping.selectExpr(f"old_id AS {feed_file.key}", "new_id")
        migrated = migrated.join(id_mapping, feed_file.key, "left")
        migrated = migrated.withColumn(
            feed_file.key, coalesce("new_id", feed_file.key)
        ).drop("new_id")
    write_arrivals(migrated.select(arrivals.columns), store.arrivals())

    change_counts = changes.join(
        _count_id_references(arrivals, "earlier"), ["table_name", "old_id"], "left"
    ).join(
        _count_id_references(store.arrivals().read(), "arrivals_left"),
        ["table_name", "old_id"],
        "left",
    )
    return change_counts.fillna(0).selectExpr(
        *changes.columns, "earlier - arrivals_left AS arrivals_moved", "arrivals_left"
    )


def _count_id_references(arrivals: DataFrame, count_column: str) -> DataFrame:
    ids = arrivals.selectExpr(
        "stack(2, 'routes', route_id, 'stops', stop_id) (table_name, old_id)"
    )
    return ids.groupBy("table_name", "old_id").agg(count("*").alias(count_column))
