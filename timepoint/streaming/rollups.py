"""Incrementally update the hourly rollups from a stream of arrivals."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from timepoint.execution import run_concurrently, materialize
from timepoint.functions.clock import HOUR_SECS, time_bucket
from timepoint.operators.keys import last_per_key
from timepoint.operators.quality import within_lookback
from timepoint.plans.history import add_derived_columns
from timepoint.plans.rollups import ROLLUP_KEYS, compute_rollup
from timepoint.sources.published import Batch
from timepoint.sources.store import DATE_COLUMN, Store
from timepoint.streaming.ingest import append_micro_batch
from timepoint.streaming.stream import Stream

# Maximum number of time range predicates pushed down to a history scan.
_MAX_TIME_RANGES = 32


def keep_rollups(stream: Stream, store: Store) -> StreamingQuery:
    """Store all arrivals and update the three rollups with those loaded within the lookback window.

    Groups affected by a micro-batch are recomputed from the history rather than incremented, so
    neither a retried batch nor an intervening refresh can double-count a row. Rows loaded after the
    lookback window stay in the history for a refresh to aggregate, and groups that a refresh has
    updated with such rows are left unchanged.

    Hours missing from a rollup are aggregated in full and appended, so most of a large batch needs
    no join. Only rows for hours already in the rollup are matched against stored groups.
    """

    def write_batch(arrivals: DataFrame, batch: Batch) -> None:
        enriched_df = add_derived_columns(arrivals)
        batch_hours = _collect_batch_hours(enriched_df)
        append_micro_batch(
            arrivals, store.arrivals(), batch, {day for _, day, _ in batch_hours}
        )
        hour_to_partition = {
            hour: day for hour, day, in_lookback in batch_hours if in_lookback
        }
        _recompute_rollups(
            store, _prepare_rollup_input(enriched_df), hour_to_partition, batch
        )

    return stream.start(stream.read(), write_batch)


def _recompute_rollups(
    store: Store,
    batch_df: DataFrame,
    hour_to_partition: Mapping[int, str],
    batch: Batch,
) -> None:
    """Recompute the groups in ``batch_df`` for each rollup that has not yet committed ``batch``.

    The rollups share one scan of the batch, and the system rollup is derived from the recomputed
    route aggregates. The stored route rollup cannot be used, as it may include late-arriving rows.
    """
    tables = {name: store.rollup(name) for name in ROLLUP_KEYS}
    tables = {
        name: table for name, table in tables.items() if not table.has_taken(batch)
    }
    if not tables:
        return
    partitions = set(hour_to_partition.values())
    file_snapshots = {
        name: table.data_files(partitions) for name, table in tables.items()
    }
    existing_hours_by_rollup = {
        name: hour_to_partition.keys()
        & _map_hours_to_partitions(table.read(partitions))
        for name, table in tables.items()
        if file_snapshots[name] and name != "system"
    }
    all_existing_hours = set().union(*existing_hours_by_rollup.values())
    ids = (
        materialize(
            _get_distinct_ids_by_hour(
                batch_df.filter(_build_hour_range_filter(all_existing_hours))
            )
        )
        if all_existing_hours
        else None
    )

    def aggregate_history(name: str, hours: Collection[int]) -> DataFrame:
        history_df = _prepare_rollup_input(
            store.arrivals().read({hour_to_partition[hour] for hour in hours})
        )
        return compute_rollup(history_df.filter(_build_hour_range_filter(hours)), name)

    route_aggregates = materialize(aggregate_history("route", hour_to_partition.keys()))

    def get_aggregates(name: str, hours: Collection[int]) -> DataFrame:
        return (
            route_aggregates.filter(_build_hour_bucket_filter(hours))
            if name == "route"
            else aggregate_history(name, hours)
        )

    def upsert_groups(name: str) -> None:
        table, [key] = tables[name], ROLLUP_KEYS[name]
        group = ["hour_bucket", key]
        existing_hours = existing_hours_by_rollup.get(name, set())
        missing_hours = hour_to_partition.keys() - existing_hours
        if missing_hours or not existing_hours:
            new_aggregates = table.gathered(get_aggregates(name, missing_hours))
            table.append(
                new_aggregates, None if existing_hours else batch, file_snapshots[name]
            )
        if existing_hours:
            affected_keys = ids.filter(
                (col("key") == key) & _build_hour_bucket_filter(existing_hours)
            )
            affected_keys = affected_keys.withColumnRenamed("id", key).select(
                DATE_COLUMN, *group
            )
            # Joining after the aggregation shuffles groups instead of raw arrivals. When few groups
            # are affected, Spark broadcasts their keys and pushes the join below the aggregation.
            aggregates = get_aggregates(name, existing_hours).join(
                affected_keys, group, "left_semi"
            )
            table.update(
                aggregates, partial(_merge_by_max_arrivals, group), affected_keys, batch
            )

    def overwrite_partitions(name: str) -> None:
        # With one row per hour, overwriting a date partition is cheaper than a row-level upsert.
        table = tables[name]
        aggregates = compute_rollup(route_aggregates, name)
        if file_snapshots[name]:
            aggregates = _merge_by_max_arrivals(
                ["hour_bucket"], table.read(partitions), aggregates
            )
        table.replace(
            table.gathered(aggregates),
            partitions,
            batch=batch,
            read_at=file_snapshots[name],
        )

    writers = {
        "route": upsert_groups,
        "stop": upsert_groups,
        "system": overwrite_partitions,
    }
    run_concurrently(store.spark, *(partial(writers[name], name) for name in tables))


def _merge_by_max_arrivals(
    group: Sequence[str], stored: DataFrame, new: DataFrame
) -> DataFrame:
    return last_per_key(stored.unionByName(new), group, ["total_arrivals"])


def _prepare_rollup_input(arrivals: DataFrame) -> DataFrame:
    in_lookback_df = arrivals.filter(within_lookback())
    return in_lookback_df.withColumn("hour_bucket", time_bucket("scheduled_time"))


def _collect_batch_hours(arrivals: DataFrame) -> list[Row]:
    """Collect the distinct (hour in epoch seconds, date partition, within-lookback flag) rows."""
    hour = time_bucket("scheduled_time").alias("hour")
    in_lookback = within_lookback().alias("in_time")
    hours = arrivals.select(hour, DATE_COLUMN, in_lookback).distinct()
    return hours.select(
        unix_seconds("hour"), col(DATE_COLUMN).cast("string"), "in_time"
    ).collect()


def _get_distinct_ids_by_hour(arrivals: DataFrame) -> DataFrame:
    """Unpivot each hour's distinct route and stop IDs into ``key`` (column name) and ``id``."""
    return arrivals.unpivot(
        [DATE_COLUMN, "hour_bucket"], ["route_id", "stop_id"], "key", "id"
    ).distinct()


def _map_hours_to_partitions(df: DataFrame) -> dict[int, str]:
    """Map each hour bucket in ``df``, in epoch seconds, to its date partition."""
    hours = df.select("hour_bucket", DATE_COLUMN).distinct()
    return dict(
        hours.select(
            unix_seconds("hour_bucket"), col(DATE_COLUMN).cast("string")
        ).collect()
    )


def _build_hour_range_filter(hours: Collection[int]) -> Column:
    """Build a filter for arrivals in ``hours``, with time ranges for Parquet predicate pushdown."""
    if not hours:
        return lit(False)
    chunk_size = len(hours) // _MAX_TIME_RANGES + 1
    epoch_ranges = (
        (chunk[0], chunk[-1] + HOUR_SECS)
        for chunk in batched(sorted(hours), chunk_size)
    )
    time_ranges = (map(timestamp_seconds, map(lit, bounds)) for bounds in epoch_ranges)
    in_ranges = reduce(
        or_, (col("scheduled_time").between(*bounds) for bounds in time_ranges)
    )
    return in_ranges & _build_hour_bucket_filter(hours)


def _build_hour_bucket_filter(hours: Collection[int]) -> Column:
    return unix_seconds("hour_bucket").isin(*hours)
