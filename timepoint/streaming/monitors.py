"""Real-time operations monitoring jobs that revise their output for late or out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct, window
from pyspark.sql.streaming import StreamingQuery

from timepoint.execution import materialize
from timepoint.functions.clock import utc_date
from timepoint.functions.delays import is_delayed
from timepoint.operators.quality import (
    END_OFFSET_HOURS,
    LOOKBACK_HOURS,
    within_lookback,
)
from timepoint.operators.reports import route_health
from timepoint.operators.runs import delay_jumps
from timepoint.operators.service import (
    SPELL_GAP_SECS,
    build_partial_spells,
    merge_spells,
)
from timepoint.operators.statistics import delayed_pct, summarize
from timepoint.schemas import REPORT_ORDER, RUN_KEY, RUN_ORDER
from timepoint.sources.published import Batch
from timepoint.sources.store import Store
from timepoint.sources.tables import read_table
from timepoint.streaming.stream import Stream


def keep_route_health(
    stream: Stream, store: Store, dimensions_dir: str
) -> StreamingQuery:
    """Upsert scores into ``route_health``. The streaming state is one statistics row per route."""

    def write_batch(route_stats: DataFrame, batch: Batch) -> None:
        scores = route_health(
            route_stats, read_table(store.spark, dimensions_dir, "routes")
        )
        store.table("route_health").update(
            scores, _replace, scores.select("route_id"), batch
        )

    return stream.start_aggregate(summarize(stream.read(), "route_id"), write_batch)


def raise_route_alerts(
    stream: Stream, store: Store, more_than: int = 10
) -> StreamingQuery:
    """Maintain ``route_alerts`` with the windows in which most of a route's arrivals were delayed.

    Windows are one hour long and slide every 15 minutes. An alert is retracted if later rows
    invalidate it. Files are expected in ``loaded_at`` order.
    """
    arrivals = stream.read()
    watermark_delay = f"{LOOKBACK_HOURS + END_OFFSET_HOURS} hours"
    # Spark uses the minimum of the two watermarks. The load-time branch adds no rows: it only stops
    # a row scheduled far in the future from closing windows that are still within the lookback.
    load_time_watermark_df = (
        arrivals.withColumn("scheduled_time", col("loaded_at"))
        .withWatermark("scheduled_time", watermark_delay)
        .filter(isnull("scheduled_time"))
    )
    windowed_counts = (
        arrivals.filter(within_lookback())
        .withWatermark("scheduled_time", watermark_delay)
        .unionByName(load_time_watermark_df)
        .groupBy(window("scheduled_time", "60 minutes", "15 minutes"), "route_id")
        .agg(
            count("*").alias("total_arrivals"),
            count_if(is_delayed()).alias("delayed_count"),
        )
        .selectExpr(
            "window.start AS span_start", "route_id", "total_arrivals", "delayed_count"
        )
    )
    alerts_table = store.table("route_alerts", "span_date")
    should_alert = expr(
        f"total_arrivals > {more_than:d} AND 2 * delayed_count > total_arrivals"
    )

    def write_batch(updated_windows: DataFrame, batch: Batch) -> None:
        updated_windows = updated_windows.withColumns(
            {"delay_pct": delayed_pct(), "span_date": utc_date("span_start")}
        )
        keys = updated_windows.select("span_date", "span_start", "route_id")
        alerts_table.update(updated_windows.filter(should_alert), _replace, keys, batch)

    return stream.start_aggregate(windowed_counts, write_batch)


def keep_trip_board(stream: Stream, store: Store) -> StreamingQuery:
    """Maintain ``trip_board`` with the latest report for each run's furthest observed stop."""
    status_columns = (
        "scheduled_time",
        *REPORT_ORDER,
        "route_id",
        "stop_id",
        "delay_seconds",
        "is_delayed",
    )

    def merge_run_status(stored: DataFrame, new: DataFrame) -> DataFrame:
        return (
            stored.unionByName(new)
            .groupBy(*RUN_KEY)
            .agg(
                F.max(struct(*status_columns)).alias("current"),
                F.sum("reports").alias("reports"),
                F.max("peak_delay").alias("peak_delay"),
            )
            .select(*RUN_KEY, "current.*", "reports", "peak_delay")
        )

    observed_arrivals = (
        stream.read()
        .dropna(subset="delay_seconds")
        .withColumn("is_delayed", is_delayed())
        .selectExpr(
            *RUN_KEY, *status_columns, "1L AS reports", "delay_seconds AS peak_delay"
        )
    )
    table = store.table("trip_board", "service_date")

    def write_batch(reports: DataFrame, batch: Batch) -> None:
        table.update(reports, merge_run_status, reports.select(*RUN_KEY), batch)

    return stream.start(observed_arrivals, write_batch)


def track_delay_spells(stream: Stream, store: Store) -> StreamingQuery:
    """Maintain ``delay_spells`` by sessionizing the delayed arrivals at each stop.

    Spark's session windows would not emit spells that are still open, so each micro-batch is merged
    with the stored spells within the session gap instead. Single-arrival spells are also stored,
    since later arrivals may extend them.
    """
    table = store.table("delay_spells", "end_date")
    gap = f"INTERVAL {SPELL_GAP_SECS} SECONDS"
    partition_columns = {"end_date": utc_date("spell_end")}

    def merge_with_stored(stored: DataFrame, partial_spells: DataFrame) -> DataFrame:
        return merge_spells(stored.union(partial_spells)).withColumns(partition_columns)

    def write_batch(arrivals: DataFrame, batch: Batch) -> None:
        partial_spells = materialize(
            build_partial_spells(arrivals).withColumns(partition_columns)
        )
        merge_ranges = partial_spells.selectExpr(
            "stop_id AS stop",
            f"spell_start - {gap} AS since",
            f"spell_end + {gap} AS until",
        )
        min_date = merge_ranges.agg(utc_date("min(since)").cast("string")).first()[0]
        partitions = {day for day in table.partitions() if min_date and day >= min_date}
        overlaps_range = expr(
            "stop_id = stop AND spell_end >= since AND spell_start <= until"
        )
        table.update(
            partial_spells,
            merge_with_stored,
            merge_ranges,
            batch,
            overlaps_range,
            partitions,
        )

    delayed_df = stream.read().filter(within_lookback() & is_delayed())
    return stream.start(
        delayed_df.select("stop_id", "scheduled_time", "delay_seconds"), write_batch
    )


def track_delay_jumps(stream: Stream, store: Store) -> StreamingQuery:
    """Maintain ``delay_jumps`` with stop-to-stop segments where delay rose by over five minutes.

    A late-arriving row can fall between any two existing rows, so all calls are stored in
    ``run_calls`` and jumps are recomputed for every run affected by a micro-batch.
    """
    calls_table = store.table("run_calls", "service_date")
    jumps_table = store.table("delay_jumps", "service_date")

    def write_batch(new_calls: DataFrame, batch: Batch) -> None:
        calls_table.append(calls_table.gathered(new_calls), batch)
        run_keys = materialize(new_calls.select(*RUN_KEY).distinct())
        partitions = calls_table.partitions_in(run_keys)
        jumps = delay_jumps(
            materialize(
                calls_table.read(partitions).join(run_keys, list(RUN_KEY), "left_semi")
            )
        )
        jumps_table.update(jumps, _replace, run_keys, batch, partitions=partitions)

    source_df = stream.read().select(*RUN_KEY, *RUN_ORDER, "stop_id", "delay_seconds")
    return stream.start(source_df, write_batch)


def _replace(_stored: DataFrame, new: DataFrame) -> DataFrame:
    return new
