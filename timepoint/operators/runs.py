"""Delay propagation within runs. A run is one trip on one service date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    struct,
    unix_micros,
    when,
)

from timepoint.execution import materialize_with_metrics
from timepoint.functions.delays import DELAYED_SECS, is_delayed
from timepoint.functions.rounding import rounded_ratio, widen_to_decimal
from timepoint.operators.ordered import OrderedGroups
from timepoint.schemas import RUN_KEY, RUN_ORDER

_DELAY_CHANGE = "BIGINT(delay_seconds) - previous.delay_seconds"


def build_hops(arrivals: DataFrame, *lag_columns: str) -> DataFrame:
    """Return the arrivals whose previous arrival in the same run was at a different stop.

    The ``previous`` struct holds that arrival's ``stop_id`` and ``lag_columns``.
    """
    run_groups = OrderedGroups.of(arrivals, RUN_KEY, RUN_ORDER)
    with_previous = run_groups.previous(arrivals, "previous", ("stop_id", *lag_columns))
    return with_previous.filter("previous.stop_id != stop_id").select(
        *arrivals.columns, "previous"
    )


def build_observed_hops(arrivals: DataFrame, *lag_columns: str) -> DataFrame:
    """Return the hops with a non-null delay at both stops, adding their ``delay_change``."""
    hops = build_hops(arrivals, "delay_seconds", *lag_columns)
    return hops.withColumn("delay_change", expr(_DELAY_CHANGE)).dropna(
        subset="delay_change"
    )


def trip_delay_propagation(
    arrivals: DataFrame, max_runs: int | None = None, more_than: int = 3
) -> DataFrame:
    """Return each arrival's change in delay, for runs with over ``more_than`` delayed arrivals.

    ``max_runs`` limits the result to the first such runs by date and trip, and sorts it for
    display. A single aggregation selects the runs and counts their rows, so arrivals from other
    runs are never sorted.
    """
    order_by = ("stop_sequence", "arrival_id")
    counts = count("*").alias("calls"), count_if(is_delayed()).alias("late_calls")
    delayed_runs = (
        arrivals.groupBy(*RUN_KEY).agg(*counts).filter(col("late_calls") > more_than)
    )
    if max_runs is not None:
        delayed_runs = delayed_runs.orderBy(*RUN_KEY).limit(max_runs)
    delayed_runs, metrics = materialize_with_metrics(
        delayed_runs, total=F.sum("calls"), largest=F.max("calls")
    )

    run_arrivals = arrivals.join(delayed_runs, list(RUN_KEY), "left_semi")
    run_groups = OrderedGroups.sized(
        run_arrivals, RUN_KEY, order_by, metrics["total"], metrics["largest"]
    )
    report = run_groups.previous(
        run_arrivals, "previous", ["delay_seconds"]
    ).selectExpr(
        "arrival_id",
        *RUN_KEY,
        "stop_sequence",
        "stop_id",
        "delay_seconds",
        "previous.delay_seconds AS prev_stop_delay",
        f"{_DELAY_CHANGE} AS delay_change",
    )
    return report if max_runs is None else report.orderBy(*RUN_KEY, *order_by)


def consecutive_late_stops(arrivals: DataFrame, more_than: int = 3) -> DataFrame:
    """Return streaks of over ``more_than`` consecutive delayed arrivals and their delay growth."""
    run_groups = OrderedGroups.of(arrivals, RUN_KEY, RUN_ORDER)
    # Gaps and islands: the running count of non-delayed arrivals is constant within a streak.
    with_streak_id = run_groups.running_sum(
        arrivals, "stretch", 1 - _indicator(is_delayed())
    )
    arrival_struct = struct(*RUN_ORDER, "stop_id", "delay_seconds")
    streaks = (
        with_streak_id.filter(is_delayed())
        .groupBy(*RUN_KEY, "stretch")
        .agg(
            F.min(arrival_struct).alias("opening"),
            F.max(arrival_struct).alias("closing"),
            count("*").alias("late_stops"),
            F.max("delay_seconds").alias("peak_delay"),
        )
    )
    return streaks.filter(col("late_stops") > more_than).selectExpr(
        "opening.arrival_id AS first_arrival_id",
        *RUN_KEY,
        "opening.stop_id AS first_stop_id",
        "closing.stop_id AS last_stop_id",
        "opening.scheduled_time AS start_time",
        "late_stops",
        "peak_delay",
        "BIGINT(closing.delay_seconds) - opening.delay_seconds AS delay_growth",
    )


def segment_delay_gain(arrivals: DataFrame, more_than: int = 5) -> DataFrame:
    """Aggregate the change in delay for each pair of consecutive stops."""
    segments = (
        build_observed_hops(arrivals)
        .groupBy(
            expr("previous.stop_id AS from_stop_id"), expr("stop_id AS to_stop_id")
        )
        .agg(
            count("*").alias("hops"),
            F.sum("delay_change").alias("total_gain_secs"),
            rounded_ratio("sum(delay_change)", "count(*)", 1).alias("avg_gain_secs"),
            F.max("delay_change").alias("max_gain_secs"),
            count_if(is_delayed() & ~is_delayed("previous.delay_seconds")).alias(
                "turned_late"
            ),
        )
    )
    return segments.filter(col("hops") > more_than)


def delay_jumps(arrivals: DataFrame, threshold_secs: int = DELAYED_SECS) -> DataFrame:
    """Return the hops where the delay increased by more than ``threshold_secs``."""
    jumps = build_observed_hops(arrivals).filter(col("delay_change") > threshold_secs)
    return jumps.selectExpr(
        "arrival_id",
        *RUN_KEY,
        "previous.stop_id AS from_stop_id",
        "stop_id AS to_stop_id",
        "scheduled_time",
        "delay_change",
    )


def trip_run_summary(arrivals: DataFrame) -> DataFrame:
    """Return one row per run with its first, last and peak delay, first late stop and outcome."""
    observation = when(
        col("delay_seconds").isNotNull(), struct(*RUN_ORDER, "delay_seconds")
    )
    run_stats = arrivals.groupBy(*RUN_KEY).agg(
        F.min(struct(*RUN_ORDER, "route_id")).alias("first_call"),
        F.min(observation).alias("first_observed"),
        F.max(observation).alias("last_observed"),
        F.min(when(is_delayed(), struct(*RUN_ORDER, "stop_id"))).alias("first_late"),
        count("*").alias("arrivals"),
        count_if(is_delayed()).alias("delayed_count"),
        F.max("delay_seconds").alias("peak_delay"),
    )
    summary = run_stats.selectExpr(
        *RUN_KEY,
        "first_call.route_id",
        "first_call.scheduled_time AS start_time",
        "arrivals",
        "delayed_count",
        "first_observed.delay_seconds AS first_delay",
        "last_observed.delay_seconds AS last_delay",
        "peak_delay",
        "first_late.stop_id AS first_late_stop_id",
    )
    outcome = (
        when(col("peak_delay").isNull(), "unobserved")
        .when(col("delayed_count") == 0, "never late")
        .when(~is_delayed("last_delay"), "recovered")
        .when(is_delayed("first_delay"), "started late")
        .otherwise("became late")
    )
    return summary.withColumn("outcome", outcome)


def fill_missing_delays(arrivals: DataFrame) -> DataFrame:
    """Return an imputed value for each null delay, using the nearest observations in its run.

    Delays between two observations are linearly interpolated by scheduled time. Delays at the
    start or end of a run are backward- or forward-filled.
    """
    rows = arrivals.withColumn("micros", unix_micros("scheduled_time"))
    observation = when(
        col("delay_seconds").isNotNull(), struct("micros", "delay_seconds")
    )
    run_groups = OrderedGroups.of(rows, RUN_KEY, RUN_ORDER)
    rows = run_groups.nearest_before(rows, "earlier", observation)
    rows = run_groups.nearest_after(rows, "later", observation)
    interpolated_delay = rounded_ratio(
        f"{widen_to_decimal('later.micros - micros')} * earlier.delay_seconds"
        f" + {widen_to_decimal('micros - earlier.micros')} * later.delay_seconds",
        "later.micros - earlier.micros",
    )
    filled_delay = coalesce(
        interpolated_delay.cast("int"), "earlier.delay_seconds", "later.delay_seconds"
    )
    has_earlier = col("earlier").isNotNull()
    has_later = col("later").isNotNull()
    fill_kind = (
        when(has_earlier & has_later, "between")
        .when(has_earlier, "from_earlier")
        .when(has_later, "from_later")
        .otherwise("none")
    )
    return rows.filter(col("delay_seconds").isNull()).select(
        "arrival_id",
        *RUN_KEY,
        filled_delay.alias("filled_delay"),
        fill_kind.alias("fill_kind"),
    )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
