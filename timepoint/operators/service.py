"""Service reliability metrics: missed trips, headway regularity and missed connections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from timepoint.execution import (
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
)
from timepoint.functions.clock import (
    HOUR_SECS,
    MICROS_PER_SECOND,
    seconds_between,
    time_bucket,
)
from timepoint.functions.delays import is_delayed
from timepoint.functions.rounding import percent, rounded_ratio, widen_to_decimal
from timepoint.operators.keys import flag_key_exists, last_per_key
from timepoint.operators.ordered import OrderedGroups
from timepoint.operators.timetable import dates_between, expand_to_service_dates
from timepoint.schemas import EVENT_KEY, RUN_KEY

SPELL_GAP_SECS = 30 * 60

# Period length used to partition each stop's timeline, and the target number of calls per sort task.
_PERIOD_SECS = 4 * HOUR_SECS
_CALLS_PER_TASK = 500_000


def missed_trips(
    arrivals: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compare planned trips with trips that reported at least one arrival, per route and date."""
    planned_trips = expand_to_service_dates(
        trips, calendar, dates_between(start_date, end_date)
    )
    in_date_range = col("service_date").between(start_date, end_date)
    observed_trips = arrivals.filter(in_date_range).select(*RUN_KEY).distinct()
    daily_counts = (
        flag_key_exists(planned_trips, observed_trips, RUN_KEY, "observed")
        .groupBy("service_date", "route_id")
        .agg(
            count("*").alias("planned_trips"),
            count_if("observed").alias("observed_trips"),
        )
    )
    return daily_counts.withColumns(
        {
            "missed_trips": F.expr("planned_trips - observed_trips"),
            "delivered_pct": percent("observed_trips", "planned_trips"),
        }
    )


def headway_bunching(arrivals: DataFrame, trips: DataFrame) -> DataFrame:
    """Measure headway regularity at each stop between buses of the same route and direction.

    Two buses are bunched if their actual headway is less than a quarter of the planned headway.
    A negative headway means the second bus has overtaken the first.
    """
    stop_groups, calls = _group_calls_by_stop(arrivals, trips)
    headways = (
        stop_groups.previous(
            calls, "ahead", ("trip_id", "scheduled_time", "delay_seconds")
        )
        .withColumn(
            "planned", seconds_between("ahead.scheduled_time", "scheduled_time")
        )
        .withColumn("deviation", F.expr("BIGINT(delay_seconds) - ahead.delay_seconds"))
        .filter("ahead.trip_id != trip_id AND planned > 0")
    )
    actual_headway = col("planned") + col("deviation")
    return headways.groupBy("route_id", "stop_id").agg(
        count("*").alias("headways"),
        count_if(4 * actual_headway < col("planned")).alias("bunched"),
        count_if(actual_headway < 0).alias("overtaken"),
        rounded_ratio("sum(planned)", "count(*)").alias("avg_planned_secs"),
        rounded_ratio("sum(abs(deviation))", "count(*)").alias(
            "avg_abs_deviation_secs"
        ),
    )


def excess_wait_time(
    arrivals: DataFrame, trips: DataFrame, max_headway_secs: int = 3600
) -> DataFrame:
    """Compute actual minus planned mean wait time per route and stop.

    For riders arriving at random, the mean wait is ``sum(headway^2) / (2 * sum(headway))``.
    A planned headway above ``max_headway_secs`` starts a new service period and is excluded.
    Within a period, actual headways are measured in order of actual arrival time.
    """
    stop_groups, calls = _group_calls_by_stop(arrivals, trips)
    planned_headway = seconds_between("ahead.scheduled_time", "scheduled_time")
    actual_micros = (
        unix_micros("scheduled_time")
        + col("delay_seconds").cast("bigint") * MICROS_PER_SECOND
    )
    calls = stop_groups.previous(calls, "ahead", ["scheduled_time"])
    calls = stop_groups.running_sum(
        calls, "period", when(planned_headway > max_headway_secs, 1).otherwise(0)
    ).select(
        *(*stop_groups.keys, "period", "arrival_id"),
        timestamp_micros(actual_micros).alias("came_at"),
        when(planned_headway <= max_headway_secs, planned_headway).alias("planned"),
    )
    calls = stop_groups.prepared(calls)
    by_actual_time = stop_groups.reordered(calls, ("period", "came_at", "arrival_id"))
    actual_headway = when(
        F.expr("ahead.period = period"), seconds_between("ahead.came_at", "came_at")
    )
    wait_aggregates = (
        rounded_ratio(
            f"sum({widen_to_decimal(kind)} * {kind})", f"2 * sum({kind})"
        ).alias(f"{kind}_wait_secs")
        for kind in ("planned", "actual")
    )
    return (
        by_actual_time.previous(calls, "ahead", ("period", "came_at"))
        .withColumn("actual", actual_headway)
        .groupBy("route_id", "stop_id")
        .agg(count("planned").alias("headways"), *wait_aggregates)
        .withColumn("excess_wait_secs", F.expr("actual_wait_secs - planned_wait_secs"))
        .dropna(subset="excess_wait_secs")
    )


def _group_calls_by_stop(
    arrivals: DataFrame, trips: DataFrame
) -> tuple[OrderedGroups, DataFrame]:
    """Return schedule-ordered groups per date, route, shape and stop, and deduplicated observed calls."""
    trip_shapes = trips.select("trip_id", "shape_id")
    observed_arrivals = arrivals.dropna(subset="delay_seconds").select(
        *EVENT_KEY, "arrival_id", "service_date", "route_id", "delay_seconds"
    )
    stop_groups = OrderedGroups.of(
        observed_arrivals.join(trip_shapes, "trip_id"),
        ("service_date", "route_id", "shape_id", "stop_id"),
        ("scheduled_time", "arrival_id"),
        coarser=observed_arrivals.select("service_date", "route_id", "stop_id"),
    )
    calls = last_per_key(observed_arrivals, EVENT_KEY, ["arrival_id"]).join(
        trip_shapes, "trip_id"
    )
    return stop_groups, stop_groups.prepared(calls)


def peak_buses(arrivals: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the planned and actual peak number of concurrent buses per agency and service date.

    A run is active from its first observed call to its last. A running sum over run start and
    end events gives the number of active buses without a self-join.
    """
    kinds = ("planned", "actual")
    fleet_keys = ("agency_id", "service_date")
    observed_arrivals = arrivals.dropna(subset="delay_seconds").select(
        *EVENT_KEY, "arrival_id", "service_date", "delay_seconds"
    )
    trip_agencies = trips.join(routes, "route_id").select("trip_id", "agency_id")
    boundary_events = (
        struct(
            lit(kind).alias("kind"),
            agg_func(kind).alias("moment"),
            lit(delta).alias("step"),
        )
        for kind in kinds
        for agg_func, delta in ((F.min, 1), (F.max, -1))
    )
    bus_count_deltas = materialize(
        last_per_key(observed_arrivals, EVENT_KEY, ["arrival_id"])
        .withColumn("planned", unix_micros("scheduled_time"))
        .withColumn(
            "actual", F.expr(f"planned + BIGINT(delay_seconds) * {MICROS_PER_SECOND}")
        )
        .groupBy(*RUN_KEY)
        .agg(
            array(*boundary_events).alias("ends"),
            *(
                F.expr(f"(max({kind}) - min({kind})) DIV {MICROS_PER_SECOND} AS {kind}")
                for kind in kinds
            ),
        )
        .join(trip_agencies, "trip_id")
        .select("*", inline("ends"))
        .groupBy(*fleet_keys, "kind", "moment")
        .agg(
            F.sum("step").alias("step"),
            F.expr("count_if(step = 1) AS runs"),
            F.expr(
                "sum(IF(kind = 'planned', planned, actual)) FILTER (WHERE step = 1) AS secs"
            ),
        )
    )
    timeline = OrderedGroups.of(bus_count_deltas, (*fleet_keys, "kind"), ["moment"])

    def build_peak_aggregates(kind: str) -> list[Column]:
        filter_clause = f"FILTER (WHERE kind = '{kind}' AND buses > 0)"
        first_peak_time = (
            f"timestamp_micros(min_by(moment, struct(-buses, moment)) {filter_clause})"
        )
        return [
            F.expr(f"nvl(max(buses) {filter_clause}, 0) AS {kind}_peak"),
            F.expr(f"{first_peak_time} AS {kind}_peak_time"),
        ]

    return (
        timeline.running_sum(bus_count_deltas, "buses", col("step"))
        .groupBy(*fleet_keys)
        .agg(
            F.expr("sum(runs) FILTER (WHERE kind = 'planned') AS runs"),
            *(aggregate for kind in kinds for aggregate in build_peak_aggregates(kind)),
            *(
                F.expr(f"sum(IF(kind = '{kind}', secs, 0)) AS {kind}_bus_secs")
                for kind in kinds
            ),
        )
    )


def missed_connections(
    arrivals: DataFrame, transfer_secs: int = 120, max_wait_secs: int = 900
) -> DataFrame:
    """Count planned transfers to another route per stop, and those missed because of delays.

    Each arrival connects to the first departure on another route scheduled between
    ``transfer_secs`` and ``max_wait_secs`` after it. To avoid a self-join, transfer-ready and
    departure events are sorted into one timeline per stop. The connection is the next departure
    or, if that is on the arrival's own route, the first later departure on a different route.

    Waits are capped at ``max_wait_secs``, so each timeline can be partitioned into periods with
    only boundary departures duplicated. This keeps the cost per call independent of stop volume.
    """
    observed_arrivals = arrivals.dropna(subset="delay_seconds").select(
        *EVENT_KEY, "arrival_id", "route_id", "departure_time", "delay_seconds"
    )
    latest_calls = last_per_key(observed_arrivals, EVENT_KEY, ["arrival_id"]).drop(
        "trip_id"
    )
    latest_calls, metrics = materialize_with_metrics(latest_calls, calls=count("*"))
    slack_micros = (max_wait_secs - transfer_secs) * MICROS_PER_SECOND
    calls = _explode_into_periods(latest_calls, transfer_secs, slack_micros)
    stop_groups = OrderedGroups.of(
        _build_stop_timeline(calls),
        ("stop_id", "period"),
        ("planned", "departs", "arrival_id"),
    )
    if stop_groups.cuts is None:
        # Repartition before exploding so that each call is shuffled as one row instead of two.
        num_partitions = max(
            shuffle_partitions(calls.sparkSession), metrics["calls"] // _CALLS_PER_TASK
        )
        calls = calls.repartition(num_partitions, *stop_groups.keys)
    timeline = _build_stop_timeline(calls)
    departure = when(col("departs"), struct("route_id", "planned", "actual"))
    timeline = stop_groups.nearest_after(timeline, "next", departure)
    next_if_other_route = when(col("next.route_id") != col("route_id"), col("next"))
    timeline = stop_groups.nearest_after(
        timeline, "after_change", when(col("departs"), next_if_other_route)
    )

    connections = (
        timeline.filter("NOT departs")
        .withColumn("onward", coalesce(next_if_other_route, "after_change"))
        .filter(col("onward.planned") - col("planned") <= slack_micros)
    )
    connection_counts = connections.groupBy("stop_id").agg(
        count("*").alias("connections"),
        count_if(col("actual") > col("onward.actual")).alias("missed"),
    )
    return connection_counts.withColumn("missed_pct", percent("missed", "connections"))


def _explode_into_periods(
    calls: DataFrame, transfer_secs: int, slack_micros: int
) -> DataFrame:
    """Explode each call into its transfer-ready period and the periods its departure can serve.

    ``ready`` is the earliest planned transfer time in microseconds, and is null in other periods.
    """
    period_micros = max(_PERIOD_SECS * MICROS_PER_SECOND, slack_micros)
    time_exprs = ("ready", "leaves", f"leaves - {slack_micros}")
    ready_period, *served_periods = (
        F.expr(f"BIGINT({expr}) DIV BIGINT({period_micros})") for expr in time_exprs
    )
    return (
        calls.select(
            *("stop_id", "route_id", "arrival_id", "delay_seconds"),
            (unix_micros("scheduled_time") + transfer_secs * MICROS_PER_SECOND).alias(
                "ready"
            ),
            unix_micros("departure_time").alias("leaves"),
        )
        .withColumn(
            "period", explode(array_distinct(array(ready_period, *served_periods)))
        )
        .dropna(subset="period")
        .withColumn("ready", when(col("period") == ready_period, col("ready")))
    )


def _build_stop_timeline(calls: DataFrame) -> DataFrame:
    """Explode each call into transfer-ready and departure events, with times in microseconds."""
    events = array(
        struct(col("ready").alias("planned"), lit(False).alias("departs")),
        struct(col("leaves").alias("planned"), lit(True).alias("departs")),
    )
    return (
        calls.select("*", inline(events))
        .drop("ready", "leaves")
        .dropna(subset="planned")
        .withColumn(
            "actual",
            col("planned") + col("delay_seconds").cast("bigint") * MICROS_PER_SECOND,
        )
    )


def build_partial_spells(
    arrivals: DataFrame, gap_secs: int = SPELL_GAP_SECS
) -> DataFrame:
    """Pre-aggregate delayed arrivals per stop into time buckets too short to span two spells."""
    bucket = time_bucket("scheduled_time", gap_secs).alias("bucket")
    partial_spells = (
        arrivals.filter(is_delayed())
        .groupBy("stop_id", bucket)
        .agg(
            F.min("scheduled_time").alias("spell_start"),
            F.max("scheduled_time").alias("spell_end"),
            count("*").alias("delayed_count"),
            F.sum("delay_seconds").alias("delay_sum"),
            F.max("delay_seconds").alias("peak_delay"),
        )
    )
    return partial_spells.drop("bucket")


def merge_spells(
    partial_spells: DataFrame, gap_secs: int = SPELL_GAP_SECS
) -> DataFrame:
    """Merge each stop's partial or complete spells that overlap or are at most ``gap_secs`` apart."""
    # With the default gap, a window has at most 48 partial spells per day, regardless of stop volume.
    stop_window = Window.partitionBy("stop_id").orderBy("spell_start")
    previous_max_end = F.max("spell_end").over(
        stop_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("spell_start") - unix_micros(previous_max_end)
    spells = (
        partial_spells.withColumn(
            "opens_spell", gap_micros > gap_secs * MICROS_PER_SECOND
        )
        .withColumn("spell", count_if("opens_spell").over(stop_window))
        .groupBy("stop_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("delayed_count").alias("delayed_count"),
            F.sum("delay_sum").alias("delay_sum"),
            F.max("peak_delay").alias("peak_delay"),
        )
    )
    return spells.drop("spell")
