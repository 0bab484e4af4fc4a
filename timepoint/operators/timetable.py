"""Transform timetable lines into dated calls and arrival events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

from timepoint.execution import materialize, shuffle_partitions
from timepoint.functions.delays import (
    DELAY_BANDS,
    DelayBand,
    is_delayed,
    modelled_delay,
)
from timepoint.functions.text import (
    parse_service_time,
    parse_compact_date,
    parse_stop_sequence,
    service_time_to_timestamp,
)
from timepoint.operators.ordered import OrderedGroups
from timepoint.schemas import WEEKDAYS

_LINES_PER_RANGE = 2**16


def normalize_schedule(lines: DataFrame, service_date: date) -> DataFrame:
    """Parse each line's stop sequence and convert its times to timestamps, or null if invalid."""
    date_literal = lit(service_date)
    return lines.select(
        "line_no",
        parse_service_time("arrival_time").alias("arrival_secs"),
        parse_service_time("departure_time").alias("departure_secs"),
        parse_stop_sequence("stop_sequence").alias("stop_sequence"),
    ).select(
        "line_no",
        service_time_to_timestamp(date_literal, col("arrival_secs")).alias(
            "scheduled_time"
        ),
        service_time_to_timestamp(date_literal, col("departure_secs")).alias(
            "departure_time"
        ),
        "stop_sequence",
    )


def build_calls_for_date(valid_lines: DataFrame, service_date: date) -> DataFrame:
    """Convert the times of valid timetable lines to timestamps for ``service_date``."""
    date_literal = lit(service_date)
    datetime_columns = {
        "service_date": date_literal,
        "scheduled_time": service_time_to_timestamp(date_literal, col("arrival_time")),
        "departure_time": service_time_to_timestamp(
            date_literal, col("departure_time")
        ),
    }
    return valid_lines.withColumns(datetime_columns).drop("arrival_time", "service_id")


def first_in_file_order(valid_lines: DataFrame, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` lines by ``line_no``, with a 1-based ``load_position``."""
    if max_rows < 0:
        raise ValueError(f"The number of rows must not be negative, but is {max_rows}")
    lines = materialize(_take_leading_lines(valid_lines, max_rows))
    row_count = lines.count()
    rows_per_slice = row_count / shuffle_partitions(lines.sparkSession)
    file_order = OrderedGroups.cut(lines, [], ["line_no"], row_count, rows_per_slice)
    numbered_lines = file_order.running_sum(lines, "load_position", lit(1))
    limited_lines = numbered_lines.filter(col("load_position") <= max_rows)
    return limited_lines.select(*valid_lines.columns, "load_position")


def _take_leading_lines(valid_lines: DataFrame, min_rows: int) -> DataFrame:
    """Take whole ``line_no`` ranges in order until they hold ``min_rows`` lines or none remain."""
    range_end = col("line_no").bitwiseOR(_LINES_PER_RANGE - 1).alias("range_end")
    range_counts = materialize(valid_lines.groupBy(range_end).count())
    range_counts = OrderedGroups.of(range_counts, [], ["range_end"]).running_sum(
        range_counts, "seen", col("count")
    )
    max_line_no = (
        range_counts.filter(col("seen") >= min_rows).agg(F.min("range_end")).first()[0]
    )
    return (
        valid_lines
        if max_line_no is None
        else valid_lines.filter(col("line_no") <= max_line_no)
    )


def simulate_arrivals(
    calls: DataFrame, seed: int, bands: Sequence[DelayBand] = DELAY_BANDS
) -> DataFrame:
    """Generate one arrival per dated call, with a delay sampled from ``bands``.

    ``arrival_id`` is set to ``line_no``, so it is unique within a feed, and ``loaded_at`` is set
    to the actual arrival time. The output is independent of wall-clock time and partitioning.
    """
    scope_columns = ["folder"] if "folder" in calls.columns else []
    delay = modelled_delay(seed, [*scope_columns, "service_date", "line_no"], bands)
    actual_time = timestamp_seconds(
        unix_seconds("scheduled_time") + col("delay_seconds")
    )
    return calls.withColumn("delay_seconds", delay).select(
        *scope_columns,
        "line_no",
        col("line_no").alias("arrival_id"),
        "scheduled_time",
        actual_time.alias("actual_time"),
        "delay_seconds",
        "trip_id",
        "stop_id",
        "route_id",
        "stop_sequence",
        "departure_time",
        is_delayed().alias("is_delayed"),
        "service_date",
        actual_time.alias("loaded_at"),
    )


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last date {end_date} lies before the first date {start_date}"
        )
    return [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]


def expand_to_service_dates(
    df: DataFrame, calendar: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Explode each row into one per ``service_date`` in ``dates`` on which its service is active.

    A service is active if its weekday flag is 1 and the date is between its start and end dates.
    """
    start_date = parse_compact_date("start_date")
    end_date = parse_compact_date("end_date")
    active_dates = F.filter(
        lit(list(dates)),
        lambda day: (get(array(*WEEKDAYS), weekday(day)) == 1)
        & day.between(start_date, end_date),
    )
    services = calendar.select("service_id", active_dates.alias("service_dates"))
    return (
        df.join(services, "service_id")
        .withColumn("service_date", explode("service_dates"))
        .drop("service_dates")
    )


def build_dated_timetable(
    valid_lines: DataFrame, calendar: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Expand each valid timetable line to one call per date in ``dates`` on which its trip runs."""
    calls = expand_to_service_dates(valid_lines, calendar, dates).select(
        "service_date",
        "line_no",
        "trip_id",
        "route_id",
        "stop_id",
        service_time_to_timestamp(col("service_date"), col("arrival_time")).alias(
            "scheduled_time"
        ),
    )
    return calls.dropna(subset="scheduled_time")
