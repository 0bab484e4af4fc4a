"""Validation rules that determine which feed lines are loaded into the stored tables.

Each validator takes raw text lines and returns all of them with cleaned, typed columns, the
original fields in the ``raw`` struct, and a rejection ``reason`` that is null for valid lines.
Input with a ``folder`` column comes from multiple feeds, and its IDs are scoped to each folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, struct, when

from timepoint.execution import materialize
from timepoint.functions.text import (
    parse_service_time,
    parse_coordinate,
    parse_integer,
    parse_stop_sequence,
    strip,
    service_time_to_timestamp,
)
from timepoint.operators.keys import first_per_key, flag_key_exists
from timepoint.schemas import (
    CALENDAR,
    ROUTES,
    STOP_TIMES,
    STOPS,
    TRIPS,
    WEEKDAYS,
    FeedFile,
)


@dataclass(frozen=True)
class ValidatedLines:
    """All lines of one feed file type, each with its validation result."""

    feed_file: FeedFile
    lines: DataFrame

    def stored(self) -> ValidatedLines:
        """Materialize the validation results for reuse. Only invalid lines retain ``raw``."""
        raw_if_invalid = when(isnotnull("reason"), col("raw"))
        return ValidatedLines(
            self.feed_file, materialize(self.lines.withColumn("raw", raw_if_invalid))
        )

    def accepted(self) -> DataFrame:
        """Return the valid lines, including their ``line_no``."""
        return self.lines.filter("reason IS NULL").drop("reason", "raw")

    def rejected(self) -> DataFrame:
        """Return the raw fields of each invalid line, with the first rule it failed."""
        invalid_lines = self.lines.filter("reason IS NOT NULL")
        return invalid_lines.select(
            *_scope_columns(self.lines), "line_no", "reason", "raw.*"
        )

    def kept(self) -> DataFrame:
        """Deduplicate a dimension, keeping the first valid line per key in file order."""
        scope_columns = _scope_columns(self.lines)
        deduplicated = first_per_key(
            self.accepted(), [*scope_columns, self.feed_file.key], ["line_no"]
        )
        return deduplicated.select(*scope_columns, *self.feed_file.columns)

    def dropped(self) -> DataFrame:
        """Return a dimension's dropped lines, with the line number retained for their key, if any.

        A valid line with a duplicate key is a ``repeated_line`` if its values match the retained
        line, and a ``conflicting_line`` otherwise.
        """
        key_columns = [*_scope_columns(self.lines), self.feed_file.key]
        lines = self.lines.withColumn("content", struct(*self.feed_file.columns))
        first_valid = F.min(struct("line_no", "content")).alias("kept")
        retained_lines = materialize(
            lines.filter("reason IS NULL").groupBy(key_columns).agg(first_valid)
        )
        duplicate_reason = expr(
            "IF(content = kept.content, 'repeated_line', 'conflicting_line')"
        )
        return (
            lines.join(retained_lines, key_columns, "left")
            .filter("NOT line_no <=> kept.line_no")
            .select(
                "line_no",
                *key_columns,
                coalesce("reason", duplicate_reason).alias("reason"),
                col("kept.line_no").alias("kept_line_no"),
            )
        )


def check_routes(lines: DataFrame) -> ValidatedLines:
    """Validate that each route has an integer ``route_type``."""
    routes = _clean_fields(lines, ROUTES, {"route_type": parse_integer("route_type")})
    return _apply_validation_rules(
        routes, ROUTES, {"bad_route_type": isnull("route_type")}
    )


def check_stops(lines: DataFrame) -> ValidatedLines:
    """Validate stop coordinates, which are optional but must be numeric when present."""
    coordinate_columns = ("stop_lat", "stop_lon")
    stops = _clean_fields(
        lines, STOPS, {name: parse_coordinate(name) for name in coordinate_columns}
    )
    is_malformed = reduce(
        or_,
        (expr(f"raw.{name} != '' AND {name} IS NULL") for name in coordinate_columns),
    )
    return _apply_validation_rules(
        stops, STOPS, {"bad_coordinate": is_malformed}, may_be_null=coordinate_columns
    )


def validate_trips(lines: DataFrame, routes: DataFrame) -> ValidatedLines:
    """Validate that each trip references a route in ``routes``."""
    trips = _clean_fields(lines, TRIPS, {})
    trips = flag_key_exists(
        trips, routes, [*_scope_columns(lines), "route_id"], "known_route"
    )
    return _apply_validation_rules(trips, TRIPS, {"unknown_route": ~col("known_route")})


def check_calendar(lines: DataFrame) -> ValidatedLines:
    """Validate that every weekday flag is an integer. Dates remain unvalidated strings."""
    services = _clean_fields(
        lines, CALENDAR, {day: parse_integer(day) for day in WEEKDAYS}
    )
    return _apply_validation_rules(
        services, CALENDAR, {"bad_day_flag": reduce(or_, map(isnull, WEEKDAYS))}
    )


def validate_dimension(
    feed_file: FeedFile, lines: DataFrame, routes: DataFrame | None = None
) -> ValidatedLines:
    """Run the validator for one of the four dimensions. ``routes`` is required only for trips."""
    if feed_file == TRIPS:
        return validate_trips(lines, routes)
    return {ROUTES: check_routes, STOPS: check_stops, CALENDAR: check_calendar}[
        feed_file
    ](lines)


def validate_stop_times(
    lines: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    service_date: Column | None = None,
) -> ValidatedLines:
    """Validate that each timetable line has a known trip, a known stop and a parseable arrival time.

    Adds the trip's ``route_id`` and ``service_id``, and converts both times to seconds after
    midnight. If ``service_date`` is given, the arrival must also be a valid timestamp for that date.
    """
    scope_columns = _scope_columns(lines)
    conversions = {
        "arrival_time": parse_service_time("arrival_time"),
        "departure_time": parse_service_time("departure_time"),
        "stop_sequence": parse_stop_sequence("stop_sequence"),
    }
    trip_columns = ("route_id", "service_id")
    calls = _clean_fields(lines, STOP_TIMES, conversions).join(
        trips.select(*scope_columns, "trip_id", *trip_columns),
        [*scope_columns, "trip_id"],
        "left",
    )
    calls = flag_key_exists(calls, stops, [*scope_columns, "stop_id"], "known_stop")
    arrival_time = col("arrival_time")
    if service_date is not None:
        arrival_time = service_time_to_timestamp(service_date, arrival_time)
    rejection_rules = {
        "unknown_trip": isnull("route_id"),
        "unknown_stop": ~col("known_stop"),
        "bad_arrival_time": arrival_time.isNull(),
    }
    return _apply_validation_rules(
        calls, STOP_TIMES, rejection_rules, added=trip_columns
    )


def _scope_columns(lines: DataFrame) -> list[str]:
    return ["folder"] if "folder" in lines.columns else []


def _clean_fields(
    lines: DataFrame, feed_file: FeedFile, conversions: Mapping[str, Column]
) -> DataFrame:
    """Apply ``conversions``, trim the remaining fields and preserve the originals in ``raw``."""
    trimmed_fields = {
        name: strip(name) for name in feed_file.columns if name not in conversions
    }
    return lines.withColumns(
        {"raw": struct(*feed_file.columns), **trimmed_fields, **conversions}
    )


def _apply_validation_rules(
    cleaned_lines: DataFrame,
    feed_file: FeedFile,
    rejection_rules: Mapping[str, Column],
    may_be_null: tuple[str, ...] = (),
    added: tuple[str, ...] = (),
) -> ValidatedLines:
    required_fields = (
        f"raw.{name}" for name in feed_file.columns if name not in may_be_null
    )
    reason = when(reduce(or_, map(isnull, required_fields)), "short_line")
    for name, condition in rejection_rules.items():
        reason = reason.when(condition, name)
    columns = (
        *_scope_columns(cleaned_lines),
        "line_no",
        *feed_file.columns,
        *added,
        "raw",
    )
    return ValidatedLines(
        feed_file, cleaned_lines.select(*columns, reason.alias("reason"))
    )
