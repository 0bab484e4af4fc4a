"""Explicit schemas for the stored tables and feed files. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# A run is one trip on one service date. Its rows are stop visits, sorted by RUN_ORDER.
RUN_KEY = ("service_date", "trip_id")
RUN_ORDER = ("scheduled_time", "stop_sequence", "arrival_id")

# An event is one scheduled stop visit. It may have several reports, sorted by REPORT_ORDER.
EVENT_KEY = ("trip_id", "stop_id", "scheduled_time")
REPORT_ORDER = ("loaded_at", "arrival_id")

# Parent tables are listed before the tables that reference them.
STORED_TABLES = {
    "routes": (
        "route_id STRING, agency_id STRING, route_short_name STRING, route_long_name STRING, "
        "route_type INT"
    ),
    "stops": (
        "stop_id STRING, stop_code STRING, stop_name STRING, stop_lat DECIMAL(10,6), "
        "stop_lon DECIMAL(10,6), zone_id STRING"
    ),
    "trips": "trip_id STRING, route_id STRING, service_id STRING, shape_id STRING",
    "service_calendar": (
        "service_id STRING, monday INT, tuesday INT, wednesday INT, thursday INT, friday INT, "
        "saturday INT, sunday INT, start_date STRING, end_date STRING"
    ),
    "bus_arrivals": (
        "arrival_id BIGINT, scheduled_time TIMESTAMP, actual_time TIMESTAMP, delay_seconds INT, "
        "trip_id STRING, stop_id STRING, route_id STRING, stop_sequence INT, "
        "departure_time TIMESTAMP, service_date DATE, loaded_at TIMESTAMP"
    ),
}

# The table that each foreign key references.
FOREIGN_KEYS = {
    "trips": {"route_id": "routes"},
    "bus_arrivals": {"trip_id": "trips", "stop_id": "stops", "route_id": "routes"},
}

# The tables that reference each dimension, directly or transitively, with child tables first.
DEPENDENT_TABLES = {
    "routes": ("bus_arrivals", "trips"),
    "stops": ("bus_arrivals",),
    "trips": ("bus_arrivals",),
    "service_calendar": (),
}


@dataclass(frozen=True)
class FeedFile:
    """Specification of one GTFS file in a timetable release.

    ``defaults`` holds the string values used for columns missing from the header; other optional
    columns default to an empty string. For a dimension, the first column is the primary key.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    defaults: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def file_name(self) -> str:
        return f"{self.name}.txt"

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def line_table(self) -> str:
        """Name of the table that holds this file's pre-parsed lines."""
        return f"feed_{self.name}"

    @property
    def line_schema(self) -> str:
        return ", ".join(
            ["line_no BIGINT", *(f"{column} STRING" for column in self.columns)]
        )


ROUTES = FeedFile(
    name="routes",
    table="routes",
    columns=(
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_type",
    ),
    required=("route_id",),
    defaults={"route_type": "3"},
)
STOPS = FeedFile(
    name="stops",
    table="stops",
    columns=("stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon", "zone_id"),
    required=("stop_id",),
)
TRIPS = FeedFile(
    name="trips",
    table="trips",
    columns=("trip_id", "route_id", "service_id", "shape_id"),
    required=("trip_id", "route_id"),
)
CALENDAR = FeedFile(
    name="calendar",
    table="service_calendar",
    columns=("service_id", *WEEKDAYS, "start_date", "end_date"),
    required=("service_id",),
    defaults=dict.fromkeys(WEEKDAYS, "0"),
)
STOP_TIMES = FeedFile(
    name="stop_times",
    table="bus_arrivals",
    columns=("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"),
    required=("trip_id", "stop_id", "arrival_time"),
    defaults={"stop_sequence": "0"},
)

DIMENSION_FILES = (ROUTES, STOPS, TRIPS, CALENDAR)
FEED_FILES = (*DIMENSION_FILES, STOP_TIMES)

TABLE_SCHEMAS = {
    **STORED_TABLES,
    **{feed_file.line_table: feed_file.line_schema for feed_file in FEED_FILES},
    "feed_files": "file_path STRING, file_text STRING",
    "operators": "agency_id STRING, agency_name STRING, agency_timezone STRING",
    "season_arrivals": STORED_TABLES["bus_arrivals"],
}
