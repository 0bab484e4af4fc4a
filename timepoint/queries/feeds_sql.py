"""DuckDB SQL reference implementations of the feed loaders.

Simulated delays and raw CSV file ingestion are tested separately.
"""

from timepoint.queries.common_sql import trimmed

_DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def _trim_columns(*columns: str) -> str:
    return ", ".join(f"{trimmed(column)} AS {column}" for column in columns)


def _parse_number(
    expr: str, pattern: str = "[+-]?[0-9]+", sql_type: str = "INT"
) -> str:
    cleaned = trimmed(expr)
    return f"if(regexp_full_match({cleaned}, '{pattern}'), try_cast({cleaned} AS {sql_type}), NULL)"


def _parse_coordinate(expr: str) -> str:
    return _parse_number(
        expr, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DECIMAL(10,6)"
    )


def _parse_clock_seconds(expr: str) -> str:
    hours, minutes, seconds = (
        _parse_number(f"string_split({expr}, ':')[{part}]", sql_type="HUGEINT")
        for part in (1, 2, 3)
    )
    return f"(3600 * {hours} + 60 * {minutes} + {seconds})"


def _parse_timestamp(time_expr: str, date_expr: str = "DATE '2024-01-15'") -> str:
    epoch_secs = f"epoch({date_expr})::BIGINT + {_parse_clock_seconds(time_expr)}"
    return f"""CASE WHEN {epoch_secs} BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp((({epoch_secs}) * 1000000)::BIGINT) END"""


def _deduplicate_lines(valid_sql: str, key: str) -> str:
    return f"SELECT DISTINCT ON ({key}) * EXCLUDE (line_no) FROM ({valid_sql}) ORDER BY line_no"


def service_days(first: str, last: str) -> str:
    """Build SQL for each service's active dates from ``first`` to ``last``, inclusive."""
    service_start, service_end = (
        f"CASE WHEN regexp_full_match({name}, '[0-9]{{8}}') THEN try_strptime({name}, '%Y%m%d') END"
        for name in ("start_date", "end_date")
    )
    return f"""(
        SELECT service_id, day::DATE AS service_date
        FROM (SELECT *,
                     unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS day
              FROM service_calendar)
        WHERE [{", ".join(_DAYS)}][isodow(day)] = 1 AND day BETWEEN {service_start} AND {service_end}
    )"""


_VALID_ROUTES = f"""
SELECT * FROM (
    SELECT line_no, {_trim_columns("route_id", "agency_id", "route_short_name", "route_long_name")},
           {_parse_number("route_type")} AS route_type
    FROM feed_routes
) WHERE COLUMNS(*) IS NOT NULL
"""

_VALID_STOPS = f"""
SELECT line_no, {_trim_columns("stop_id", "stop_code", "stop_name")},
       {_parse_coordinate("stop_lat")} AS stop_lat, {_parse_coordinate("stop_lon")} AS stop_lon,
       {_trim_columns("zone_id")}
FROM feed_stops AS line
WHERE line.stop_id || line.stop_code || line.stop_name || line.zone_id IS NOT NULL
  AND (coalesce(line.stop_lat, '') = '' OR {_parse_coordinate("line.stop_lat")} IS NOT NULL)
  AND (coalesce(line.stop_lon, '') = '' OR {_parse_coordinate("line.stop_lon")} IS NOT NULL)
"""

_COMPLETE_TRIPS = f"""
SELECT * FROM (SELECT line_no, {_trim_columns("trip_id", "route_id", "service_id", "shape_id")}
               FROM feed_trips)
WHERE trip_id || route_id || service_id || shape_id IS NOT NULL
"""

_VALID_TRIPS = (
    f"{_COMPLETE_TRIPS} AND route_id IN (SELECT route_id FROM ({_VALID_ROUTES}))"
)

_VALID_SERVICES = f"""
SELECT * FROM (
    SELECT line_no, {_trim_columns("service_id")},
           {", ".join(f"{_parse_number(day)} AS {day}" for day in _DAYS)},
           {_trim_columns("start_date", "end_date")}
    FROM feed_calendar
) WHERE COLUMNS(*) IS NOT NULL
"""

LOADED_ROUTES = _deduplicate_lines(_VALID_ROUTES, "route_id")
LOADED_STOPS = _deduplicate_lines(_VALID_STOPS, "stop_id")
LOADED_TRIPS = _deduplicate_lines(_VALID_TRIPS, "trip_id")
LOADED_CALENDAR = _deduplicate_lines(_VALID_SERVICES, "service_id")

_DIMENSIONS = (
    ("routes", "route_id", _VALID_ROUTES),
    ("stops", "stop_id", _VALID_STOPS),
    ("trips", "trip_id", _VALID_TRIPS),
    ("calendar", "service_id", _VALID_SERVICES),
)

DIMENSION_LOAD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM feed_{name}) AS lines_read,
               count(DISTINCT {key}) AS kept,
               (SELECT count(*) FROM feed_{name}) - count(*) AS rejected,
               count(*) - count(DISTINCT {key}) AS duplicates
        FROM ({valid_sql})""" for name, key, valid_sql in _DIMENSIONS
)

DROPPED_DIMENSION_LINES = " UNION ALL ".join(
    f"""(
    WITH valid AS (SELECT line_no, struct_pack(*COLUMNS(* EXCLUDE line_no)) AS said FROM ({valid_sql})),
    winners AS (SELECT DISTINCT ON (said.{key}) * FROM valid ORDER BY line_no)
    SELECT '{name}' AS table_name, line.line_no, entity_id,
           CASE WHEN list_count(needed) < len(needed) THEN 'short_line'
                WHEN valid.line_no IS NULL THEN '{reject_reason}'
                WHEN valid.said IS NOT DISTINCT FROM winners.said THEN 'repeated_line'
                ELSE 'conflicting_line' END AS reason,
           winners.line_no AS kept_line_no
    FROM (SELECT line_no, {trimmed(key)} AS entity_id,
                 [*COLUMNS(lambda c: c NOT IN ('line_no', 'stop_lat', 'stop_lon'))] AS needed
          FROM feed_{name}) AS line
    LEFT JOIN valid USING (line_no) LEFT JOIN winners ON winners.said.{key} = entity_id
    WHERE winners.line_no IS DISTINCT FROM line.line_no)"""
    for (name, key, valid_sql), reject_reason in zip(
        _DIMENSIONS,
        ("bad_route_type", "bad_coordinate", "unknown_route", "bad_day_flag"),
    )
)

_VALIDATED_LINES = f"""(
    SELECT line.*, trips.trip_id AS known_trip, stops.stop_id AS known_stop, route_id, service_id,
           {_parse_timestamp("arrival_time")} AS scheduled_time,
           CASE WHEN line.trip_id || arrival_time || departure_time || line.stop_id || stop_sequence
                     IS NULL THEN 'short_line'
                WHEN known_trip IS NULL THEN 'unknown_trip'
                WHEN known_stop IS NULL THEN 'unknown_stop'
                WHEN scheduled_time IS NULL THEN 'bad_arrival_time' END AS reason
    FROM feed_stop_times AS line
    LEFT JOIN trips ON trips.trip_id = {trimmed("line.trip_id")}
    LEFT JOIN stops ON stops.stop_id = {trimmed("line.stop_id")}
)"""

_STOP_SEQUENCE = f"coalesce({_parse_number('stop_sequence', '[0-9]+')}, 0)"

NORMALIZED_SCHEDULE = f"""
SELECT line_no, {_parse_timestamp("arrival_time")} AS scheduled_time,
       {_parse_timestamp("departure_time")} AS departure_time, {_STOP_SEQUENCE} AS stop_sequence
FROM feed_stop_times
"""

TIMETABLE_REJECTS = f"""
SELECT line_no, reason, trip_id, stop_id, arrival_time FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL
"""

PLANNED_CALLS = f"""
SELECT line_no, scheduled_time, known_trip AS trip_id, known_stop AS stop_id, route_id,
       {_STOP_SEQUENCE} AS stop_sequence, {_parse_timestamp("departure_time")} AS departure_time
FROM {_VALIDATED_LINES} WHERE reason IS NULL
"""

TIMETABLE_ORDER_VIOLATIONS = f"""
WITH calls AS (
    SELECT line_no, known_trip AS trip_id, {_parse_number("stop_sequence", "[0-9]+")} AS place,
           {_parse_clock_seconds("arrival_time")} AS arrives, {_parse_clock_seconds("departure_time")} AS departs
    FROM {_VALIDATED_LINES} WHERE reason IS NULL
)
SELECT line_no, trip_id, 'departs_before_arrival' AS problem FROM calls WHERE departs < arrives
UNION ALL
SELECT line_no, trip_id, 'repeated_position' FROM calls WHERE place IS NOT NULL
QUALIFY line_no > min(line_no) OVER (PARTITION BY trip_id, place)
UNION ALL
SELECT line_no, trip_id, 'arrives_before_previous_stop' FROM calls WHERE place IS NOT NULL
WINDOW trip AS (PARTITION BY trip_id ORDER BY place, line_no)
QUALIFY arrives < lag(coalesce(departs, arrives)) OVER trip
"""

FIRST_ACCEPTED_STOP_TIMES = f"""
SELECT line_no, row_number() OVER (ORDER BY line_no) AS load_position, trip_id, stop_id, route_id,
       scheduled_time
FROM ({PLANNED_CALLS}) QUALIFY load_position <= 500000
"""

WEEKLY_TIMETABLE = f"""
SELECT * FROM (
    SELECT service_date, line_no, known_trip AS trip_id, route_id, known_stop AS stop_id,
           {_parse_timestamp("arrival_time", "service_date")} AS scheduled_time
    FROM {_VALIDATED_LINES} JOIN {service_days("2024-01-15", "2024-01-21")} USING (service_id)
    WHERE reason IS NULL OR reason = 'bad_arrival_time'
) WHERE scheduled_time IS NOT NULL
"""

_NEW_TRIPS = f"""{_COMPLETE_TRIPS}
    AND route_id IN (SELECT route_id FROM routes) AND trip_id NOT IN (SELECT trip_id FROM trips)"""

MERGED_TRIPS = f"""
SELECT *, false AS inserted FROM trips
UNION ALL SELECT *, true FROM ({_deduplicate_lines(_NEW_TRIPS, "trip_id")})
"""

SIZES_AROUND_STOP_RELOAD = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, {after} AS rows_after FROM {name}"
    for name, after in (
        ("routes", "count(*)"),
        ("stops", f"(SELECT count(*) FROM ({LOADED_STOPS}))"),
        ("trips", "count(*)"),
        ("service_calendar", "count(*)"),
        ("bus_arrivals", "0"),
    )
)


def _release_diff_sql(table: str, key: str, release_sql: str, *attributes: str) -> str:
    diff_exprs = ", ".join(
        f"CASE WHEN kept.{column} IS DISTINCT FROM fed.{column} THEN '{column}' END"
        for column in attributes
    )
    return f"""
        SELECT *, (SELECT count(*) FROM bus_arrivals WHERE {key} = entity_id) AS arrivals FROM (
            SELECT '{table}' AS table_name, coalesce(kept.{key}, fed.{key}) AS entity_id,
                   CASE WHEN kept.{key} IS NULL THEN 'added' WHEN fed.{key} IS NULL THEN 'removed'
                        ELSE 'changed' END AS change_kind,
                   if(change_kind = 'changed', concat_ws(',', {diff_exprs}), '') AS changed_columns
            FROM {table} AS kept FULL JOIN ({release_sql}) AS fed ON kept.{key} = fed.{key}
        ) WHERE change_kind <> 'changed' OR changed_columns <> ''
    """


RELEASE_CHANGES = f"""
{_release_diff_sql("routes", "route_id", LOADED_ROUTES,
          "agency_id", "route_long_name", "route_short_name", "route_type")}
UNION ALL {_release_diff_sql("stops", "stop_id", LOADED_STOPS,
                    "stop_code", "stop_lat", "stop_lon", "stop_name", "zone_id")}
UNION ALL {_release_diff_sql("trips", "trip_id", LOADED_TRIPS, "route_id", "service_id", "shape_id")}
"""


def _id_changes_sql(table: str, key: str, release_sql: str, join_condition: str) -> str:
    return f"""(
    WITH loaded AS ({release_sql}),
    gone AS (FROM {table} ANTI JOIN loaded USING ({key})),
    new AS (FROM loaded ANTI JOIN {table} USING ({key})),
    pairs AS (
        SELECT g.{key} AS old_id, n.{key} AS new_id, count(*) OVER (PARTITION BY n.{key}) AS suitors
        FROM gone g LEFT JOIN new n ON {join_condition}
    ), judged AS (
        SELECT old_id, min(new_id) AS match,
               CASE WHEN count(new_id) = 0 THEN 'dropped'
                    WHEN sum(suitors) = 1 THEN 'renumbered' ELSE 'ambiguous' END AS status,
               (SELECT count(*) FROM bus_arrivals WHERE {key} = old_id) AS uses
        FROM pairs GROUP BY old_id
    )
    SELECT '{table}' AS table_name, old_id, status, if(status = 'renumbered', match, NULL) new_id,
           if(status = 'renumbered', uses, 0) AS arrivals_moved,
           if(status = 'renumbered', 0, uses) AS arrivals_left
    FROM judged
    )"""


_ROUTE_MATCH_CONDITION = """g.agency_id = n.agency_id AND g.route_short_name = n.route_short_name
    AND g.route_long_name = n.route_long_name"""
_STOP_MATCH_CONDITION = (
    "g.stop_code = n.stop_code AND (g.stop_code <> '' OR g.stop_name = n.stop_name)"
)

RENUMBERED_IDS = f"""
{_id_changes_sql("routes", "route_id", LOADED_ROUTES, _ROUTE_MATCH_CONDITION)}
UNION ALL {_id_changes_sql("stops", "stop_id", LOADED_STOPS, _STOP_MATCH_CONDITION)}
"""
