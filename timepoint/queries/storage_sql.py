"""DuckDB reference queries for the expected contents of the stored arrival history."""

from timepoint.queries.common_sql import ARRIVALS, TOTALS

ARRIVALS_PER_DAY = f"""
SELECT scheduled_date, {TOTALS}, min(scheduled_time) AS first_scheduled,
       max(scheduled_time) AS last_scheduled
FROM {ARRIVALS} GROUP BY ALL
"""

LATEST_REPORTS = f"""
SELECT DISTINCT ON (trip_id, stop_id, scheduled_time)
       trip_id, stop_id, scheduled_time, arrival_id, route_id, delay_seconds, loaded_at
FROM {ARRIVALS} ORDER BY loaded_at DESC, arrival_id DESC
"""

ARRIVAL_LOOKUPS = f"""
WITH span AS (
    SELECT arrival_id, scheduled_time, route_id, trip_id, stop_id, delay_seconds FROM {ARRIVALS}
    WHERE scheduled_time >= '2024-01-08 06:00:00' AND scheduled_time < '2024-01-10 06:00:00'
)
SELECT 'route' AS access_path, * FROM span WHERE route_id = 'R1'
UNION ALL SELECT 'stop', * FROM span WHERE stop_id = 'S1'
UNION ALL SELECT 'trip', * FROM span WHERE trip_id = (SELECT min(trip_id) FROM span)
UNION ALL SELECT 'delayed', * FROM span WHERE delay_seconds > 300
"""

ROUTE_DAYS_AFTER_COMPACTION = f"""
SELECT scheduled_date, route_id, scheduled_date <= '2024-01-07' AS compacted, {TOTALS},
       max(scheduled_time) AS newest_scheduled
FROM {ARRIVALS} GROUP BY ALL
"""

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("routes", "stops", "trips", "service_calendar", "bus_arrivals")
)

_SYNCABLE_TRIP = "route_id IN (SELECT route_id FROM routes)"
_SYNCABLE_ARRIVAL = f"""{_SYNCABLE_TRIP} AND stop_id IN (SELECT stop_id FROM stops)
    AND trip_id IN (SELECT trip_id FROM trips WHERE {_SYNCABLE_TRIP})"""

SYNCED_ROWS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS source_rows,
               count(*) FILTER (fits AND early) AS inserted_first,
               count(*) FILTER (fits AND NOT early) AS inserted_second,
               count(*) FILTER (NOT fits) AS held_back, count(*) FILTER (fits) AS stored_rows
        FROM (SELECT {foreign_key_check} AS fits, {first_sync_filter} AS early FROM {source})"""
    for name, source, foreign_key_check, first_sync_filter in (
        ("routes", "routes", "true", "true"),
        ("stops", "stops", "true", "true"),
        ("trips", "trips", _SYNCABLE_TRIP, "true"),
        ("service_calendar", "service_calendar", "true", "true"),
        ("bus_arrivals", ARRIVALS, _SYNCABLE_ARRIVAL, "loaded_at < '2024-01-13'"),
    )
)

# Omits each partition's file size, which depends on the writer.
DAYS_AFTER_MAINTENANCE = f"""
SELECT scheduled_date, count(*) AS total_arrivals, sum(delay_seconds)::BIGINT AS delay_sum,
       CASE WHEN scheduled_date <= '2024-01-03' THEN max(appended_in)
            WHEN scheduled_date <= '2024-01-05' THEN greatest(max(appended_in), 2)
            WHEN scheduled_date <= '2024-01-07' THEN 3 END AS compacted_in_run,
       count(*) FILTER (appended_in <= refreshed_in) AS route_rollup_arrivals,
       route_rollup_arrivals AS stop_rollup_arrivals,
       route_rollup_arrivals AS system_rollup_arrivals, 0::BIGINT AS replaced_bytes
FROM (
    SELECT *,
           CASE WHEN loaded_at < '2024-01-11 12:30:00' THEN 1
                WHEN loaded_at < '2024-01-13 12:30:00' THEN 2 ELSE 3 END AS appended_in,
           CASE WHEN hour_bucket < '2024-01-10 13:00:00' THEN 1
                WHEN hour_bucket < '2024-01-12 13:00:00' THEN 2
                WHEN hour_bucket < '2024-01-15 11:00:00' THEN 3 END AS refreshed_in
    FROM {ARRIVALS}
) GROUP BY scheduled_date
"""
