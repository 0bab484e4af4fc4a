"""DuckDB reference queries for the expected final output of the streaming jobs."""

from timepoint.queries.common_sql import (
    ARRIVALS,
    DELAYED,
    DELAYED_PCT,
    HOPS,
    IN_LOOKBACK,
    combined_rollups_sql,
)

STORED_AND_QUARANTINED = f"""
SELECT scheduled_date, count(*) FILTER (sound) AS stored_rows,
       count(*) FILTER (NOT sound) AS quarantined_rows,
       count(*) FILTER (sound AND delay_seconds > 300) AS delayed_count,
       (sum(delay_seconds) FILTER (sound))::BIGINT AS delay_sum
FROM (SELECT *, trip_id IN (SELECT trip_id FROM trips) AND stop_id IN (SELECT stop_id FROM stops)
                AND route_id IN (SELECT route_id FROM routes) AS sound
      FROM {ARRIVALS})
GROUP BY ALL
"""

ROLLUPS_WITHIN_LOOKBACK = combined_rollups_sql(IN_LOOKBACK)

FIRST_REPORTS = f"""
SELECT DISTINCT ON (trip_id, stop_id, scheduled_time)
       trip_id, stop_id, scheduled_time, arrival_id, route_id, delay_seconds, loaded_at
FROM {ARRIVALS} ORDER BY loaded_at, arrival_id
"""

TRIP_PROGRESS = f"""
SELECT service_date, trip_id, route_id, stop_id, scheduled_time, delay_seconds,
       delay_seconds > 300 AS is_delayed, count(*) OVER run AS reports,
       max(delay_seconds) OVER run AS peak_delay
FROM {ARRIVALS} WHERE delay_seconds IS NOT NULL
WINDOW run AS (PARTITION BY service_date, trip_id)
QUALIFY row_number() OVER (run ORDER BY scheduled_time DESC, loaded_at DESC, arrival_id DESC) = 1
"""

ROUTE_ALERTS = f"""
SELECT span_start, route_id, count(*) AS total_arrivals, {DELAYED} AS delayed_count,
       {DELAYED_PCT} AS delay_pct
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, scheduled_time)
                - to_minutes(unnest([0, 15, 30, 45])) AS span_start
      FROM {ARRIVALS} WHERE {IN_LOOKBACK})
GROUP BY ALL HAVING total_arrivals > 10 AND delayed_count > total_arrivals / 2
"""

STOP_DELAY_SPELLS = f"""
WITH marked AS (
    SELECT *, scheduled_time - INTERVAL 30 MINUTE
              > lag(scheduled_time) OVER (PARTITION BY stop_id ORDER BY scheduled_time) AS paused
    FROM {ARRIVALS} WHERE {IN_LOOKBACK} AND delay_seconds > 300
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY stop_id ORDER BY scheduled_time) AS spell
    FROM marked
)
SELECT stop_id, min(scheduled_time) AS spell_start, max(scheduled_time) AS spell_end,
       count(*) AS delayed_count, sum(delay_seconds)::BIGINT AS delay_sum,
       max(delay_seconds) AS peak_delay
FROM numbered GROUP BY stop_id, spell HAVING count(*) >= 2
"""

DELAY_JUMPS = f"""
SELECT arrival_id, service_date, trip_id, from_stop_id, stop_id AS to_stop_id, scheduled_time,
       gain AS delay_change
FROM {HOPS} WHERE gain > 300
"""
