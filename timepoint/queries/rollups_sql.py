"""DuckDB reference queries for the expected contents of the hourly rollups."""

from timepoint.queries.common_sql import (
    ARRIVALS,
    DELAYED,
    IN_LOOKBACK,
    MEAN_SECS,
    ON_TIME,
    combined_rollups_sql,
)

_STATISTICS = f"""
    count(*) AS total_arrivals, count(delay_seconds) AS delay_count, {DELAYED} AS delayed_count,
    {ON_TIME} AS on_time_count, sum(delay_seconds)::BIGINT AS delay_sum,
    sum(delay_seconds::HUGEINT * delay_seconds)::DECIMAL(38,0) AS delay_sum_sq,
    min(delay_seconds) AS delay_min, max(delay_seconds) AS delay_max
"""

ROUTE_HOURS = (
    f"SELECT hour_bucket, route_id, {_STATISTICS} FROM {ARRIVALS} GROUP BY ALL"
)
STOP_HOURS = f"SELECT hour_bucket, stop_id, {_STATISTICS} FROM {ARRIVALS} GROUP BY ALL"
SYSTEM_HOURS = f"SELECT hour_bucket, {_STATISTICS} FROM {ARRIVALS} GROUP BY ALL"

ROLLUPS_AFTER_SPAN_REFRESH = combined_rollups_sql("""
    loaded_at < '2024-01-13 18:00:00'
    OR hour_bucket BETWEEN '2024-01-13 13:00:00' AND '2024-01-14 11:00:00'
""")

ROLLUPS_AFTER_MAINTENANCE = combined_rollups_sql("""
    loaded_at < CASE
        WHEN hour_bucket BETWEEN '2024-01-09 13:00:00' AND '2024-01-12 10:00:00'
            THEN TIMESTAMP '2024-01-12 12:30:00'
        WHEN hour_bucket BETWEEN '2024-01-08 13:00:00' AND '2024-01-09 12:00:00'
            THEN TIMESTAMP '2024-01-11 12:30:00'
        ELSE TIMESTAMP '2024-01-09 00:00:00' END
""")

HOURS_MISSED_BY_LOOKBACK = f"""
SELECT hour_bucket, route_id,
       count(*) FILTER ({IN_LOOKBACK}) AS arrivals_before, count(*) AS arrivals_after,
       count(*) FILTER ({IN_LOOKBACK} AND delay_seconds > 300) AS delayed_before,
       {DELAYED} AS delayed_after,
       (sum(delay_seconds) FILTER ({IN_LOOKBACK}))::BIGINT AS delay_sum_before,
       sum(delay_seconds)::BIGINT AS delay_sum_after
FROM {ARRIVALS} GROUP BY ALL HAVING arrivals_before <> arrivals_after
"""

ZONE_DAYS = f"""
SELECT scheduled_date, zone_id, count(DISTINCT stop_id) AS stops_served, count(*) AS total_arrivals,
       {ON_TIME} AS on_time_count, {DELAYED} AS delayed_count, {MEAN_SECS} AS avg_delay_secs,
       max(delay_seconds) AS max_delay_secs
FROM {ARRIVALS} JOIN stops USING (stop_id) GROUP BY ALL
"""
