"""DuckDB reference queries for the standard reports."""

from timepoint.queries.common_sql import (
    ARRIVALS,
    DELAYED,
    DELAYED_PCT,
    HEALTH_SCORE,
    MEAN_SECS,
    ON_TIME,
    ON_TIME_PCT,
    health_label,
    mean_mins,
    ratio,
)


def _grouped_metrics_sql(group_keys: str) -> str:
    return f"""(
        SELECT {group_keys}, count(*) AS n, {DELAYED} AS late, {ON_TIME} AS punctual,
               {DELAYED_PCT} AS late_pct, {ON_TIME_PCT} AS punctual_pct, {MEAN_SECS} AS mean_secs,
               {mean_mins(1)} AS mean_mins, {mean_mins(2)} AS fine_mean_mins,
               sum(delay_seconds) AS total, max(delay_seconds) AS peak, {HEALTH_SCORE} AS score
        FROM {ARRIVALS} GROUP BY ALL
    )"""


_ROUTE_METRICS = f"{_grouped_metrics_sql('route_id')} JOIN routes USING (route_id)"
_STOP_METRICS = f"{_grouped_metrics_sql('stop_id')} JOIN stops USING (stop_id)"
_HOURLY_METRICS = _grouped_metrics_sql("hour_bucket")

# Look up the severity label by the number of thresholds the delay exceeds.
_SEVERITY = """
    ['Early', 'On time', 'Minor delay', 'Moderate delay', 'Significant delay', 'Severe delay'][
        1 + len([top FOR top IN [-1, 60, 300, 900, 1800] IF coalesce(delay_seconds > top, true)])
    ]"""

WORST_ROUTES = f"""
SELECT route_id, route_short_name, route_long_name, n AS total_arrivals, late AS delayed_arrivals,
       mean_secs AS avg_delay_seconds, mean_mins AS avg_delay_minutes, peak AS worst_delay_seconds
FROM {_ROUTE_METRICS} WHERE n > 10
ORDER BY mean_secs DESC NULLS FIRST, route_id LIMIT 20
"""

HOURLY_DELAY_PATTERN = f"""
SELECT hour_bucket, n AS total_arrivals, late AS delayed_count, late_pct AS delay_pct,
       mean_secs AS avg_delay_secs, {ratio("peak", "60", 1)} AS max_delay_mins
FROM {_HOURLY_METRICS} ORDER BY hour_bucket
"""

ROUTE_DELAY_RANKING = f"""
SELECT route_id, route_short_name, route_type, n AS total_arrivals, mean_mins AS avg_delay_mins,
       rank() OVER (PARTITION BY route_type ORDER BY mean_secs DESC NULLS FIRST)
           AS delay_rank_in_type
FROM {_ROUTE_METRICS} WHERE n > 5
ORDER BY route_type, delay_rank_in_type, route_id LIMIT 30
"""

STOP_HOTSPOTS = f"""
SELECT stop_id, stop_name, stop_lat, stop_lon, n AS total_arrivals, late AS delayed_count,
       mean_mins AS avg_delay_mins, late_pct AS delay_pct
FROM {_STOP_METRICS} WHERE n > 5
ORDER BY mean_mins DESC NULLS FIRST, stop_id LIMIT 20
"""

CUMULATIVE_DELAY = f"""
SELECT hour_bucket, n AS arrivals, {ratio("total", "60")} AS total_delay_mins,
       (sum(total_delay_mins) OVER (ORDER BY hour_bucket))::BIGINT AS cumulative_delay_mins
FROM {_HOURLY_METRICS} ORDER BY hour_bucket
"""

ROUTE_SEVERITY_QUARTILES = f"""
SELECT route_id, route_short_name, mean_secs AS avg_delay, n AS total_arrivals,
       (ntile(4) OVER (ORDER BY mean_secs DESC NULLS FIRST, route_id))::INT AS severity_quartile,
       ['Critical — worst 25%', 'High — above average', 'Moderate — below average',
        'Good — best 25%'][severity_quartile] AS severity_label
FROM {_ROUTE_METRICS} WHERE n > 5
ORDER BY mean_secs DESC NULLS FIRST, route_id
"""

TRIP_DELAY_PROPAGATION = """
SELECT arrival_id, service_date, trip_id, stop_sequence, stop_id, delay_seconds,
       lag(delay_seconds) OVER (run ORDER BY stop_sequence, arrival_id) AS prev_stop_delay,
       delay_seconds::BIGINT - prev_stop_delay AS delay_change
FROM bus_arrivals WINDOW run AS (PARTITION BY service_date, trip_id)
QUALIFY count(*) FILTER (delay_seconds > 300) OVER run > 3
"""

ROUTES_AGAINST_NETWORK = f"""
WITH network AS (
    SELECT {MEAN_SECS} AS mean, round(stddev_samp(delay_seconds)) AS spread FROM bus_arrivals
)
SELECT route_id, route_short_name, n AS arrivals, late AS delayed, late_pct AS delay_pct,
       mean_secs AS avg_delay,
       CASE WHEN mean_secs > (SELECT mean + spread FROM network) THEN 'Above average delay'
            WHEN mean_secs < (SELECT mean - spread FROM network) THEN 'Below average delay'
            ELSE 'Within normal range' END AS performance_vs_system,
       (SELECT mean FROM network) AS system_avg_delay
FROM {_ROUTE_METRICS} WHERE n > 5
ORDER BY mean_secs DESC NULLS FIRST, route_id
"""

SYSTEM_SUMMARY = f"{ROUTES_AGAINST_NETWORK} LIMIT 25"

ALL_ROUTE_HEALTH = f"""
SELECT route_id, route_short_name, n AS total_arrivals, punctual AS on_time_count,
       late AS delayed_count, punctual_pct AS on_time_pct, fine_mean_mins AS avg_delay_mins,
       {ratio("peak", "60", 2)} AS max_delay_mins, score AS health_score,
       {health_label("score")} AS health_label
FROM {_ROUTE_METRICS}
"""

ROUTE_HEALTH_REPORT = f"{ALL_ROUTE_HEALTH} WHERE route_id = 'R1'"

_STOPS_BY_HOUR = f"""(
    SELECT hour_of_day, stop_id, stop_name, stop_lat, stop_lon, n AS total_arrivals,
           late AS delayed_count, fine_mean_mins AS avg_delay_mins, late_pct AS delay_pct,
           row_number() OVER (
               PARTITION BY hour_of_day ORDER BY fine_mean_mins DESC NULLS FIRST, stop_id
           ) AS place
    FROM {_grouped_metrics_sql("hour(scheduled_time)::INT AS hour_of_day, stop_id")}
    JOIN stops USING (stop_id) WHERE n > 3
)"""

WORST_STOPS = f"""
SELECT * EXCLUDE (hour_of_day, place) FROM {_STOPS_BY_HOUR}
WHERE hour_of_day = 8 AND place <= 15 ORDER BY place
"""

WORST_STOPS_BY_HOUR = f"""
SELECT * EXCLUDE (place) FROM {_STOPS_BY_HOUR} WHERE place <= 10 ORDER BY hour_of_day, place
"""

DELAY_STATISTICS = f"""
SELECT count(*) AS total_arrivals, {DELAYED} AS delayed, {MEAN_SECS} AS avg_delay_secs,
       max(delay_seconds) AS max_delay_secs, min(delay_seconds) AS min_delay_secs
FROM bus_arrivals
"""

CLASSIFIED_DELAYS = f"""
SELECT arrival_id, delay_seconds, delay_seconds > 300 AS is_delayed, {_SEVERITY} AS severity
FROM bus_arrivals
"""

SEVERITY_MIX = f"""
WITH mix AS (
    SELECT route_id, {_SEVERITY} AS severity, count(*) AS arrivals FROM bus_arrivals GROUP BY ALL
)
SELECT route_id, route_short_name, severity, arrivals,
       {ratio("100 * arrivals", "n", 1)} AS share_pct
FROM {_ROUTE_METRICS} JOIN mix USING (route_id)
"""

STANDARD_REPORTS = {
    "worst_routes": WORST_ROUTES,
    "hourly_delay_pattern": HOURLY_DELAY_PATTERN,
    "route_delay_ranking": ROUTE_DELAY_RANKING,
    "stop_hotspots": STOP_HOTSPOTS,
    "cumulative_delay": CUMULATIVE_DELAY,
    "route_severity_quartiles": ROUTE_SEVERITY_QUARTILES,
    "trip_delay_propagation": TRIP_DELAY_PROPAGATION,
    "system_summary": SYSTEM_SUMMARY,
}

REPORT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({report_sql})"
    for name, report_sql in STANDARD_REPORTS.items()
)

LOCAL_HOURS = f"""
WITH zoned AS (
    SELECT agency_id, coalesce(name, 'UTC') AS time_zone, delay_seconds,
           epoch_us(scheduled_time) AS instant,
           timezone(time_zone, make_timestamptz(instant)) AS clock
    FROM (FROM bus_arrivals UNION ALL BY NAME FROM season_arrivals)
    JOIN routes USING (route_id)
    LEFT JOIN operators USING (agency_id)
    LEFT JOIN (FROM pg_timezone_names() WHERE name LIKE '%/%') ON name = agency_timezone
), hours AS (
    SELECT agency_id, time_zone, clock::DATE AS local_date, hour(clock)::INT AS local_hour,
           ((epoch_us(clock) - instant) // 60000000)::INT AS utc_offset_mins,
           count(*) AS total_arrivals, {DELAYED} AS delayed_count, {DELAYED_PCT} AS delay_pct,
           {MEAN_SECS} AS avg_delay_secs, {ratio("max(delay_seconds)", "60", 1)} AS max_delay_mins,
           {ratio("sum(delay_seconds)", "60")} AS total_delay_mins, min(instant) AS first_instant
    FROM zoned GROUP BY ALL
)
SELECT * EXCLUDE first_instant, (
    sum(total_delay_mins) OVER (PARTITION BY agency_id ORDER BY first_instant)
)::BIGINT AS cumulative_delay_mins
FROM hours
"""

_HOUR_KEY = "strftime(hour_bucket, '%Y-%m-%d %H:%M')"
_NON_NUMERIC_COLUMN_PATTERN = "_id$|_name$|_label$|^hour_bucket$|_vs_system$"

SERVED_METRICS = " UNION ALL ".join(
    f"""SELECT '{name}' AS report_name, * FROM (
            SELECT {row_key} AS row_key,
                   COLUMNS(lambda c: NOT regexp_matches(c, '{_NON_NUMERIC_COLUMN_PATTERN}'))::DOUBLE
            FROM ({report_sql})
        ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))"""
    for name, report_sql, row_key in (
        ("worst_routes", WORST_ROUTES, "route_id"),
        ("hourly_delay_pattern", HOURLY_DELAY_PATTERN, _HOUR_KEY),
        ("route_delay_ranking", ROUTE_DELAY_RANKING, "route_id"),
        ("stop_hotspots", STOP_HOTSPOTS, "stop_id"),
        ("cumulative_delay", CUMULATIVE_DELAY, _HOUR_KEY),
        ("route_severity_quartiles", ROUTE_SEVERITY_QUARTILES, "route_id"),
        ("system_summary", SYSTEM_SUMMARY, "route_id"),
        ("route_health_report", ROUTE_HEALTH_REPORT, "route_id"),
        ("worst_stops", WORST_STOPS, "stop_id"),
        ("delay_statistics", DELAY_STATISTICS, "''"),
    )
)
