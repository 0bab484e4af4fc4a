"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These modules are simple reference implementations of the queries and are not tuned for scale. They
use none of the library's code or constants, so the tests compare two independent implementations.
"""


def ratio(numerator: str, denominator: str, scale: int = 0) -> str:
    """Build SQL for an integer ratio rounded half away from zero to ``scale`` decimal places.

    Rounding uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = f"({2 * 10**scale} * abs({dividend}) + {divisor}) // (2 * {divisor})"
    scaled_ratio = f"(sign({dividend}) * ({magnitude}))::BIGINT"
    return f"({scaled_ratio} / {10**scale})::DOUBLE" if scale else scaled_ratio


def trimmed(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\pZ\t\n\v\f\r\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


# Convert arrival timestamps to naive UTC so results do not depend on the session time zone.
ARRIVALS = """(
    SELECT *, date_trunc('hour', scheduled_time) AS hour_bucket,
           scheduled_time::DATE AS scheduled_date
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(scheduled_time)) AS scheduled_time,
                            make_timestamp(epoch_us(actual_time)) AS actual_time,
                            make_timestamp(epoch_us(departure_time)) AS departure_time,
                            make_timestamp(epoch_us(loaded_at)) AS loaded_at)
          FROM bus_arrivals)
)"""

RUN_WINDOW = "PARTITION BY service_date, trip_id ORDER BY scheduled_time, stop_sequence, arrival_id"

HOPS = f"""(
    SELECT *, lag(stop_id) OVER run AS from_stop_id, lag(delay_seconds) OVER run AS from_delay,
           lag(scheduled_time) OVER run AS from_scheduled, lag(actual_time) OVER run AS from_actual,
           delay_seconds::BIGINT - lag(delay_seconds) OVER run AS gain
    FROM {ARRIVALS} WINDOW run AS ({RUN_WINDOW})
    QUALIFY from_stop_id <> stop_id
)"""

IN_LOOKBACK = "loaded_at < hour_bucket + INTERVAL 72 HOUR"

DELAYED = "count(*) FILTER (delay_seconds > 300)"
ON_TIME = "count(*) FILTER (delay_seconds <= 60)"
DELAYED_PCT = ratio(f"100 * {DELAYED}", "count(*)", 1)
ON_TIME_PCT = ratio(f"100 * {ON_TIME}", "count(*)", 1)
MEAN_SECS = ratio("sum(delay_seconds)", "count(delay_seconds)")
TOTALS = f"""count(*) AS total_arrivals, {DELAYED} AS delayed_count,
    sum(delay_seconds)::BIGINT AS delay_sum, max(delay_seconds) AS delay_max"""

_RAW_HEALTH_SCORE = ratio(
    f"(100 * count(*) - 30 * {DELAYED})::HUGEINT * 60 * count(delay_seconds)"
    " - 5 * sum(delay_seconds) * count(*)",
    "60::HUGEINT * count(delay_seconds) * count(*)",
    1,
)
HEALTH_SCORE = f"greatest(0, {_RAW_HEALTH_SCORE})"


def mean_mins(scale: int) -> str:
    """Build SQL for the mean delay in minutes, rounded to ``scale`` decimal places."""
    return ratio("sum(delay_seconds)", "60 * count(delay_seconds)", scale)


def health_label(score: str) -> str:
    """Build a CASE expression that maps a health score to its label."""
    return (
        f"CASE WHEN {score} < 60 THEN 'Critical' WHEN {score} < 80 THEN 'Needs attention' "
        "ELSE 'Healthy' END"
    )


def combined_rollups_sql(predicate: str) -> str:
    """Build SQL for the hourly route, stop and system rollups of arrivals matching a predicate."""
    group_keys = {"route": "route_id", "stop": "stop_id", "system": "''"}
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS rollup_name, hour_bucket, {group_key} AS group_id, {TOTALS}
            FROM {ARRIVALS} WHERE {predicate} GROUP BY ALL"""
        for name, group_key in group_keys.items()
    )
