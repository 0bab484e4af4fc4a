"""DuckDB SQL reference implementations of the analysis queries."""

from timepoint.queries.common_sql import (
    ARRIVALS,
    DELAYED,
    DELAYED_PCT,
    HEALTH_SCORE,
    HOPS,
    MEAN_SECS,
    ON_TIME_PCT,
    RUN_WINDOW,
    health_label,
    ratio,
)
from timepoint.queries.feeds_sql import service_days

_NUMBERED_CALLS = (
    f"(SELECT *, row_number() OVER ({RUN_WINDOW}) AS call_no FROM {ARRIVALS})"
)

_LATEST_OBSERVED = f"""(
    SELECT DISTINCT ON (trip_id, stop_id, scheduled_time) * FROM {ARRIVALS}
    WHERE delay_seconds IS NOT NULL ORDER BY arrival_id DESC
)"""

HOUR_OF_WEEK_PROFILE = f"""
SELECT *, rank() OVER (PARTITION BY weekday ORDER BY delay_pct DESC) AS rank_in_day FROM (
    SELECT isodow(scheduled_time)::INT AS weekday, hour(scheduled_time)::INT AS hour_of_day,
           count(DISTINCT scheduled_date) AS days_seen, count(*) AS total_arrivals,
           {DELAYED} AS delayed_count, {DELAYED_PCT} AS delay_pct, {MEAN_SECS} AS avg_delay_secs
    FROM {ARRIVALS} GROUP BY ALL
)
"""

ROUTE_HEALTH_TREND = f"""
WITH days AS (
    SELECT route_id, service_date, count(*) AS day_arrivals, {HEALTH_SCORE} AS day_score
    FROM bus_arrivals JOIN routes USING (route_id) GROUP BY ALL
), weeks AS (
    SELECT days.*, count(*) AS week_arrivals, {HEALTH_SCORE} AS week_score
    FROM days JOIN bus_arrivals AS pooled
      ON pooled.route_id = days.route_id AND days.service_date - pooled.service_date BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT *, {health_label("week_score")} AS week_label FROM weeks
"""

ROUTE_QUARTILE_SHIFTS = f"""
WITH means AS (
    SELECT date_trunc('week', service_date)::DATE AS week_start, route_id, {MEAN_SECS} AS avg_delay
    FROM bus_arrivals JOIN routes USING (route_id) GROUP BY ALL HAVING count(*) > 5
), weeks AS (
    SELECT *, (ntile(4) OVER week)::INT AS severity_quartile FROM means
    WINDOW week AS (PARTITION BY week_start ORDER BY avg_delay DESC NULLS FIRST, route_id)
)
SELECT weeks.*, earlier.severity_quartile AS prev_quartile,
       weeks.avg_delay - earlier.avg_delay AS delay_change
FROM weeks LEFT JOIN weeks AS earlier
  ON earlier.route_id = weeks.route_id AND earlier.week_start = weeks.week_start - 7
"""

PUNCTUALITY_SUBTOTALS = f"""
SELECT agency_id, route_type, service_date, count(DISTINCT route_id) AS route_count,
       count(*) AS total_arrivals, {ON_TIME_PCT} AS on_time_pct, {DELAYED_PCT} AS delay_pct,
       {MEAN_SECS} AS avg_delay_secs
FROM bus_arrivals JOIN routes USING (route_id)
GROUP BY CUBE (agency_id, route_type, service_date) HAVING count(*) > 0
"""

ROUTE_HOUR_ANOMALIES = f"""
WITH hours AS (
    SELECT route_id, hour_bucket, count(delay_seconds) AS delay_count, {MEAN_SECS} AS avg_delay_secs
    FROM {ARRIVALS} GROUP BY ALL HAVING delay_count > 5
), usual AS (
    SELECT route_id, hour(hour_bucket) AS hour_of_day, count(*) AS peer_count,
           list_sort(list(avg_delay_secs))[(count(*) + 1) // 2] AS usual_delay_secs
    FROM hours GROUP BY ALL
)
SELECT hours.*, peer_count, usual_delay_secs, avg_delay_secs - usual_delay_secs AS excess_secs
FROM hours JOIN usual ON usual.route_id = hours.route_id AND hour_of_day = hour(hour_bucket)
WHERE peer_count >= 5 AND excess_secs > 300
"""

ROUTE_DELAY_PERCENTILES = """
SELECT route_id, n AS delay_count,
       delays[(50 * n + 99) // 100] AS p50_secs, delays[(90 * n + 99) // 100] AS p90_secs,
       delays[(95 * n + 99) // 100] AS p95_secs, delays[(99 * n + 99) // 100] AS p99_secs
FROM (SELECT route_id, count(*) AS n, list_sort(list(delay_seconds)) AS delays
      FROM bus_arrivals JOIN routes USING (route_id) WHERE delay_seconds IS NOT NULL GROUP BY ALL)
"""

FREQUENT_LATE_STOPS = """
SELECT route_id, stop_id, count(*) AS approx_delayed FROM bus_arrivals WHERE delay_seconds > 300
GROUP BY ALL ORDER BY approx_delayed DESC, route_id, stop_id LIMIT 100
"""

CONSECUTIVE_LATE_STOPS = f"""
SELECT arg_min(arrival_id, call_no) AS first_arrival_id, service_date, trip_id,
       arg_min(stop_id, call_no) AS first_stop_id, arg_max(stop_id, call_no) AS last_stop_id,
       min(scheduled_time) AS start_time, count(*) AS late_stops, max(delay_seconds) AS peak_delay,
       arg_max(delay_seconds, call_no)::BIGINT - arg_min(delay_seconds, call_no) AS delay_growth
FROM (SELECT *, call_no - row_number() OVER ({RUN_WINDOW}) AS streak
      FROM {_NUMBERED_CALLS} WHERE delay_seconds > 300)
GROUP BY service_date, trip_id, streak HAVING count(*) > 3
"""

SEGMENT_DELAY_GAIN = f"""
SELECT from_stop_id, stop_id AS to_stop_id, count(*) AS hops, sum(gain)::BIGINT AS total_gain_secs,
       {ratio("sum(gain)", "count(*)", 1)} AS avg_gain_secs, max(gain) AS max_gain_secs,
       count(*) FILTER (from_delay <= 300 AND delay_seconds > 300) AS turned_late
FROM {HOPS} WHERE gain IS NOT NULL GROUP BY ALL HAVING count(*) > 5
"""

RUNNING_TIME_REVIEW = f"""
WITH rides AS (
    SELECT *, (epoch_us(scheduled_time) - epoch_us(from_scheduled)) // 1000000 AS planned_secs
    FROM {HOPS} WHERE gain IS NOT NULL
), links AS (
    SELECT route_id, from_stop_id, stop_id AS to_stop_id, planned_secs, count(*) AS observations,
           list_sort(list(greatest(planned_secs + gain, 0))) AS times
    FROM rides GROUP BY ALL HAVING count(*) > 10
)
SELECT * EXCLUDE (times), times[(50 * observations + 99) // 100] AS p50_secs,
       times[(85 * observations + 99) // 100] AS p85_secs, p50_secs - planned_secs AS shortfall_secs
FROM links
"""

TRIP_RUN_SUMMARY = f"""
SELECT *, CASE WHEN first_delay IS NULL THEN 'unobserved' WHEN delayed_count = 0 THEN 'never late'
               WHEN last_delay <= 300 THEN 'recovered' WHEN first_delay > 300 THEN 'started late'
               ELSE 'became late' END AS outcome
FROM (
    SELECT service_date, trip_id, arg_min(route_id, call_no) AS route_id,
           min(scheduled_time) AS start_time, count(*) AS arrivals, {DELAYED} AS delayed_count,
           arg_min(delay_seconds, call_no) AS first_delay,
           arg_max(delay_seconds, call_no) AS last_delay, max(delay_seconds) AS peak_delay,
           arg_min(stop_id, call_no) FILTER (delay_seconds > 300) AS first_late_stop_id
    FROM {_NUMBERED_CALLS} GROUP BY service_date, trip_id
)
"""

_INTERPOLATED = ratio(
    "before_delay::HUGEINT * (after_us - before_us)"
    " + (after_delay::HUGEINT - before_delay) * (own_us - before_us)",
    "after_us - before_us",
)

FILLED_DELAYS = f"""
WITH calls AS {_NUMBERED_CALLS},
known AS (SELECT * FROM calls WHERE delay_seconds IS NOT NULL),
gaps AS (
    SELECT gap.arrival_id, gap.service_date, gap.trip_id, epoch_us(gap.scheduled_time) AS own_us,
           earlier.delay_seconds AS before_delay, epoch_us(earlier.scheduled_time) AS before_us,
           later.delay_seconds AS after_delay, epoch_us(later.scheduled_time) AS after_us
    FROM (SELECT * FROM calls WHERE delay_seconds IS NULL) AS gap
    ASOF LEFT JOIN known AS earlier ON earlier.service_date = gap.service_date
         AND earlier.trip_id = gap.trip_id AND earlier.call_no < gap.call_no
    ASOF LEFT JOIN known AS later ON later.service_date = gap.service_date
         AND later.trip_id = gap.trip_id AND later.call_no > gap.call_no
)
SELECT arrival_id, service_date, trip_id,
       coalesce({_INTERPOLATED}, before_delay, after_delay)::INT AS filled_delay,
       CASE WHEN before_delay IS NULL THEN if(after_delay IS NULL, 'none', 'from_later')
            ELSE if(after_delay IS NULL, 'from_earlier', 'between') END AS fill_kind
FROM gaps
"""

MISSED_TRIPS = f"""
SELECT *, planned_trips - observed_trips AS missed_trips,
       {ratio("100 * observed_trips", "planned_trips", 1)} AS delivered_pct
FROM (
    SELECT service_date, route_id, count(*) AS planned_trips, count(seen) AS observed_trips
    FROM trips JOIN {service_days("2024-01-01", "2024-01-14")} USING (service_id)
    LEFT JOIN (SELECT DISTINCT service_date, trip_id, 1 AS seen FROM bus_arrivals)
        USING (service_date, trip_id)
    GROUP BY ALL
)
"""

HEADWAY_BUNCHING = f"""
SELECT route_id, stop_id, count(*) AS headways,
       count(*) FILTER (planned + deviation < planned / 4) AS bunched,
       count(*) FILTER (planned + deviation < 0) AS overtaken,
       {ratio("sum(planned)", "count(*)")} AS avg_planned_secs,
       {ratio("sum(abs(deviation))", "count(*)")} AS avg_abs_deviation_secs
FROM (
    SELECT route_id, stop_id,
           (epoch_us(scheduled_time) - epoch_us(lag(scheduled_time) OVER queue)) // 1000000
               AS planned,
           delay_seconds::BIGINT - lag(delay_seconds) OVER queue AS deviation
    FROM {_LATEST_OBSERVED} JOIN (SELECT trip_id, shape_id FROM trips) USING (trip_id)
    WINDOW queue AS (
        PARTITION BY service_date, route_id, shape_id, stop_id ORDER BY scheduled_time, arrival_id
    )
    QUALIFY planned > 0 AND trip_id <> lag(trip_id) OVER queue
) GROUP BY ALL
"""

MISSED_CONNECTIONS = f"""
WITH calls AS {_LATEST_OBSERVED},
changes AS (
    SELECT DISTINCT ON (feeder.arrival_id) feeder.stop_id,
           feeder.scheduled_time + to_seconds(feeder.delay_seconds::BIGINT + 120)
               > onward.departure_time + to_seconds(onward.delay_seconds) AS broken
    FROM calls AS feeder JOIN calls AS onward
      ON onward.stop_id = feeder.stop_id AND onward.route_id <> feeder.route_id
     AND onward.departure_time BETWEEN feeder.scheduled_time + INTERVAL 120 SECOND
                                   AND feeder.scheduled_time + INTERVAL 900 SECOND
    ORDER BY onward.departure_time, onward.arrival_id
)
SELECT stop_id, count(*) AS connections, count(*) FILTER (broken) AS missed,
       {ratio("100 * count(*) FILTER (broken)", "count(*)", 1)} AS missed_pct
FROM changes GROUP BY ALL
"""

ARRIVAL_VIOLATIONS = """
SELECT arrival_id, 'unknown_trip' AS problem FROM bus_arrivals ANTI JOIN trips USING (trip_id)
UNION ALL SELECT arrival_id, 'unknown_stop' FROM bus_arrivals ANTI JOIN stops USING (stop_id)
UNION ALL SELECT arrival_id, 'unknown_route' FROM bus_arrivals ANTI JOIN routes USING (route_id)
UNION ALL SELECT arrival_id, 'wrong_route' FROM bus_arrivals JOIN trips USING (trip_id)
    WHERE trips.route_id <> bus_arrivals.route_id
UNION ALL SELECT arrival_id, 'delay_mismatch' FROM bus_arrivals
    WHERE actual_time IS DISTINCT FROM scheduled_time + to_seconds(delay_seconds)
UNION ALL SELECT arrival_id, 'repeated_event' FROM bus_arrivals
    QUALIFY rank() OVER (PARTITION BY trip_id, stop_id, scheduled_time ORDER BY arrival_id) > 1
"""

LATE_DATA_PROFILE = f"""
SELECT scheduled_date, count(*) AS total_arrivals, count(*) FILTER (age < 7200) AS prompt_count,
       count(*) FILTER (age >= 7200 AND age < 86400) AS within_day_count,
       count(*) FILTER (age >= 86400 AND age < 259200) AS lookback_count,
       count(*) FILTER (age >= 259200) AS missed_count,
       {ratio("100 * count(*) FILTER (age >= 259200)", "count(*)", 2)} AS missed_pct,
       floor(max(age))::BIGINT AS max_age_secs
FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(hour_bucket)) / 1000000 AS age FROM {ARRIVALS})
GROUP BY ALL
"""

DELAY_BAND_CALIBRATION = f"""
WITH banded AS (
    SELECT hour(scheduled_time)::INT AS hour_of_day, delay_seconds,
           1 + len([top FOR top IN [0, 180, 600, 1800] IF delay_seconds > top]) AS band
    FROM {ARRIVALS} WHERE delay_seconds IS NOT NULL
), hours AS (
    SELECT hour_of_day, n, unnest([1, 2, 3, 4, 5]) AS band,
           unnest([15, 45, 25, 10, 5]) AS assumed_pct
    FROM (SELECT hour_of_day, count(*) AS n FROM banded GROUP BY ALL)
)
SELECT hour_of_day, hours.band, count(delay_seconds) AS arrivals,
       {ratio("100 * count(delay_seconds)", "any_value(n)", 1)} AS observed_pct, assumed_pct,
       {MEAN_SECS} AS avg_delay_secs
FROM hours LEFT JOIN banded USING (hour_of_day, band) GROUP BY ALL
"""

_OBSERVED_CALLS = f"""(
    SELECT *, epoch_us(scheduled_time) AS planned,
           epoch_us(scheduled_time) + 1000000::BIGINT * delay_seconds AS actual
    FROM {ARRIVALS} WHERE delay_seconds IS NOT NULL
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY trip_id, stop_id, scheduled_time)
)"""

EXCESS_WAIT_TIME = f"""
WITH planned_gaps AS (
    SELECT c.*, shape_id, (planned - lag(planned) OVER (
        PARTITION BY service_date, c.route_id, shape_id, stop_id ORDER BY planned
    )) // 1000000 AS gap
    FROM {_OBSERVED_CALLS} c JOIN trips USING (trip_id)
), periods AS (
    SELECT *, if(gap <= 3600, gap, NULL) AS meant, count(*) FILTER (gap > 3600) OVER (
        PARTITION BY service_date, route_id, shape_id, stop_id ORDER BY planned
    ) AS period
    FROM planned_gaps
), gaps AS (
    SELECT *, (actual - lag(actual) OVER (
        PARTITION BY service_date, route_id, shape_id, stop_id, period ORDER BY actual
    )) // 1000000 AS met
    FROM periods
)
SELECT route_id, stop_id, count(meant) AS headways,
       {ratio("sum(meant * meant)", "2 * sum(meant)")} AS planned_wait_secs,
       {ratio("sum(met::HUGEINT * met)", "2 * sum(met)")} AS actual_wait_secs,
       actual_wait_secs - planned_wait_secs AS excess_wait_secs
FROM gaps GROUP BY route_id, stop_id HAVING sum(meant) > 0 AND sum(met) > 0
"""


def _peak_concurrency_sql(prefix: str) -> str:
    """Build SQL for the peak concurrent run count and its earliest time per agency and date."""
    return f"""(
        SELECT DISTINCT ON (agency_id, service_date) agency_id, service_date,
               count(*) AS {prefix}_buses, make_timestamp(a.{prefix}_from) AS {prefix}_peak_time
        FROM runs a JOIN runs b USING (agency_id, service_date)
        WHERE b.{prefix}_from <= a.{prefix}_from AND a.{prefix}_from < b.{prefix}_to
        GROUP BY agency_id, service_date, a.trip_id, a.{prefix}_from
        ORDER BY {prefix}_buses DESC, {prefix}_peak_time
    )"""


PEAK_BUSES = f"""
WITH runs AS (
    SELECT agency_id, service_date, trip_id, min(planned) AS planned_from,
           max(planned) AS planned_to, min(actual) AS actual_from, max(actual) AS actual_to
    FROM {_OBSERVED_CALLS} JOIN trips t USING (trip_id) JOIN routes r ON r.route_id = t.route_id
    GROUP BY ALL
)
SELECT agency_id, service_date, count(*) AS runs,
       coalesce(planned_buses, 0) AS planned_peak, planned_peak_time,
       coalesce(actual_buses, 0) AS actual_peak, actual_peak_time,
       sum((planned_to - planned_from) // 1000000)::BIGINT AS planned_bus_secs,
       sum((actual_to - actual_from) // 1000000)::BIGINT AS actual_bus_secs
FROM runs
LEFT JOIN {_peak_concurrency_sql("planned")} USING (agency_id, service_date)
LEFT JOIN {_peak_concurrency_sql("actual")} USING (agency_id, service_date)
GROUP BY ALL
"""
