"""DuckDB SQL reference implementation of stop proximity, using haversine distance.

Path queries are tested against brute-force implementations.
"""

from timepoint.queries.common_sql import ratio

LOCATED_STOPS = """
SELECT stop_id, radians(any_value(stop_lat)) AS lat, radians(any_value(stop_lon)) AS lon,
       count(arrival_id) AS arrivals, count(delay_seconds) AS delays, sum(delay_seconds) AS total
FROM stops LEFT JOIN bus_arrivals USING (stop_id)
WHERE stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180
  AND NOT (stop_lat = 0 AND stop_lon = 0)
GROUP BY stop_id
"""

STOP_NEIGHBOURHOOD_DELAY = f"""
WITH located AS ({LOCATED_STOPS})
SELECT own.stop_id, count(near.stop_id) AS neighbours, own.arrivals AS own_arrivals,
       {ratio("own.total", "own.delays")} AS own_avg_delay,
       coalesce(sum(near.arrivals), 0)::BIGINT AS nearby_arrivals,
       {ratio("sum(near.total)", "sum(near.delays)")} AS nearby_avg_delay
FROM located AS own LEFT JOIN located AS near
  ON near.stop_id <> own.stop_id AND near.lat BETWEEN own.lat - 0.0001 AND own.lat + 0.0001
 AND 2 * 6371000 * asin(least(1, sqrt(
         sin((near.lat - own.lat) / 2) ** 2
         + cos(near.lat) * cos(own.lat) * sin((near.lon - own.lon) / 2) ** 2))) <= 400
GROUP BY own.stop_id, own.arrivals, own.total, own.delays
"""
