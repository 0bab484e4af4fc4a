"""DuckDB SQL reference implementation of the delay carryover model.

This is the only model with a closed-form solution. The others are tested using error metrics.
"""

from timepoint.queries.common_sql import HOPS

DELAY_CARRYOVER = f"""
WITH pairs AS (
    SELECT route_id, from_delay::HUGEINT AS x, delay_seconds::HUGEINT AS y FROM {HOPS}
    WHERE gain IS NOT NULL
), moments AS (
    SELECT route_id, count(*) AS hops,
           (count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE AS xx,
           (count(*) * sum(y * y) - sum(y) * sum(y))::DOUBLE AS yy,
           (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy,
           sum(x)::DOUBLE AS sum_x, sum(y)::DOUBLE AS sum_y
    FROM pairs GROUP BY route_id
)
SELECT route_id, hops, xy / xx AS slope, (sum_y - slope * sum_x) / hops AS intercept_secs,
       slope * (xy / nullif(yy, 0)) AS r_squared
FROM moments WHERE hops > 10 AND xx > 0
"""
