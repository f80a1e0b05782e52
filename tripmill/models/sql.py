"""DuckDB SQL for the fare model, the only model with an exact solution."""

from tripmill.sql import VALID_TRIPS_CTE

FARE_MODEL = f"""
WITH {VALID_TRIPS_CTE},
plausible AS (
    SELECT pickup_ntaname, trip_distance AS x, duration_minutes AS t, fare_amount AS y FROM valid
    WHERE fare_amount > 0 AND fare_amount <= 500 AND trip_distance <= 100 AND duration_minutes <= 180),
centred AS (
    SELECT *, x - avg(x) OVER w AS dx, t - avg(t) OVER w AS dt, y - avg(y) OVER w AS dy
    FROM plausible WINDOW w AS (PARTITION BY pickup_ntaname)),
sums AS (
    SELECT *, sum(dx * dx) OVER w AS xx, sum(dt * dt) OVER w AS tt, sum(dx * dt) OVER w AS xt,
           sum(dx * dy) OVER w AS xy, sum(dt * dy) OVER w AS ty,
           min(x) OVER w < max(x) OVER w AND min(t) OVER w < max(t) OVER w AS varied
    FROM centred WINDOW w AS (PARTITION BY pickup_ntaname)),
solved AS (
    SELECT *, CASE WHEN varied AND xt * xt / (xx * tt) <= 0.9999 THEN xx * tt - xt * xt END AS determinant,
           (xy * tt - ty * xt) / determinant AS b, (ty * xx - xy * xt) / determinant AS c
    FROM sums)
SELECT pickup_ntaname, count(*) AS trip_count, avg(y - b * x - c * t) AS base_fare,
       max(b) AS per_mile, max(c) AS per_minute, sqrt(avg((dy - b * dx - c * dt) ** 2)) AS rmse
FROM solved GROUP BY pickup_ntaname HAVING count(*) >= 30
"""
