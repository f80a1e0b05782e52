"""DuckDB reference queries for the exact reports, using their default arguments."""

from tripmill.sql import (
    METRIC_AGGREGATES,
    PICKUP_MONTH_EXPR,
    TRIP_COLUMNS,
    VALID_TRIPS_CTE,
)

DAILY_TRIP_STATS = f"""
WITH {VALID_TRIPS_CTE}
SELECT pickup_date, pickup_ntaname, {METRIC_AGGREGATES}, TIMESTAMP '2015-12-01 03:00:00' AS processed_at
FROM valid GROUP BY pickup_date, pickup_ntaname
"""

VALID_TRIPS = f"""
WITH {VALID_TRIPS_CTE}
SELECT {TRIP_COLUMNS}, pickup_date, duration_minutes FROM valid WHERE pickup_date BETWEEN '2015-09-01' AND '2015-09-07'
"""

_GAP_FILLED_DAYS_CTE = """
calendar AS (
    SELECT unnest(generate_series(DATE '2015-07-01', DATE '2015-10-31', INTERVAL 1 DAY))::DATE AS pickup_date,
           pickup_ntaname
    FROM (SELECT DISTINCT pickup_ntaname FROM valid)),
days AS (
    SELECT c.pickup_date, c.pickup_ntaname, count(v.pickup_date) AS trip_count, sum(total_amount) AS revenue
    FROM calendar c
    LEFT JOIN valid v ON v.pickup_date = c.pickup_date AND v.pickup_ntaname IS NOT DISTINCT FROM c.pickup_ntaname
    GROUP BY ALL)"""

ZONE_TRENDS = f"""
WITH {VALID_TRIPS_CTE}, {_GAP_FILLED_DAYS_CTE}
SELECT pickup_date, pickup_ntaname, trip_count, (sum(trip_count) OVER week)::BIGINT AS trips_7d,
       sum(revenue) OVER week / sum(trip_count) OVER week AS avg_total_7d,
       trip_count - lag(trip_count, 7) OVER (PARTITION BY pickup_ntaname ORDER BY pickup_date) AS week_change
FROM days
WINDOW week AS (PARTITION BY pickup_ntaname ORDER BY pickup_date ROWS 6 PRECEDING)
QUALIFY sum(trip_count) OVER (PARTITION BY pickup_ntaname) > 0
"""

VOLUME_ALERTS = f"""
WITH {VALID_TRIPS_CTE}, {_GAP_FILLED_DAYS_CTE},
expectations AS (
    SELECT pickup_date, pickup_ntaname, trip_count,
           (lag(trip_count, 7) OVER w + lag(trip_count, 14) OVER w
            + lag(trip_count, 21) OVER w + lag(trip_count, 28) OVER w) / 4 AS expected
    FROM days WINDOW w AS (PARTITION BY pickup_ntaname ORDER BY pickup_date))
SELECT *, if(trip_count > expected, 'surge', 'drop') AS direction
FROM expectations
WHERE pickup_date >= '2015-07-29'
  AND abs(trip_count - expected) > expected / 2 AND abs(trip_count - expected) > 3 * sqrt(expected + 1)
"""

TOP_ZONES = f"""
WITH {VALID_TRIPS_CTE},
day_totals AS (SELECT pickup_date, count(*) AS day_trips FROM valid GROUP BY ALL),
ranked AS (
    SELECT pickup_date, pickup_ntaname, count(*) AS trip_count,
           (row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, pickup_ntaname))::INT AS place
    FROM valid WHERE pickup_ntaname <> '' GROUP BY pickup_date, pickup_ntaname)
SELECT r.pickup_date, r.place, r.pickup_ntaname, r.trip_count, r.trip_count / day_trips AS day_share,
       p.place AS previous_place
FROM ranked r
JOIN day_totals USING (pickup_date)
LEFT JOIN ranked p ON p.pickup_date = r.pickup_date - 1 AND p.pickup_ntaname = r.pickup_ntaname
WHERE r.place <= 10
"""

HOURLY_PROFILE = f"""
WITH {VALID_TRIPS_CTE}
SELECT pickup_ntaname, isodow(pickup_date)::INT AS pickup_weekday, hour(pickup_datetime)::INT AS pickup_hour,
       count(*) AS trip_count, avg(duration_minutes) AS avg_duration_minutes,
       sum(trip_distance) / nullif(sum(duration_seconds) / 3600, 0) AS speed,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_ntaname) AS zone_share
FROM valid GROUP BY pickup_ntaname, pickup_weekday, pickup_hour
"""

BOROUGH_ROLLUP = f"""
WITH {VALID_TRIPS_CTE},
placed AS (SELECT *, {PICKUP_MONTH_EXPR} AS pickup_month FROM valid LEFT JOIN city_zones ON ntaname = pickup_ntaname)
SELECT CASE grouping(pickup_month, borough, pickup_ntaname)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       pickup_month, borough, pickup_ntaname,
       count(*) AS trip_count, sum(total_amount) AS revenue, avg(tip_amount) AS avg_tip_amount
FROM placed GROUP BY ROLLUP (pickup_month, borough, pickup_ntaname) HAVING count(*) > 0
"""

ROUTE_STATS = f"""
WITH {VALID_TRIPS_CTE},
routes AS (
    SELECT pickup_date, pickup_ntaname, dropoff_ntaname, count(*) AS trip_count,
           avg(total_amount) AS avg_total_amount, avg(duration_minutes) AS avg_duration_minutes
    FROM valid GROUP BY ALL)
SELECT there.*, coalesce(back.trip_count, 0) AS return_trips
FROM routes there
LEFT JOIN routes back ON back.pickup_date = there.pickup_date
    AND back.pickup_ntaname IS NOT DISTINCT FROM there.dropoff_ntaname
    AND back.dropoff_ntaname IS NOT DISTINCT FROM there.pickup_ntaname
"""

FREQUENT_ROUTES = f"""
WITH {VALID_TRIPS_CTE}
SELECT pickup_ntaname, dropoff_ntaname, count(*) AS estimated_trips
FROM valid GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(*) FROM valid)
"""

DAILY_PERCENTILES = f"""
WITH {VALID_TRIPS_CTE}
SELECT pickup_date, pickup_ntaname, count(*) AS trip_count,
       list_sort(list(trip_distance))[(count(*) + 1) // 2] AS median_distance,
       list_sort(list(total_amount))[(count(*) + 1) // 2] AS median_total,
       list_sort(list(duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
       list_sort(list(duration_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes
FROM valid GROUP BY pickup_date, pickup_ntaname
"""

PEAK_CONCURRENCY = f"""
WITH {VALID_TRIPS_CTE},
candidates AS (
    SELECT pickup_date, pickup_ntaname, pickup_datetime AS instant FROM valid
    UNION SELECT pickup_date, pickup_ntaname, pickup_date::TIMESTAMP FROM valid),
spans AS (
    SELECT pickup_ntaname, pickup_datetime, dropoff_datetime,
           unnest(generate_series(pickup_date, dropoff_datetime::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM valid),
counted AS (
    SELECT c.pickup_date, c.pickup_ntaname, count(*) AS peak_trips, instant AS peak_at
    FROM candidates c
    JOIN spans s ON s.day = c.pickup_date AND s.pickup_ntaname IS NOT DISTINCT FROM c.pickup_ntaname
    WHERE pickup_datetime <= instant AND instant < dropoff_datetime
    GROUP BY ALL)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY pickup_date, pickup_ntaname ORDER BY peak_trips DESC, peak_at) = 1
"""
