"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from tripmill.sql import (
    CORRECTED_TRIPS_CTE,
    METRIC_AGGREGATES,
    TRIP_COLUMNS,
    VALID_TRIPS_CTE,
    valid_trips_sql,
)

STREAM_DAILY_STATS = f"""
WITH {VALID_TRIPS_CTE} SELECT pickup_date, pickup_ntaname, {METRIC_AGGREGATES} FROM valid GROUP BY pickup_date, pickup_ntaname
"""

STREAM_DAY_CLOSE = f"""
WITH {VALID_TRIPS_CTE},
marked AS (SELECT *, coalesce(loaded_at > pickup_date + INTERVAL 27 HOURS, false) AS late FROM valid)
SELECT pickup_date, pickup_ntaname, count(*) FILTER (NOT late) AS on_time_trips, count(*) FILTER (late) AS late_trips,
       avg(total_amount) FILTER (NOT late) AS avg_total_amount
FROM marked GROUP BY pickup_date, pickup_ntaname
"""

STREAM_FINAL_DAYS = f"""
WITH {VALID_TRIPS_CTE},
delivered AS (
    SELECT *, pickup_date + INTERVAL 27 HOURS AS closes_at,
           coalesce(loaded_at, pickup_datetime) AS arrival,
           CASE WHEN arrival > '2015-09-20 12:00:00' THEN 2 WHEN arrival > '2015-08-10 12:00:00' THEN 1 ELSE 0 END
               AS delivery
    FROM valid
    WHERE pickup_date >= '1970-01-01' AND pickup_datetime <= coalesce(loaded_at, now()::TIMESTAMP) + INTERVAL 1 DAY),
clocks AS (
    SELECT delivery, max(max(pickup_datetime)) OVER () AS latest,
           max(max(pickup_datetime)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM delivered GROUP BY delivery)
SELECT pickup_date, pickup_ntaname, {METRIC_AGGREGATES}
FROM delivered JOIN clocks USING (delivery)
WHERE closes_at <= latest AND (seen IS NULL OR closes_at > seen)
GROUP BY pickup_date, pickup_ntaname
"""

STREAM_TRIP_INGEST = f"WITH {VALID_TRIPS_CTE} SELECT DISTINCT {TRIP_COLUMNS} FROM valid"

STREAM_ZONE_WINDOWS = f"""
WITH {VALID_TRIPS_CTE},
placed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, *
    FROM valid)
SELECT window_start, pickup_ntaname, count(*) AS trip_count, sum(total_amount) AS revenue FROM placed GROUP BY ALL
"""

STREAM_ZONE_SESSIONS = f"""
WITH {VALID_TRIPS_CTE},
gaps AS (
    SELECT pickup_ntaname, pickup_datetime,
           pickup_datetime > lag(pickup_datetime) OVER (PARTITION BY pickup_ntaname ORDER BY pickup_datetime)
               + INTERVAL 30 MINUTES AS opens
    FROM valid),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pickup_ntaname ORDER BY pickup_datetime) AS spell FROM gaps)
SELECT pickup_ntaname, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS trip_count
FROM numbered GROUP BY pickup_ntaname, spell
"""

STREAM_MART_CORRECTIONS = f"""
WITH {CORRECTED_TRIPS_CTE}
SELECT pickup_date, pickup_ntaname, count(*) AS trip_count,
       avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_total_amount
FROM ({valid_trips_sql("corrected")}) GROUP BY pickup_date, pickup_ntaname
"""
