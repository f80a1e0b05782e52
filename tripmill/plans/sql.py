"""DuckDB reference queries for the stored output of the write jobs, using their default arguments."""

from tripmill.sql import (
    CORRECTED_TRIPS_CTE,
    METRIC_AGGREGATES,
    PICKUP_MONTH_EXPR,
    RUN_PERIODS_CTE,
    TRIP_COLUMNS,
    VALID_TRIPS_CTE,
    valid_trips_sql,
)

REBUILD_PERIOD = f"""
WITH {VALID_TRIPS_CTE}
SELECT * FROM stored_stats WHERE pickup_date NOT BETWEEN '2015-09-01' AND '2015-09-07'
UNION ALL
SELECT pickup_date, pickup_ntaname, {METRIC_AGGREGATES}, TIMESTAMP '2015-12-01 03:00:00'
FROM valid WHERE pickup_date BETWEEN '2015-09-01' AND '2015-09-07'
GROUP BY pickup_date, pickup_ntaname
"""

NIGHTLY_RUN = f"""
WITH {VALID_TRIPS_CTE}
SELECT pickup_date, pickup_ntaname, {METRIC_AGGREGATES}, pickup_date + INTERVAL 27 HOURS AS processed_at, {PICKUP_MONTH_EXPR} AS pickup_month
FROM valid
WHERE pickup_date BETWEEN '2015-08-30' AND '2015-09-01'
  AND (loaded_at IS NULL OR loaded_at <= pickup_date + INTERVAL 27 HOURS)
GROUP BY pickup_date, pickup_ntaname
"""

INCREMENTAL_REFRESH = f"""
WITH {VALID_TRIPS_CTE},
seen AS (SELECT * FROM valid WHERE loaded_at IS NULL OR loaded_at <= '2015-10-02 03:00:00'),
builds AS (
    SELECT pickup_date,
           if(max(loaded_at) > '2015-10-01 03:00:00', TIMESTAMP '2015-10-02 03:00:00', TIMESTAMP '2015-10-01 03:00:00')
               AS processed_at
    FROM seen GROUP BY pickup_date)
SELECT pickup_date, pickup_ntaname, {METRIC_AGGREGATES}, processed_at
FROM seen JOIN builds USING (pickup_date)
GROUP BY pickup_date, pickup_ntaname, processed_at
"""

DELETE_PERIOD = f"""
SELECT *, {PICKUP_MONTH_EXPR} AS pickup_month FROM stored_stats WHERE pickup_date NOT BETWEEN '2015-07-25' AND '2015-09-07'
"""

COMPACT_MART = f"""
SELECT *, {PICKUP_MONTH_EXPR} AS pickup_month FROM stored_stats
QUALIFY row_number() OVER (
    PARTITION BY pickup_date, pickup_ntaname
    ORDER BY processed_at DESC, trip_count DESC, passenger_count DESC, avg_distance DESC, avg_fare_amount DESC,
             avg_tip_amount DESC, avg_total_amount DESC, avg_duration_minutes DESC) = 1
"""

REPLAY_RUNS = f"""
WITH {VALID_TRIPS_CTE}, {RUN_PERIODS_CTE},
owners AS (
    SELECT pickup_date, run_id, run_after
    FROM (SELECT DISTINCT pickup_date FROM valid) JOIN sound ON pickup_date BETWEEN period_start AND period_end
    WHERE dag_file = 'dags/zone_stats.yaml'
    QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY run_after DESC, run_id DESC) = 1)
SELECT pickup_date, pickup_ntaname, count(*) AS trip_count, avg(total_amount) AS avg_total_amount, run_id
FROM valid JOIN owners USING (pickup_date)
WHERE loaded_at IS NULL OR loaded_at <= run_after
GROUP BY pickup_date, pickup_ntaname, run_id
"""

CHAINED_MARTS = f"""
WITH {VALID_TRIPS_CTE}
SELECT {PICKUP_MONTH_EXPR} AS pickup_month, pickup_ntaname, count(DISTINCT pickup_date) AS active_days, count(*) AS trip_count,
       sum(passenger_count)::BIGINT AS passenger_count, avg(trip_distance) AS avg_distance,
       avg(total_amount) AS avg_total_amount, avg(duration_minutes) AS avg_duration_minutes
FROM valid GROUP BY ALL
"""

LOAD_TRIP_FILES = r"""
WITH split AS (
    SELECT file_name, line_no,
           list_transform(string_split(line_text, chr(9)), lambda field: nullif(field, '\N')) AS f
    FROM trip_lines WHERE line_no <> 1),
checked AS (
    SELECT *, CASE
        WHEN len(f) IS DISTINCT FROM 9 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR (f[1] IS NOT NULL AND try_cast(f[1] AS BIGINT) IS NULL)
          OR NOT regexp_full_match(f[4], '-?[0-9]+') OR (f[4] IS NOT NULL AND try_cast(f[4] AS INT) IS NULL)
          OR len(list_filter(f[5:8], lambda x: NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?'))) > 0
          OR len(list_filter(f[2:3], lambda x: x IS NOT NULL AND NOT (
                 regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 AND x >= '0001' AND try_cast(x AS TIMESTAMP) IS NOT NULL))) > 0 THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM split)
SELECT file_name, line_no, status,
       try_cast(v[1] AS BIGINT) AS trip_id, try_cast(v[2] AS TIMESTAMP) AS pickup_datetime,
       try_cast(v[3] AS TIMESTAMP) AS dropoff_datetime, try_cast(v[4] AS INT) AS passenger_count,
       try_cast(v[5] AS DOUBLE) AS trip_distance, try_cast(v[6] AS DOUBLE) AS fare_amount,
       try_cast(v[7] AS DOUBLE) AS tip_amount, try_cast(v[8] AS DOUBLE) AS total_amount, v[9] AS pickup_ntaname
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM checked)
"""

QUARANTINE_TRIPS = f"""
SELECT {TRIP_COLUMNS},
       trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 AS bad_distance,
       total_amount IS NULL OR isnan(total_amount) OR total_amount <= 0 AS bad_total,
       pickup_datetime IS NULL OR dropoff_datetime IS NULL AS missing_time,
       NOT missing_time AND dropoff_datetime <= pickup_datetime AS bad_order
FROM trips WHERE bad_distance OR bad_total OR missing_time OR bad_order
"""

MERGE_TRIP_CHANGES = f"WITH {CORRECTED_TRIPS_CTE} SELECT * FROM corrected"

MART_CORRECTIONS = f"""
WITH {CORRECTED_TRIPS_CTE},
moved AS (SELECT {TRIP_COLUMNS} FROM trips SEMI JOIN winners USING (trip_id) UNION ALL SELECT * FROM added),
sides AS (
    SELECT 'old' AS side, pickup_date, pickup_ntaname, total_amount FROM ({valid_trips_sql("trips")})
    UNION ALL SELECT 'new', pickup_date, pickup_ntaname, total_amount FROM ({valid_trips_sql("corrected")})
    UNION ALL SELECT 'moved', pickup_date, pickup_ntaname, total_amount FROM ({valid_trips_sql("moved")})),
touched AS (
    SELECT pickup_date, pickup_ntaname,
           count(*) FILTER (side = 'old') AS old_trips, count(*) FILTER (side = 'new') AS new_trips,
           avg(total_amount) FILTER (side = 'old') AS old_avg_total,
           avg(total_amount) FILTER (side = 'new') AS new_avg_total
    FROM sides GROUP BY pickup_date, pickup_ntaname HAVING bool_or(side = 'moved'))
SELECT pickup_date, pickup_ntaname,
       CASE WHEN old_trips = 0 THEN 'insert' WHEN new_trips = 0 THEN 'delete' ELSE 'update' END AS action,
       old_trips, new_trips, old_avg_total, new_avg_total
FROM touched
"""

PAYMENT_MART = f"""
WITH {VALID_TRIPS_CTE},
known AS (
    SELECT pickup_date, pickup_ntaname, payment_type,
           CASE WHEN isfinite(COLUMNS('_amount$|^extra$')) THEN COLUMNS('_amount$|^extra$') END
    FROM valid),
gaps AS (SELECT *, abs(total_amount - (fare_amount + extra + tolls_amount + tip_amount)) AS gap FROM known)
SELECT pickup_date, pickup_ntaname, payment_type, count(*) AS trip_count,
       coalesce(sum(fare_amount), 0) AS fare_sum, coalesce(sum(extra), 0) AS extra_sum,
       coalesce(sum(tolls_amount), 0) AS tolls_sum, coalesce(sum(tip_amount), 0) AS tip_sum,
       coalesce(sum(total_amount), 0) AS revenue, count(*) FILTER (gap IS NULL) AS incomplete_trips,
       count(*) FILTER (gap > 0.005) AS unbalanced_trips,
       coalesce(sum(gap) FILTER (gap > 0.005), 0) AS unbalanced_amount
FROM gaps GROUP BY pickup_date, pickup_ntaname, payment_type
"""

TRIP_HISTORY = f"""
WITH counting AS (
    SELECT * FROM trip_changes
    WHERE trip_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY trip_id, changed_at ORDER BY change_id DESC) = 1),
versions AS (
    SELECT {TRIP_COLUMNS}, change_id, changed_at AS valid_from FROM counting WHERE change_type <> 'delete'
    UNION ALL
    SELECT {TRIP_COLUMNS}, NULL, NULL FROM trips)
SELECT *, (SELECT min(changed_at) FROM counting c
           WHERE c.trip_id = v.trip_id AND (valid_from IS NULL OR changed_at > valid_from)) AS valid_to
FROM versions v
"""
