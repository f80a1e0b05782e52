"""DuckDB SQL equivalents of the audits with exact results, using their default arguments."""

from tripmill.sql import RUN_PERIODS_CTE, TRIP_COLUMNS, VALID_TRIPS_CTE

RECONCILE_MART = f"""
WITH {VALID_TRIPS_CTE},
marked AS (SELECT *, loaded_at IS NULL OR loaded_at <= '2015-10-16 03:00:00' AS seen FROM valid)
SELECT pickup_date,
       count(DISTINCT [pickup_ntaname]) FILTER (seen) AS stored_rows, count(*) FILTER (seen) AS stored_trips,
       count(DISTINCT [pickup_ntaname]) AS computed_rows, count(*) AS computed_trips,
       stored_rows = computed_rows AND stored_trips = computed_trips AS ok
FROM marked GROUP BY pickup_date
"""

MART_DRIFT = f"""
WITH {VALID_TRIPS_CTE},
kept AS (SELECT pickup_date, pickup_ntaname, count(*) AS n, sum(trip_count) AS trips FROM stored_stats GROUP BY ALL),
fresh AS (SELECT pickup_date, pickup_ntaname, count(*) AS trips FROM valid GROUP BY ALL)
SELECT coalesce(k.pickup_date, f.pickup_date) AS pickup_date,
       coalesce(k.pickup_ntaname, f.pickup_ntaname) AS pickup_ntaname,
       coalesce(k.n, 0) AS stored_rows, coalesce(k.trips, 0)::BIGINT AS stored_trips,
       coalesce(f.trips, 0) AS source_trips,
       CASE WHEN k.n IS NULL THEN 'missing' WHEN f.trips IS NULL THEN 'orphan' WHEN k.n > 1 THEN 'doubled'
            WHEN k.trips <> f.trips THEN 'miscounted' ELSE 'same' END AS status
FROM kept k FULL JOIN fresh f
    ON k.pickup_date = f.pickup_date AND k.pickup_ntaname IS NOT DISTINCT FROM f.pickup_ntaname
"""

BACKFILL_PLAN = f"""
WITH {VALID_TRIPS_CTE},
kept AS (
    SELECT pickup_date, count(*) > count(DISTINCT [pickup_ntaname]) AS doubled, min(processed_at) AS processed_at
    FROM stored_stats GROUP BY pickup_date),
fresh AS (SELECT pickup_date, count(*) AS trips, max(loaded_at) AS loaded_at FROM valid GROUP BY pickup_date),
due AS (
    SELECT pickup_date, trips,
           CASE WHEN doubled IS NULL THEN 'missing' WHEN doubled THEN 'doubled'
                WHEN loaded_at > processed_at THEN 'late' END AS reason
    FROM fresh LEFT JOIN kept USING (pickup_date) WHERE reason IS NOT NULL),
starts AS (
    SELECT pickup_date AS first_date FROM due d
    WHERE NOT EXISTS (SELECT 1 FROM due p WHERE p.pickup_date = d.pickup_date - 1 AND p.reason = d.reason))
SELECT first_date, max(pickup_date) AS last_date, reason, sum(trips)::BIGINT AS trip_count
FROM due ASOF JOIN starts ON pickup_date >= first_date GROUP BY first_date, reason
"""

RESOLVE_RUN_PERIODS = f"""
WITH {RUN_PERIODS_CTE}
SELECT run_id,
       CASE WHEN NOT readable THEN 'bad_date' WHEN period_start > period_end THEN 'reversed' ELSE 'ok' END AS status,
       period_start, period_end, (CASE WHEN status = 'ok' THEN period_end - period_start + 1 END)::INT AS day_count
FROM periods
"""

RUN_CONTROL_TOTALS = f"""
WITH {VALID_TRIPS_CTE}, {RUN_PERIODS_CTE},
run_days AS (
    SELECT run_id, run_after, pickup_date
    FROM sound JOIN (SELECT DISTINCT pickup_date FROM valid) ON pickup_date BETWEEN period_start AND period_end),
seen AS (
    SELECT run_id, count(DISTINCT (pickup_date, pickup_ntaname)) AS mart_rows, count(*) AS trip_total
    FROM run_days JOIN valid USING (pickup_date) WHERE loaded_at IS NULL OR loaded_at <= run_after GROUP BY run_id)
SELECT run_id, coalesce(mart_rows, 0) AS mart_rows, coalesce(trip_total, 0) AS trip_total,
       seen.trip_total IS NULL AS refused
FROM sound LEFT JOIN seen USING (run_id)
"""

OVERLAPPING_RUNS = f"""
WITH {RUN_PERIODS_CTE}, active AS (SELECT * FROM sound WHERE ended_at > run_after)
SELECT a.run_id, b.run_id AS other_run_id, a.dag_file,
       greatest(a.period_start, b.period_start) AS shared_start, least(a.period_end, b.period_end) AS shared_end
FROM active a JOIN active b ON a.dag_file = b.dag_file AND a.run_id < b.run_id
WHERE a.run_after < b.ended_at AND b.run_after < a.ended_at AND shared_start <= shared_end
"""

UNCOVERED_DAYS = f"""
WITH {RUN_PERIODS_CTE}, triggered AS (FROM sound WHERE run_after < '2015-11-02'),
scheduled AS (
    SELECT dag_file, min(try_cast(start_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS starts FROM dag_manifests
    WHERE catchup IS NOT TRUE AND (schedule LIKE '_% _% * * *' OR schedule IN ('@daily', '@hourly')) GROUP BY ALL),
spans AS (
    SELECT dag_file, greatest(min(period_start), min(starts)) AS owed_from
    FROM triggered JOIN scheduled USING (dag_file) GROUP BY ALL),
owed AS (SELECT dag_file, unnest(range(owed_from, DATE '2015-11-01', INTERVAL 1 DAY))::DATE AS day FROM spans),
missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY dag_file ORDER BY day))::INT AS streak FROM owed
    WHERE NOT EXISTS (FROM triggered t WHERE t.dag_file = owed.dag_file AND ended_at IS NOT NULL
                                         AND day BETWEEN period_start AND period_end))
SELECT dag_file, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS day_count
FROM missed GROUP BY dag_file, streak
"""

TRIP_PROFILE = """
WITH measures AS (
    SELECT pickup_datetime::DATE AS pickup_date,
           unnest(['passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'total_amount']) AS column_name,
           unnest([passenger_count::DOUBLE, trip_distance, fare_amount, tip_amount, total_amount]) AS x
    FROM trips)
SELECT pickup_date, column_name, count(*) AS row_count,
       count(*) FILTER (x IS NULL) AS null_count, count(*) FILTER (isnan(x)) AS nan_count,
       count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
       min(x) FILTER (NOT isnan(x)) AS min_value, max(x) FILTER (NOT isnan(x)) AS max_value
FROM measures GROUP BY pickup_date, column_name
"""

DEDUP_TRIPS = f"""
SELECT {TRIP_COLUMNS}, loaded_at, if(trip_id IS NULL, 1, count(*) OVER (PARTITION BY trip_id)) AS deliveries
FROM trips
QUALIFY trip_id IS NULL OR row_number() OVER (
    PARTITION BY trip_id
    ORDER BY loaded_at DESC NULLS LAST, pickup_datetime DESC NULLS LAST, dropoff_datetime DESC NULLS LAST,
             passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST,
             tip_amount DESC NULLS LAST, total_amount DESC NULLS LAST, pickup_ntaname DESC NULLS LAST) = 1
"""

LATE_ARRIVALS = f"""
WITH {VALID_TRIPS_CTE},
waits AS (
    SELECT pickup_date,
           greatest((epoch_us(loaded_at) - epoch_us(pickup_date + INTERVAL 3 HOURS) + 86399999999) // 86400000000, 1)
               AS days
    FROM valid)
SELECT pickup_date, days::INT AS wait_days, count(*) AS trip_count,
       sum(count(*)) OVER (PARTITION BY pickup_date ORDER BY days)
           / sum(count(*)) OVER (PARTITION BY pickup_date) AS covered_share
FROM waits GROUP BY pickup_date, days
"""

UNKNOWN_ZONES = """
SELECT pickup_ntaname, trip_count,
       (SELECT min(ntaname) FROM city_zones
        WHERE lower(nfc_normalize(trim(ntaname, ' '))) = lower(nfc_normalize(trim(pickup_ntaname, ' ')))) AS suggestion
FROM (SELECT pickup_ntaname, count(*) AS trip_count FROM trips GROUP BY pickup_ntaname)
WHERE NOT EXISTS (SELECT 1 FROM city_zones WHERE ntaname = pickup_ntaname)
"""

OUTLIER_TRIPS = f"""
WITH {VALID_TRIPS_CTE},
medians AS (
    SELECT pickup_ntaname AS name,
           list_sort(list(trip_distance))[(count(*) + 1) // 2] AS distance,
           list_sort(list(total_amount))[(count(*) + 1) // 2] AS total,
           list_sort(list(duration_seconds))[(count(*) + 1) // 2] AS duration
    FROM valid GROUP BY pickup_ntaname HAVING count(*) >= 20)
SELECT trip_id, pickup_datetime, pickup_ntaname, trip_distance, total_amount, duration_seconds,
       trip_distance > 8 * distance AS long_distance, total_amount > 8 * total AS high_total,
       duration_seconds > 8 * duration AS long_duration
FROM valid JOIN medians ON name IS NOT DISTINCT FROM pickup_ntaname
WHERE long_distance OR high_total OR long_duration
"""

JOB_RELIABILITY = """
WITH executions AS (
    SELECT dag_file, job_id, run_id, run_after, count(*) AS attempts, bool_or(outcome = 'failed') AS any_failed,
           last(coalesce(outcome, '') ORDER BY try_number, attempt_id) AS ending,
           sum(date_diff('microsecond', started_at, t.ended_at) // 1000000)
               FILTER (outcome = 'failed' AND t.ended_at >= started_at) AS lost
    FROM task_runs t JOIN dag_runs USING (run_id) GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY dag_file, job_id ORDER BY run_after, run_id)
              - row_number() OVER (PARTITION BY dag_file, job_id, ending ORDER BY run_after, run_id) AS island
    FROM executions),
streaks AS (SELECT *, count(*) OVER (PARTITION BY dag_file, job_id, ending, island) AS streak FROM islands)
SELECT dag_file, job_id, count(*) AS run_count, sum(attempts)::BIGINT AS attempt_count,
       count(*) FILTER (ending = 'failed') AS failed_runs,
       count(*) FILTER (ending = 'success' AND any_failed) AS recovered_runs,
       coalesce(sum(lost), 0)::BIGINT AS lost_seconds,
       coalesce(max(streak) FILTER (ending = 'failed'), 0) AS longest_failure_streak
FROM streaks GROUP BY dag_file, job_id
"""
