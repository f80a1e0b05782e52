"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

The reference queries define the expected results as simply as possible and are not meant to scale.
No job runs them; the tests compare the Spark results against them.
"""

IS_VALID = """
    trip_distance > 0 AND NOT isnan(trip_distance) AND total_amount > 0 AND NOT isnan(total_amount)
    AND dropoff_datetime > pickup_datetime"""

TRIP_COLUMNS = """
    trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    fare_amount, tip_amount, total_amount, pickup_ntaname"""

METRIC_AGGREGATES = """
    count(*) AS trip_count, sum(passenger_count)::BIGINT AS passenger_count,
    avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare_amount, avg(tip_amount) AS avg_tip_amount,
    avg(total_amount) AS avg_total_amount, avg(duration_seconds) / 60 AS avg_duration_minutes"""

PICKUP_MONTH_EXPR = "(year(pickup_date) * 100 + month(pickup_date))::INT"


def valid_trips_sql(table_name: str) -> str:
    """Return SQL that selects the valid trips in ``table_name`` with their pickup date and duration."""
    return f"""
    SELECT *, pickup_datetime::DATE AS pickup_date,
           date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime))
               AS duration_seconds,
           duration_seconds / 60 AS duration_minutes
    FROM {table_name} WHERE {IS_VALID}"""


VALID_TRIPS_CTE = f"valid AS ({valid_trips_sql('trips')})"

RUN_PERIODS_CTE = """
typed AS (
    SELECT *, nullif(first_date, '') AS first_text, nullif(last_date, '') AS last_text,
           len(list_filter([first_text, last_text], lambda text: text IS NOT NULL AND NOT (
               regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
               AND try_cast(text AS DATE) IS NOT NULL))) = 0 AS readable,
           coalesce(data_interval_start::DATE, run_after::DATE - 1) AS default_day
    FROM dag_runs),
periods AS (
    SELECT *,
           CASE WHEN readable THEN coalesce(try_cast(first_text AS DATE), default_day) END AS period_start,
           CASE WHEN readable THEN coalesce(try_cast(last_text AS DATE), period_start) END AS period_end
    FROM typed),
sound AS (SELECT * FROM periods WHERE period_start <= period_end)"""

CORRECTED_TRIPS_CTE = f"""
winners AS (
    SELECT * FROM trip_changes
    WHERE trip_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, change_id DESC) = 1),
added AS (SELECT {TRIP_COLUMNS} FROM winners WHERE change_type <> 'delete'),
corrected AS (SELECT {TRIP_COLUMNS} FROM trips ANTI JOIN winners USING (trip_id) UNION ALL SELECT * FROM added)"""
