"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from tripmill.sources.tables import TABLE_SCHEMAS, to_ddl

_TEXT = pa.string()
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": _TEXT,
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(_TEXT),
    TABLE_SCHEMAS["dag_manifests"]["spark"]: pa.struct(
        dict.fromkeys(
            ["conn_id", "jars_env", "driver_memory", "executor_memory"], _TEXT
        )
        | {"env_vars": pa.list_(pa.struct({"var_name": _TEXT, "var_text": _TEXT}))}
    ),
}
_SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

# Disable partition coalescing and automatic broadcast joins so small tables are shuffled like large ones.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

at = datetime.fromisoformat
day = date.fromisoformat


def arrow_table(rows, schema):
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples, given a schema or an input table name."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(arrow_table(rows, schema), to_ddl(schema))


def make_trip(pickup="2015-09-01 10:00:00", zone="A", minutes=10, **columns):
    """Build a valid trip record with no ingestion delay. ``columns`` overrides the defaults."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        "trip_id": 1,
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 8.0,
        "tip_amount": 2.0,
        "total_amount": 10.0,
        "pickup_ntaname": zone,
        "payment_type": "card",
        "loaded_at": start + timedelta(minutes=minutes),
    }
    return defaults | columns


def change(change_id, change_type, changed_at, trip_id, **columns):
    """Build a CDC record whose trip columns come from ``make_trip``."""
    metadata = {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at and at(changed_at),
    }
    return metadata | make_trip(trip_id=trip_id, **columns)


def mart_row(pickup_date, zone="A", trip_count=99, **columns):
    """Build a stale row for the daily mart."""
    key = {"pickup_date": day(pickup_date), "pickup_ntaname": zone}
    averages = {
        name: 1.0 for name in TABLE_SCHEMAS["stored_stats"] if name.startswith("avg_")
    }
    return (
        key
        | averages
        | {
            "trip_count": trip_count,
            "passenger_count": 1,
            "processed_at": at("2015-01-01"),
        }
        | columns
    )


def job(job_id, inputs=(), outputs=(), **columns):
    """Build a valid job manifest."""
    manifest = {
        "job_file": f"jobs/{job_id}.yaml",
        "job_id": job_id,
        "application": "app.py",
    }
    return manifest | {"inputs": list(inputs), "outputs": list(outputs)} | columns


def dag(dag_id, jobs, **columns):
    """Build a valid DAG manifest, using the DAG ID as its file name."""
    settings = {
        "schedule": "0 3 * * *",
        "start_date": "2015-01-01",
        "spark": {"jars_env": "JARS"},
    }
    return (
        {"dag_file": dag_id, "dag_id": dag_id, "jobs": list(jobs)} | settings | columns
    )


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` matches ``expected`` in any order, including duplicates, with floats within ``tolerance``."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with each input registered as a table or view."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem not in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(df, sql, data_dir, tolerance=1e-9):
    """Assert that ``df`` has the same schema and rows as DuckDB's result for ``sql``."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.dtypes == list(
        zip(expected.columns, [_SPARK_TYPES[str(dtype)] for dtype in expected.types])
    )
    assert_rows(df, expected.fetchall(), tolerance)


def list_data_files(directory):
    """Return the relative paths of the Parquet files under a directory. Rewritten files get new names."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]
