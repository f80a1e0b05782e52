"""Schemas and readers for the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import TimestampType

from tripmill.functions.times import from_epoch_micros

# A schema maps column names to Spark SQL types, in column order. All timestamps are in UTC.
Schema = dict[str, str]

TRIP_RECORD_SCHEMA: Schema = {
    "trip_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    "pickup_ntaname": "string",
}

TRIPS_SCHEMA: Schema = TRIP_RECORD_SCHEMA | {
    "dropoff_ntaname": "string",
    "payment_type": "string",
    "extra": "double",
    "tolls_amount": "double",
    "loaded_at": "timestamp_ntz",
}

MART_KEY_SCHEMA: Schema = {"pickup_date": "date", "pickup_ntaname": "string"}

DAILY_METRICS_SCHEMA: Schema = MART_KEY_SCHEMA | {
    "trip_count": "bigint",
    "passenger_count": "bigint",
    "avg_distance": "double",
    "avg_fare_amount": "double",
    "avg_tip_amount": "double",
    "avg_total_amount": "double",
    "avg_duration_minutes": "double",
}

DAILY_STATS_SCHEMA: Schema = DAILY_METRICS_SCHEMA | {"processed_at": "timestamp_ntz"}

TABLE_SCHEMAS: dict[str, Schema] = {
    "trips": TRIPS_SCHEMA,
    "trip_changes": {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
    }
    | TRIP_RECORD_SCHEMA,
    "trip_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "stored_stats": DAILY_STATS_SCHEMA,
    "city_zones": {"ntaname": "string", "borough": "string"},
    "job_manifests": {
        "job_file": "string",
        "job_id": "string",
        "description": "string",
        "application": "string",
        "inputs": "array<string>",
        "outputs": "array<string>",
        "arguments": "array<string>",
    },
    "dag_manifests": {
        "dag_file": "string",
        "dag_id": "string",
        "description": "string",
        "schedule": "string",
        "start_date": "string",
        "catchup": "boolean",
        "tags": "array<string>",
        "jobs": "array<string>",
        "spark": (
            "struct<conn_id:string,jars_env:string,driver_memory:string,executor_memory:string,"
            "env_vars:array<struct<var_name:string,var_text:string>>>"
        ),
    },
    "dag_runs": {
        "run_id": "bigint",
        "dag_file": "string",
        "run_type": "string",
        "run_after": "timestamp_ntz",
        "data_interval_start": "timestamp_ntz",
        "first_date": "string",
        "last_date": "string",
        "ended_at": "timestamp_ntz",
    },
    "task_runs": {
        "attempt_id": "bigint",
        "run_id": "bigint",
        "job_id": "string",
        "try_number": "int",
        "outcome": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
    },
}

# A DAG's default run parameters and Spark config. Both are optional and passed to the compiled DAG without validation.
DAG_EXTRAS_SCHEMA: Schema = {
    "params": "map<string,string>",
    "spark_conf": "map<string,string>",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, with the table's declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the columns of an external source that appear in ``schema`` to their declared types.

    Timezone-aware timestamps are converted to UTC wall-clock time, regardless of the session time zone.
    """

    def cast_column(name: str) -> Column:
        if isinstance(df.schema[name].dataType, TimestampType):
            return from_epoch_micros(unix_micros(name)).cast(schema[name])
        return col(name).cast(schema[name])

    return df.withColumns(
        {name: cast_column(name) for name in df.columns if name in schema}
    )
