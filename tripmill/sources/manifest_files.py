"""Read directories of YAML manifests as the ``job_manifests`` and ``dag_manifests`` tables.

Executors read the files and convert them to JSON, which Spark then casts to the table schema. This is
the only part of the package that requires PyYAML on the executors.
"""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_entries,
    pandas_udf,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from tripmill.sources.tables import DAG_EXTRAS_SCHEMA, TABLE_SCHEMAS, Schema


def _read_yaml_documents(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Return each ``*.yaml`` file's ``path`` and parsed ``document``, which is null for invalid YAML."""

    @pandas_udf("string")
    def yaml_to_json(contents: pd.Series) -> pd.Series:
        import yaml

        def convert_document(content: bytes) -> str | None:
            try:
                return json.dumps(yaml.safe_load(content), default=str, skipkeys=True)
            except (yaml.YAMLError, ValueError):
                return None

        return contents.map(convert_document)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.yaml")
        .load(manifest_dir)
    )
    return files.select(
        "path", try_parse_json(yaml_to_json("content")).alias("document")
    )


def _get_field(path: str) -> Column:
    return try_variant_get("document", f"$.{path}", "variant")


def _as_string(value: Column) -> Column:
    """Extract a string from a variant. Any other type becomes null, which validation reports as blank."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _as_string_array(value: Column) -> Column:
    """Convert a variant to a string array. A value that is present but not an array becomes ``[null]``."""
    elements = transform(value.try_cast("array<variant>"), _as_string)
    return when(value.isNotNull(), coalesce(elements, array(lit(None))))


def _as_name_value_pairs(value: Column) -> Column:
    """Convert a variant to name-value string pairs. A value that is present but not a map becomes ``[null]``."""
    string_map = transform_values(
        value.try_cast("map<string,variant>"),
        lambda _, map_value: _as_string(map_value),
    )
    return when(value.isNotNull(), coalesce(map_entries(string_map), array(lit(None))))


def _read_manifests(
    spark: SparkSession, manifest_dir: str, schema: Schema, overrides: dict[str, Column]
) -> DataFrame:
    converters = {
        "string": _as_string,
        "array<string>": _as_string_array,
        "boolean": lambda value: value.try_cast("boolean"),
    }
    columns = [
        (
            overrides[name]
            if name in overrides
            else converters[data_type](_get_field(name))
        )
        .cast(data_type)
        .alias(name)
        for name, data_type in schema.items()
    ]
    return _read_yaml_documents(spark, manifest_dir).select(*columns)


def read_job_manifests(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Return one unvalidated row per job manifest in ``manifest_dir``."""
    return _read_manifests(
        spark, manifest_dir, TABLE_SCHEMAS["job_manifests"], {"job_file": col("path")}
    )


def read_dag_manifests(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Return one unvalidated row per DAG manifest in ``manifest_dir``, including the ``DAG_EXTRAS_SCHEMA`` columns."""
    spark_fields = [
        _as_string(_get_field(f"spark.{name}"))
        for name in ("conn_id", "jars_env", "driver_memory", "executor_memory")
    ]
    overrides = {
        "dag_file": col("path"),
        "spark": struct(
            *spark_fields, _as_name_value_pairs(_get_field("spark.env_vars"))
        ),
        "params": _get_field("params").try_cast(DAG_EXTRAS_SCHEMA["params"]),
        "spark_conf": _get_field("spark.conf").try_cast(
            DAG_EXTRAS_SCHEMA["spark_conf"]
        ),
    }
    return _read_manifests(
        spark,
        manifest_dir,
        TABLE_SCHEMAS["dag_manifests"] | DAG_EXTRAS_SCHEMA,
        overrides,
    )
