"""Ingest raw text lines and raw trips into typed, validated tables.

Both jobs write accepted and rejected records as partitions of the same directory. This takes a
single pass over the input and a single write, so every row lands in exactly one partition.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from tripmill.functions.text import first_matching_label, matches_fully
from tripmill.functions.trips import rule_violation_flags, is_valid
from tripmill.operators.joins import LookupTable
from tripmill.operators.totals import verify
from tripmill.period import DATE_PATTERN
from tripmill.sources import storage
from tripmill.sources.partitions import replace_partitions
from tripmill.sources.tables import TABLE_SCHEMAS, TRIP_RECORD_SCHEMA, to_ddl

# Raw line format: the field separator, the null marker, and the accepted pattern for each data type.
FIELD_SEPARATOR = "\t"
NULL_FIELD = "\\N"
FIELD_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "timestamp_ntz": DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}

LINE_KEY = ["file_name", "line_no"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop file headers and add a ``status`` and the typed trip columns to the remaining lines.

    The status is ``field_count``, ``bad_value`` or ``ok``, and the trip columns are null unless it is
    ``ok``. Spark's casts alone are too lenient: they trim whitespace and accept ``nan`` and ``1e3``.
    """
    raw_fields = {
        name: get("_fields", index) for index, name in enumerate(TRIP_RECORD_SCHEMA)
    }
    parsed_fields = {
        name: (
            when(
                matches_fully(raw_fields[name], FIELD_PATTERNS[dtype]),
                raw_fields[name].try_cast(dtype),
            )
            if dtype in FIELD_PATTERNS
            else nullif(raw_fields[name], lit(NULL_FIELD))
        )
        for name, dtype in TRIP_RECORD_SCHEMA.items()
    }
    error_conditions = {
        "field_count": ~size("_fields").eqNullSafe(len(TRIP_RECORD_SCHEMA)),
        "bad_value": reduce(
            or_,
            [
                col(name).isNull() & (raw_field != NULL_FIELD)
                for name, raw_field in raw_fields.items()
            ],
        ),
    }
    return (
        lines.filter(col("line_no") != 1)
        .withColumn("_fields", split("line_text", FIELD_SEPARATOR))
        .withColumns(parsed_fields)
        .withColumn("status", first_matching_label(error_conditions, "ok"))
        .withColumns(
            {
                name: when(col("status") == "ok", col(name))
                for name in TRIP_RECORD_SCHEMA
            }
        )
        .drop("_fields")
    )


@dataclass(frozen=True)
class ParsedLineTable:
    """A table with parsed trips in the ``status=ok`` partition and quarantined lines in the other partitions."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all loaded lines. Only quarantined lines retain their raw text."""
        schema = TABLE_SCHEMAS["trip_lines"] | TRIP_RECORD_SCHEMA | {"status": "string"}
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path)

    def trips(self) -> DataFrame:
        """Return the successfully parsed trips."""
        return self.read().filter(col("status") == "ok").select(*TRIP_RECORD_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the lines that failed schema validation, with their raw text and status."""
        return (
            self.read()
            .filter(col("status") != "ok")
            .select(*LINE_KEY, "line_text", "status")
        )

    def load(self, lines: DataFrame) -> None:
        """Parse and append the lines that are not yet stored, so reloading a file is idempotent."""
        if storage.exists(self.spark, self.path):
            # Compare only against files in the incoming batch to avoid shuffling the full history.
            incoming_files = LookupTable.of(lines.select("file_name").distinct())
            existing_keys = LookupTable.of(
                incoming_files.join(
                    self.read().select(*LINE_KEY), ["file_name"], "left_semi"
                )
            )
            lines = existing_keys.join(lines, LINE_KEY, "left_anti")
        new_lines = parse_lines(lines).withColumn(
            "line_text", when(col("status") != "ok", col("line_text"))
        )
        new_lines.write.mode("append").partitionBy("status").parquet(self.path)


@dataclass(frozen=True)
class ValidatedTripTable:
    """A trip table partitioned by validation result into ``verdict=valid`` and ``verdict=rejected``."""

    spark: SparkSession
    path: str

    def valid(self) -> DataFrame:
        """Return the trips that pass all validation rules."""
        return (
            self._read().filter(col("verdict") == "valid").select(*TRIP_RECORD_SCHEMA)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected trips, with one violation flag per rule."""
        return self._read().filter(col("verdict") == "rejected").drop("verdict")

    def screen(self, trips: DataFrame) -> tuple[int, int]:
        """Validate ``trips`` and overwrite the table with the results.

        Returns the valid and rejected counts, after verifying that they sum to the input count.
        """
        flags = [
            is_violated.alias(rule)
            for rule, is_violated in rule_violation_flags().items()
        ]
        validation_status = (
            when(is_valid(), "valid").otherwise("rejected").alias("verdict")
        )
        replace_partitions(
            trips.select(*TRIP_RECORD_SCHEMA, *flags, validation_status),
            self.path,
            "verdict",
            ["valid", "rejected"],
        )

        stored_counts = dict(self._read().groupBy("verdict").count().collect())
        valid_count = stored_counts.get("valid", 0)
        rejected_count = stored_counts.get("rejected", 0)
        verify("screened trips", trips.count(), valid_count + rejected_count)
        return valid_count, rejected_count

    def _read(self) -> DataFrame:
        schema = (
            TRIP_RECORD_SCHEMA
            | dict.fromkeys(rule_violation_flags(), "boolean")
            | {"verdict": "string"}
        )
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path)
