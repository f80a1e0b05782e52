"""Validate job manifests and publish the valid ones as a catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, lit, size, split, when

from tripmill.functions.text import (
    first_matching_label,
    has_blank,
    is_blank,
    array_or_empty,
)
from tripmill.lineage.assets import declarations
from tripmill.operators.joins import LookupTable
from tripmill.sources.tables import write_table


def content_error_conditions() -> dict[str, Column]:
    """Return the job manifest error conditions in reporting order, excluding id checks."""
    return {
        "bad_asset": has_blank(col("inputs")) | has_blank(col("outputs")),
        "missing_application": is_blank(col("application")),
        "bad_argument": has_blank(col("arguments")),
    }


def escapes_repository(path: Column) -> Column:
    """Return whether an application path is absolute or traverses above its root. Symlinks are not resolved."""

    def update_depth(depth: Column, part: Column) -> Column:
        return (
            when((depth < 0) | part.isin("", "."), depth)
            .when(part == "..", depth - 1)
            .otherwise(depth + 1)
        )

    return path.startswith("/") | (
        aggregate(split(path, "/"), lit(0), update_depth) < 0
    )


def check_job_manifests(job_manifests: DataFrame) -> DataFrame:
    """Add ``status``: each manifest's first error, or ``ok``. Files after the first with an id are duplicates."""
    duplicate_ids = (
        job_manifests.groupBy("job_id")
        .agg(F.min("job_file").alias("first_file"), count("*").alias("definitions"))
        .filter(col("definitions") > 1)
    )
    id_errors = {
        "missing_id": is_blank(col("job_id")),
        "duplicate_id": col("job_file") > col("first_file"),
    }
    status = first_matching_label(id_errors | content_error_conditions(), "ok").alias(
        "status"
    )
    return (
        LookupTable.of(duplicate_ids)
        .join(job_manifests, ["job_id"], "left")
        .select(*job_manifests.columns, status)
    )


def publish_catalog(job_manifests: DataFrame, output_dir: str) -> DataFrame:
    """Write three tables to a new ``output_dir`` and return ``report``.

    ``jobs`` holds the valid manifests, ``job_assets`` their exploded inputs and outputs, and ``report``
    the status of every file. In ``jobs``, ``outside_repository`` flags applications that must not be launched.
    """
    validated = check_job_manifests(job_manifests)
    flagged = validated.withColumn(
        "outside_repository", escapes_repository(col("application"))
    )
    valid_jobs = write_table(
        flagged.filter(col("status") == "ok").drop("status"), f"{output_dir}/jobs"
    )
    write_table(declarations(valid_jobs), f"{output_dir}/job_assets")
    counts = [
        size(array_or_empty(col(f"{side}s"))).alias(f"{side}_count")
        for side in ("input", "output")
    ]
    return write_table(
        validated.select("job_file", "job_id", "status", *counts),
        f"{output_dir}/report",
    )
