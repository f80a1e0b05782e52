"""Overwrite selected partitions of a Parquet table, leaving the other partitions unchanged.

Spark commits the new files only after every task has succeeded, so a lost executor or a failed job
leaves the old rows in place. The commit is not atomic across partitions: a table supports only one
writer at a time, and an interrupted job must be rerun.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from tripmill.sources import storage

# Prefix of the directories under the table path where Spark stages new partitions until they are committed.
STAGING_PREFIX = ".spark-staging-"


def list_partitions(spark: SparkSession, path: str, partition_col: str) -> set[str]:
    """Return the values of ``partition_col`` that have a partition directory under ``path``."""
    name_parts = (name.partition("=") for name in storage.list_names(spark, path))
    return {value for name, _, value in name_parts if name == partition_col}


def restore_lost_partitions(spark: SparkSession, path: str, partition_col: str) -> None:
    """Recover from staging any partition that a killed writer deleted but had not yet replaced.

    Rerunning the job would not restore the existing rows that it was only carrying over.
    """
    staging_dirs = [
        f"{path}/{name}"
        for name in storage.list_names(spark, path)
        if name.startswith(STAGING_PREFIX)
    ]
    for marker in storage.sort_newest_first(
        spark, [f"{directory}/_SUCCESS" for directory in staging_dirs]
    ):
        staging_dir = marker.removesuffix("/_SUCCESS")
        for value in list_partitions(
            spark, staging_dir, partition_col
        ) - list_partitions(spark, path, partition_col):
            storage.move(
                spark,
                f"{staging_dir}/{partition_col}={value}",
                f"{path}/{partition_col}={value}",
            )


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    partition_values: Iterable[object],
    sort_cols: Sequence[str] = (),
) -> None:
    """Overwrite the partitions in ``partition_values``, and any others present in ``df``, with ``df``.

    ``df`` may be derived from the table being overwritten.
    """
    spark = df.sparkSession
    observation = Observation()
    observed_df = df.observe(observation, collect_set(partition_col).alias("values"))
    writer = observed_df.sortWithinPartitions(
        partition_col, *sort_cols
    ).write.partitionBy(partition_col)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    # Dynamic partition overwrite skips partitions with no new rows, so truncate them explicitly.
    skipped_partitions = {
        str(value)
        for value in set(partition_values).difference(observation.get["values"])
    }
    for value in skipped_partitions & list_partitions(spark, path, partition_col):
        df.limit(0).drop(partition_col).write.mode("overwrite").parquet(
            f"{path}/{partition_col}={value}"
        )
