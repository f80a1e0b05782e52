"""Finely partitioned Parquet tables for streams that access only a few partitions per micro-batch."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from tripmill.operators.joins import LookupTable, shuffle_partitions
from tripmill.sources import storage
from tripmill.sources.partitions import replace_partitions, restore_lost_partitions
from tripmill.sources.tables import Schema, to_ddl

PICKUP_DAY_PARTITION = "unix_date(pickup_date)"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table partitioned by ``partition``, an integer SQL expression over the ``key`` columns.

    Reads and writes open files only in the targeted partitions. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str]
    partition: str = PICKUP_DAY_PARTITION

    def create(self) -> None:
        """Create the table if it does not exist and recover from interrupted writes. Every writer calls this first."""
        storage.make_folder(self.spark, self.path)
        restore_lost_partitions(self.spark, self.path, "part")

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of ``df``."""
        return set(df.agg(collect_set(expr(self.partition))).first()[0])

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/part={value}" for value in partitions]
        )
        existing_paths = [path for path in paths if storage.exists(self.spark, path)]
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(*existing_paths)
            .select(*self.schema)
        )

    def replace(self, partitions: Collection[int], df: DataFrame) -> None:
        """Overwrite ``partitions``, and any other partition present in ``df``, with the rows of ``df``.

        Rows are range-partitioned by key, so a large partition is written by several tasks.
        """
        output_df = df.select(*self.schema, expr(self.partition).alias("part"))
        repartitioned_df = output_df.repartitionByRange(
            shuffle_partitions(df), "part", *self.key
        )
        replace_partitions(repartitioned_df, self.path, "part", partitions, self.key)

    def upsert(self, df: DataFrame) -> set[int]:
        """Upsert ``df``, replacing all existing rows with matching keys, and return the affected partitions."""
        updates = LookupTable.of(df.select(*self.schema))
        if partitions := self.partitions_of(updates.rows):
            self.replace(
                partitions,
                updates.join(self.read(partitions), self.key, "left_anti").unionByName(
                    updates.rows
                ),
            )
        return partitions
