"""Parquet tables partitioned by pickup month, supporting overwrite by date and upsert by key.

Parquet has no row-level deletes, so a change rewrites the affected month partitions and leaves the rest untouched.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit

from tripmill.functions.trips import pickup_date, pickup_month
from tripmill.operators.materialize import checkpoint_with_metrics
from tripmill.operators.totals import Totals
from tripmill.period import Days, Period
from tripmill.sources import storage
from tripmill.sources.partitions import (
    replace_partitions,
    restore_lost_partitions,
    list_partitions,
)
from tripmill.sources.tables import (
    DAILY_STATS_SCHEMA,
    MART_KEY_SCHEMA,
    TRIP_RECORD_SCHEMA,
    Schema,
    to_ddl,
)

UNKNOWN_MONTH = 0


def _month_partition() -> Column:
    return coalesce(pickup_month(), lit(UNKNOWN_MONTH))


def collect_month_partitions(df: DataFrame) -> set[int]:
    """Collect the month partitions of ``pickup_date`` in ``df``. The result size is bounded by the date range."""
    return set(df.agg(collect_set(_month_partition())).first()[0])


class MonthlyTable:
    """A table with a ``pickup_date`` column, kept in one ``pickup_month=YYYYMM`` folder per month."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, file_order: Iterable[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_order = list(file_order)

    def create(self) -> None:
        """Create the table if it does not exist and recover from interrupted writes. Every writer calls this first."""
        storage.make_folder(self.spark, self.path)
        restore_lost_partitions(self.spark, self.path, "pickup_month")

    def read(self, period: Period | Days | None = None) -> DataFrame:
        """Read the table with ``pickup_month`` from a fresh file listing, optionally filtered to ``period``."""
        df = self.spark.read.schema(
            to_ddl(self.schema | {"pickup_month": "int"})
        ).parquet(self.path)
        return df if period is None else period.select(df)

    def read_months(self, months: Collection[int]) -> DataFrame:
        """Read the given month partitions."""
        return (
            self.read()
            .filter(col("pickup_month").isin(sorted(months)))
            .drop("pickup_month")
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.create()
        sorted_df = self._arranged(df).sortWithinPartitions(
            "pickup_month", *self.file_order
        )
        sorted_df.write.partitionBy("pickup_month").mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self.create()
        self.replace_months(self._stored_months(), df)

    def replace_months(self, months: Collection[int], df: DataFrame) -> None:
        """Overwrite ``months``, and any other month partition present in ``df``, with the rows of ``df``."""
        replace_partitions(
            self._arranged(df), self.path, "pickup_month", months, self.file_order
        )

    def replace_period(self, period: Period | Days, df: DataFrame) -> None:
        """Overwrite ``period`` with ``df``. Dates in the period that are missing from ``df`` are cleared."""
        self.create()
        if months := self._stored_months() & period.month_keys():
            df = self._outside(period, months).unionByName(self._stored_form(df))
        self.replace_months(months, df)

    def delete_period(self, period: Period | Days) -> None:
        """Delete the rows in ``period``. Succeeds even if the period has no rows."""
        self.create()
        if months := self._stored_months() & period.month_keys():
            self.replace_months(months, self._outside(period, months))

    def _stored_months(self) -> set[int]:
        return set(map(int, list_partitions(self.spark, self.path, "pickup_month")))

    def _outside(self, period: Period | Days, months: Collection[int]) -> DataFrame:
        return self.read_months(months).filter(
            ~expr(period.scan_filter(["pickup_date"]))
        )

    def _stored_form(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema)

    def _distribute(self, df: DataFrame) -> DataFrame:
        return df

    def _arranged(self, df: DataFrame) -> DataFrame:
        return self._distribute(self._stored_form(df)).withColumn(
            "pickup_month", _month_partition()
        )


class Mart(MonthlyTable):
    """A summary table. Each date's rows are written to a single file, and each file is sorted by ``key``.

    ``writers`` sets the number of write tasks; by default Spark chooses it based on data size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema = DAILY_STATS_SCHEMA,
        key: Iterable[str] = MART_KEY_SCHEMA,
        writers: int | None = None,
    ) -> None:
        self.key = list(key)
        self.writers = writers
        super().__init__(spark, path, schema, file_order=self.key)

    def totals(self, period: Period | Days | None = None) -> Totals:
        """Compute control totals for the stored rows."""
        return Totals.of(self.read(period))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing existing rows with matching keys. The operation is idempotent.

        A row with a ``trip_count`` of 0 is a tombstone that deletes its key from the mart.
        """
        self.create()
        df, metrics = checkpoint_with_metrics(
            self._stored_form(df), months=collect_set(_month_partition())
        )
        if not metrics["months"]:
            return
        existing_df = self.read_months(metrics["months"])
        updates_df = df.withColumn("is_new", lit(True))
        combined_df = self._distribute(
            existing_df.withColumn("is_new", lit(False)).unionByName(updates_df)
        )
        flagged_df = combined_df.withColumn(
            "key_is_replaced", F.max("is_new").over(Window.partitionBy(*self.key))
        )
        self.replace_months(
            metrics["months"],
            flagged_df.filter("if(is_new, trip_count > 0, NOT key_is_replaced)"),
        )

    def _distribute(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.writers, "pickup_date")
            if self.writers
            else df.repartition("pickup_date")
        )


class TripTable(MonthlyTable):
    """A table of trip records, written without a shuffle so that a high-volume month is spread across all tasks.

    Files include ``pickup_date`` and are sorted by it, which enables data skipping when reading a few
    days of a month. Trips without a pickup time are stored in the ``UNKNOWN_MONTH`` (0) partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema = TRIP_RECORD_SCHEMA
    ) -> None:
        super().__init__(
            spark, path, schema | {"pickup_date": "date"}, file_order=["pickup_date"]
        )

    def _stored_form(self, df: DataFrame) -> DataFrame:
        return super()._stored_form(df.withColumn("pickup_date", pickup_date()))
