"""An append-only log of completed steps, used to resume a job after a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.sources import storage
from tripmill.sources.tables import Schema, to_ddl


class Ledger:
    """A Parquet directory with one single-row file per verified step."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """Return all recorded entries, or an empty DataFrame on first use."""
        storage.make_folder(self.spark, self.path)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self.path)

    def record(self, **entry: object) -> None:
        """Append one entry atomically."""
        columns = [
            lit(str(entry[name])).cast(data_type).alias(name)
            for name, data_type in self.schema.items()
        ]
        self.spark.range(1, numPartitions=1).select(*columns).write.mode(
            "append"
        ).parquet(self.path)
