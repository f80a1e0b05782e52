"""Idempotent streaming sinks that neither lose nor duplicate rows when a failed batch is retried."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripmill.sources.monthly_table import Mart


def upsert_into(
    mart: Mart, aggregated_df: DataFrame, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation into the mart after each micro-batch.

    The rows hold full aggregate values rather than increments, so the write is idempotent.
    """
    mart.create()
    writer = aggregated_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(lambda batch_df, _: mart.upsert(batch_df))


def append_to_parquet(
    path: str, df: DataFrame, checkpoint_dir: str
) -> DataStreamWriter:
    """Append to a Parquet directory. The sink's metadata log ensures that Spark readers see only committed files."""
    return df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_dir
    )
