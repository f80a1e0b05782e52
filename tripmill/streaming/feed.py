"""Read a directory as a stream, run streaming jobs, and replay stored tables through them.

The jobs in this package return writers that are configured but not started. The caller picks the
trigger: ``run_at_interval`` runs them indefinitely, and ``run_available_now`` until the input is exhausted.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmill.errors import SettingsError
from tripmill.functions.times import from_epoch_micros, time_literal
from tripmill.sources import storage
from tripmill.sources.tables import Schema, to_ddl

StreamJob = Callable[[DataFrame], Sequence[DataStreamWriter]]


def _parse_byte_size(size: str) -> int:
    if not (match := re.fullmatch(r"([1-9][0-9]*)([kmgt]?)", size.lower())):
        raise SettingsError(f"{size!r} is not a size such as 500m or 50g")
    return int(match[1]) * 1024 ** ("", "k", "m", "g", "t").index(match[2])


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, max_batch_size: str | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` recursively, in batches of up to ``max_batch_size`` (e.g. ``"50g"``)."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "recursiveFileLookup", "true"
    )
    if max_batch_size:
        reader = reader.option("maxBytesPerTrigger", _parse_byte_size(max_batch_size))
    return reader.parquet(path)


def file_arrival_time() -> Column:
    """Return the modification time of the source file for each row from ``read_parquet_stream``."""
    return from_epoch_micros(unix_micros("_metadata.file_modification_time"))


@contextmanager
def _start_queries(
    writers: Iterable[DataStreamWriter],
) -> Iterator[list[StreamingQuery]]:
    """Start the streaming queries from their checkpoints, and stop them all on exit."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.start())
        yield queries
    finally:
        for query in queries:
            query.stop()


def run_available_now(writers: Sequence[DataStreamWriter]) -> None:
    """Process all available input, then stop."""
    with _start_queries(
        writer.trigger(availableNow=True) for writer in writers
    ) as queries:
        for query in queries:
            query.awaitTermination()


def run_at_interval(writers: Sequence[DataStreamWriter], every: str) -> None:
    """Trigger a micro-batch at a fixed interval (e.g. ``"15 minutes"``) until any query stops or fails."""
    with _start_queries(
        writer.trigger(processingTime=every) for writer in writers
    ) as queries:
        for query in cycle(queries):
            if query.awaitTermination(timeout=1):
                return


def replay_as_stream(
    df: DataFrame,
    arrival_time: Column,
    cutoffs: Sequence[datetime],
    work_dir: str,
    job: StreamJob,
) -> None:
    """Replay a stored table through ``job`` in arrival order.

    ``cutoffs`` split the rows into deliveries by ``arrival_time``; nulls go into the first. Each
    delivery is one micro-batch, and the job is stopped and restarted from its checkpoint between them.
    ``work_dir`` is a new directory for the delivered files.
    """
    spark = df.sparkSession
    staging_dir = f"{work_dir}/waiting"
    input_dir = f"{work_dir}/inbox"
    delivery_index = sum(
        (
            when(arrival_time > time_literal(cutoff), 1).otherwise(0)
            for cutoff in cutoffs
        ),
        lit(0),
    )
    df.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
        staging_dir
    )
    storage.make_folder(spark, input_dir)
    for index in range(len(cutoffs) + 1):
        if storage.exists(spark, f"{staging_dir}/delivery={index}"):
            storage.move(
                spark, f"{staging_dir}/delivery={index}", f"{input_dir}/{index}"
            )
        run_available_now(job(read_parquet_stream(spark, input_dir, dict(df.dtypes))))
