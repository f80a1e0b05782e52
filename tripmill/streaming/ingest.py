"""Deduplicate a stream's valid trip records, append them to a table, and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.trips import rule_violation_flags, is_valid
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.operators.joins import LookupTable
from tripmill.period import Days
from tripmill.sources.monthly_table import TripTable
from tripmill.sources.tables import TRIP_RECORD_SCHEMA
from tripmill.streaming.sinks import append_to_parquet


def _find_duplicate_candidates(table: TripTable, valid_df: DataFrame) -> DataFrame:
    """Return the stored records whose pickup date and hash match a record in ``valid_df``.

    Only those dates are read, and no other stored rows are shuffled as long as the hashes can be broadcast.
    """
    record_hash = xxhash64(*TRIP_RECORD_SCHEMA).alias("record_hash")
    incoming_hashes = LookupTable.of(
        valid_df.select("pickup_date", record_hash).distinct()
    )
    stored_df = table.read(Days.of(incoming_hashes.rows)).select("*", record_hash)
    return incoming_hashes.join(stored_df, ["record_hash"], "left_semi")


def append_new_records(table: TripTable, trips: DataFrame) -> None:
    """Append the distinct valid records in ``trips`` that are not already in the table."""
    valid_df = filter_valid_trips(trips)
    stored_df = _find_duplicate_candidates(table, valid_df).selectExpr(
        *TRIP_RECORD_SCHEMA, "true AS is_stored"
    )
    combined_df = stored_df.unionByName(
        valid_df.selectExpr(*TRIP_RECORD_SCHEMA, "false AS is_stored")
    )
    deduplicated_df = combined_df.groupBy(*TRIP_RECORD_SCHEMA).agg(
        bool_or("is_stored").alias("is_stored")
    )
    table.append(deduplicated_df.filter("NOT is_stored"))


def ingest_trips(
    trips: DataFrame, table: TripTable, quarantine_path: str, checkpoint_dir: str
) -> list[DataStreamWriter]:
    """Store each distinct valid record once, and quarantine every invalid row with its rule violation flags.

    Records are deduplicated against the target table, however late a duplicate arrives. Stateful streaming
    deduplication would keep every record in state indefinitely and shuffle all its copies to one task.
    Checking the table also makes batch retries idempotent, because records already written are skipped.
    """
    table.create()
    violation_flags = [
        is_violated.alias(rule) for rule, is_violated in rule_violation_flags().items()
    ]
    rejected_df = trips.filter(~is_valid().eqNullSafe(True)).select(
        *TRIP_RECORD_SCHEMA, *violation_flags
    )
    writer = trips.select(*TRIP_RECORD_SCHEMA).writeStream.option(
        "checkpointLocation", f"{checkpoint_dir}/accepted"
    )
    return [
        writer.foreachBatch(lambda batch_df, _: append_new_records(table, batch_df)),
        append_to_parquet(quarantine_path, rejected_df, f"{checkpoint_dir}/rejected"),
    ]
