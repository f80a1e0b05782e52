"""Repair a mart to which retried jobs appended the same days more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tripmill.sources.monthly_table import Mart
from tripmill.sources.tables import (
    DAILY_METRICS_SCHEMA,
    DAILY_STATS_SCHEMA,
    MART_KEY_SCHEMA,
)


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest row per date and zone by ``processed_at``.

    Ties are broken by the highest metric values, compared in column order.
    """
    version = struct(
        "processed_at",
        *[name for name in DAILY_METRICS_SCHEMA if name not in MART_KEY_SCHEMA]
    )
    latest_rows = df.groupBy(*MART_KEY_SCHEMA).agg(F.max(version).alias("kept"))
    return latest_rows.select(*MART_KEY_SCHEMA, "kept.*").select(*DAILY_STATS_SCHEMA)


def compact(mart: Mart) -> None:
    """Deduplicate the mart in place, writing each date's rows to a single sorted file."""
    mart.create()
    mart.overwrite(get_latest_rows(mart.read()))
