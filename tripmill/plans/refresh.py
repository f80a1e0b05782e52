"""Incrementally refresh the mart by rebuilding only the dates with newly loaded trips."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmill.functions.times import as_utc, time_literal
from tripmill.operators.daily_stats import (
    compute_daily_trip_stats,
    filter_loaded_as_of,
    filter_valid_trips,
)
from tripmill.operators.totals import Totals, checkpoint_with_totals, verify
from tripmill.period import Days
from tripmill.sources.ledger import Ledger
from tripmill.sources.monthly_table import Mart

log = logging.getLogger(__name__)

LOAD_PROGRESS_SCHEMA = {
    "loaded_through": "timestamp_ntz",
    "mart_rows": "bigint",
    "trip_total": "bigint",
}


def refresh(
    trips: DataFrame, mart: Mart, ledger_path: str, run_time: datetime
) -> Totals:
    """Rebuild each date with a valid trip loaded since the last refresh, however old the date is.

    The first run builds every date. The ledger's watermark advances to ``run_time`` only after the
    rebuilt dates are verified, so the next run fully reprocesses a failed one. A run at or before
    the watermark is a no-op. Returns the totals of the rebuilt dates.
    """
    run_time = as_utc(run_time)
    ledger = Ledger(trips.sparkSession, ledger_path, LOAD_PROGRESS_SCHEMA)
    watermark = ledger.read().agg(F.max("loaded_through")).first()[0]
    if watermark is not None and run_time <= watermark:
        return Totals(0, 0)

    loaded_trips = filter_loaded_as_of(trips, run_time)
    if watermark is None:
        stats, expected_totals = checkpoint_with_totals(
            compute_daily_trip_stats(loaded_trips, processed_at=run_time)
        )
        affected_dates = Days.of(stats)
    else:
        affected_dates = Days.of(
            filter_valid_trips(
                loaded_trips.filter(col("loaded_at") > time_literal(watermark))
            )
        )
        stats, expected_totals = checkpoint_with_totals(
            compute_daily_trip_stats(loaded_trips, affected_dates, run_time)
        )

    mart.create()
    mart.replace_period(affected_dates, stats)
    stored_totals = verify(
        "refreshed dates", expected_totals, mart.totals(affected_dates)
    )
    ledger.record(
        loaded_through=run_time,
        mart_rows=stored_totals.rows,
        trip_total=stored_totals.trips,
    )
    log.info(
        "refreshed %d dates with %s, from loads up to %s",
        len(affected_dates),
        stored_totals,
        run_time,
    )
    return stored_totals
