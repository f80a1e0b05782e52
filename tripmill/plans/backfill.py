"""Backfill a long period month by month so that an interrupted job can resume."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripmill.errors import EmptyPeriodError
from tripmill.functions.times import as_utc, utc_now
from tripmill.functions.trips import pickup_month
from tripmill.operators.daily_stats import compute_daily_trip_stats
from tripmill.operators.materialize import checkpoint_rows
from tripmill.operators.totals import Totals
from tripmill.period import Period, month_key
from tripmill.plans.rebuild import MartStore, RebuildReport, publish
from tripmill.sources.ledger import Ledger

VERIFIED_MONTHS_SCHEMA = {
    "first_date": "date",
    "last_date": "date",
    "mart_rows": "bigint",
    "trip_total": "bigint",
    "processed_at": "timestamp_ntz",
}


def backfill(
    trips: DataFrame,
    mart: MartStore,
    period: Period,
    ledger_path: str,
    processed_at: datetime | None = None,
) -> list[RebuildReport]:
    """Rebuild, in order, the months of ``period`` that the ledger does not list as verified.

    A month is recorded in the ledger only after read-back verification, so a partially written month
    is fully overwritten on retry. Use a separate ledger for each backfill. The trips are scanned
    once for all pending months. A month with no valid trips is cleared, but ``EmptyPeriodError`` is
    raised if the entire period has none.
    """
    processed_at = as_utc(processed_at or utc_now())
    ledger = Ledger(trips.sparkSession, ledger_path, VERIFIED_MONTHS_SCHEMA)
    verified = {
        Period(*entry)
        for entry in ledger.read().select("first_date", "last_date").collect()
    }
    months = list(period.by_month())
    pending = [month for month in months if month not in verified]
    if not pending:
        return []

    stats = checkpoint_rows(
        compute_daily_trip_stats(
            trips, Period(pending[0].first, pending[-1].last), processed_at
        )
    )
    monthly_counts = stats.groupBy(pickup_month()).agg(count("*"), F.sum("trip_count"))
    totals_by_month = {
        key: Totals(row_count, trip_total)
        for key, row_count, trip_total in monthly_counts.collect()
    }
    if not totals_by_month and pending == months:
        raise EmptyPeriodError(f"no valid trips were picked up in {period}")

    mart.create()
    reports = []
    for month in pending:
        totals = totals_by_month.get(month_key(month.first), Totals(0, 0))
        reports.append(publish(mart, month, month.select(stats), totals))
        ledger.record(
            first_date=month.first,
            last_date=month.last,
            mart_rows=totals.rows,
            trip_total=totals.trips,
            processed_at=processed_at,
        )
    return reports
