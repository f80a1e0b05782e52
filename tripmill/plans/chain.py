"""Build dependent marts in topological order, based on their declared inputs and outputs."""

import graphlib
import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from tripmill.errors import LineageError
from tripmill.operators.daily_stats import compute_daily_trip_stats
from tripmill.operators.totals import Totals, checkpoint_with_totals, verify
from tripmill.sources.monthly_table import Mart

log = logging.getLogger(__name__)

# In the monthly mart, pickup_date is the first day of the month.
MONTHLY_STATS_SCHEMA = {
    "pickup_date": "date",
    "pickup_ntaname": "string",
    "active_days": "bigint",
    "trip_count": "bigint",
    "passenger_count": "bigint",
    "avg_distance": "double",
    "avg_total_amount": "double",
    "avg_duration_minutes": "double",
}


@dataclass(frozen=True)
class Job:
    """A pipeline step that reads and writes named tables."""

    name: str
    inputs: Sequence[str]
    outputs: Sequence[str]
    run: Callable[[], object]


def run_in_dependency_order(jobs: Sequence[Job]) -> list[str]:
    """Run each job after its upstream jobs and return the job names in execution order.

    An exception aborts the remaining jobs. Nothing runs if a table has multiple writers or the jobs form a cycle.
    """
    writer_counts = Counter(table for job in jobs for table in job.outputs)
    if duplicate_outputs := sorted(
        table for table, count in writer_counts.items() if count > 1
    ):
        raise LineageError(
            f"declared as an output more than once: {', '.join(duplicate_outputs)}"
        )
    dependencies = {
        index: [
            i
            for i, other in enumerate(jobs)
            if i != index and set(other.outputs) & set(job.inputs)
        ]
        for index, job in enumerate(jobs)
    }
    try:
        ordered_jobs = [
            jobs[index]
            for index in graphlib.TopologicalSorter(dependencies).static_order()
        ]
    except graphlib.CycleError as error:
        raise LineageError(
            "cycle: " + " -> ".join(jobs[index].name for index in error.args[1])
        ) from error
    for job in ordered_jobs:
        log.info("job %s finished: %s", job.name, job.run())
    return [job.name for job in ordered_jobs]


def monthly_stats(daily_stats: DataFrame) -> DataFrame:
    """Roll up daily mart rows by month and zone.

    Weighting the daily averages by ``trip_count`` gives per-trip averages, because a valid trip always
    has a distance, a total and a duration. Fares and tips can be null, so they are not rolled up.
    """
    weighted_averages = [
        (F.sum(col(name) * col("trip_count")) / F.sum("trip_count")).alias(name)
        for name in ("avg_distance", "avg_total_amount", "avg_duration_minutes")
    ]
    return daily_stats.groupBy(
        trunc("pickup_date", "month").alias("pickup_date"), "pickup_ntaname"
    ).agg(
        F.count("*").alias("active_days"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("passenger_count").alias("passenger_count"),
        *weighted_averages,
    )


def build_daily_mart(
    trips: DataFrame, daily_mart: Mart, processed_at: datetime | None = None
) -> Totals:
    """Overwrite the daily mart with statistics for all valid trips and verify the write."""
    stats, expected_totals = checkpoint_with_totals(
        compute_daily_trip_stats(trips, processed_at=processed_at)
    )
    daily_mart.overwrite(stats)
    return verify("daily mart", expected_totals, daily_mart.totals())


def build_monthly_mart(daily_mart: Mart, monthly_mart: Mart) -> int:
    """Rebuild the monthly mart from the stored daily mart and verify that their trip counts match."""
    monthly_mart.overwrite(monthly_stats(daily_mart.read()))
    return verify(
        "trips in the monthly mart",
        daily_mart.totals().trips,
        monthly_mart.totals().trips,
    )


def build_mart_jobs(
    trips: DataFrame,
    daily_mart: Mart,
    monthly_mart: Mart,
    processed_at: datetime | None = None,
) -> list[Job]:
    """Return the jobs that build the monthly and daily marts. New mart jobs can go anywhere in the list."""
    return [
        Job(
            "monthly_stats",
            [daily_mart.path],
            [monthly_mart.path],
            lambda: build_monthly_mart(daily_mart, monthly_mart),
        ),
        Job(
            "daily_stats",
            ["trips"],
            [daily_mart.path],
            lambda: build_daily_mart(trips, daily_mart, processed_at),
        ),
    ]
