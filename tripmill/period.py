"""The pickup dates that a job reads, replaces and verifies: an inclusive range or an arbitrary set of dates."""

import calendar
import heapq
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sequence, unix_date

from tripmill.errors import PeriodError
from tripmill.functions.times import as_utc, date_literal
from tripmill.functions.trips import pickup_month

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Maximum number of range predicates used for file skipping when scanning non-contiguous dates.
MAX_SCAN_RANGES = 8


def parse_date(text: str) -> date:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    if not re.fullmatch(DATE_PATTERN, text):
        raise PeriodError(f"{text!r} is not a date written as YYYY-MM-DD")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise PeriodError(f"{text!r} is not a date of the calendar") from error


def month_key(day: date) -> int:
    """Return the date's ``pickup_month`` partition value as YYYYMM."""
    return day.year * 100 + day.month


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise PeriodError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, first_date: str, last_date: str) -> Self:
        """Parse a period from two YYYY-MM-DD strings."""
        return cls(parse_date(first_date), parse_date(last_date))

    @classmethod
    def for_run(
        cls,
        run_after: datetime,
        first_date: str | None = None,
        last_date: str | None = None,
        interval_start: datetime | None = None,
    ) -> Self:
        """Resolve the period of a run whose parameters may be unset (``None`` or empty).

        The start defaults to the date of ``interval_start``, falling back to the day before the run.
        The end defaults to the start.
        """
        default_start = as_utc(interval_start or run_after - timedelta(days=1)).date()
        start = parse_date(first_date) if first_date else default_start
        return cls(start, parse_date(last_date) if last_date else start)

    def by_month(self) -> Iterator["Period"]:
        """Split the period at month boundaries and yield the parts in chronological order."""
        start = self.first
        while True:
            month_end = start.replace(
                day=calendar.monthrange(start.year, start.month)[1]
            )
            yield Period(start, min(month_end, self.last))
            if month_end >= self.last:
                return
            start = month_end + timedelta(days=1)

    def month_keys(self) -> set[int]:
        """Return the YYYYMM keys of the months that overlap the period."""
        return {month_key(month.first) for month in self.by_month()}

    def dates(self) -> Column:
        """Return an array column of all dates in the period."""
        return sequence(date_literal(self.first), date_literal(self.last))

    def has_date(self, day: Column) -> Column:
        """Return a predicate that checks whether ``day`` is within the period."""
        return day.between(date_literal(self.first), date_literal(self.last))

    def scan_filter(self, columns: Collection[str]) -> str:
        """Build a SQL predicate for the period on each of the three pickup columns present in ``columns``.

        Spark does not derive a month filter from a date filter. Supplying both enables partition
        pruning as well as row group skipping.
        """
        bounds_by_column = {
            "pickup_month": f"{month_key(self.first)} AND {month_key(self.last)}",
            "pickup_date": f"DATE '{self.first}' AND DATE '{self.last}'",
            "pickup_datetime": f"TIMESTAMP_NTZ '{self.first}' AND TIMESTAMP_NTZ '{self.last} 23:59:59.999999'",
        }
        return " AND ".join(
            f"{name} BETWEEN {bounds}"
            for name, bounds in bounds_by_column.items()
            if name in columns
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter trips or mart rows to pickups within the period, including the entire last day."""
        return df.filter(self.scan_filter(df.columns))


@dataclass(frozen=True)
class Days:
    """A set of pickup dates, not necessarily contiguous. Its size is bounded by the calendar, not the data volume.

    Python dates only cover years 1 to 9999. ``far_days`` stores dates outside that range as
    (days since the Unix epoch, month key) pairs.
    """

    dates: frozenset[date]
    far_days: frozenset[tuple[int, int]] = frozenset()

    def __len__(self) -> int:
        return len(self.dates) + len(self.far_days)

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Collect the distinct non-null ``pickup_date`` values from ``df``."""
        distinct_dates = (
            df.select("pickup_date")
            .dropna()
            .distinct()
            .select(unix_date("pickup_date"), pickup_month())
        )
        days = set(map(tuple, distinct_dates.collect()))
        epoch = date(1970, 1, 1)
        out_of_range = {
            day
            for day in days
            if not (date.min - epoch).days <= day[0] <= (date.max - epoch).days
        }
        return cls(
            frozenset(
                epoch + timedelta(days=epoch_day)
                for epoch_day, _ in days - out_of_range
            ),
            frozenset(out_of_range),
        )

    def month_keys(self) -> set[int]:
        """Return the YYYYMM keys of the months that contain the dates."""
        return set(map(month_key, self.dates)) | {month for _, month in self.far_days}

    def covering_periods(self) -> list[Period]:
        """Return at most ``MAX_SCAN_RANGES`` periods that cover ``dates``, split at the largest gaps."""
        days = sorted(self.dates)
        gaps = [
            (later - earlier, earlier, later)
            for earlier, later in pairwise(days)
            if (later - earlier).days > 1
        ]
        largest_gaps = heapq.nlargest(MAX_SCAN_RANGES - 1, gaps)
        starts = days[:1] + sorted(later for _, _, later in largest_gaps)
        ends = sorted(earlier for _, earlier, _ in largest_gaps) + days[-1:]
        return list(map(Period, starts, ends))

    def scan_filter(self, columns: Collection[str]) -> str:
        """Build a SQL predicate for the dates on the pickup columns present in ``columns``.

        An outlier date does not widen the scan.
        """
        date_expr = (
            "pickup_date" if "pickup_date" in columns else "date(pickup_datetime)"
        )
        periods = self.covering_periods()
        date_filter = (
            " OR ".join(period.scan_filter(columns) for period in periods) or "false"
        )
        if sum((period.last - period.first).days + 1 for period in periods) > len(
            self.dates
        ):
            date_literals = ", ".join(f"DATE '{day}'" for day in sorted(self.dates))
            date_filter = f"({date_filter}) AND {date_expr} IN ({date_literals})"
        if not self.far_days:
            return f"({date_filter})"
        epoch_days, months = zip(*sorted(self.far_days))
        out_of_range_filter = f"{date_expr} IN ({', '.join(f'date_from_unix_date({epoch_day})' for epoch_day in epoch_days)})"
        if "pickup_month" in columns:
            out_of_range_filter += (
                f" AND pickup_month IN ({', '.join(map(str, months))})"
            )
        return f"({date_filter} OR {out_of_range_filter})"

    def select(self, df: DataFrame) -> DataFrame:
        """Filter trips or mart rows to pickups on these dates."""
        return df.filter(self.scan_filter(df.columns))
