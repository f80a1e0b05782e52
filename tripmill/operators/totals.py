"""Control totals: the two numbers by which a write to a mart is verified."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripmill.errors import VerificationError
from tripmill.operators.materialize import checkpoint_with_metrics


@dataclass(frozen=True)
class Totals:
    """How many mart rows there are, and how many trips they stand for."""

    rows: int
    trips: int

    def __str__(self) -> str:
        return f"{self.rows} rows for {self.trips} trips"

    @classmethod
    def of(cls, mart_rows: DataFrame) -> Self:
        """Take both totals in one job."""
        rows, trips = mart_rows.agg(count("*"), F.sum("trip_count")).first()
        return cls(rows, trips or 0)


def checkpoint_with_totals(mart_rows: DataFrame) -> tuple[DataFrame, Totals]:
    """Fix the values of mart rows and take their totals on the way, so that what is written is what was counted."""
    mart_rows, found = checkpoint_with_metrics(
        mart_rows, rows=count("*"), trips=F.sum("trip_count")
    )
    return mart_rows, Totals(found["rows"], found["trips"] or 0)


def verify[T](subject: str, computed: T, stored: T) -> T:
    """Return the stored figure if it equals the computed one, and raise otherwise."""
    if stored != computed:
        raise VerificationError(
            f"{subject}: computed {computed}, but read back {stored}"
        )
    return stored
