"""Trip features shared by several models. All have low cardinality, so trips can be pre-aggregated by them."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, log, rint, when, xxhash64

from tripmill.functions.trips import pickup_hour, pickup_weekday

# Caps model size regardless of how many misspelt zone names the data contains.
MAX_ZONES = 20_000
MIN_ZONE_TRIPS = 3

# Otherwise valid trips that exceed these limits are treated as meter errors.
MAX_MILES = 100
MAX_MINUTES = 180
MAX_FARE = 500


def clamp(column: str, low: float, high: float) -> Column:
    """Clamp a column to ``[low, high]``. Returns null for null and NaN."""
    return expr(
        f"if({column} IS NULL OR isnan({column}), NULL, least(greatest({column}, {low}), {high}))"
    )


def log_step(value: Column, steps_per_unit: int) -> Column:
    """Return the natural logarithm, rounded to the nearest multiple of ``1 / steps_per_unit``."""
    return rint(log(value) * steps_per_unit) / steps_per_unit


def log_miles(steps_per_unit: int) -> Column:
    """Clamp the trip distance to a plausible range and return its bucketed logarithm."""
    return log_step(clamp("trip_distance", 0.1, MAX_MILES), steps_per_unit)


def time_slot() -> Column:
    """Encode the pickup hour as 0 to 23 on weekdays and 24 to 47 at weekends."""
    return pickup_hour() + when(pickup_weekday() > 5, 24).otherwise(0)


@dataclass(frozen=True)
class ZoneIndex:
    """Maps each frequent zone to a 1-based index. Rare spellings and unseen zones map to 0."""

    numbers: DataFrame

    @classmethod
    def of(cls, trips: DataFrame) -> Self:
        """Index the zones with at least ``MIN_ZONE_TRIPS`` trips, limited to the top ``MAX_ZONES`` by count."""
        zone_counts = (
            trips.groupBy(_zone_hash()).count().filter(col("count") >= MIN_ZONE_TRIPS)
        )
        top_zones = (
            zone_counts.orderBy(desc("count"), "zone_digest")
            .limit(MAX_ZONES)
            .toArrow()
            .select(["zone_digest"])
        )
        indices = pa.array(range(1, len(top_zones) + 1), pa.int32())
        return cls(
            trips.sparkSession.createDataFrame(
                top_zones.append_column("zone_number", indices)
            )
        )

    def attach(self, trips: DataFrame) -> DataFrame:
        """Add the pickup zone's index as ``zone_number``."""
        indexed = trips.select("*", _zone_hash()).join(
            broadcast(self.numbers), "zone_digest", "left"
        )
        return indexed.drop("zone_digest").fillna({"zone_number": 0})


def _zone_hash() -> Column:
    return xxhash64("pickup_ntaname").alias("zone_digest")
