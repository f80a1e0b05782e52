"""Predict trip duration and tip probability. Both models take the output of ``filter_valid_trips``."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, log, nanvl, sqrt

from tripmill.functions.trips import pickup_hour
from tripmill.models.features import (
    MAX_MILES,
    MAX_MINUTES,
    ZoneIndex,
    clamp,
    log_miles,
    time_slot,
)
from tripmill.models.linear import Features, LinearScore


@dataclass(frozen=True)
class DurationModel:
    """Regression of log duration on a quadratic in log distance, plus zone and time-of-day effects."""

    zones: ZoneIndex
    log_minutes: LinearScore

    @staticmethod
    def _features() -> Features:
        log_distance = log_miles(steps_per_unit=8)
        return Features(
            categories={"zone": col("zone_number"), "slot": time_slot()},
            numbers={"distance": log_distance, "bend": (log_distance - 1) ** 2},
        )

    @classmethod
    def fit(cls, valid_trips: DataFrame) -> Self:
        """Fit the model, excluding obvious meter errors. Falls back to five minutes per mile if no trips remain."""
        minutes = col("duration_minutes")
        train_trips = valid_trips.filter(
            minutes.between(0.5, MAX_MINUTES) & (col("trip_distance") <= MAX_MILES)
        )
        zones = ZoneIndex.of(train_trips)
        fitted = LinearScore.least_squares(
            zones.attach(train_trips), cls._features(), log(minutes)
        )
        return cls(zones, fitted or LinearScore(math.log(5), slopes={"distance": 1.0}))

    def predict(self, valid_trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, which is finite and positive."""
        minutes = exp(self.log_minutes.apply(self._features()))
        return (
            self.zones.attach(valid_trips)
            .withColumn("predicted_minutes", minutes)
            .drop("zone_number")
        )


def was_tipped() -> Column:
    """Return whether a tip was given, or null if ``tip_amount`` is null or NaN."""
    return nanvl("tip_amount", lit(None)) > 0


@dataclass(frozen=True)
class TipModel:
    """Logistic regression that predicts tipping from zone, hour, passenger count and distance."""

    zones: ZoneIndex
    log_odds: LinearScore

    @staticmethod
    def _features() -> Features:
        return Features(
            categories={
                "zone": col("zone_number"),
                "hour": pickup_hour(),
                "party": coalesce(clamp("passenger_count", 0, 7), lit(0)),
                "distance": sqrt(clamp("trip_distance", 0, 25) * 2).cast("int"),
            }
        )

    @classmethod
    def fit(cls, valid_trips: DataFrame) -> Self:
        """Fit the model on trips with a known tip amount. Falls back to a probability of 0.5 if there are none."""
        labelled = valid_trips.filter(was_tipped().isNotNull())
        zones = ZoneIndex.of(labelled)
        return cls(
            zones,
            LinearScore.logistic(zones.attach(labelled), cls._features(), was_tipped())
            or LinearScore(0.0),
        )

    def predict(self, valid_trips: DataFrame) -> DataFrame:
        """Add ``tip_probability``. The tip and total amounts are not used as features."""
        probability = 1 / (1 + exp(-self.log_odds.apply(self._features())))
        return (
            self.zones.attach(valid_trips)
            .withColumn("tip_probability", probability)
            .drop("zone_number")
        )
