"""Model tests on held-out trips."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, explode, lit, sequence, to_date

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    make_trip,
)
from tripmill.errors import ModelError
from tripmill.models import linear, queries
from tripmill.models.anomalies import score_anomalies
from tripmill.models.fares import fit_zone_fares
from tripmill.models.forecast import forecast_demand
from tripmill.models.predictors import DurationModel, TipModel
from tripmill.models.zone_types import cluster_zones
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.period import Period
from tripmill.sources.tables import read_table
from tripmill.sql import VALID_TRIPS_CTE


def test_recovers_fare_coefficients_unless_features_are_collinear(spark):
    def make_metered_trip(zone, miles, minutes):
        return make_trip(
            zone=zone,
            minutes=minutes,
            trip_distance=miles,
            fare_amount=3 + 2 * miles + minutes / 2,
        )

    trips = [make_metered_trip("free", 1.0 + n % 7, 5 + n % 11) for n in range(30)]
    trips += [make_metered_trip("locked", 1.0 + n, 3 + 3 * n) for n in range(30)]
    trips += [make_metered_trip("fixed", 0.1, 5 + n) for n in range(30)]
    trips += [make_metered_trip("rare", 1.0 + n % 7, 5 + n % 11) for n in range(29)]

    null_estimates = [None] * 4
    expected = [
        ("free", 30, 3.0, 2.0, 0.5, 0.0),
        ("locked", 30, *null_estimates),
        ("fixed", 30, *null_estimates),
    ]
    assert_rows(
        fit_zone_fares(make_df(spark, "trips", trips)), expected, tolerance=1e-6
    )


def test_duration_model_predicts_finite_duration_for_every_holdout_trip(
    spark, data_dir
):
    result = queries.duration_model(spark, data_dir)
    sql = f"""WITH {VALID_TRIPS_CTE} SELECT trip_id, pickup_datetime, duration_minutes AS actual_minutes
              FROM valid WHERE pickup_date >= '2015-10-01'"""

    assert_matches_sql(result.drop("predicted_minutes"), sql, data_dir)
    assert all(
        0 <= minutes < math.inf
        for (minutes,) in collect_sorted_rows(result, "predicted_minutes")
    )


def test_duration_model_halves_median_baseline_error(spark, sample_dir):
    sql = f"WITH {VALID_TRIPS_CTE} SELECT median(duration_minutes) FROM valid WHERE pickup_date < '2015-10-01'"
    [(median,)] = connect_duckdb(sample_dir).sql(sql).fetchall()
    predictions = queries.duration_model(spark, sample_dir).toArrow().to_pandas()

    error = (predictions.actual_minutes - predictions.predicted_minutes).abs().median()
    assert error <= (predictions.actual_minutes - median).abs().median() / 2


def test_tip_model_predicts_probability_for_every_holdout_card_trip(spark, data_dir):
    result = queries.tip_model(spark, data_dir)
    sql = f"""WITH {VALID_TRIPS_CTE} SELECT trip_id, pickup_datetime, if(isnan(tip_amount), NULL, tip_amount > 0) AS tipped
              FROM valid WHERE pickup_date >= '2015-10-01' AND payment_type = 'card'"""

    assert_matches_sql(result.drop("tip_probability"), sql, data_dir)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(result, "tip_probability")
    )


def test_tip_model_meets_auc_threshold(spark, sample_dir):
    predictions = (
        queries.tip_model(spark, sample_dir)
        .dropna(subset="tipped")
        .toArrow()
        .to_pandas()
    )
    num_tipped = predictions.tipped.sum()
    num_untipped = (~predictions.tipped).sum()

    roc_auc = (
        predictions.tip_probability.rank()[predictions.tipped].mean()
        - (num_tipped + 1) / 2
    ) / num_untipped
    assert roc_auc >= 0.65


@pytest.mark.parametrize("tip", [0.0, 2.0])
def test_models_handle_single_training_trip_and_unseen_zones(spark, tip):
    train_df = filter_valid_trips(make_df(spark, "trips", [make_trip(tip_amount=tip)]))
    test_df = filter_valid_trips(
        make_df(
            spark,
            "trips",
            [make_trip(zone=None, passenger_count=None), make_trip(zone="new")],
        )
    )

    assert_rows(
        DurationModel.fit(train_df).predict(test_df).select("predicted_minutes"),
        [(10.0,)] * 2,
    )
    assert_rows(
        TipModel.fit(train_df).predict(test_df).select("tip_probability"),
        [(float(tip > 0),)] * 2,
    )


def test_duration_model_fits_separate_effect_per_known_zone(spark, sample_dir):
    zones = sorted(
        {
            zone
            for (zone,) in collect_sorted_rows(
                read_table(spark, sample_dir, "city_zones"), "ntaname"
            )
        }
    )
    minutes_by_zone = {zone: 5 + i / 2 for i, zone in enumerate(zones)}
    trips = filter_valid_trips(
        make_df(
            spark,
            "trips",
            [
                make_trip(zone=zone, minutes=duration)
                for zone, duration in minutes_by_zone.items()
            ],
        )
    )
    model = DurationModel.fit(
        trips.withColumn("copy", explode(sequence(lit(1), lit(2_000))))
    )

    assert dict(
        collect_sorted_rows(model.predict(trips), "pickup_ntaname", "predicted_minutes")
    ) == pytest.approx(minutes_by_zone, abs=0.2)


def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 3)
    with pytest.raises(ModelError, match="not converged"):
        queries.tip_model(spark, sample_dir)


def test_forecast_includes_actuals_and_last_week_baseline(spark, data_dir):
    sql = f"""
        WITH {VALID_TRIPS_CTE},
        grid AS (
            SELECT DATE '2015-10-18' + unnest(range(14))::INT AS day, pickup_ntaname AS name
            FROM (SELECT DISTINCT pickup_ntaname FROM valid WHERE pickup_date < '2015-10-18'))
        SELECT day AS pickup_date, name AS pickup_ntaname, count(*) FILTER (valid.pickup_date = day) AS actual_trips,
               count(*) FILTER (valid.pickup_date BETWEEN '2015-10-11' AND '2015-10-17'
                                AND isodow(valid.pickup_date) = isodow(day)) AS baseline_trips
        FROM grid JOIN valid ON valid.pickup_ntaname IS NOT DISTINCT FROM name GROUP BY day, name"""
    result = queries.demand_forecast(spark, data_dir)

    assert_matches_sql(result.drop("forecast_trips"), sql, data_dir)
    assert all(
        0 <= trip_count < math.inf
        for (trip_count,) in collect_sorted_rows(result, "forecast_trips")
    )


def test_forecast_beats_baseline_without_data_leakage(spark, sample_dir):
    trips = read_table(spark, sample_dir, "trips")
    horizon = Period.parse("2015-10-18", "2015-10-31")
    result = forecast_demand(trips, horizon)
    result_without_holdout = forecast_demand(
        trips.where(~horizon.has_date(to_date("pickup_datetime"))), horizon
    )
    predictions = result.toArrow().to_pandas()

    error = (predictions.forecast_trips - predictions.actual_trips).abs().sum()
    assert (
        error
        <= 0.95 * (predictions.baseline_trips - predictions.actual_trips).abs().sum()
    )
    assert_rows(
        result_without_holdout.drop("actual_trips"),
        collect_sorted_rows(result.drop("actual_trips")),
    )


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    sql = f"""WITH {VALID_TRIPS_CTE} SELECT pickup_ntaname, list(hour(pickup_datetime)) FROM valid
              WHERE pickup_ntaname <> '' GROUP BY ALL HAVING count(*) >= 50"""
    hours_by_zone = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    result = pd.DataFrame(
        sorted(collect_sorted_rows(queries.zone_clusters(spark, data_dir))),
        columns=["zone", "n", "id", "away"],
    )
    assert dict(zip(result.zone, result.n, strict=True)) == {
        zone: len(hours) for zone, hours in hours_by_zone.items()
    }
    assert list(result.id.unique()) == list(range(min(4, len(hours_by_zone))))

    profiles = np.array(
        [
            np.bincount(hours_by_zone[zone], minlength=24) / len(hours_by_zone[zone])
            for zone in result.zone
        ]
    )
    centroids = [
        profiles[result.id == cluster].mean(axis=0) for cluster in result.id.unique()
    ]
    for profile, cluster, centroid_distance in zip(
        profiles, result.id, result.away, strict=True
    ):
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert centroid_distance == pytest.approx(distances[cluster], abs=1e-9)
        assert centroid_distance <= distances.min() + 1e-9


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    trips = read_table(spark, sample_dir, "trips")
    assert collect_sorted_rows(
        cluster_zones(trips.repartition(7))
    ) == collect_sorted_rows(cluster_zones(trips))


def test_two_distinct_profiles_produce_two_clusters(spark):
    hours_by_zone = {
        "a": (1, 2, 3),
        "b": (9, 9, 10),
        "c": (1, 2, 3),
        "d": (1, 2, 3),
        "e": (9, 9, 10),
        "": (5, 5, 5),
    }
    trips = [
        make_trip(f"2015-09-01 {hour:02}:00", zone)
        for zone, hours in hours_by_zone.items()
        for hour in hours
    ]

    result = cluster_zones(make_df(spark, "trips", trips), min_trips=3)
    assert_rows(
        result,
        [
            (zone, 3, cluster, 0.0)
            for zone, cluster in zip("abcde", (0, 1, 0, 0, 1), strict=True)
        ],
    )


def test_every_valid_trip_has_finite_anomaly_score(spark, data_dir):
    result = queries.trip_anomaly_scores(spark, data_dir)

    assert_matches_sql(
        result.select("trip_id"),
        f"WITH {VALID_TRIPS_CTE} SELECT trip_id FROM valid",
        data_dir,
    )
    assert all(
        0 <= score < math.inf
        for (score,) in collect_sorted_rows(result, "anomaly_score")
    )


def test_multivariate_outliers_score_highest(spark):
    rng = random.Random(0)

    def simulate_trip(
        trip_id,
        destination,
        miles,
        duration_factor=1.0,
        fare_factor=1.0,
        total_factor=1.0,
    ):
        miles *= rng.uniform(0.9, 1.1)
        minutes = 4 * miles * duration_factor * rng.uniform(0.9, 1.1)
        fare = (3 + 2 * miles + minutes / 4) * fare_factor
        amounts = {"fare_amount": fare, "total_amount": 1.2 * fare * total_factor}
        pickup_time = at("2015-09-01 10:00") + timedelta(minutes=trip_id % 120)
        return make_trip(
            pickup_time,
            "A",
            minutes,
            trip_id=trip_id,
            dropoff_ntaname=destination,
            trip_distance=miles,
            **amounts,
        )

    trips = [
        simulate_trip(i, *rng.choice([("near", 2), ("far", 8)])) for i in range(2_000)
    ]
    trips += [
        simulate_trip(-1, "near", 8),
        simulate_trip(-2, "near", 2, duration_factor=4),
        simulate_trip(-3, "near", 2, fare_factor=3),
    ]
    trips += [simulate_trip(-4, "near", 2, total_factor=3)]
    top_anomalies = (
        score_anomalies(make_df(spark, "trips", trips))
        .orderBy(desc("anomaly_score"))
        .limit(4)
    )

    assert collect_sorted_rows(top_anomalies, "trip_id", "oddest") == [
        (-1, "distance"),
        (-2, "duration"),
        (-3, "fare"),
        (-4, "total"),
    ]
