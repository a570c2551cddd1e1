"""Test the models against simple baselines on held-out trips and against effects injected into synthetic trips."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from coachyard.functions.times import arrives_before
from coachyard.models.demand_shifts import find_demand_shifts
from coachyard.models.forecast import forecast_terminal_passengers
from coachyard.models.route_profiles import PROFILE_CENTRES, cluster_routes
from coachyard.models.unusual_trips import rank_unusual_trips
from coachyard.plans import learning
from coachyard.plans.context import HOLIDAY, TRAINING_CUTOFF
from coachyard.plans.sql import equivalent_sql
from coachyard.schema import ROUTE, TRIPS
from tests.awkward_tables import write_tables
from tests.support import (
    create_df,
    query_parquet_tables,
    rows,
    collect_sorted_rows,
    make_trip,
)

START_TIME = datetime(2024, 11, 1)


@pytest.fixture(scope="module")
def trips(season):
    return (
        query_parquet_tables(season.root, equivalent_sql("timed_trips"))
        .to_pandas()
        .set_index("trip_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def earlier(trips):
    return trips[trips.arrival_date < TRAINING_CUTOFF]


@pytest.fixture(scope="module")
def later(trips):
    return trips[trips.arrival_date >= TRAINING_CUTOFF]


def get_test_trip_predictions(predictions_df, test_trips):
    predictions = predictions_df.toPandas().set_index("trip_id").sort_index()
    assert predictions.index.equals(test_trips.index)
    return predictions


def predict_group_medians(train_trips, test_trips, keys, column):
    medians = train_trips.groupby(keys)[column].median().rename("usual")
    return test_trips.join(medians, on=keys).usual.fillna(train_trips[column].median())


def create_daily_trips_df(spark, counts):
    """Create a DataFrame with one row per trip from a city-by-day matrix of trip counts."""
    daily_counts = [
        (city, START_TIME + timedelta(days=day), int(count))
        for (city, day), count in np.ndenumerate(counts)
    ]
    counts_df = create_df(
        spark,
        "origin_city_id bigint, arrived_at timestamp_ntz, trips int",
        daily_counts,
    )
    return counts_df.selectExpr(
        "*", "1L AS terminal_id", "explode(array_repeat(1, trips))"
    )


def test_duration_model_beats_route_median_baseline(spark, season, earlier, later):
    predicted = get_test_trip_predictions(
        learning.predict_trip_minutes(spark, season.root), later
    ).predicted_minutes
    baseline = predict_group_medians(
        earlier[earlier.duration_minutes.between(1, 1440)],
        later,
        list(ROUTE),
        "duration_minutes",
    )
    actual = later.duration_minutes.where(later.duration_minutes.between(1, 1440))

    assert (predicted > 0).all()
    assert abs(predicted - actual).mean() < 0.9 * abs(baseline - actual).mean()


def test_passenger_model_beats_class_median_baseline(spark, season, earlier, later):
    estimated = get_test_trip_predictions(
        learning.estimate_passengers(spark, season.root), later
    ).estimated_passengers
    baseline = predict_group_medians(
        earlier[earlier.passengers >= 0], later, ["vehicle_class_id"], "passengers"
    )
    actual = later.passengers.where(later.passengers >= 0)

    assert (estimated >= 0).all()
    assert abs(estimated - actual).mean() < 0.9 * abs(baseline - actual).mean()


def test_vehicle_classifier_beats_majority_class_baseline(
    spark, season, earlier, later
):
    predicted = get_test_trip_predictions(
        learning.classify_vehicle_class(spark, season.root), later
    ).predicted_class_id
    majority_class = earlier.vehicle_class_id.mode()[0]

    assert set(predicted) <= set(earlier.vehicle_class_id)
    assert (predicted == later.vehicle_class_id).mean() >= (
        later.vehicle_class_id == majority_class
    ).mean() + 0.25


def test_forecast_beats_mean_baseline_without_data_leakage(season, trips):
    trips_df = season.read(TRIPS)
    forecast, history_only_forecast = (
        forecast_terminal_passengers(input_df, HOLIDAY)
        .toPandas()
        .sort_values(["terminal_id", "arrival_date"])
        for input_df in (trips_df, trips_df.where(arrives_before(HOLIDAY)))
    )
    history = trips[trips.arrival_date < HOLIDAY]
    daily_means = (
        history.groupby("terminal_id").passengers.sum()
        / (HOLIDAY - history.arrival_date.min()).days
    )
    actual = forecast.actual_passengers

    assert len(forecast) == 7 * len(daily_means)
    assert actual.sum() == trips[trips.arrival_date >= HOLIDAY].passengers.sum()
    assert list(forecast.forecast_passengers) == pytest.approx(
        list(history_only_forecast.forecast_passengers)
    )
    assert (
        abs(forecast.forecast_passengers - actual).sum()
        < 0.9 * abs(forecast.terminal_id.map(daily_means) - actual).sum()
    )


@pytest.mark.parametrize("stored_trips", [20, 0])
def test_imputation_trains_on_any_year_and_returns_no_rows_without_training_data(
    spark, tmp_path, stored_trips
):
    times = ("20/12/2025 11:00", "20/12/2025 12:00")
    tables = {
        "trips": [
            make_trip(trip_id, "2025-12-10 12:00", passengers=30)
            for trip_id in range(stored_trips)
        ],
        "vehicle_classes": [(1, "Bus")],
        "arrivals": [
            (
                1,
                line_no,
                START_TIME,
                "Norte",
                "Alfa",
                "Oriente",
                "Rionegro",
                vehicle_class,
                *times,
                passengers,
            )
            for line_no, vehicle_class, passengers in [
                (1, None, "28"),
                (2, "Bus", None),
            ]
        ],
    }
    repaired_df = learning.repair_arrivals(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(repaired_df, "vehicle_class", "passengers") == (
        [("Bus", 28), ("Bus", 30)] if stored_trips else []
    )


def test_route_clustering_logs_non_convergence(spark, warehouse, caplog):
    synthetic_trips = [
        make_trip(i, START_TIME + timedelta(hours=i), origin_city_id=i)
        for i in range(3)
    ]
    cluster_routes(warehouse, create_df(spark, TRIPS.ddl, synthetic_trips), clusters=1)
    assert "did not converge" not in caplog.text
    cluster_routes(
        warehouse,
        create_df(spark, TRIPS.ddl, synthetic_trips),
        clusters=1,
        most_iterations=1,
    )
    assert "did not converge" in caplog.text


def test_route_clusters_are_compact_and_centroids_are_saved(season, trips, warehouse):
    routes = (
        cluster_routes(warehouse, season.read(TRIPS))
        .toPandas()
        .set_index(list(ROUTE))
        .sort_index()
    )
    counts = pd.crosstab([trips[key] for key in ROUTE], trips.arrival_hour)
    profiles = counts.div(routes.trip_count, axis=0).to_numpy()
    cluster_counts = counts.groupby(routes.cluster_no).sum()
    centroids = cluster_counts.div(cluster_counts.sum(axis=1), axis=0).to_numpy()
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(routes)), routes.cluster_no]
    baseline_distances = ((profiles - counts.sum().to_numpy() / len(trips)) ** 2).sum(
        axis=1
    )

    assert list(cluster_counts.index) == [0, 1, 2, 3]
    assert (
        assigned_distances @ routes.trip_count
        <= 0.5 * baseline_distances @ routes.trip_count
    )
    assert routes.trip_count[
        assigned_distances <= distances.min(axis=1)
    ].sum() >= 0.98 * len(trips)
    assert [
        share for *_, share in collect_sorted_rows(warehouse.read(PROFILE_CENTRES))
    ] == pytest.approx(centroids.ravel())


def test_high_volume_routes_get_separate_clusters_despite_many_low_volume_routes(
    spark, warehouse
):
    high_volume = [
        (city, hour)
        for city in range(4)
        for hour in range(6 * city, 6 * city + 6)
        for _ in range(100)
    ]
    low_volume = [(100 + i, i % 24) for i in range(96)]
    synthetic_trips = [
        make_trip(n, START_TIME + timedelta(hours=h), origin_city_id=city)
        for n, (city, h) in enumerate(high_volume + low_volume)
    ]
    routes_df = cluster_routes(warehouse, create_df(spark, TRIPS.ddl, synthetic_trips))
    assert collect_sorted_rows(routes_df.where("trip_count > 1"), "cluster_no") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    rng = np.random.default_rng(3)
    normal_trips = [
        make_trip(
            i,
            START_TIME + timedelta(days=i % 30, hours=8 + i % 3),
            int(rng.integers(110, 130)),
        )
        for i in range(900)
    ]
    # Long trips are normal on this second route.
    normal_trips += [
        make_trip(1000 + i, "2024-11-05 03:00", 600, origin_city_id=2, company_id=2)
        for i in range(50)
    ]
    anomalies = {
        "duration": make_trip(-1, "2024-11-05 09:00", 600),
        "passengers": make_trip(-2, "2024-11-05 09:00", 120, passengers=90),
        "company": make_trip(-3, "2024-11-05 09:00", 120, company_id=2),
        "vehicle_class": make_trip(-4, "2024-11-05 09:00", 120, vehicle_class_id=2),
        "hour": make_trip(-5, "2024-11-05 03:00", 120),
        "route": make_trip(-6, "2024-11-05 09:00", 120, terminal_id=2),
    }
    ranked_df = rank_unusual_trips(
        create_df(spark, TRIPS.ddl, [*normal_trips, *anomalies.values()])
    )

    assert ranked_df.count() == len(normal_trips) + len(anomalies)
    top_ranked = collect_sorted_rows(
        ranked_df.where(f"unusual_rank <= {len(anomalies)}"), "main_reason", "trip_id"
    )
    assert top_ranked == sorted(
        (reason, trip.trip_id) for reason, trip in anomalies.items()
    )


def test_demand_shifts_are_distinguished_from_seasonality_trend_and_temporary_closures(
    spark,
):
    rng = np.random.default_rng(5)
    days = np.arange(63)
    levels = {
        1: np.where(days < 30, 15, 35),
        2: np.where((days >= 20) & (days < 45), 10, 40),
        3: np.where(days < 25, 0, 12),
        4: np.where(days < 40, 12, 0),
        5: np.where((days >= 30) & (days < 35), 0, 25),
        6: np.where(days % 7 < 2, 45, 10),
        **{city: np.full(len(days), 25) for city in range(10, 40)},
    }
    daily_factors = (1 + days / 100) * np.where(days % 7 == 4, 1.4, 1)
    arrivals = [
        (city, int(day))
        for city, level in levels.items()
        for day in np.repeat(days, rng.poisson(level * daily_factors))
    ]
    synthetic_trips = [
        make_trip(n, START_TIME + timedelta(days=day), origin_city_id=city)
        for n, (city, day) in enumerate(arrivals)
    ]

    shifts = collect_sorted_rows(
        find_demand_shifts(create_df(spark, TRIPS.ddl, synthetic_trips)),
        "origin_city_id",
        "shift_date",
        "kind",
    )
    assert [
        (city, (day - date(2024, 11, 1)).days, kind) for city, day, kind in shifts
    ] == [
        (city, pytest.approx(day, abs=1), kind)
        for city, day, kind in [
            (1, 30, "rise"),
            (2, 20, "fall"),
            (2, 45, "rise"),
            (3, 25, "start"),
            (4, 40, "end"),
        ]
    ]


def test_high_variance_routes_cause_no_false_positives(spark):
    rng = np.random.default_rng(5)
    counts = rng.poisson(rng.lognormal(6, 0.3, size=(20, 63)))
    counts[0, 30:] *= 3
    assert rows(
        find_demand_shifts(create_daily_trips_df(spark, counts)),
        "origin_city_id",
        "kind",
    ) == [(0, "rise")]


def test_shift_on_dominant_route_causes_no_false_positives_on_other_routes(spark):
    counts = np.full((15, 42), 50)
    counts[0] = np.where(np.arange(42) < 21, 400, 1200)
    assert rows(
        find_demand_shifts(create_daily_trips_df(spark, counts)),
        "origin_city_id",
        "kind",
    ) == [(0, "rise")]
