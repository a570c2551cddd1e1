"""Machine learning plans. Estimators are trained on trips before a cutoff and evaluated on the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coachyard.functions.times import arrives_before, duration_minutes
from coachyard.models import forecast, trip_estimates, vehicle_class
from coachyard.models.demand_shifts import find_demand_shifts
from coachyard.models.repair import learn_repairs, repair_records
from coachyard.models.route_profiles import cluster_routes
from coachyard.models.unusual_trips import rank_unusual_trips
from coachyard.plans.context import (
    HOLIDAY,
    TRAINING_CUTOFF,
    create_empty_warehouse,
    open_tables,
    read,
)
from coachyard.schema import ARRIVALS, TRIPS


def predict_trip_minutes(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each holdout trip's actual duration and the saved model's prediction as of departure."""
    warehouse = create_empty_warehouse(spark)
    trips = read(spark, folder, TRIPS)
    trip_estimates.learn_durations(warehouse, trips, cutoff)
    scored = trip_estimates.predict_durations(
        warehouse, trips.filter(~arrives_before(cutoff))
    )
    return scored.select(
        "trip_id", duration_minutes().alias("actual_minutes"), "predicted_minutes"
    )


def estimate_passengers(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each holdout trip's actual passenger count and the saved model's estimate."""
    warehouse = create_empty_warehouse(spark)
    trips = read(spark, folder, TRIPS)
    trip_estimates.learn_passengers(warehouse, trips, cutoff)
    scored = trip_estimates.estimate_passengers(
        warehouse, trips.filter(~arrives_before(cutoff))
    )
    return scored.selectExpr(
        "trip_id", "passengers AS actual_passengers", "estimated_passengers"
    )


def classify_vehicle_class(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each holdout trip's actual vehicle class and the saved model's prediction."""
    warehouse = create_empty_warehouse(spark)
    trips = read(spark, folder, TRIPS)
    vehicle_class.learn_classes(warehouse, trips, cutoff)
    scored = vehicle_class.predict_classes(
        warehouse, trips.filter(~arrives_before(cutoff))
    )
    return scored.selectExpr(
        "trip_id", "vehicle_class_id AS actual_class_id", "predicted_class_id"
    )


def repair_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Impute incoming records missing only a vehicle class or passenger count, training on all stored trips."""
    warehouse = create_empty_warehouse(spark)
    tables = open_tables(spark, folder)
    learn_repairs(warehouse, tables.read(TRIPS))
    return repair_records(warehouse, tables, tables.read(ARRIVALS))


def forecast_terminal_passengers(
    spark: SparkSession, folder: str, first_day: date = HOLIDAY
) -> DataFrame:
    """Return a one-week passenger forecast per terminal, with the actual counts."""
    return forecast.forecast_terminal_passengers(read(spark, folder, TRIPS), first_day)


def cluster_route_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each route to one of four clusters based on its hourly arrival profile."""
    return cluster_routes(create_empty_warehouse(spark), read(spark, folder, TRIPS))


def detect_unusual_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all trips from most to least anomalous, with the main reason for each."""
    return rank_unusual_trips(read(spark, folder, TRIPS))


def detect_demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect change points where a route's daily demand shows a sustained level shift."""
    return find_demand_shifts(read(spark, folder, TRIPS))
