"""Tests comparing sketch- and sample-based estimates with exact results."""

from __future__ import annotations

from math import sqrt

import numpy as np
import pytest

from coachyard.plans import analysis
from coachyard.plans.sql import equivalent_sql
from coachyard.reports import estimates
from tests.support import query_parquet_tables, rows


@pytest.fixture(scope="module")
def trips(season):
    return query_parquet_tables(season.root, equivalent_sql("timed_trips")).to_pandas()


def test_distinct_services_per_day_and_month(spark, season, trips):
    periods = {
        "day": trips.arrival_date,
        "month": trips.arrival_date.map(lambda day: day.replace(day=1)),
    }
    exact_counts = {
        (terminal_id, grain, start): (
            len(group),
            len(set(zip(group.company_id, group.origin_city_id))),
        )
        for grain, period_starts in periods.items()
        for (terminal_id, start), group in trips.groupby(["terminal_id", period_starts])
    }
    result = rows(analysis.approx_distinct_services(spark, season.root))

    assert sorted(row[:3] for row in result) == sorted(exact_counts)
    for *group_key, total_trips, services in result:
        expected_trips, expected_services = exact_counts[tuple(group_key)]
        assert total_trips == expected_trips
        assert services == pytest.approx(expected_services, rel=0.05)


def test_service_sketches_stay_small_and_accurate_in_large_groups(spark):
    trips_df = spark.range(600_000).selectExpr(
        "1L AS terminal_id",
        "id % 200000 AS company_id",
        "7L AS origin_city_id",
        "make_timestamp_ntz(2024, 12, int(id DIV 150000) + 1, 0, 0, 0) AS arrived_at",
    )
    sketches_df = estimates.service_sketches(trips_df)

    assert max(len(sketch) for (sketch,) in rows(sketches_df, "sketch")) < 17 * 1024
    for grain, services in rows(
        estimates.distinct_services(sketches_df), "grain", "services"
    ):
        assert services == pytest.approx(
            {"day": 150_000, "month": 200_000}[grain], rel=0.05
        )


def test_duration_quantiles_are_within_rank_error_tolerance(spark, season, trips):
    groups = (
        trips[trips.duration_minutes > 0]
        .groupby(["terminal_id", "time_band"])
        .duration_minutes
    )
    result = rows(analysis.approx_duration_quantiles(spark, season.root))

    assert sorted(row[:2] for row in result) == sorted(groups.groups)
    for terminal_id, time_band, count, *quantiles in result:
        durations = np.sort(groups.get_group((terminal_id, time_band)))
        assert count == len(durations)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                estimate
                in durations[
                    abs(np.arange(1, count + 1) - probability * count)
                    <= 0.002 * count + 1
                ]
            )


def test_finds_heavy_hitters_when_route_cardinality_exceeds_sketch_capacity(
    spark_at_scale,
):
    num_trips = 400_000
    city_expr = "CASE WHEN id < 130000 THEN -1 WHEN id < 131200 THEN -2 WHEN id < 131999 THEN -3 ELSE id END"
    permuted_df = spark_at_scale.range(num_trips).selectExpr(
        f"id * 7919 % {num_trips} AS id"
    )
    heavy_hitters = rows(
        estimates.heavy_routes(
            permuted_df.selectExpr(
                f"{city_expr} AS origin_city_id", "1L AS terminal_id"
            )
        )
    )

    assert {city_id: count for city_id, _, count, _ in heavy_hitters} == pytest.approx(
        {-1: 130_000, -2: 1200}, abs=0.0004 * num_trips
    )
    assert {total_trips for *_, total_trips in heavy_hitters} == {num_trips}


def test_audit_sample_is_stratified_by_company_and_representative_over_time(
    spark, season, trips
):
    sample = (
        analysis.sample_trips_by_company(spark, season.root)
        .toPandas()
        .sort_values("arrived_at")
    )

    assert len(sample.drop(columns="weight").drop_duplicates().merge(trips)) == len(
        sample
    )
    assert dict(sample.groupby("company_id").size()) == dict(
        np.ceil(trips.groupby("company_id").size() / 50)
    )
    assert sample.weight.sum() == pytest.approx(len(trips))
    exact_ranks = np.searchsorted(np.sort(trips.arrived_at), sample.arrived_at)
    assert abs(sample.weight.cumsum() - exact_ranks).max() / len(trips) <= 3 / sqrt(
        len(sample)
    )
