"""Edge-case tests for each report, using small inputs and manually calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from coachyard import TableFolder
from coachyard.reports import (
    demand,
    durations,
    feed_quality,
    integrity,
    market,
    network,
    routes,
)
from coachyard.schema import (
    ARRIVALS,
    CITIES,
    COMPANIES,
    SUBREGIONS,
    TERMINALS,
    TRIPS,
    VEHICLE_CLASSES,
)
from tests.awkward_tables import write_tables
from tests.support import create_df, collect_sorted_rows, make_trip

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
NOON = "2024-12-02 12:00"


@pytest.fixture
def trips(spark):
    """Return a factory that builds a trips DataFrame from (arrival time, overrides) pairs, with IDs starting at 1."""
    return lambda *specs: create_df(
        spark,
        TRIPS.ddl,
        [
            make_trip(trip_id, arrived, **overrides)
            for trip_id, (arrived, overrides) in enumerate(specs, 1)
        ],
    )


def make_trip_spec(arrived=NOON, **overrides):
    return arrived, overrides


def make_feed_record(
    file_id=1,
    line_number=1,
    received="2024-12-02 13:00",
    arrived="2/12/2024 12:00",
    passengers="10",
):
    dimension_names = ("Norte", "Alfa", "Oriente", "Rionegro", "Bus")
    return (
        file_id,
        line_number,
        datetime.fromisoformat(received),
        *dimension_names,
        "2/12/2024 11:00",
        arrived,
        passengers,
    )


def test_rival_departures_match_within_ten_minutes_across_midnight(trips):
    departures = [
        ("01 23:55", 1),
        ("01 23:55", 1),
        ("02 00:05", 2),
        ("02 00:06", 3),
        ("02 00:17", 1),
    ]
    trips_df = trips(
        *(
            make_trip_spec(f"2024-12-{timestamp}", minutes=0, company_id=company_id)
            for timestamp, company_id in departures
        )
    )
    assert collect_sorted_rows(market.rival_departures(trips_df)) == [
        (1, 1, 1, 3, 2, 2),
        (1, 1, 2, 1, 1, 3),
        (1, 1, 3, 1, 1, 1),
    ]


def test_market_share_previous_week_metrics_are_null_after_missing_week(trips):
    trips_df = trips(
        make_trip_spec("2024-12-08 23:59"),
        make_trip_spec("2024-12-02 00:00", company_id=2),
        make_trip_spec("2024-12-09 00:00", company_id=2),
        make_trip_spec("2024-12-16 00:00", passengers=0),
    )
    assert collect_sorted_rows(market.weekly_market_share(trips_df)) == [
        (date(2024, 12, 2), 1, 1, 10, 50.0, 1, None, None),
        (date(2024, 12, 2), 1, 2, 10, 50.0, 2, None, None),
        (date(2024, 12, 9), 1, 2, 10, 100.0, 1, 50.0, 2),
        (date(2024, 12, 16), 1, 1, 0, None, 1, None, None),
    ]


def test_busiest_hour_breaks_ties_by_earliest_start_and_can_span_midnight(trips):
    timestamps = ["01 08:00", "01 08:59", "01 09:00", "02 23:30", "03 00:29"]
    assert collect_sorted_rows(
        demand.terminal_busiest_hour(
            trips(*(make_trip_spec(f"2024-12-{timestamp}") for timestamp in timestamps))
        )
    ) == [
        (1, date(2024, 12, 1), datetime(2024, 12, 1, 8), 2, 20),
        (1, date(2024, 12, 2), datetime(2024, 12, 2, 23, 30), 2, 20),
        (1, date(2024, 12, 3), datetime(2024, 12, 3, 0, 29), 1, 10),
    ]


def test_top_company_share_uses_total_across_all_companies(trips):
    trips_df = trips(
        *(
            make_trip_spec(company_id=company_id, passengers=count)
            for company_id, count in enumerate([1, 1, 1, 5], 1)
        )
    )
    actual = collect_sorted_rows(
        market.route_top_companies(trips_df),
        "time_band",
        "company_rank",
        "company_id",
        "share_pct",
    )
    assert actual == [
        ("Valle", 1, 4, 62.5),
        ("Valle", 2, 1, 12.5),
        ("Valle", 3, 2, 12.5),
    ]


def test_concentration_ignores_trips_without_passengers(trips):
    trips_df = trips(
        make_trip_spec(passengers=30),
        make_trip_spec(company_id=2),
        make_trip_spec(company_id=3, passengers=0),
        make_trip_spec(passengers=-9),
    )
    assert collect_sorted_rows(market.route_concentration(trips_df)) == [
        (1, 1, 2, 40, 75.0, 6250.0)
    ]


def test_entry_exit_counts_empty_trip_at_month_end_as_activity(trips):
    november_end = "2024-11-30 23:59"
    december_start = "2024-12-01 00:00"
    trips_df = trips(
        make_trip_spec(november_end, passengers=0),
        make_trip_spec(december_start),
        make_trip_spec(november_end, company_id=2),
        make_trip_spec(december_start, company_id=3),
    )
    assert collect_sorted_rows(
        market.route_entry_exit(trips_df, NOVEMBER, DECEMBER)
    ) == [
        (1, 1, 1, 1, 1, 10, "stayed"),
        (1, 1, 2, 1, 0, -10, "left"),
        (1, 1, 3, 0, 1, 10, "entered"),
    ]


def test_headways_do_not_span_midnight(trips):
    timestamps = ["01 23:00", "01 23:00", "01 23:30", "02 00:01", "02 00:11"]
    trips_df = trips(
        *(make_trip_spec(f"2024-12-{timestamp}") for timestamp in timestamps),
        make_trip_spec(terminal_id=2),
        make_trip_spec(terminal_id=2),
    )
    assert collect_sorted_rows(routes.route_headways(trips_df)) == [
        (1, 1, 3, 40 / 3, 30, 12.5),
        (1, 2, 1, 0.0, 0, None),
    ]


def test_pareto_assigns_tied_routes_same_rank_and_distinct_positions(trips):
    trips_df = trips(
        *(
            make_trip_spec(origin_city_id=city_id, passengers=count)
            for city_id, count in enumerate([10, 10, -4], 1)
        )
    )
    assert collect_sorted_rows(routes.route_pareto(trips_df)) == [
        (1, 1, 10, 1, 1, 10, 62.5),
        (2, 1, 10, 1, 2, 20, 125.0),
        (3, 1, -4, 3, 3, 16, 100.0),
    ]


def test_holiday_uplift_counts_baseline_days_without_trips_as_zero(trips):
    days = ["2024-12-25", "2024-11-27", "2024-11-20", "2024-12-24"]
    trips_df = trips(
        *(make_trip_spec(f"{day} 00:00") for day in days),
        make_trip_spec("2024-12-25 23:59", terminal_id=2),
    )
    uplift_df = routes.holiday_uplift(trips_df, date(2024, 12, 25))
    assert collect_sorted_rows(uplift_df) == [
        (1, 1, 10, 2.5, 4.0),
        (1, 2, 10, 0.0, None),
    ]


def test_service_gap_requires_at_least_three_days(trips):
    trips_df = trips(*(make_trip_spec(f"2024-12-0{day} 12:00") for day in (1, 4, 8)))
    assert collect_sorted_rows(routes.service_gaps(trips_df)) == [
        (1, date(2024, 12, 5), date(2024, 12, 7), 3)
    ]


def test_rollup_separates_same_name_cities_and_always_includes_grand_total(
    spark, trips
):
    cities_df = create_df(spark, CITIES.ddl, [(1, "Pueblo", 1), (2, "Pueblo", 2)])
    subregions_df = create_df(spark, SUBREGIONS.ddl, [(1, "Este"), (2, "Oeste")])
    trips_df = trips(make_trip_spec(), make_trip_spec(origin_city_id=2, passengers=0))
    assert collect_sorted_rows(
        demand.subregion_rollup(trips_df, cities_df, subregions_df)
    ) == [
        ("all", None, None, 2, 10, 1, None),
        ("city", "Este", "Pueblo", 1, 10, 1, 100.0),
        ("city", "Oeste", "Pueblo", 1, 0, 1, None),
        ("subregion", "Este", None, 1, 10, 1, 100.0),
        ("subregion", "Oeste", None, 1, 0, 1, 0.0),
    ]
    assert collect_sorted_rows(
        demand.subregion_rollup(trips(), cities_df, subregions_df)
    ) == [("all", None, None, 0, None, 0, None)]


def test_cube_counts_only_zero_passenger_trips_as_empty(spark, trips):
    trips_df = trips(
        make_trip_spec("2024-12-02 09:59", passengers=0),
        make_trip_spec("2024-12-02 10:00", passengers=-3),
        make_trip_spec(terminal_id=9),
    )
    dimension_dfs = create_df(spark, TERMINALS.ddl, [(1, "Norte")]), create_df(
        spark, VEHICLE_CLASSES.ddl, [(1, "Bus")]
    )
    band_metrics = [
        (None, 2, -3, 1, -1.5),
        ("Pico", 1, 0, 1, 0.0),
        ("Valle", 1, -3, 0, -3.0),
    ]
    assert collect_sorted_rows(demand.vehicle_class_cube(trips_df, *dimension_dfs)) == [
        (terminal, vehicle_class, *metrics)
        for terminal in (None, "Norte")
        for vehicle_class in (None, "Bus")
        for metrics in band_metrics
    ]


def test_hourly_profile_ranks_empty_hours_equally_and_above_negative_totals(
    spark, trips
):
    trips_df = trips(
        make_trip_spec("2024-12-01 06:00"),
        make_trip_spec("2024-12-01 05:59", passengers=-1),
    )
    profile = collect_sorted_rows(
        demand.terminal_hourly_profile(
            trips_df, create_df(spark, TERMINALS.ddl, [(1, "Norte")])
        )
    )
    assert len(profile) == 168
    assert profile[148:151] == [
        (1, 7, 4, "Valle", 0, 0, 2),
        (1, 7, 5, "Valle", 1, -1, 24),
        (1, 7, 6, "Pico", 1, 10, 1),
    ]


def test_demand_trend_fills_missing_days_and_resets_running_total_monthly(trips):
    trips_df = trips(
        make_trip_spec("2024-11-29 12:00", passengers=14),
        make_trip_spec("2024-12-06 12:00", passengers=7),
    )
    assert [
        row[2:] for row in collect_sorted_rows(demand.city_demand_trend(trips_df))
    ] == [
        (14, None, None, 14),
        (0, None, None, 14),
        *[(0, None, None, 0)] * 4,
        (0, 2.0, None, 0),
        (7, 1.0, 14, 7),
    ]


def test_fleet_on_road_does_not_count_back_to_back_trips_as_concurrent(trips):
    trips_df = trips(
        make_trip_spec("2024-12-01 23:30"),
        make_trip_spec("2024-12-02 00:30"),
        make_trip_spec("2024-12-02 01:29"),
        make_trip_spec(minutes=1441),
    )
    assert collect_sorted_rows(demand.fleet_on_road(trips_df)) == [
        (1, 1, 2, datetime(2024, 12, 2, 0, 29), 180)
    ]


def test_duration_percentiles_are_not_interpolated(trips):
    trips_df = trips(
        *(make_trip_spec(minutes=minutes) for minutes in (0, *range(10, 101, 10)))
    )
    assert collect_sorted_rows(durations.route_duration_percentiles(trips_df)) == [
        (1, 1, 10, 50, 90, 100, 2.0)
    ]


def test_peak_delay_requires_both_time_bands(trips):
    trips_df = trips(
        make_trip_spec("2024-12-02 19:59", minutes=1440),
        make_trip_spec("2024-12-02 20:00"),
        make_trip_spec(minutes=1441),
        make_trip_spec(terminal_id=2),
    )
    assert collect_sorted_rows(durations.peak_delay_by_route(trips_df)) == [
        (1, 1, 1, 1, 1440.0, 60.0, 24.0),
        (1, 2, 0, 1, None, 60.0, None),
    ]


def test_duration_exactly_three_iqrs_beyond_quartile_is_not_an_outlier(trips):
    trips_df = trips(
        *(
            make_trip_spec(minutes=minutes)
            for minutes in (29, 60, 60, 65, 70, 70, 100, 101)
        )
    )
    assert collect_sorted_rows(durations.trip_duration_outliers(trips_df)) == [
        (1, 1, 1, 29, 60, 70, "fast"),
        (8, 1, 1, 101, 60, 70, "slow"),
    ]


def test_pace_factors_are_relative_to_companies_on_same_route(trips):
    trips_df = trips(
        make_trip_spec(minutes=90),
        make_trip_spec(minutes=30, company_id=2),
        make_trip_spec(minutes=500, company_id=3, terminal_id=2),
    )
    factors = [
        factor
        for _, _, factor in collect_sorted_rows(
            durations.company_pace_factors(trips_df, iterations=2)
        )
    ]
    assert factors == pytest.approx([1.5, 0.5, 1.0])


def test_competition_groups_are_transitive_and_rival_ties_break_by_lowest_id(trips):
    company_city_pairs = [(1, 1), (2, 1), (2, 2), (3, 2), (4, 3)]
    trips_df = trips(
        *(
            make_trip_spec(company_id=company_id, origin_city_id=city_id)
            for company_id, city_id in company_city_pairs
        )
    )
    assert collect_sorted_rows(network.competition_groups(trips_df)) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 1),
    ]
    rivals = collect_sorted_rows(
        network.closest_rivals(trips_df), "company_id", "rival_rank", "rival_id"
    )
    assert rivals == [(1, 1, 2), (2, 1, 1), (2, 2, 3), (3, 1, 2)]


def test_network_rank_weights_edges_by_trip_count(trips):
    scores = collect_sorted_rows(
        network.network_rank(
            trips(
                make_trip_spec(),
                make_trip_spec(),
                make_trip_spec(),
                make_trip_spec(company_id=2),
            ),
            iterations=1,
        )
    )
    assert [row[:2] for row in scores] == [("city", 1), ("company", 1), ("company", 2)]
    assert [row[2] for row in scores] == pytest.approx(
        [0.05 + 0.85 * incoming_score for incoming_score in (2 / 3, 1 / 4, 1 / 12)]
    )


def test_balanced_flows_exclude_routes_active_in_only_one_month(trips):
    november_end = "2024-11-30 23:59"
    second_route = {"origin_city_id": 2}
    third_route = {"origin_city_id": 3}
    trips_df = trips(
        make_trip_spec(november_end),
        make_trip_spec(),
        make_trip_spec(),
        make_trip_spec(),
        make_trip_spec(november_end, **second_route),
        make_trip_spec(**second_route),
        make_trip_spec(**third_route),
    )
    flows_df = network.balance_flow_matrix(trips_df, NOVEMBER, DECEMBER, iterations=1)
    assert collect_sorted_rows(flows_df) == [(1, 1, 1, 3, 3.0), (2, 1, 1, 1, 1.0)]


def test_trip_failing_multiple_checks_is_flagged_once(trips):
    trips_df = trips(
        make_trip_spec(minutes=0, passengers=-1),
        make_trip_spec(minutes=1441),
        make_trip_spec(minutes=1440, passengers=0),
        make_trip_spec(minutes=1),
    )
    assert collect_sorted_rows(integrity.implausible_trips(trips_df)) == [
        (1, 4, 1, 1, 1, 2, 720.5, 720.5)
    ]


def test_company_names_cluster_transitively_within_edit_distance_one(spark):
    companies_df = create_df(
        spark, COMPANIES.ddl, enumerate(["Alfa", "ALFAS", "alfás", "Afla"], 1)
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(integrity.company_name_clusters(companies_df))
    ] == [(1, 3)] * 3 + [(4, 1)]


def test_resent_file_detection_ignores_row_order_but_not_extra_rows(spark):
    passenger_counts_by_file = {5: ["1", "2"], 3: ["2", "1"], 4: ["1", "2", "2"]}
    records = [
        make_feed_record(
            file_id, line_number, f"2024-12-1{day} 00:00", passengers=count
        )
        for day, (file_id, counts) in enumerate(passenger_counts_by_file.items())
        for line_number, count in enumerate(counts)
    ]
    assert collect_sorted_rows(
        feed_quality.resent_files(create_df(spark, ARRIVALS.ddl, records))
    ) == [(3, 5, 2)]


def test_lateness_is_counted_in_calendar_days(spark):
    timestamps = ["01 12:00", "02 23:59", "03 00:00", "04 00:00"]
    records = [
        make_feed_record(received=f"2024-12-{timestamp}", arrived="2/12/2024 23:59")
        for timestamp in timestamps
    ]
    lateness_df = feed_quality.feed_lateness(create_df(spark, ARRIVALS.ddl, records))
    assert collect_sorted_rows(lateness_df) == [
        ("Norte", date(2024, 12, 2), 2, 1, 1, 10, 2)
    ]


def test_reconciliation_matches_one_to_one_and_unused_members_are_detected_by_id(
    spark, tmp_path
):
    tables = {
        "terminals": [(1, "Norte")],
        "companies": [(1, "Alfa")],
        "subregions": [(1, "Oriente"), (2, "Oeste")],
        "cities": [(1, "Rionegro", 1), (2, "Rionegro", 2)],
        "vehicle_classes": [(1, "Bus")],
        "trips": [
            make_trip(1, NOON),
            make_trip(2, NOON),
            make_trip(3, NOON, passengers=11),
        ],
    }
    table_folder = TableFolder(spark, write_tables(tmp_path, tables))
    arrivals_df = create_df(
        spark,
        ARRIVALS.ddl,
        [
            make_feed_record(),
            make_feed_record(passengers="10.0"),
            make_feed_record(arrived="02/12/2024 12:0"),
        ],
    )
    assert collect_sorted_rows(
        feed_quality.feed_reconciliation(arrivals_df, table_folder)
    ) == [(date(2024, 12, 2), "Norte", 2, 1, 1)]
    assert collect_sorted_rows(integrity.unused_members(table_folder)) == [
        ("cities", 2, "Rionegro"),
        ("subregions", 2, "Oeste"),
    ]
