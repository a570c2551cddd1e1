"""Test requirements for running on a cluster: pruned scans, no forced broadcasts and scratch data in shared storage."""

from __future__ import annotations

import re
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from coachyard.jobs.sql_access import register_avg_trip_minutes, register_warehouse
from coachyard.operators.parsing import usable_records
from coachyard.plans.catalog import all_plans
from coachyard.schema import ARRIVALS, TRIPS
from coachyard.session import overridden
from coachyard.sources.scratch import materialize, scratch_path, scratch_scope

PLANS = all_plans()


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def all_steps(explain, monkeypatch):
    """Return a function that combines a DataFrame's physical plan with those of all intermediate Parquet writes."""
    write_plans = []
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        write_plans.append(explain(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda df: "".join([*write_plans, explain(df)])


@pytest.mark.parametrize(
    "name",
    [
        "market_share",
        "route_peak_ranking",
        "daily_report",
        "sql_function",
        "rival_departures",
        "terminal_hourly_profile",
        "terminal_busiest_hour",
        "fleet_on_road",
        "feed_reconciliation",
        "validate_files",
        "csv_scan",
    ],
)
def test_large_inputs_avoid_broadcasts_cross_joins_single_partitions_and_python_udfs(
    spark_at_scale, season, all_steps, name
):
    plan = all_steps(PLANS[name](spark_at_scale, season.root))
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("holiday_uplift", "LessThan(arrived_at,2024-11-28T00:00)"),
        ("scalar_count_sum", "LessThan(arrived_at,2024-12-26T00:00)"),
        ("daily_report", "LessThanOrEqual(arrival_date,2024-12-25)"),
    ],
)
def test_date_filters_are_pushed_down(spark, season, explain, name, pushed):
    assert pushed in explain(PLANS[name](spark, season.root))


def test_sql_function_literal_arguments_are_pushed_down(spark, season, explain):
    register_avg_trip_minutes(season.read(TRIPS))
    plan = explain(spark.sql("SELECT avg_trip_minutes(DATE '2024-12-25', 1, 2)"))
    assert "EqualTo(company_id,2)" in plan
    assert "GreaterThanOrEqual(arrived_at,2024-12-25T00:00)" in plan


def test_market_share_prunes_trips_scan_to_three_columns(spark, season, all_steps):
    plan = all_steps(PLANS["market_share"](spark, season.root))
    assert (
        "ReadSchema: struct<terminal_id:bigint,company_id:bigint,passengers:int>"
        in plan
    )


def test_filtering_parsed_records_does_not_parse_them_again(season, explain):
    plan = explain(
        usable_records(season.read(ARRIVALS)).where("arrived_at > departed_at")
    )
    assert plan.count("regexp_replace(arrived_at") == 1


def test_overlapping_overrides_restore_session_config(spark):
    key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    first, second = (
        overridden(spark, {key: "99", "spark.sql.files.minPartitionNum": "1"})
        for _ in range(2)
    )
    with ExitStack() as outer_stack:
        with first:
            outer_stack.enter_context(second)
        assert spark.conf.get(key) == "99"
    assert spark.conf.getAll == original_conf


def test_scratch_data_is_written_to_checkpoint_dir_and_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        file = Path(file.removeprefix("file://"))
        assert file.exists()
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark, "rows")
