"""Test each plan against its equivalent SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from coachyard.plans.catalog import all_plans
from coachyard.plans.sql import equivalent_sql
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import sort_nulls_first, query_parquet_tables

PLANS = all_plans()
PLANS_WITH_SQL = [name for name in PLANS if equivalent_sql(name)]
PLANS_WITH_GENERATED_IDS = [
    name for name in PLANS if equivalent_sql(f"{name}_without_ids")
]
PLANS_WITHOUT_SQL = [
    name for name in PLANS if name not in PLANS_WITH_SQL + PLANS_WITH_GENERATED_IDS
]
ORDERED_PLANS = [
    "market_share",
    "route_peak_ranking",
    "daily_report",
    "refresh_and_report",
    "files_to_reports",
    "sort_multi_key",
    "top_k",
]


@dataclass
class PlanRun:
    tables: str
    folder: str
    results: dict[str, Future[pa.Table]]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def run(
    request, spark, spark_at_scale, data_dir, tmp_path_factory
) -> Iterator[PlanRun]:
    """Run the selected plans concurrently, because a single plan leaves most cores idle."""
    if request.param == "sample":
        folder = str(data_dir / "sf0.001")
    else:
        folder = write_tables(
            tmp_path_factory.mktemp("tables"),
            generate_edge_case_tables() if request.param == "awkward" else {},
        )
    session = spark_at_scale if request.param == "awkward" else spark

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    plan_names = dict.fromkeys(
        case["name"] for case in cases if case["run"] == request.param
    )
    with ThreadPoolExecutor(6) as pool:
        yield PlanRun(
            request.param,
            folder,
            {
                name: pool.submit(_execute_plan, name, session, folder)
                for name in plan_names
            },
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_GENERATED_IDS)
def test_plan_matches_sql_except_for_generated_ids(run, name):
    result = run.results[name].result()
    expected = query_parquet_tables(run.folder, equivalent_sql(f"{name}_without_ids"))
    _assert_same_rows(result.select(expected.column_names), expected)

    (id_column,) = set(result.column_names) - set(expected.column_names)
    assert len(result[id_column].drop_null().unique()) == len(result)
    invalid_id_queries = {
        "stat_id": """
            FROM result LEFT JOIN daily_stats USING (arrival_date, terminal_id, company_id)
            WHERE result.stat_id != daily_stats.stat_id
               OR daily_stats.stat_id IS NULL AND result.stat_id <= (SELECT max(stat_id) FROM daily_stats)
        """,
        "trip_id": "FROM result WHERE trip_id <= (SELECT max(trip_id) FROM trips)",
    }
    starts_empty = name == "stream_load_trips"
    assert (
        starts_empty
        or query_parquet_tables(
            run.folder, invalid_id_queries[id_column], result=result
        ).num_rows
        == 0
    )


def _execute_plan(name, session, folder) -> pa.Table:
    return PLANS[name](session, folder).toArrow()


def _assert_same_rows(
    result: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    assert result.schema.types == expected.schema.types
    columns_floats_last = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )

    def to_rows(table: pa.Table) -> list[tuple]:
        values = list(zip(*(table[name].to_pylist() for name in columns_floats_last)))
        return values if ordered else sort_nulls_first(values)

    def approx_if_float(value: object) -> object:
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert to_rows(result) == [
        tuple(map(approx_if_float, row)) for row in to_rows(expected)
    ]
