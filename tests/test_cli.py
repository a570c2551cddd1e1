"""Tests for the CLI, run in-process with the shared test Spark session."""

from __future__ import annotations

from datetime import date

import pytest

from coachyard import Warehouse
from coachyard.cli import main
from coachyard.schema import DAILY_STATS, TRIPS
from tests.example import AS_OF, DELIVERY, HEADER, make_csv_line
from tests.support import rows, write_csv_files

pytestmark = pytest.mark.usefixtures("spark")


def test_rebuild_from_csv_and_export_report(tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    input_dir = write_csv_files(tmp_path / "in", december=DELIVERY)
    main(["rebuild", root, input_dir, "2024-12-25", "--as-of", "2025-01-15"])
    assert ["trips", "10"] in [
        line.split() for line in capsys.readouterr().out.splitlines()
    ]

    query = "SELECT company_name, market_share_pct FROM market_share WHERE terminal_name = 'Norte' ORDER BY 1"
    main(["sql", root, query, "--output", str(tmp_path / "out"), "--format", "csv"])
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert (
        output_file.read_text()
        == "company_name;market_share_pct\nAlfa;14.38\nBeta;85.63\n"
    )


def test_incremental_load_ingests_only_new_files_and_refreshes_daily_stats(
    spark, tmp_path
):
    root = str(tmp_path / "warehouse")
    for name in ("first", "second"):
        input_dir = write_csv_files(tmp_path / "in", **{name: HEADER + make_csv_line()})
        main(["load", root, input_dir, "--only-new", "--as-of", "2025-01-15"])
    assert rows(
        Warehouse(spark, root).read(DAILY_STATS), "total_trips", "updated_at"
    ) == [(2, AS_OF)]


def test_maintenance_commands_run_on_imported_tables(spark, data_dir, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    sample_dir = data_dir / "sf0.001"
    main(["import-tables", root, str(sample_dir)])
    for command in ("append-staged", "merge-staged"):
        main([command, root, str(sample_dir / "staged_trips.parquet")])
    for command in (
        "remove-duplicates",
        "merge-companies",
        "backfill",
        "export-details",
    ):
        main([command, root])
    main(["compact", root, "trips"])

    warehouse = Warehouse(spark, root)
    assert warehouse.read("trip_details").count() == warehouse.read(TRIPS).count() > 0
    main(["run", "daily_stats_drift", root, "--output", str(tmp_path / "drift")])
    assert set(rows(spark.read.parquet(str(tmp_path / "drift")), "status")) <= {
        ("orphaned",)
    }

    main(["reset", root])
    capsys.readouterr()
    main(["unused-paths", root])
    assert f"{warehouse.root}/terminals/write=" in capsys.readouterr().out


def test_plans_are_listed_with_descriptions(capsys):
    main(["plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "ranked by passengers" in descriptions["market_share"]
    assert "None" not in descriptions.values()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["load", "{folder}/warehouse", "{folder}/absent"], "no delivery"),
        (["refresh", "{folder}/warehouse", "2024-12-25"], "no warehouse"),
        (
            ["run", "market_share", "{folder}", "--set", "day=2024-12-25"],
            "no parameter day",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(tmp_path, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main([argument.format(folder=tmp_path) for argument in arguments])
    assert not any(tmp_path.iterdir())
