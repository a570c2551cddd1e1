"""Command-line interface with one subcommand per job, for interactive and scheduled runs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from coachyard.jobs import (
    cleanup,
    load,
    migration,
    publish,
    renumbering,
    sql_access,
    staging,
    summary,
    upkeep,
)
from coachyard.operators.parsing import file_verdicts, parse_records
from coachyard.plans.catalog import all_plans
from coachyard.reports import feed_quality
from coachyard.schema import STAGED_TRIPS
from coachyard.session import build_session, overridden
from coachyard.sources.csv_feed import read_records, require_delivery
from coachyard.sources.files import listing_settings
from coachyard.sources.jdbc import Database
from coachyard.sources.tables import TableFolder, read_parquet
from coachyard.sources.warehouse import ConcurrentWriteError, Warehouse
from coachyard.streaming.feed import load_files
from coachyard.streaming.runner import StreamTarget

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a non-zero status on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coachyard").setLevel(logging.INFO)
    if options.command is None:
        for name, plan in all_plans().items():
            print(f"{name:30}{plan.__doc__}")
        return
    try:
        options.command(build_session(options.master, dict(options.conf)), options)
    except (
        FileNotFoundError,
        ConcurrentWriteError,
        migration.ConstraintError,
    ) as error:
        raise SystemExit(str(error)) from error


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Reset the warehouse, load CSV files, refresh one day's summary and write the three standard reports."""
    _print_counts(
        publish.rebuild_from_files(
            spark, options.path, options.warehouse, options.day, options.as_of
        )
    )


def _reset(spark: SparkSession, options: Namespace) -> None:
    """Create a warehouse, or truncate its seven core tables."""
    upkeep.reset(spark, options.warehouse)


def _import_tables(spark: SparkSession, options: Namespace) -> None:
    """Replace the seven core tables with those in a folder of Parquet tables."""
    migration.import_tables(
        Warehouse.create(spark, options.warehouse),
        TableFolder(spark, options.path).read,
    )


def _import_database(spark: SparkSession, options: Namespace) -> None:
    """Replace the seven core tables with those in a relational database."""
    migration.import_database(
        Warehouse.create(spark, options.warehouse),
        _create_database(spark, options),
        options.spanish,
    )


def _export_database(spark: SparkSession, options: Namespace) -> None:
    """Export new and changed rows from the seven core tables to a relational database."""
    migration.export_database(
        Warehouse(spark, options.warehouse),
        _create_database(spark, options),
        options.spanish,
    )


def _inspect(spark: SparkSession, options: Namespace) -> None:
    """Run a data quality report on CSV files without loading them."""
    tables = Warehouse(spark, options.warehouse).draft()
    raw_df = read_records(spark, options.path)
    records_df = raw_df.filter("line_no IS NOT NULL")
    reports = {
        "files": lambda: file_verdicts(parse_records(raw_df)),
        "fields": lambda: feed_quality.feed_profile(records_df),
        "names": lambda: feed_quality.suggest_member_names(records_df, tables),
        "overlap": lambda: feed_quality.feed_reconciliation(records_df, tables),
    }
    _show_or_write(reports[options.aspect](), options)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Append trips from a CSV file or folder and refresh the summary for the affected days."""
    require_delivery(spark, options.path)
    warehouse = Warehouse.create(spark, options.warehouse)
    for paths in (
        load.new_files(warehouse, options.path) if options.only_new else [options.path]
    ):
        _print_counts(
            summary.load_folder_and_refresh(
                warehouse, paths, options.as_of, options.repair
            )
        )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files as they land in a folder, each exactly once."""
    require_delivery(spark, options.path)
    target = StreamTarget(Warehouse.create(spark, options.warehouse), options.every)
    with overridden(spark, listing_settings(spark)):
        load_files(options.path, target).awaitTermination()


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Recompute the summary for one day and output its daily report."""
    _, report_df = publish.refresh_and_report_day(
        Warehouse(spark, options.warehouse), options.day, options.as_of
    )
    _show_or_write(report_df, options)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute the summary for all days. Rerun with the same --as-of to resume."""
    summary.backfill(
        Warehouse(spark, options.warehouse), options.as_of or datetime.now()
    )


def _append_staged(spark: SparkSession, options: Namespace) -> None:
    """Atomically append each batch from a Parquet table of staged trips."""
    staged_df = read_parquet(spark, options.path, STAGED_TRIPS)
    _show_or_write(
        staging.append_batches(Warehouse(spark, options.warehouse), staged_df), options
    )


def _merge_staged(spark: SparkSession, options: Namespace) -> None:
    """Upsert a Parquet table of staged trips into the trips table by id."""
    staged_df = read_parquet(spark, options.path, STAGED_TRIPS)
    _show_or_write(
        staging.upsert_trips(Warehouse(spark, options.warehouse), staged_df), options
    )


def _remove_duplicates(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate trips that differ only by id."""
    _show_or_write(
        cleanup.remove_duplicate_trips(Warehouse(spark, options.warehouse)), options
    )


def _retract(spark: SparkSession, options: Namespace) -> None:
    """Delete the trips from incorrectly loaded files and update the summary."""
    files_df = spark.createDataFrame(list(zip(options.sources)), "file_id string")
    cleanup.retract_files(Warehouse(spark, options.warehouse), files_df, options.as_of)


def _renumber(spark: SparkSession, options: Namespace) -> None:
    """Copy the seven core tables to another warehouse, with consecutive ids and 32-bit keys."""
    renumbering.renumber_ids(
        spark, Warehouse(spark, options.warehouse).draft(), options.copy
    )


def _merge_companies(spark: SparkSession, options: Namespace) -> None:
    """Merge the companies whose names differ only in case, spacing or accents."""
    companies_df = cleanup.merge_company_variants(
        Warehouse(spark, options.warehouse), options.as_of
    )
    _show_or_write(companies_df.filter("company_id != surviving_id"), options)


def _export_details(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the denormalized trip_details table."""
    publish.export_trip_details(Warehouse(spark, options.warehouse))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's fragmented date partitions into fewer files."""
    upkeep.compact(Warehouse(spark, options.warehouse), options.table)


def _unused_paths(spark: SparkSession, options: Namespace) -> None:
    """List the files and folders that the latest version no longer references."""
    for path in upkeep.find_unused_paths(Warehouse(spark, options.warehouse)):
        print(path)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    sql_access.register_warehouse(Warehouse(spark, options.warehouse))
    _show_or_write(spark.sql(options.query), options)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a plan against a warehouse or a folder of Parquet tables without modifying the input."""
    plan = all_plans()[options.plan]
    parameters = {
        name: _parse_plan_parameter(plan, name, text) for name, text in options.set
    }
    _show_or_write(plan(spark, options.path, **parameters), options)


def _create_database(spark: SparkSession, options: Namespace) -> Database:
    password = (
        options.password_file.read_text().rstrip("\n")
        if options.password_file
        else None
    )
    return Database(spark, options.url, options.user, password)


def _parse_plan_parameter(
    plan: Callable[..., DataFrame], name: str, text: str
) -> object:
    """Parse a `--set` value according to the plan parameter's type hint."""
    type_hint = get_type_hints(plan).get(name)
    for supported_type, parse in _PARSERS.items():
        if type_hint in (supported_type, supported_type | None):
            return parse(text)
    if get_args(type_hint) == (int, int):
        return tuple(map(int, text.split(",")))
    raise SystemExit(f"{plan.__name__} has no parameter {name}")


def _show_or_write(df: DataFrame, options: Namespace) -> None:
    """Show the first rows of a result, or write all of it to `--output`."""
    if not options.output:
        df.show(options.rows, truncate=False)
    elif options.format == "csv":
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.csv(
            options.output, sep=";", header=True, escape='"', **whitespace_options
        )
    else:
        df.write.save(options.output, options.format)


def _print_counts(report: load.LoadReport) -> None:
    for metric, count in report.counts().items():
        print(f"{metric:16}{count:>12}")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    setting_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    arg_specs = {
        "warehouse": {"help": "the warehouse's root folder"},
        "path": {"help": "the file or folder to read"},
        "day": {
            "type": date.fromisoformat,
            "help": "an arrival day, such as 2024-12-25",
        },
        "table": {"help": "a table's name"},
        "query": {"help": "a Spark SQL query"},
        "plan": {
            "choices": all_plans(),
            "metavar": "plan",
            "help": "a name that the plans command lists",
        },
        "aspect": {
            "choices": ["files", "fields", "names", "overlap"],
            "help": "each file's verdict, each field's profile, likely misspellings, or what is already stored",
        },
        "sources": {
            "nargs": "+",
            "help": "files, as the source column of loaded_files names them",
        },
        "copy": {"help": "the root folder of the copy"},
        "url": {"help": "the database's JDBC address"},
        "--user": {"help": "the database user"},
        "--password-file": {
            "type": Path,
            "help": "a file that holds the user's password",
        },
        "--spanish": {
            "action": "store_true",
            "help": "the database names its tables and columns in Spanish",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "the stamp on refreshed rows (default: now)",
        },
        "--only-new": {
            "action": "store_true",
            "help": "pass over files that were loaded or refused before",
        },
        "--repair": {
            "action": "store_true",
            "help": "estimate a missing vehicle class or count, and load the record",
        },
        "--every": {
            "help": "look this often, such as '1 minute' (default: catch up and stop)"
        },
        "--set": {
            **setting_kwargs,
            "help": "a parameter of the plan, such as day=2024-12-24",
        },
        "--output": {
            "help": "write the whole result to this new folder instead of showing it"
        },
        "--format": {
            "choices": ["parquet", "csv", "json"],
            "default": "parquet",
            "help": "the format of --output",
        },
        "--rows": {
            "type": int,
            "default": 100,
            "help": "how many rows to show (default: 100)",
        },
    }
    output_args = ["--output", "--format", "--rows"]
    database_args = ["url", "--user", "--password-file", "--spanish"]
    commands = {
        "rebuild": (_rebuild, ["warehouse", "path", "day", "--as-of"]),
        "reset": (_reset, ["warehouse"]),
        "import-tables": (_import_tables, ["warehouse", "path"]),
        "import-database": (_import_database, ["warehouse", *database_args]),
        "export-database": (_export_database, ["warehouse", *database_args]),
        "inspect": (_inspect, ["warehouse", "path", "aspect", *output_args]),
        "load": (_load, ["warehouse", "path", "--only-new", "--repair", "--as-of"]),
        "watch": (_watch, ["warehouse", "path", "--every"]),
        "refresh": (_refresh, ["warehouse", "day", "--as-of", *output_args]),
        "backfill": (_backfill, ["warehouse", "--as-of"]),
        "append-staged": (_append_staged, ["warehouse", "path", *output_args]),
        "merge-staged": (_merge_staged, ["warehouse", "path", *output_args]),
        "remove-duplicates": (_remove_duplicates, ["warehouse", *output_args]),
        "retract": (_retract, ["warehouse", "sources", "--as-of"]),
        "renumber": (_renumber, ["warehouse", "copy"]),
        "merge-companies": (_merge_companies, ["warehouse", "--as-of", *output_args]),
        "export-details": (_export_details, ["warehouse"]),
        "compact": (_compact, ["warehouse", "table"]),
        "unused-paths": (_unused_paths, ["warehouse"]),
        "sql": (_sql, ["warehouse", "query", *output_args]),
        "run": (_run, ["plan", "path", "--set", *output_args]),
    }

    parser = ArgumentParser(
        prog="coachyard",
        description="A Spark warehouse for the arrivals of intercity coaches.",
    )
    parser.add_argument(
        "--master", help="where Spark runs (default: as spark-submit decides)"
    )
    parser.add_argument("--conf", **setting_kwargs, help="a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    subparsers.add_parser("plans", help="List the plans.").set_defaults(command=None)
    return parser
