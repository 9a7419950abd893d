"""Command-line interface. Exits with code 1 when a check fails so schedulers mark the run as failed."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripstrata.catalog import REPORTS
from tripstrata.dictionary import REFUSED
from tripstrata.operators.checks import results_to_df
from tripstrata.plans.build import BuildReport, build
from tripstrata.plans.correction import correct_month
from tripstrata.plans.ingest import append_new_files, ingest_months
from tripstrata.plans.lookups import load_lookup_delivery
from tripstrata.plans.monthly import run_monthly
from tripstrata.quality.periods import period_contents
from tripstrata.quality.queries import failed_check_rows
from tripstrata.quality.suite import check_warehouse
from tripstrata.session import create_session
from tripstrata.settings import update_settings, load_settings
from tripstrata.sources.landing import months_between
from tripstrata.sources.lookups import read_lookups
from tripstrata.streaming.ingest import ingest_and_build, ingest_new_files
from tripstrata.warehouse import LAYERS, TABLES, Warehouse

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)
    warehouse = Warehouse(spark or create_session(), args.root)
    if args.calendar:
        start, end = args.calendar
        update_settings(
            warehouse.spark, warehouse.root, calendar_start=start, calendar_end=end
        )
    if args.airports:
        update_settings(
            warehouse.spark, warehouse.root, airport_names=tuple(args.airports)
        )
    return args.command(warehouse, args)


def _run(warehouse: Warehouse, args: Namespace) -> int:
    """load the months that are due, then build and check all layers"""
    report = run_monthly(
        warehouse, args.landing, args.lookups, args.months, force=args.force
    )
    report.months_frame().show(len(args.months), truncate=False)
    return _report_outcome(report)


def _ingest(warehouse: Warehouse, args: Namespace) -> int:
    """load months into RAW"""
    raw = warehouse.table("trips_raw")
    return _output_result(
        ingest_months(raw, args.landing, args.months, force=args.force).to_frame()
    )


def _correct(warehouse: Warehouse, args: Namespace) -> int:
    """reload one republished month, rebuild, and show what changed"""
    lookups = read_lookups(warehouse.spark, args.lookups)
    correction = correct_month(warehouse, args.landing, lookups, args.month)
    _output_result(correction.to_frame().orderBy("source_period"))
    return _report_outcome(correction.build)


def _append(warehouse: Warehouse, args: Namespace) -> int:
    """declare new source columns and load every file that RAW lacks"""
    columns = StructType.fromDDL(args.declare) if args.declare else None
    print(
        *append_new_files(
            warehouse.table("trips_raw"), args.landing, new_columns=columns
        ),
        sep="\n",
    )
    return 0


def _stream(warehouse: Warehouse, args: Namespace) -> int:
    """load the new files that have arrived, as a stream; with --lookups, build after each"""
    checkpoint = f"{warehouse.root}/checkpoints/ingest"
    if args.lookups:
        lookups = read_lookups(warehouse.spark, args.lookups)
        return _report_outcome(
            ingest_and_build(warehouse, args.landing, lookups, checkpoint)
        )
    ingest_new_files(warehouse.table("trips_raw"), args.landing, checkpoint)
    return 0


def _lookups(warehouse: Warehouse, args: Namespace) -> int:
    """store the delivered lookup files whose headers are right"""
    statuses = load_lookup_delivery(warehouse, args.lookups)
    print(*(f"{name}: {status}" for name, status in statuses.items()), sep="\n")
    return 1 if REFUSED in statuses.values() else 0


def _settings(warehouse: Warehouse, _args: Namespace) -> int:
    """show or change the calendar and airports of a warehouse or an extract"""
    for name, value in vars(load_settings(warehouse.spark, warehouse.root)).items():
        print(f"{name}: {value}")
    return 0


def _build(warehouse: Warehouse, args: Namespace) -> int:
    """build and check layers or tables from RAW"""
    lookups = read_lookups(warehouse.spark, args.lookups) if args.lookups else None
    return _report_outcome(
        build(warehouse, lookups, select=args.select, full_refresh=args.full_refresh)
    )


def _check(warehouse: Warehouse, args: Namespace) -> int:
    """check stored tables without rebuilding them"""
    results = check_warehouse(warehouse, args.select)
    _output_result(results_to_df(warehouse.spark, results))
    return 0 if all(result.passed for result in results) else 1


def _failures(warehouse: Warehouse, args: Namespace) -> int:
    """list the rows behind the failed checks of the stored tables"""
    return _output_result(
        failed_check_rows(warehouse.spark, warehouse.root, args.check), args.output
    )


def _month_counts(warehouse: Warehouse, args: Namespace) -> int:
    """show the rows of each month in every layer"""
    counts_df = period_contents(warehouse).drop("bronze_rows_written")
    return _output_result(counts_df.orderBy("source_period"), args.output)


def _report(warehouse: Warehouse, args: Namespace) -> int:
    """run a named report, profile or model on a warehouse or an extract"""
    report = REPORTS[args.name]
    defaults = {
        name: param.default
        for name, param in inspect.signature(report).parameters.items()
    }
    parameters = {
        name: (
            date.fromisoformat(value) if isinstance(defaults.get(name), date) else value
        )
        for name, _, value in (setting.partition("=") for setting in args.set)
    }
    return _output_result(report(warehouse.spark, args.root, **parameters), args.output)


def _sql(warehouse: Warehouse, args: Namespace) -> int:
    """run Spark SQL over the stored tables"""
    warehouse.register_views(LAYERS)
    return _output_result(warehouse.spark.sql(args.query), args.output)


def _retired(warehouse: Warehouse, _args: Namespace) -> int:
    """list the folders that no table uses any more"""
    for name in TABLES:
        for folder in warehouse.table(name).retired_folders():
            print(folder)
    return 0


def _output_result(df: DataFrame, output_path: str | None = None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _report_outcome(report: BuildReport) -> int:
    _output_result(report.to_frame())
    return 0 if report.succeeded else 1


def _parse_months(text: str) -> list[str]:
    months = []
    for part in text.split(","):
        first, is_range, last = part.partition("..")
        try:
            months += months_between(
                first, (last or f"{date.today():%Y-%m}") if is_range else first
            )
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error
    return months


_OPTIONS = {
    "--landing": {"help": "folder of the monthly Parquet files"},
    "--lookups": {"help": "folder of the four lookup CSV files"},
    "--months": {
        "type": _parse_months,
        "help": "such as 2025-01,2025-06..2025-09; 2026-01.. ends today",
    },
    "--month": {"metavar": "YYYY-MM"},
    "--force": {"action": "store_true", "help": "reload months that RAW already holds"},
    "--declare": {
        "metavar": "DDL",
        "help": "new columns, such as 'ride_pass_credit double'",
    },
    "--select": {
        "nargs": "+",
        "default": LAYERS,
        "choices": [*LAYERS, *TABLES],
        "metavar": "NAME",
    },
    "--full-refresh": {"action": "store_true", "help": "rebuild Bronze from nothing"},
    "--calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST_DAY", "LAST_DAY"),
    },
    "--airports": {"nargs": "+", "metavar": "ZONE_NAME"},
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "such as month=2026-09-01",
    },
    "--check": {
        "help": "only this one, as the log names it: 'not_null(silver_trips.total_amount)'"
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "query": {},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripstrata", description="Taxi trip files to a star schema."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, required: str = "", optional: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("--root", required=True, help="folder of the warehouse")
        for option in required.split():
            required_kwargs = {"required": True} if option.startswith("--") else {}
            subparser.add_argument(option, **_OPTIONS[option], **required_kwargs)
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=command, calendar=None, airports=None)

    add_command(
        "run", _run, "--landing --lookups --months", "--force --calendar --airports"
    )
    add_command("ingest", _ingest, "--landing --months", "--force")
    add_command(
        "correct", _correct, "--landing --lookups --month", "--calendar --airports"
    )
    add_command("append", _append, "--landing", "--declare")
    add_command("stream", _stream, "--landing", "--lookups")
    add_command("lookups", _lookups, "--lookups")
    add_command("settings", _settings, "", "--calendar --airports")
    add_command(
        "build", _build, "", "--lookups --select --full-refresh --calendar --airports"
    )
    add_command("check", _check, "", "--select")
    add_command("failures", _failures, "", "--check --output")
    add_command("months", _month_counts, "", "--output")
    add_command("report", _report, "name", "--set --output")
    add_command("sql", _sql, "query", "--output")
    add_command("retired", _retired)
    return parser
