"""Command-line interface with one subcommand per job, plus `query` to run any analysis."""

import argparse
import logging
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from hourcast.catalogue import discover_queries
from hourcast.jobs.backup import export_backup, restore_backup
from hourcast.jobs.database_load import load_database
from hourcast.jobs.etl import create_runs, run_database_etl, run_etl
from hourcast.jobs.extract import fetch_within_allowance
from hourcast.jobs.load import backfill_table, load_batches
from hourcast.jobs.maintenance import (
    add_variable_columns,
    merge_respelled_locations,
    reload_repaired_runs,
)
from hourcast.jobs.publish import (
    CATALOGUE,
    Catalogue,
    open_daily_summary,
    publish_reports,
    refresh_daily_summary,
)
from hourcast.plans import reports
from hourcast.plans.batch_checks import count_constraint_violations
from hourcast.schema import BATCH_SCHEMA, LOCATION_SCHEMA, MEASURES, RESPONSE_SCHEMA
from hourcast.session import build_session, stash
from hourcast.sources.database import DatabaseSettings, ForecastDatabase
from hourcast.sources.dump import read_dump_lines
from hourcast.sources.forecast_table import ForecastTable, added_variables
from hourcast.sources.inputs import stream_files
from hourcast.sources.service import (
    DAILY_ALLOWANCE,
    DEFAULT_ENDPOINT,
    Transport,
    http_transport,
    build_location_list,
)
from hourcast.streaming.ingest import stream_forecast_etl

# Required path options shared across subcommands.
_PATH_OPTIONS = {
    "--batches": "Parquet files with tidy batches",
    "--landing": "folder in which responses land",
    "--dump": "dump file, or folder of dump files",
    "--summary": "folder of the stored daily summary",
    "--work-dir": "folder for landed responses, reports, quarantine and stream progress",
    "--output": "folder to write to",
    "--data-dir": "folder that holds the input tables as <name>.parquet",
}


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _open_table(spark: SparkSession, options: Namespace) -> ForecastTable:
    return ForecastTable.open(spark, options.table, options.database)


def _open_database(spark: SparkSession) -> ForecastDatabase:
    return ForecastDatabase(spark, DatabaseSettings.from_environment(os.environ))


def _open_target(
    spark: SparkSession, options: Namespace
) -> ForecastTable | ForecastDatabase:
    return _open_database(spark) if options.jdbc else _open_table(spark, options)


def _read_forecasts(
    spark: SparkSession, options: Namespace, report: str | None = None
) -> DataFrame:
    """Read a snapshot of the stored forecasts, optionally filtered to the rows `report` needs.

    JDBC results are materialized so that the database is read only once.
    """
    target = _open_target(spark, options)
    if report == "monthly_precipitation":
        forecasts = target.between(*options.period)
    elif report == "compare_locations":
        forecasts = target.of_locations(*options.compare)
    else:
        forecasts = target.read() if options.jdbc else target.forecasts()
    return stash(forecasts) if options.jdbc else forecasts


def _read_batches(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read batch files using `BATCH_SCHEMA` plus any extra double-typed variable columns."""
    extra_fields = [
        field
        for field in spark.read.parquet(options.batches).schema
        if field.name not in BATCH_SCHEMA.names and field.dataType == DoubleType()
    ]
    return spark.read.schema(StructType([*BATCH_SCHEMA, *extra_fields])).parquet(
        options.batches
    )


def _prepare_requests(
    spark: SparkSession, options: Namespace, added: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, Transport]:
    """Return new runs, their location lists and the HTTP transport for the forecast service."""
    if options.locations:
        locations = spark.read.schema(LOCATION_SCHEMA).parquet(options.locations)
    else:
        locations = build_location_list(spark)
    runs = create_runs(
        locations, options.variables or [*MEASURES, *added], options.started_at
    )
    return runs, locations, http_transport(options.endpoint, options.connections)


def _build_catalogue(options: Namespace) -> Catalogue:
    start, end = options.period
    return CATALOGUE | {
        "compare_locations": partial(
            reports.compare_locations, pair=tuple(options.compare)
        ),
        "daily_summary": partial(reports.daily_summary, zone=options.zone),
        "daily_temperature_rank": partial(
            reports.daily_temperature_rank, zone=options.zone
        ),
        "monthly_precipitation": partial(
            reports.monthly_precipitation, start=start, end=end, zone=options.zone
        ),
    }


def _cmd_etl(spark: SparkSession, options: Namespace) -> None:
    """Fetch forecasts from the service and upsert them. Fails if no run could be loaded."""
    target = _open_target(spark, options)
    extra_variables = [] if options.jdbc else added_variables(target.snapshot())
    runs, locations, transport = _prepare_requests(spark, options, extra_variables)
    etl_args = (runs, locations, transport, options.work_dir, options.source_zone)
    if options.jdbc:
        loaded_count = run_database_etl(target, *etl_args)
    else:
        run_etl(target, *etl_args)
        loaded_count = target.committed_runs().join(runs, "run_id").count()
    if not loaded_count:
        sys.exit(f"Nothing was loaded; see the reports in {options.work_dir}/reports")


def _cmd_fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch forecasts for `ingest`, deduplicating API calls and staying within the daily quota."""
    fetch_args = _prepare_requests(spark, options)
    results = fetch_within_allowance(*fetch_args, options.work_dir, options.allowance)
    results.groupBy("status").count().show()


def _cmd_ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream responses from the landing directory into the table."""
    responses = stream_files(spark, options.landing, RESPONSE_SCHEMA)
    table = _open_table(spark, options)
    stream_forecast_etl(
        responses, table, options.work_dir, options.every, options.source_zone
    ).finish()


def _cmd_load(spark: SparkSession, options: Namespace) -> None:
    """Upsert cleaned batches into the table, skipping runs that are already loaded."""
    load_batches(
        _open_table(spark, options),
        _read_batches(spark, options),
        commits=options.commits,
    )


def _cmd_repair(spark: SparkSession, options: Namespace) -> None:
    """Reload rejected runs, quarantining their invalid rows."""
    table = _open_table(spark, options)
    batches = _read_batches(spark, options)
    outcomes = reload_repaired_runs(table, batches, options.work_dir)
    outcomes.groupBy("status", "reason").count().show()


def _cmd_add_variables(spark: SparkSession, options: Namespace) -> None:
    """Add a table column for each new variable and backfill it from the landed responses."""
    responses = spark.read.schema(RESPONSE_SCHEMA).parquet(options.landing)
    add_variable_columns(
        _open_table(spark, options), responses, options.names, options.source_zone
    )


def _cmd_merge_spellings(spark: SparkSession, options: Namespace) -> None:
    """Merge locations whose names differ only in case, surrounding spaces or Unicode form."""
    merge_respelled_locations(_open_table(spark, options), options.work_dir)


def _cmd_load_database(spark: SparkSession, options: Namespace) -> None:
    """Upsert cleaned batches into the database configured by the HOURCAST_DB_* variables."""
    load_database(
        _open_database(spark),
        _read_batches(spark, options),
        f"{options.work_dir}/reports",
    )


def _cmd_backfill(spark: SparkSession, options: Namespace) -> None:
    """Build a new table from a backlog of batches, keeping the latest fetch for each hour."""
    quarantine_dir = f"{options.work_dir}/quarantine/backfill"
    backfill_table(
        _open_table(spark, options), _read_batches(spark, options), quarantine_dir
    )


def _cmd_backup(spark: SparkSession, options: Namespace) -> None:
    """Dump the stored rows as tab-separated text."""
    export_backup(_read_forecasts(spark, options), options.output)


def _cmd_restore(spark: SparkSession, options: Namespace) -> None:
    """Build a new table or database from dump files."""
    lines = read_dump_lines(spark, options.dump)
    restore_backup(
        _open_target(spark, options), lines, f"{options.work_dir}/quarantine/restore"
    )


def _cmd_check(spark: SparkSession, options: Namespace) -> None:
    """Validate the stored rows against the table's constraints. Fails on any violation."""
    violations = (
        count_constraint_violations(_read_forecasts(spark, options))
        .filter(F.col("violations") > 0)
        .collect()
    )
    if violations:
        sys.exit(f"Rows that break a constraint: {dict(violations)}")


def _cmd_unused(spark: SparkSession, options: Namespace) -> None:
    """List data directories not referenced by any recent table snapshot. Nothing is deleted."""
    for folder in _open_table(spark, options).unused_folders(options.keep_versions):
        print(folder)


def _cmd_report(spark: SparkSession, options: Namespace) -> None:
    """Show one report from the catalogue."""
    forecasts = _read_forecasts(spark, options, options.name)
    _build_catalogue(options)[options.name](forecasts).show(
        options.rows, truncate=False
    )


def _cmd_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish all reports in the catalogue."""
    manifest = publish_reports(
        _read_forecasts(spark, options), options.output, _build_catalogue(options)
    )
    manifest.show(truncate=False)


def _cmd_refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh the stored daily summary for the days affected by newly loaded batches."""
    table = _open_table(spark, options)
    summary = open_daily_summary(table, options.summary)
    refresh_daily_summary(summary, table, _read_batches(spark, options))


def _cmd_query(spark: SparkSession, options: Namespace) -> None:
    """Run a query on a data directory, then show the first rows or write the full result."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _add_target_options(parser: argparse.ArgumentParser, or_jdbc: bool = False) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--table", help="folder of the stored forecast table")
    if or_jdbc:
        target_group.add_argument(
            "--jdbc",
            action="store_true",
            help="use the database that HOURCAST_DB_* name instead",
        )
    parser.add_argument(
        "--database", default="weather", help="the table's name in the catalog"
    )


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--endpoint", default=DEFAULT_ENDPOINT, help="the forecast service"
    )
    parser.add_argument(
        "--locations", help="Parquet files with lists (default: UK cities)"
    )
    parser.add_argument(
        "--variables", nargs="+", help="what to request (default: all stored)"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="requests under way at a time"
    )
    parser.add_argument(
        "--started-at", type=_parse_datetime, help="repeat an earlier value to resume"
    )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--compare", nargs=2, metavar="NAME", default=["London", "Edinburgh"]
    )
    parser.add_argument(
        "--period",
        nargs=2,
        metavar=("START", "END"),
        type=_parse_datetime,
        default=reports.REPORT_PERIOD,
    )
    parser.add_argument(
        "--zone", default="UTC", help="zone in which days and months begin"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its handler."""
    parser = argparse.ArgumentParser(prog="hourcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in path_options:
            command_parser.add_argument(
                option, required=True, help=_PATH_OPTIONS[option]
            )
        return command_parser

    etl = add_command("etl", _cmd_etl, "--work-dir")
    fetch = add_command("fetch", _cmd_fetch, "--work-dir")
    ingest = add_command("ingest", _cmd_ingest, "--landing", "--work-dir")
    load = add_command("load", _cmd_load, "--batches")
    add_command("load-database", _cmd_load_database, "--batches", "--work-dir")
    repair = add_command("repair", _cmd_repair, "--batches", "--work-dir")
    add_variables = add_command("add-variables", _cmd_add_variables, "--landing")
    merge_spellings = add_command("merge-spellings", _cmd_merge_spellings, "--work-dir")
    backfill = add_command("backfill", _cmd_backfill, "--batches", "--work-dir")
    backup = add_command("backup", _cmd_backup, "--output")
    restore = add_command("restore", _cmd_restore, "--dump", "--work-dir")
    check = add_command("check", _cmd_check)
    unused = add_command("unused", _cmd_unused)
    report = add_command("report", _cmd_report)
    publish = add_command("publish", _cmd_publish, "--output")
    refresh = add_command("refresh", _cmd_refresh, "--batches", "--summary")
    query = add_command("query", _cmd_query, "--data-dir")

    for subparser in (
        ingest,
        load,
        repair,
        add_variables,
        merge_spellings,
        backfill,
        unused,
        refresh,
    ):
        _add_target_options(subparser)
    for table_or_jdbc_parser in (etl, backup, restore, check, report, publish):
        _add_target_options(table_or_jdbc_parser, or_jdbc=True)
    for service_parser in (etl, fetch):
        _add_service_options(service_parser)
    for report_parser in (report, publish):
        _add_report_options(report_parser)
    for source_zone_parser in (etl, ingest, add_variables):
        source_zone_parser.add_argument(
            "--source-zone",
            default="UTC",
            help="zone of forecast times that have no offset",
        )

    fetch.add_argument(
        "--allowance", type=int, default=DAILY_ALLOWANCE, help="calls a UTC day"
    )
    ingest.add_argument(
        "--every", help="such as '5 minutes' (default: catch up, then stop)"
    )
    load.add_argument(
        "--commits", type=int, default=1, help="steps to load a long backlog in"
    )
    add_variables.add_argument("names", nargs="+", metavar="VARIABLE")
    unused.add_argument(
        "--keep-versions", type=int, default=2, help="states that count as recent"
    )
    report.add_argument(
        "name", choices=CATALOGUE, metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument("--rows", type=int, default=100, help="how many rows to show")
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--output", help=_PATH_OPTIONS["--output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hourcast").setLevel(logging.INFO)
    options.run(build_session(), options)
