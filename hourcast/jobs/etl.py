"""End-to-end ETL job that can be safely restarted at any point."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.times import to_micros
from hourcast.jobs.database_load import load_database
from hourcast.jobs.extract import land_responses
from hourcast.jobs.load import load_batches
from hourcast.jobs.transform import TidyRuns, transform_responses
from hourcast.operators.ranking import number_rows
from hourcast.schema import MEASURES
from hourcast.session import checkpoint, new_scratch_path
from hourcast.sources.database import ForecastDatabase
from hourcast.sources.forecast_table import ForecastTable, added_variables
from hourcast.sources.inputs import read_input, read_inputs
from hourcast.sources.service import Transport, build_requests, recorded_transport


def create_runs(
    locations: DataFrame,
    variables: Sequence[str] = MEASURES,
    started_at: datetime | None = None,
) -> DataFrame:
    """Create one run per location list. Run IDs are deterministic for a given `started_at`."""
    started_at = started_at or datetime.now(UTC)
    start_micros = to_micros(started_at - datetime.fromtimestamp(0, UTC))
    runs, _ = number_rows(
        locations.select("list_id").distinct(), ["list_id"], "run_id", start_micros
    )
    return runs.select(
        "run_id",
        "list_id",
        F.lit(started_at).alias("started_at"),
        F.lit(list(variables)).alias("variable_names"),
    )


def _extract_and_transform(
    runs: DataFrame,
    locations: DataFrame,
    transport: Transport,
    work_dir: str,
    source_zone: str,
    variables: Sequence[str] = (),
) -> TidyRuns:
    requests = checkpoint(build_requests(runs, locations))
    responses = land_responses(requests, transport, f"{work_dir}/landing")
    return transform_responses(responses, f"{work_dir}/reports", source_zone, variables)


def run_etl(
    table: ForecastTable,
    runs: DataFrame,
    locations: DataFrame,
    transport: Transport,
    work_dir: str,
    source_zone: str = "UTC",
) -> DataFrame:
    """Fetch each run's variables for its location list and upsert the forecasts into `table`.

    Responses are written to `<work_dir>/landing` and reports to `<work_dir>/reports`. Each run's
    outcome is recorded in the table's ledger. On restart, the job skips committed runs and requests
    that already have a stored response. Returns the cleaned rows of the processed runs.
    """
    pending_runs = runs.join(table.committed_runs(), "run_id", "left_anti")
    variables = added_variables(table.snapshot())
    transformed = _extract_and_transform(
        pending_runs, locations, transport, work_dir, source_zone, variables
    )
    empty_reason = (
        F.when(F.isnull("status"), "empty_list")
        .when(F.col("status") != "ok", F.col("status"))
        .when(F.col("rows_flattened") == 0, "no_hours")
    )
    empty_runs = (
        pending_runs.join(transformed.outcomes, "run_id", "left")
        .select("run_id", empty_reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
    load_batches(table, transformed.as_batches(), empty_runs)
    return transformed.rows


def run_database_etl(
    database: ForecastDatabase,
    runs: DataFrame,
    locations: DataFrame,
    transport: Transport,
    work_dir: str,
    source_zone: str = "UTC",
) -> int:
    """Like `run_etl`, but load into a relational database. Returns the number of rows upserted.

    Connects to the database first to avoid wasting API calls if it is unreachable.
    """
    database.create_if_absent()
    transformed = _extract_and_transform(
        runs, locations, transport, work_dir, source_zone
    )
    return load_database(database, transformed.as_batches(), f"{work_dir}/reports")


def query_forecast_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs from recorded responses into a copy of the table and return its forecasts."""
    table = ForecastTable.scratch(
        spark, read_input(spark, data_dir, "weather_forecast")
    )
    runs, locations = read_inputs(
        spark, data_dir, "forecast_runs", "forecast_locations"
    )
    transport = recorded_transport(read_input(spark, data_dir, "forecast_responses"))
    run_etl(table, runs, locations, transport, new_scratch_path(spark, "etl"))
    return table.forecasts()
