"""Extract stage: send API requests and write the responses to a landing directory.

Downstream stages read the stored responses, so retrying them never calls the service again.
"""

import logging
import math
from collections.abc import Iterator
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.geo import COORDINATE_COLUMNS, is_valid_coordinate
from hourcast.jobs.reporting import log_findings
from hourcast.operators.ranking import number_rows
from hourcast.operators.skew import salted_join
from hourcast.operators.top_rows import deduplicate_by_key
from hourcast.schema import RESPONSE_KEY, RESPONSE_SCHEMA
from hourcast.session import checkpoint, new_scratch_path
from hourcast.sources.files import HadoopFileSystem
from hourcast.sources.inputs import read_input, read_inputs
from hourcast.sources.service import (
    DAILY_ALLOWANCE,
    Transport,
    build_requests,
    http_transport,
    recorded_transport,
    variable_set,
)

log = logging.getLogger(__name__)

# Spark config key for the forecast service URL.
ENDPOINT_SETTING = "spark.hourcast.endpoint"

# Spark config key for the persistent directory used to track API quota usage.
FETCH_DIR_SETTING = "spark.hourcast.fetchDir"


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all responses in `landing_dir`, creating the directory if needed."""
    HadoopFileSystem(spark).make_folder(landing_dir)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(landing_dir)


def land_responses(
    requests: DataFrame, transport: Transport, landing_dir: str
) -> DataFrame:
    """Send requests that have no stored response yet, and return the responses to all `requests`.

    Responses are written after each batch, so an interruption loses at most the in-flight batch.
    Failed requests are stored with their error and are not resent.
    """
    spark = requests.sparkSession
    # This filter lets the scan skip the files of all earlier runs.
    run_id_filter = F.col("run_id").between(
        *requests.agg(F.min("run_id"), F.max("run_id")).first()
    )

    def read_run_responses() -> DataFrame:
        return read_landed_responses(spark, landing_dir).filter(run_id_filter)

    pending_requests = checkpoint(
        requests.join(read_run_responses(), RESPONSE_KEY, "left_anti")
    )
    for batch in _iter_request_batches(pending_requests, transport.wave_size):
        transport.send(batch).write.mode("append").parquet(landing_dir)

    responses = read_run_responses().join(requests, RESPONSE_KEY, "left_semi")
    failed_requests = responses.filter(F.isnotnull("error")).select(
        *RESPONSE_KEY, "location_name", "error"
    )
    log_findings(log, "Request failed", failed_requests, landing_dir)
    return responses


def _iter_request_batches(requests: DataFrame, size: int | None) -> Iterator[DataFrame]:
    """Yield requests in batches of roughly `size` rows.

    Multiple batches are staged in one partitioned write, so each reads only its own partition.
    """
    num_batches = 1 if size is None else math.ceil(requests.count() / size)
    if num_batches <= 1:
        yield from [requests] * num_batches
        return
    spark = requests.sparkSession
    staging_dir = new_scratch_path(spark, "waves")
    batched_requests = requests.withColumn(
        "wave", F.pmod(F.xxhash64(*RESPONSE_KEY), F.lit(num_batches))
    )
    batched_requests.repartition("wave").write.partitionBy("wave").parquet(staging_dir)
    for partition_name in HadoopFileSystem(spark).names(staging_dir):
        yield spark.read.schema(requests.schema).parquet(
            f"{staging_dir}/{partition_name}"
        )


def _start_of_today() -> datetime:
    return datetime.combine(datetime.now(UTC), time.min, UTC)


def _summarize_responses(responses: DataFrame) -> DataFrame:
    return responses.select(
        *RESPONSE_KEY,
        "http_status",
        "error",
        F.length("body").cast("long").alias("body_chars"),
        F.isnull("error").alias("fetched"),
    )


def extract_forecasts(
    runs: DataFrame, locations: DataFrame, transport: Transport, landing_dir: str
) -> DataFrame:
    """Fetch forecasts for every run's locations and return each request with its outcome."""
    requests = checkpoint(build_requests(runs, locations))
    return requests.join(
        _summarize_responses(land_responses(requests, transport, landing_dir)),
        RESPONSE_KEY,
    )


def fetch_within_allowance(
    runs: DataFrame,
    locations: DataFrame,
    transport: Transport,
    work_dir: str,
    allowance: int = DAILY_ALLOWANCE,
) -> DataFrame:
    """Fetch each location list's latest run, within a quota of `allowance` API calls per UTC day.

    Requests with the same coordinates and variables are deduplicated into one call, and those with
    invalid coordinates are skipped. Locations that have never been fetched take priority, followed
    by the least recently fetched; ties go to the call that serves the most requests. Calls over
    today's quota are deferred and gain priority, whether or not new runs are added.

    Responses are written to `<work_dir>/calls`, with one copy per request in `<work_dir>/landing`.
    Returns every request with its `status`: 'fetched', 'failed', 'deferred' or 'bad_coordinates'.
    """
    spark = runs.sparkSession
    calls_dir = f"{work_dir}/calls"
    landing_dir = f"{work_dir}/landing"
    call_key = [*COORDINATE_COLUMNS, "hourly"]
    location_key = ["location_seq", "location_name"]
    latest_runs = deduplicate_by_key(
        runs, ["list_id"], F.desc("started_at"), F.desc("run_id")
    )
    requests = checkpoint(
        build_requests(
            latest_runs.withColumn("variable_names", variable_set()), locations
        )
    )
    pending_requests = checkpoint(
        requests.filter(is_valid_coordinate()).join(
            read_landed_responses(spark, landing_dir), RESPONSE_KEY, "left_anti"
        )
    )
    last_fetch_times = (
        read_landed_responses(spark, landing_dir)
        .groupBy(*location_key)
        .agg(F.max("fetched_at").alias("served"))
    )
    # Each deduplicated call uses the key of the first request in its group.
    calls = checkpoint(
        pending_requests.join(last_fetch_times, location_key, "left")
        .groupBy(*call_key)
        .agg(
            F.min(F.struct(*requests.columns)).alias("first"),
            F.count("*").alias("entries"),
            F.min(F.struct("served"))["served"].alias("served"),
        )
        .select("first.*", "entries", "served")
    )

    completed_calls = read_landed_responses(spark, calls_dir)
    quota_used = completed_calls.filter(
        F.col("fetched_at") >= _start_of_today()
    ).count()
    priority_order = [F.asc_nulls_first("served"), F.desc("entries"), *call_key]
    ranked_calls, _ = number_rows(
        calls.join(completed_calls, RESPONSE_KEY, "left_anti"),
        priority_order,
        "turn",
        quota_used,
    )
    land_responses(
        ranked_calls.filter(F.col("turn") <= allowance), transport, calls_dir
    )

    call_responses = read_landed_responses(spark, calls_dir).join(
        calls.select(*RESPONSE_KEY, *call_key), RESPONSE_KEY
    )
    request_responses = salted_join(
        pending_requests, call_responses.drop(*RESPONSE_KEY, "location_name"), call_key
    )
    request_responses.select(*RESPONSE_SCHEMA.names).write.mode("append").parquet(
        landing_dir
    )

    status = (
        F.when(~is_valid_coordinate(), "bad_coordinates")
        .when(F.col("fetched"), "fetched")
        .when(~F.col("fetched"), "failed")
        .otherwise("deferred")
    )
    results = requests.join(
        _summarize_responses(read_landed_responses(spark, landing_dir)),
        RESPONSE_KEY,
        "left",
    )
    return results.withColumn("status", status).drop("fetched")


def query_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request parameters for all runs without sending any requests."""
    return build_requests(
        *read_inputs(spark, data_dir, "forecast_runs", "forecast_locations")
    )


def query_extract_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all runs into a new landing directory by replaying the recorded responses."""
    runs, locations = read_inputs(
        spark, data_dir, "forecast_runs", "forecast_locations"
    )
    transport = recorded_transport(read_input(spark, data_dir, "forecast_responses"))
    return extract_forecasts(
        runs, locations, transport, new_scratch_path(spark, "landing")
    )


def query_fetch_live_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all location lists from `spark.hourcast.endpoint` within the daily quota.

    API calls are tracked in `spark.hourcast.fetchDir` (under the warehouse directory by default),
    so all runs on the same day share one quota. If no endpoint is set, this is a dry run against
    the recorded responses. The `source` column is 'live' or 'recorded' accordingly.
    """
    runs, locations = read_inputs(
        spark, data_dir, "forecast_runs", "forecast_locations"
    )
    endpoint = spark.conf.get(ENDPOINT_SETTING, None)
    if endpoint:
        transport = http_transport(endpoint)
        default_work_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/hourcast_fetch"
        work_dir = spark.conf.get(FETCH_DIR_SETTING, default_work_dir)
    else:
        transport = recorded_transport(
            read_input(spark, data_dir, "forecast_responses")
        )
        work_dir = new_scratch_path(spark, "fetch")
    results = fetch_within_allowance(
        runs, locations, transport, work_dir, DAILY_ALLOWANCE
    )
    return results.withColumn("source", F.lit("live" if endpoint else "recorded"))
