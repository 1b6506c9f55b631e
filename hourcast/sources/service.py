"""Forecast API client: request builders and the transports that fetch responses."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hourcast.functions.times import DEFAULT_TIMEZONE
from hourcast.schema import LOCATION_SCHEMA, RESPONSE_KEY, RESPONSE_SCHEMA
from hourcast.session import pickle_module_by_value

pickle_module_by_value(__name__)
log = logging.getLogger(__name__)

# A public API with the expected response format; no API key is needed for non-commercial use.
DEFAULT_ENDPOINT = "https://api.open-meteo.com/v1/forecast"

FORECAST_DAYS = 7
TIMEOUT_SECONDS = 15.0
DAILY_ALLOWANCE = 10_000
REQUEST_PARAMETERS = ["latitude", "longitude", "hourly", "timezone", "forecast_days"]

# Responses are saved after about this many calls per connection, i.e. every few minutes.
CALLS_PER_BATCH = 500

# The cities that are fetched when no location list is given: name, latitude, longitude.
DEFAULT_LOCATIONS = [
    ("London", 51.5074, -0.1278),
    ("Manchester", 53.4808, -2.2426),
    ("Edinburgh", 55.9533, -3.1883),
    ("Birmingham", 52.4862, -1.8904),
    ("Glasgow", 55.8642, -4.2518),
    ("Liverpool", 53.4084, -2.9916),
    ("Leeds", 53.8008, -1.5491),
    ("Bristol", 51.4545, -2.5879),
    ("Newcastle", 54.9783, -1.6178),
    ("Sheffield", 53.3811, -1.4701),
    ("Cardiff", 51.4816, -3.1791),
    ("Belfast", 54.5973, -5.9301),
    ("Nottingham", 52.9548, -1.1581),
]


@dataclass(frozen=True)
class Transport:
    """Request transport whose `send` maps a DataFrame of requests to one response row each.

    For expensive requests, `wave_size` is the number to send before saving their responses.
    """

    send: Callable[[DataFrame], DataFrame]
    wave_size: int | None = None


def build_location_list(
    spark: SparkSession,
    locations: Sequence[tuple[str, float, float]] = DEFAULT_LOCATIONS,
    list_id: int = 1,
) -> DataFrame:
    """Build a location list from (name, latitude, longitude) tuples, preserving their order."""
    rows = [
        (seq, list_id, name, float(latitude), float(longitude))
        for seq, (name, latitude, longitude) in enumerate(locations)
    ]
    return spark.createDataFrame(rows, LOCATION_SCHEMA)


def variable_set() -> Column:
    """Return a run's sorted, distinct, non-null variables; equal sets yield equal responses."""
    return F.sort_array(F.array_distinct(F.array_compact("variable_names")))


def build_requests(runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one request per run and location in its list, with the API query parameters."""
    return runs.join(locations, "list_id").select(
        *RESPONSE_KEY,
        F.col("name").alias("location_name"),
        "latitude",
        "longitude",
        F.array_join("variable_names", ",").alias("hourly"),
        F.lit(DEFAULT_TIMEZONE).alias("timezone"),
        F.lit(FORECAST_DAYS).alias("forecast_days"),
    )


def build_request_url(endpoint: str) -> Column:
    """Build the request URL for `endpoint`, which may already have a query string."""
    query_params = (
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(name).cast("string")))
        for name in REQUEST_PARAMETERS
    )
    separator = "&" if "?" in endpoint else "?"
    return F.concat(F.lit(endpoint + separator), F.concat_ws("&", *query_params))


def http_transport(
    endpoint: str,
    connections: int = 8,
    timeout: float = TIMEOUT_SECONDS,
    open_url: Callable[..., Any] = urlopen,
) -> Transport:
    """Create a transport that sends one HTTP GET per request from `connections` parallel tasks.

    A failed request is not retried; it yields a response with `error` set and affects no others.
    """
    id_columns = [*RESPONSE_KEY, "location_name"]
    arrow_schema = to_arrow_schema(RESPONSE_SCHEMA)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                response = request | _http_get(request["url"], timeout, open_url)
                if error := response.get("error"):
                    log.warning(
                        "No forecast for %r: %s", request["location_name"], error
                    )
                response["fetched_at"] = datetime.now(UTC)
                yield pa.RecordBatch.from_pylist([response], arrow_schema)

    def send(requests: DataFrame) -> DataFrame:
        request_urls = requests.select(
            *id_columns, build_request_url(endpoint).alias("url")
        )
        return request_urls.repartition(connections, *RESPONSE_KEY).mapInArrow(
            fetch, RESPONSE_SCHEMA
        )

    return Transport(send, wave_size=connections * CALLS_PER_BATCH)


def _http_get(url: str, timeout: float, open_url: Callable[..., Any]) -> dict[str, Any]:
    try:
        try:
            response, error = open_url(url, timeout=timeout), None
        except HTTPError as http_error:
            response, error = http_error, f"status {http_error.status}"
        with response:
            body = response.read().decode("utf-8", errors="replace")
            return {"http_status": response.status, "error": error, "body": body}
    except (OSError, HTTPException) as exc:
        return {"error": f"{type(exc).__name__}: {exc}"}


def recorded_transport(recorded: DataFrame) -> Transport:
    """Create a transport that replays recorded responses without calling the API."""
    responses = (
        recorded.drop("location_name")
        .dropDuplicates(RESPONSE_KEY)
        .withColumn("found", F.lit(True))
    )

    def send(requests: DataFrame) -> DataFrame:
        return (
            requests.join(responses, RESPONSE_KEY, "left")
            .withColumn(
                "error", F.when(F.col("found"), F.col("error")).otherwise("no answer")
            )
            .withColumn("fetched_at", F.coalesce("fetched_at", F.current_timestamp()))
            .select(*RESPONSE_SCHEMA.names)
        )

    return Transport(send)
