"""Transform: convert each run's raw responses into a tidy batch, and report run metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.jobs.reporting import log_findings
from hourcast.operators.top_rows import deduplicate_by_key, top_n_per_key
from hourcast.plans.batch_checks import null_audit
from hourcast.plans.responses import (
    FATAL_STATUSES,
    SKIPPED_STATUSES,
    decode_responses,
    flatten_hourly,
    filter_usable_responses,
)
from hourcast.schema import RESPONSE_KEY, RESPONSE_SCHEMA, RUN_KEY, TIDY_COLUMNS
from hourcast.session import checkpoint, run_concurrently, new_scratch_path, stash
from hourcast.sources.files import append_report
from hourcast.sources.inputs import read_input

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10

# The order in which a run's rows arrive.
_ARRIVAL_ORDER = ["location_seq", "hour_index"]

_RUN_LOCATION_KEY = ["run_id", "location_name"]


@dataclass(frozen=True)
class TidyRuns:
    """The tidy `rows` of successful runs, and the `outcomes` of all runs."""

    rows: DataFrame
    outcomes: DataFrame

    def as_batches(self) -> DataFrame:
        """Return the rows in the load job's input schema. A run's entries arrive in list order."""
        return self.rows.withColumnRenamed("location_seq", "row_id")

    def metrics(self) -> DataFrame:
        """Return each run's status and counts of responses, skips, output rows and duplicates."""
        row_counts = self.rows.groupBy("run_id").agg(F.count("*").alias("rows_out"))
        rows_out = F.when(F.col("status") == "ok", F.coalesce("rows_out", F.lit(0)))
        return (
            self.outcomes.join(row_counts, "run_id", "left")
            .withColumn("rows_out", rows_out)
            .withColumn(
                "duplicates_dropped", F.col("rows_flattened") - F.col("rows_out")
            )
        )

    def preview(self) -> DataFrame:
        """Return the first rows of each run in arrival order, with the row number as `place`."""
        first_rows = top_n_per_key(self.rows, ["run_id"], _ARRIVAL_ORDER, PREVIEW_ROWS)
        return first_rows.select("run_id", "place", *TIDY_COLUMNS)


def get_rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return the raw columns and status of the responses that are not 'ok'."""
    return decoded.filter(F.col("status") != "ok").select(
        *RESPONSE_SCHEMA.names, "status"
    )


def classify_and_quarantine_responses(
    responses: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Classify every response, and quarantine the unusable ones."""
    decoded = decode_responses(responses)
    classified = checkpoint(
        decoded.select(*RESPONSE_SCHEMA.names, "status", "hourly_records")
    )
    append_report(get_rejected_responses(classified), quarantine_dir)
    return classified.select(*RESPONSE_KEY, "location_name", "status", "hourly_records")


def _summarize_runs(decoded: DataFrame) -> DataFrame:
    is_skipped = F.col("status").isin(SKIPPED_STATUSES)
    status = (
        F.when(F.bool_or(F.col("status").isin(FATAL_STATUSES)), "aborted")
        .when(F.bool_and(is_skipped), "no_data")
        .otherwise("ok")
    )
    return decoded.groupBy("run_id").agg(
        F.count("*").alias("responses"),
        F.count_if(is_skipped).alias("skipped"),
        status.alias("status"),
        F.when(status == "ok", F.sum("hourly_records")).alias("rows_flattened"),
    )


def _find_aborted_or_duplicate_locations(
    decoded: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return aborted or duplicate run-locations, with `special` as 'aborted' or 'asked_twice'."""
    is_aborted = F.col("status") == "aborted"
    is_duplicate = F.col("count") > 1
    label = F.when(is_aborted, "aborted").when(is_duplicate, "asked_twice")
    return (
        filter_usable_responses(decoded)
        .groupBy(*_RUN_LOCATION_KEY)
        .count()
        .join(outcomes, "run_id")
        .filter(is_aborted | is_duplicate)
        .select(*_RUN_LOCATION_KEY, label.alias("special"))
    )


def build_tidy_runs(
    responses: DataFrame, source_zone: str = "UTC", variables: Sequence[str] = ()
) -> TidyRuns:
    """Build one typed row per run, location and hour, keeping the first of any duplicates.

    A run is 'aborted' if any response has an invalid structure, 'no_data' if none is readable, and
    'ok' otherwise. Only 'ok' runs produce rows, which contain the measures and the `variables`.

    Duplicates can occur only if a response repeats a timestamp or a run requested the same
    location twice. Only the rows of those few responses are shuffled for deduplication.
    """
    decoded = checkpoint(decode_responses(responses, source_zone).drop("times", "body"))
    outcomes = stash(_summarize_runs(decoded))
    labeled = decoded.join(
        stash(_find_aborted_or_duplicate_locations(decoded, outcomes)),
        _RUN_LOCATION_KEY,
        "left",
    )
    labeled = labeled.filter(~F.col("special").eqNullSafe("aborted"))

    has_duplicate_times = F.size(F.array_distinct("instants")) < F.size("instants")
    needs_dedup = has_duplicate_times | F.col("special").eqNullSafe("asked_twice")
    rows_to_dedup = flatten_hourly(labeled.filter(needs_dedup), variables)
    unique_rows = flatten_hourly(labeled.filter(~needs_dedup), variables)
    return TidyRuns(
        unique_rows.unionByName(
            deduplicate_by_key(rows_to_dedup, RUN_KEY, *_ARRIVAL_ORDER)
        ),
        outcomes,
    )


def transform_responses(
    responses: DataFrame,
    report_dir: str,
    source_zone: str = "UTC",
    variables: Sequence[str] = (),
) -> TidyRuns:
    """Transform the responses, and write each run's metrics, null audit and preview as reports."""
    tidy = build_tidy_runs(responses, source_zone, variables)
    failed_runs = tidy.outcomes.filter(F.col("status") != "ok").select(
        "run_id", "status"
    )
    run_concurrently(
        responses.sparkSession,
        lambda: append_report(tidy.metrics(), f"{report_dir}/run_metrics"),
        lambda: append_report(null_audit(tidy.rows), f"{report_dir}/null_audit"),
        lambda: append_report(tidy.preview(), f"{report_dir}/preview"),
        lambda: log_findings(
            log, "Run failed", failed_runs, f"{report_dir}/run_metrics"
        ),
    )
    return tidy


def query_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and hourly record count of every raw response."""
    responses = read_input(spark, data_dir, "forecast_responses")
    return classify_and_quarantine_responses(
        responses, new_scratch_path(spark, "quarantine")
    )


def query_transform_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tidy batches of all ingested runs."""
    responses = read_input(spark, data_dir, "forecast_responses")
    tidy = transform_responses(responses, new_scratch_path(spark, "reports"))
    return tidy.rows.select("run_id", *TIDY_COLUMNS)


def query_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of every ingested run."""
    return build_tidy_runs(read_input(spark, data_dir, "forecast_responses")).metrics()


def query_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten tidy rows of every ingested run, for inspection before loading."""
    return build_tidy_runs(read_input(spark, data_dir, "forecast_responses")).preview()
