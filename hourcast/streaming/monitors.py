"""Streaming fetch monitors: failure rates, incidents and run completion. None reads the body."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.times import (
    DAY,
    calendar_day,
    calendar_week,
    to_micros,
    micros_between,
)
from hourcast.schema import RESPONSE_KEY
from hourcast.session import checkpoint, new_scratch_path
from hourcast.sources.inputs import read_inputs, stream_input
from hourcast.sources.versioned import VersionedTable, empty_dataframe
from hourcast.streaming.live import LiveTable, start_aggregate_upsert, start_stream

TOO_MANY_REQUESTS = 429


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    return responses.drop("body").dropDuplicates(RESPONSE_KEY)


def stream_fetch_health(
    responses: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Track the fetch failure rate over one-hour windows that slide every 15 minutes."""
    metrics = {
        "responses": F.count("*"),
        "failed": F.count("error"),
        "throttled": F.count_if(F.col("http_status") == TOO_MANY_REQUESTS),
        "unanswered": F.count_if(F.isnull("http_status")),
        "failure_rate": F.count("error") / F.count("*"),
    }
    windowed_df = (
        _deduplicate_responses(responses)
        .groupBy(F.window("fetched_at", "1 hour", "15 minutes"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *metrics,
        )
    )
    return start_aggregate_upsert(
        windowed_df, folder, ["window_start"], calendar_week("window_start"), every
    )


def _sessionise_failures(daily_df: DataFrame) -> DataFrame:
    """Group each location's daily failures into bursts, splitting on gaps of over 24 hours."""
    window = Window.partitionBy("location_name").orderBy("day")
    gap_micros = micros_between(
        F.lag("last_failure_at").over(window), "first_failure_at"
    )
    return (
        daily_df.withColumn("opens", gap_micros > to_micros(DAY))
        .withColumn("burst", F.count_if("opens").over(window))
        .groupBy("location_name", "burst")
        .agg(
            F.min("first_failure_at").alias("first_failure_at"),
            F.max("last_failure_at").alias("last_failure_at"),
            F.sum("failures").alias("failures"),
            F.sum("throttled").alias("throttled"),
        )
        .drop("burst")
    )


def stream_failure_bursts(
    responses: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Track each location's incidents: sequences of failures at most 24 hours apart.

    Failures on the same UTC day always belong to one incident, so the stream pre-aggregates by
    day, which reduces shuffle volume during failure spikes. Each updated location is then
    sessionised again from its daily aggregates, so a late failure can merge two incidents.
    """
    spark = responses.sparkSession
    daily_df = (
        _deduplicate_responses(responses.filter(F.isnotnull("error")))
        .groupBy("location_name", calendar_day("fetched_at").alias("day"))
        .agg(
            F.min("fetched_at").alias("first_failure_at"),
            F.max("fetched_at").alias("last_failure_at"),
            F.count("*").alias("failures"),
            F.count_if(F.col("http_status") == TOO_MANY_REQUESTS).alias("throttled"),
        )
    )
    location_key = ["location_name"]
    month = F.trunc("day", "month")
    daily_table = VersionedTable(
        spark, f"{folder}/days", daily_df.schema, month, location_key
    )
    schema = _sessionise_failures(empty_dataframe(spark, daily_table.schema)).schema
    bursts_table = VersionedTable(spark, f"{folder}/result", schema, keys=location_key)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        daily_table.replace_by_key(batch_df, ["location_name", "day"])
        bursts_df = _sessionise_failures(
            daily_table.read_buckets_of(batch_df).join(
                batch_df, location_key, "left_semi"
            )
        )
        bursts_table.replace_by_key(checkpoint(bursts_df), location_key)

    return LiveTable(
        start_stream(daily_df, folder, process_batch, every), bursts_table.read
    )


def stream_run_completion(
    responses: DataFrame,
    runs: DataFrame,
    locations: DataFrame,
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Count each run's landed responses to determine when it is ready to load."""
    progress_df = (
        _deduplicate_responses(responses)
        .join(locations.select("location_seq", "list_id"), "location_seq")
        .groupBy("run_id", "list_id")
        .agg(
            F.count("*").alias("landed"),
            F.count("error").alias("failed"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    progress_table = start_aggregate_upsert(
        progress_df, folder, ["run_id", "list_id"], None, every
    )
    list_sizes_df = locations.groupBy("list_id").agg(F.count("*").alias("expected"))
    is_complete = F.col("landed") == F.col("expected")

    def read_completion_status() -> DataFrame:
        return (
            runs.join(list_sizes_df, "list_id", "left")
            .join(progress_table.read(), ["run_id", "list_id"], "left")
            .fillna(0, ["expected", "landed", "failed"])
            .select(
                "run_id",
                "expected",
                "landed",
                "failed",
                is_complete.alias("complete"),
                F.when(is_complete, F.col("last_fetched_at")).alias("completed_at"),
            )
        )

    return LiveTable(progress_table.query, read_completion_status)


def query_stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses, and return the failure rate per window."""
    responses = stream_input(spark, data_dir, "forecast_responses")
    return stream_fetch_health(responses, new_scratch_path(spark, "stream")).finish()


def query_stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses, and return the detected incidents."""
    responses = stream_input(spark, data_dir, "forecast_responses")
    return stream_failure_bursts(responses, new_scratch_path(spark, "stream")).finish()


def query_stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses, and return each run's completion status."""
    responses = stream_input(spark, data_dir, "forecast_responses")
    runs, locations = read_inputs(
        spark, data_dir, "forecast_runs", "forecast_locations"
    )
    folder = new_scratch_path(spark, "stream")
    return stream_run_completion(responses, runs, locations, folder).finish()
