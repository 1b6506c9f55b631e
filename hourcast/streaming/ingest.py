"""Streaming ETL that upserts responses into the forecast table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.jobs.load import stage_upsert
from hourcast.jobs.transform import get_rejected_responses
from hourcast.operators.upsert import collapse_runs
from hourcast.plans.batch_checks import first_violation
from hourcast.plans.responses import decode_responses, flatten_hourly
from hourcast.session import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    tasks_sized_for,
)
from hourcast.sources.files import write_once
from hourcast.sources.forecast_table import ForecastTable, added_variables
from hourcast.sources.inputs import read_input, stream_input
from hourcast.streaming.live import LiveTable, start_stream


def stream_forecast_etl(
    responses: DataFrame,
    table: ForecastTable,
    folder: str,
    every: str | None = None,
    source_zone: str = "UTC",
) -> LiveTable:
    """Upsert each valid response into `table`, without waiting for the rest of its run.

    Rejected responses and rows that violate table constraints go to `<folder>/quarantine`. Each
    stored row records the runs that wrote it, so a late or duplicate response cannot overwrite a
    later run, and the stream itself is stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = table.snapshot()
        variables = added_variables(base)
        decoded_df = checkpoint(decode_responses(batch_df, source_zone))
        hourly_df = flatten_hourly(decoded_df, variables).withColumn(
            "reason", first_violation()
        )
        valid_df = hourly_df.filter(F.isnull("reason")).withColumnRenamed(
            "location_seq", "row_id"
        )
        parts = table.parts_of(valid_df)
        (hourly_count,) = decoded_df.agg(F.sum("hourly_records")).first()
        n_rows = table.read(base, parts).count() + (hourly_count or 0)

        def quarantine(kind: str, rejected_df: DataFrame) -> None:
            write_once(rejected_df, f"{folder}/quarantine/{kind}/batch={batch_id}")

        # The micro-batch uses a separate SparkSession with its own config, so configure both.
        with tasks_sized_for(table.spark, n_rows), tasks_sized_for(
            batch_df.sparkSession, n_rows
        ):
            incoming_df = collapse_runs(valid_df, "hour_index", variables=variables)
            staged, *_ = run_concurrently(
                table.spark,
                lambda: stage_upsert(table, base, incoming_df, parts, by_run_id=True),
                lambda: quarantine("responses", get_rejected_responses(decoded_df)),
                lambda: quarantine("rows", hourly_df.filter(F.isnotnull("reason"))),
            )
        table.commit(base, staged.parts, highest_id=staged.highest_id)

    return LiveTable(
        start_stream(responses, folder, process_batch, every), table.forecasts
    )


def query_stream_forecast_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into a copy of the stored table, and return that table."""
    table = ForecastTable.scratch(
        spark, read_input(spark, data_dir, "weather_forecast")
    )
    responses = stream_input(spark, data_dir, "forecast_responses")
    return stream_forecast_etl(
        responses, table, new_scratch_path(spark, "stream")
    ).finish()
