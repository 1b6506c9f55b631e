"""Publish: write the report catalogue and maintain an incrementally refreshed daily summary."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.times import calendar_day, start_of_day
from hourcast.jobs.load import load_batches
from hourcast.operators.hour_sets import pack_hours
from hourcast.plans import reports
from hourcast.schema import DAY_KEY
from hourcast.session import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    stash,
    tasks_sized_for,
)
from hourcast.sources.files import unique_folder_name, write_and_read
from hourcast.sources.forecast_table import ForecastTable
from hourcast.sources.inputs import read_input
from hourcast.sources.versioned import Manifests, Snapshot, VersionedTable

Catalogue = dict[str, Callable[[DataFrame], DataFrame]]

CATALOGUE: Catalogue = {
    "location_summary": reports.location_summary,
    "daily_summary": reports.daily_summary,
    "windiest_hours": reports.windiest_hours,
    "daily_temperature_rank": reports.daily_temperature_rank,
    "latest_conditions": reports.latest_conditions,
    "largest_hourly_changes": reports.largest_hourly_changes,
    "monthly_precipitation": reports.monthly_precipitation,
    "extreme_conditions": reports.extreme_conditions,
    "moving_average_7h": reports.moving_average,
    "compare_locations": reports.compare_locations,
    "avg_city_temp": reports.avg_city_temp,
}


def publish_reports(
    forecasts: DataFrame, output_dir: str, catalogue: Catalogue = CATALOGUE
) -> DataFrame:
    """Write all reports as a new edition, which replaces the previous one only once complete.

    A DataFrame read from files or from a table snapshot has a fixed list of files, so all
    reports see a consistent snapshot. Returns the edition's manifest.
    """
    spark = forecasts.sparkSession
    manifest_store = Manifests(spark, output_dir)
    previous = manifest_store.latest()
    edition = unique_folder_name()
    edition_dir = f"{output_dir}/editions/{edition}"

    def write_report(name: str) -> DataFrame:
        report = write_and_read(catalogue[name](forecasts), f"{edition_dir}/{name}")
        has_location = "location_name" in report.columns
        location_count = (
            F.count_distinct("location_name") if has_location else F.lit(None)
        )
        return report.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            location_count.cast("long").alias("location_count"),
        )

    entries = run_concurrently(
        spark, *(partial(write_report, name) for name in catalogue)
    )
    manifest = write_and_read(
        reduce(DataFrame.union, entries), f"{edition_dir}/manifest"
    )
    manifest_store.publish(
        Snapshot(previous.version + 1, properties={"edition": edition})
    )
    return manifest


def read_published(
    spark: SparkSession, output_dir: str, report: str = "manifest"
) -> DataFrame:
    """Read a report from the current edition, or the edition's manifest by default."""
    edition = Manifests(spark, output_dir).latest().properties.get("edition")
    if edition is None:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}")
    return spark.read.parquet(f"{output_dir}/editions/{edition}/{report}")


def open_daily_summary(table: ForecastTable, path: str) -> VersionedTable:
    """Open the daily summary at `path`, building it from the full table on first use."""
    daily_rows = reports.summarise_days(table.forecasts()).withColumn(
        "refreshed", F.lit(False)
    )
    week = F.trunc("forecast_day", "week")
    summary = VersionedTable(
        table.spark, path, daily_rows.schema, week, DAY_KEY, table.buckets
    )
    base = summary.snapshot()
    if base.version == 0:
        summary.commit(base, summary.stage(daily_rows))
    return summary


def refresh_daily_summary(
    summary: VersionedTable, table: ForecastTable, batches: DataFrame
) -> None:
    """After loading `batches`, refresh the location-days affected by their committed runs.

    Those days are recomputed from the table, because a minimum or maximum cannot be updated
    incrementally once its source value is overwritten. Only their partitions are read and written.
    """
    snapshot = table.snapshot()
    affected_days = stash(
        pack_hours(batches, "run_id", "location_name")
        .join(table.committed_runs(snapshot), "run_id", "left_semi")
        .select("location_name", calendar_day("time").alias("forecast_day"))
        .distinct()
    )
    existing = table.read(
        snapshot,
        table.parts_of(affected_days.withColumn("time", start_of_day("forecast_day"))),
    )
    with_day = existing.withColumn("forecast_day", calendar_day("time"))
    hourly_rows = with_day.join(affected_days, DAY_KEY, "left_semi")
    refreshed = reports.summarise_days(hourly_rows).withColumn("refreshed", F.lit(True))
    with tasks_sized_for(table.spark, existing.count()):
        summary.replace_by_key(checkpoint(refreshed), DAY_KEY)


def query_avg_city_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's mean temperature from the catalog view, which reflects every load."""
    table = ForecastTable.scratch(
        spark, read_input(spark, data_dir, "weather_forecast")
    )
    return spark.table(f"{table.database}.avg_city_temp")


def query_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report catalogue from the stored table, and return the manifest."""
    forecasts = read_input(spark, data_dir, "weather_forecast")
    return publish_reports(forecasts, new_scratch_path(spark, "published"))


def query_refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, load the pending batches, and return the refreshed summary."""
    table = ForecastTable.scratch(
        spark, read_input(spark, data_dir, "weather_forecast")
    )
    summary = open_daily_summary(table, new_scratch_path(spark, "daily-summary"))
    batches = read_input(spark, data_dir, "forecast_batches")
    load_batches(table, batches)
    refresh_daily_summary(summary, table, batches)
    return summary.read()
