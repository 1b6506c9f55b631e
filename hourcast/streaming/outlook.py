"""Streaming forecast views: daily outlook, extreme weather alerts and location comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.numeric import round_half_up, nullify_non_finite
from hourcast.functions.times import calendar_day, calendar_week
from hourcast.functions.weather import (
    EXTREME_MEASURES,
    DEFAULT_EXTREME_THRESHOLDS,
    ExtremeThresholds,
)
from hourcast.operators.top_rows import deduplicate_by_key
from hourcast.plans.reports import COMPARED_LOCATIONS
from hourcast.plans.revisions import drop_null_version_keys
from hourcast.schema import KEY, RUN_KEY
from hourcast.session import new_scratch_path
from hourcast.sources.inputs import stream_input
from hourcast.streaming.live import LiveTable, start_incremental_reduce


def stream_daily_outlook(
    batches: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain each location's daily low, high and precipitation from each hour's latest forecast."""
    df = drop_null_version_keys(batches).select(
        *KEY, "fetched_at", "row_id", "temperature_2m", "precipitation"
    )

    def get_latest_forecasts(versions_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(versions_df, KEY, F.desc("fetched_at"), "row_id")

    def aggregate_daily(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.groupBy(
            "location_name", calendar_day("time").alias("forecast_day")
        ).agg(
            F.count("*").alias("forecast_hours"),
            F.min("temperature_2m").alias("daily_min_temp"),
            F.max("temperature_2m").alias("daily_max_temp"),
            round_half_up(F.sum("precipitation"), 6).alias("daily_precip_mm"),
            F.max("fetched_at").alias("last_fetched_at"),
        )

    week = F.trunc("forecast_day", "week")
    return start_incremental_reduce(
        nullify_non_finite(df),
        folder,
        get_latest_forecasts,
        aggregate_daily,
        week,
        every,
    )


def stream_extreme_alerts(
    batches: DataFrame,
    folder: str,
    every: str | None = None,
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
) -> LiveTable:
    """Maintain an alert for each hour and type of extreme weather that any forecast predicted.

    An alert is `active` while the latest forecast for its hour still predicts the extreme.
    """
    flags = extremes.flags()
    latest_columns = ["fetched_at", "row_id", *dict.fromkeys(EXTREME_MEASURES.values())]
    raised_at_columns = {
        f"{prefix}_{kind}": F.when(flag, F.col("fetched_at"))
        for kind, flag in flags.items()
        for prefix in ("first", "last")
    }
    df = nullify_non_finite(
        drop_null_version_keys(batches).select(*KEY, *latest_columns)
    ).withColumns(raised_at_columns)

    def merge_versions(versions_df: DataFrame) -> DataFrame:
        recency = F.struct("fetched_at", F.bitwise_not("row_id"))
        return (
            versions_df.groupBy(*KEY)
            .agg(
                F.max_by(F.struct(*latest_columns), recency).alias("newest"),
                *(F.min(f"first_{kind}").alias(f"first_{kind}") for kind in flags),
                *(F.max(f"last_{kind}").alias(f"last_{kind}") for kind in flags),
            )
            .select(*KEY, "newest.*", *raised_at_columns)
        )

    def build_alert_struct(kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"first_{kind}").alias("first_raised_at"),
            F.col(f"last_{kind}").alias("last_raised_at"),
            flags[kind].alias("active"),
            F.col(EXTREME_MEASURES[kind]).alias("current_value"),
        )

    def explode_alerts(hourly_df: DataFrame) -> DataFrame:
        return (
            hourly_df.filter(F.coalesce(*raised_at_columns).isNotNull())
            .select(*KEY, F.inline(F.array(*map(build_alert_struct, flags))))
            .filter(F.isnotnull("first_raised_at"))
        )

    return start_incremental_reduce(
        df, folder, merge_versions, explode_alerts, calendar_week("time"), every
    )


def stream_compare_locations(
    batches: DataFrame,
    folder: str,
    every: str | None = None,
    pair: tuple[str, str] = COMPARED_LOCATIONS,
) -> LiveTable:
    """Compare two locations' temperatures for every run and hour that has rows for both.

    This does not use a stream-stream join, because a late row with a lower `row_id` must replace
    a value that was already paired.
    """
    df = batches.filter(F.col("location_name").isin(*pair) & F.isnotnull("time"))
    df = nullify_non_finite(df.select(*RUN_KEY, "row_id", "temperature_2m"))

    def deduplicate(forecasts_df: DataFrame) -> DataFrame:
        return forecasts_df.groupBy(*RUN_KEY).agg(
            F.min("row_id").alias("row_id"),
            F.min_by("temperature_2m", "row_id").alias("temperature_2m"),
        )

    def pivot_locations(hourly_df: DataFrame) -> DataFrame:
        is_a, is_b = (F.col("location_name") == location for location in pair)
        return (
            hourly_df.groupBy("run_id", "time")
            .agg(
                F.max(F.when(is_a, F.col("temperature_2m"))).alias("temp_a"),
                F.max(F.when(is_b, F.col("temperature_2m"))).alias("temp_b"),
                (F.bool_or(is_a) & F.bool_or(is_b)).alias("paired"),
            )
            .filter("paired")
            .drop("paired")
            .withColumn(
                "temp_diff_c", round_half_up(F.col("temp_a") - F.col("temp_b"), 1)
            )
        )

    return start_incremental_reduce(
        df, folder, deduplicate, pivot_locations, calendar_week("time"), every, []
    )


def query_stream_daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending batches, and return the resulting daily outlook."""
    batches = stream_input(spark, data_dir, "forecast_batches")
    return stream_daily_outlook(batches, new_scratch_path(spark, "stream")).finish()


def query_stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending batches, and return all alerts raised, both active and inactive."""
    batches = stream_input(spark, data_dir, "forecast_batches")
    return stream_extreme_alerts(batches, new_scratch_path(spark, "stream")).finish()


def query_stream_compare_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending batches, and return the temperature comparison for the two locations."""
    batches = stream_input(spark, data_dir, "forecast_batches")
    return stream_compare_locations(batches, new_scratch_path(spark, "stream")).finish()
