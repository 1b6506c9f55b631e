"""Revision history and accuracy of the hourly forecast versions that the upsert overwrites."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.numeric import is_finite, round_float_noise, nullify_non_finite
from hourcast.functions.times import DAY, lead_days, to_micros, micros_between
from hourcast.operators.ordered import (
    Lead,
    SeriesAggregate,
    Lag,
    RunningAggregate,
    Series,
    transform_series,
)
from hourcast.operators.top_rows import deduplicate_by_key
from hourcast.schema import KEY, MEASURES
from hourcast.session import new_scratch_path
from hourcast.sources.files import write_and_read
from hourcast.sources.inputs import read_input

VERSION_KEY = [*KEY, "fetched_at"]


def drop_null_version_keys(batches: DataFrame) -> DataFrame:
    """Drop rows with a null location name, forecast time or fetch time."""
    has_name, has_time, has_fetched_at = (
        F.col(column).isNotNull() for column in VERSION_KEY
    )
    return batches.filter(has_name & has_time & has_fetched_at)


def forecast_as_of(
    batches: DataFrame, as_of: datetime = datetime(2026, 7, 3, 12, tzinfo=UTC)
) -> DataFrame:
    """Return each hour's latest forecast and version count, using fetches up to `as_of`."""
    available = drop_null_version_keys(batches).filter(F.col("fetched_at") <= as_of)
    return (
        nullify_non_finite(deduplicate_by_key(available, VERSION_KEY, "row_id"))
        .groupBy(*KEY)
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            *(F.max_by(measure, "fetched_at").alias(measure) for measure in MEASURES),
            F.count("*").alias("versions"),
        )
    )


def _build_revision_history(rows: DataFrame, fetches: Series) -> DataFrame:
    """Collapse consecutive identical forecasts for an hour into revisions with validity periods."""
    values, one = F.struct(*MEASURES), F.lit(1)
    with_previous = fetches.scan(
        nullify_non_finite(fetches.drop_repeats(rows, "row_id")),
        values_before=Lag(values),
        fetch_number=RunningAggregate(one, F.sum),
        all_fetches=SeriesAggregate(one, F.sum),
    )
    changes = with_previous.filter(~values.eqNullSafe(F.col("values_before"))).drop(
        "values_before"
    )
    revisions = fetches.scan(
        fetches.settle(changes),
        revision=RunningAggregate(one, F.sum),
        valid_to=Lead("fetched_at"),
        next_number=Lead("fetch_number"),
    )
    next_fetch_number = F.coalesce("next_number", F.col("all_fetches") + 1)
    return revisions.select(
        *KEY,
        "revision",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        (next_fetch_number - F.col("fetch_number")).alias("fetches"),
        *MEASURES,
    )


def forecast_revision_history(batches: DataFrame) -> DataFrame:
    """Return each revision of each hour's forecast with its validity period (SCD Type 2)."""
    rows = drop_null_version_keys(batches).select(*VERSION_KEY, "row_id", *MEASURES)
    return transform_series(rows, KEY, "fetched_at", _build_revision_history)


def get_early_forecasts(
    batches: DataFrame, measure: str, *other_columns: str
) -> DataFrame:
    """Return each hour's superseded forecasts of `measure`, with the latest value as `final`.

    The latest forecast is a proxy for the observed value, so hours whose latest forecast was made
    a day or more ahead are excluded. `lead_days` is the forecast lead time in whole days.
    """
    columns = [*VERSION_KEY, measure, *other_columns]
    latest = F.col("latest")

    def with_latest(rows: DataFrame, fetches: Series) -> DataFrame:
        versions = fetches.drop_repeats(rows, "row_id")
        return fetches.scan(
            versions, latest=SeriesAggregate(F.struct("fetched_at", measure), F.max)
        )

    valid_rows = (
        drop_null_version_keys(batches)
        .filter(is_finite(measure))
        .select(*columns, "row_id")
    )
    return (
        transform_series(valid_rows, KEY, "fetched_at", with_latest)
        .filter(F.col("fetched_at") < latest["fetched_at"])
        .filter(micros_between(latest["fetched_at"], "time") < to_micros(DAY))
        .select(
            *columns, latest[measure].alias("final"), lead_days().alias("lead_days")
        )
    )


def forecast_drift_by_lead(batches: DataFrame) -> DataFrame:
    """Compute temperature bias, MAE and RMSE against the final forecast by location and lead day."""
    error = F.col("temperature_2m") - F.col("final")
    return (
        get_early_forecasts(batches, "temperature_2m")
        .groupBy("location_name", "lead_days")
        .agg(
            F.count("*").alias("forecasts"),
            round_float_noise(F.avg(error)).alias("bias_c"),
            F.avg(F.abs(error)).alias("mae_c"),
            F.sqrt(F.avg(error * error)).alias("rmse_c"),
        )
    )


def rain_forecast_skill(batches: DataFrame) -> DataFrame:
    """Score earlier rain forecasts against the final forecast, by lead day."""
    predicted_wet = F.col("precipitation") > 0
    final_wet = F.col("final") > 0
    return (
        get_early_forecasts(batches, "precipitation")
        .groupBy("lead_days")
        .agg(
            F.count_if(predicted_wet & final_wet).alias("hits"),
            F.count_if(~predicted_wet & final_wet).alias("misses"),
            F.count_if(predicted_wet & ~final_wet).alias("false_alarms"),
            F.count_if(~predicted_wet & ~final_wet).alias("correct_dry"),
            F.try_divide(
                F.count_if(predicted_wet & final_wet),
                F.count_if(predicted_wet | final_wet),
            ).alias("threat_score"),
        )
    )


def query_forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for every hour as of noon UTC on 3 July 2026."""
    return forecast_as_of(read_input(spark, data_dir, "forecast_batches"))


def query_forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revision history of all batches as a table and return it."""
    history = forecast_revision_history(read_input(spark, data_dir, "forecast_batches"))
    return write_and_read(history, new_scratch_path(spark, "revision-history"))


def query_forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bias and error metrics for early temperature forecasts."""
    return forecast_drift_by_lead(read_input(spark, data_dir, "forecast_batches"))


def query_rain_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits, misses and false alarms for early rain forecasts."""
    return rain_forecast_skill(read_input(spark, data_dir, "forecast_batches"))
