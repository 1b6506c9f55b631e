"""Multivariate anomaly detection for location-days, using all seven weather measures."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.arrays import array_sum, dot, index_of
from hourcast.functions.numeric import round_float_noise, nullify_non_finite
from hourcast.functions.times import calendar_day
from hourcast.models.day_types import MIN_HOURS
from hourcast.models.saved import SavedModel
from hourcast.operators.ranking import number_rows
from hourcast.schema import DAY_KEY
from hourcast.session import checkpoint, new_scratch_path
from hourcast.sources.inputs import read_input

# WMO codes from 45 (fog) upward denote weather events rather than cloud cover.
FIRST_EVENT_CODE, LAST_EVENT_CODE = 45, 99


def _daily_feature_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that derive daily features from all seven measures."""
    direction = F.radians("wind_direction_10m")
    is_weather_event = F.col("weather_code").between(FIRST_EVENT_CODE, LAST_EVENT_CODE)
    return {
        "temperature": F.avg("temperature_2m"),
        "temperature_range": F.max("temperature_2m") - F.min("temperature_2m"),
        "humidity": F.avg("relative_humidity_2m"),
        "rain": F.asinh(24 * F.avg("precipitation")),
        "wind_speed": F.avg("wind_speed_10m"),
        "wind_from_north": F.avg(F.cos(direction)),
        "wind_from_east": F.avg(F.sin(direction)),
        "eventful_hours": F.avg(is_weather_event.cast("double")),
        "pressure": F.avg("surface_pressure"),
    }


def compute_daily_departures(forecasts: DataFrame) -> DataFrame:
    """Compute each location-day's `departures` from the location mean, one per feature.

    Centring per location prevents a consistently cold site from being anomalous every day.
    Missing features get a departure of zero.
    """
    features = _daily_feature_aggregates()
    location_window = Window.partitionBy("location_name")
    departures = (
        F.coalesce(
            round_float_noise(F.col(name) - F.avg(name).over(location_window)),
            F.lit(0.0),
        )
        for name in features
    )
    return (
        nullify_non_finite(forecasts)
        .groupBy("location_name", calendar_day("time").alias("forecast_day"))
        .agg(
            F.count("*").alias("hours"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(F.col("hours") >= MIN_HOURS)
        .select(*DAY_KEY, "hours", F.array(*departures).alias("departures"))
    )


@dataclass(frozen=True)
class NormalDays(SavedModel):
    """Covariance model of the daily departures for the features named in `traits`."""

    file_name = "normal_days.json"

    traits: list[str]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, daily_departures: DataFrame) -> "NormalDays":
        """Estimate the covariance from `compute_daily_departures` output in one aggregation."""
        features = list(_daily_feature_aggregates())
        rows, columns = np.triu_indices(len(features))
        covariance_exprs = map(
            "coalesce(avg(departures[{}] * departures[{}]), 0)".format, rows, columns
        )
        covariance = np.zeros((len(features), len(features)))
        covariance[rows, columns] = covariance[columns, rows] = (
            daily_departures.selectExpr(*covariance_exprs).first()
        )
        return cls(features, covariance.tolist())

    def score(self, daily_departures: DataFrame) -> DataFrame:
        """Return the Mahalanobis distance of each `compute_daily_departures` row as `score`.

        Unusual combinations of ordinary values, such as rain with low humidity, also score high.
        `main_trait` is the feature that contributes most to the score, and `main_departure` is
        its departure from the location mean.
        """
        precision = F.lit(
            np.linalg.pinv(self.covariance, rcond=1e-12, hermitian=True).tolist()
        )
        contributions = F.zip_with(
            "departures",
            precision,
            lambda departure, row: departure * dot(row, "departures"),
        )
        top_feature_index = index_of("shares", F.array_max("shares"))
        return daily_departures.withColumn("shares", contributions).select(
            *DAY_KEY,
            "hours",
            F.round(F.sqrt(F.abs(array_sum("shares"))), 6).alias("score"),
            F.get(F.lit(self.traits), top_feature_index).alias("main_trait"),
            F.round(F.get("departures", top_feature_index), 3).alias("main_departure"),
        )


def rank_anomalous_days(forecasts: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save `NormalDays`, then rank all location-days by descending anomaly score."""
    daily_departures = checkpoint(compute_daily_departures(forecasts))
    model = NormalDays.fit(daily_departures)
    model.save(forecasts.sparkSession, model_dir)
    return number_rows(
        model.score(daily_departures), [F.desc("score"), *DAY_KEY], "unusual_rank"
    )[0]


def query_unusual_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored location-days by descending anomaly score."""
    forecasts = read_input(spark, data_dir, "weather_forecast")
    return rank_anomalous_days(forecasts, new_scratch_path(spark, "model"))
