"""Least-squares fits per location or day, solved from moments that support map-side aggregation."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.numeric import is_finite, round_float_noise
from hourcast.functions.times import utc_hour
from hourcast.plans.climate import get_finite_readings
from hourcast.sources.inputs import read_input

# Above this squared correlation, two predictors are treated as collinear.
MAX_SQUARED_CORRELATION = 0.9999

# Both fits regress y on two predictors, u and v. These columns hold their covariances.
_COVARIANCES = ["uu", "uv", "vv", "uy", "vy"]


def _regression_slopes() -> tuple[Column, Column]:
    """Return the regression coefficients of y on u and v."""
    uu, uv, vv, uy, vy = map(F.col, _COVARIANCES)
    determinant = uu * vv - uv * uv
    return (
        F.try_divide(uy * vv - vy * uv, determinant),
        F.try_divide(vy * uu - uy * uv, determinant),
    )


def fit_daily_cycle(forecasts: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Fit an intercept plus a 24-hour sinusoid to each location's temperature and report the RMSE.

    Rows are pre-aggregated to a count, mean and variance per hour of the day, so the fit itself
    processes at most 24 rows per location.
    """
    location_window = Window.partitionBy("location_name")
    count = F.col("count")
    angle = F.col("hour") * (2 * math.pi / 24)

    def weighted_mean(value: Column) -> Column:
        return F.sum(count * value).over(location_window) / F.sum(count).over(
            location_window
        )

    def centred(name: str) -> Column:
        return F.col(name) - F.col(f"mean_{name}")

    cos_coef = F.col("cos_coef")
    sin_coef = F.col("sin_coef")
    intercept = (
        F.col("mean_y") - cos_coef * F.col("mean_u") - sin_coef * F.col("mean_v")
    )
    residual = centred("y") - cos_coef * centred("u") - sin_coef * centred("v")
    mse = F.sum(count * (F.col("variance") + residual * residual)) / F.sum(count)
    return (
        forecasts.filter(is_finite("temperature_2m"))
        .groupBy("location_name", utc_hour("time").alias("hour"))
        .agg(
            F.count("*").alias("count"),
            F.avg("temperature_2m").alias("y"),
            F.var_pop("temperature_2m").alias("variance"),
        )
        .withColumns({"u": F.cos(angle), "v": F.sin(angle)})
        .withColumns({f"mean_{name}": weighted_mean(F.col(name)) for name in "uvy"})
        .withColumns(
            {a + b: weighted_mean(centred(a) * centred(b)) for a, b in _COVARIANCES}
        )
        .withColumns(dict(zip(["cos_coef", "sin_coef"], _regression_slopes())))
        .groupBy("location_name")
        .agg(
            F.count("*").alias("hours_of_day"),
            F.sum(count).alias("readings"),
            round_float_noise(F.max(intercept)).alias("level_c"),
            round_float_noise(F.max(cos_coef)).alias("cos_coef"),
            round_float_noise(F.max(sin_coef)).alias("sin_coef"),
            round_float_noise(F.max(F.hypot(cos_coef, sin_coef))).alias("amplitude_c"),
            round_float_noise(F.sqrt(mse)).alias("rmse_c"),
        )
        .filter(F.col("hours_of_day") >= min_hours_of_day)
        .drop("hours_of_day")
    )


def fit_lapse_rate(forecasts: DataFrame) -> DataFrame:
    """Regress temperature on latitude and elevation for each day, across all locations.

    The coefficients are null on days when a predictor is constant or the two are collinear.
    """
    terms = {
        "u": F.col("latitude"),
        "v": F.col("elevation_m") / 1000,
        "y": F.col("temperature_2m"),
    }
    predictors_vary = (F.min("latitude") < F.max("latitude")) & (
        F.min("elevation_m") < F.max("elevation_m")
    )
    is_identifiable = F.col("both_vary") & (
        F.col("uv") ** 2 <= MAX_SQUARED_CORRELATION * F.col("uu") * F.col("vv")
    )
    latitude_slope, elevation_slope = _regression_slopes()
    coefficients = {
        "intercept_c": F.col("mean_y")
        - latitude_slope * F.col("mean_u")
        - elevation_slope * F.col("mean_v"),
        "c_per_degree_north": latitude_slope,
        "c_per_km_up": elevation_slope,
    }
    return (
        get_finite_readings(
            forecasts.filter(is_finite("latitude") & is_finite("elevation_m"))
        )
        .groupBy("forecast_day")
        .agg(
            F.count("*").alias("readings"),
            predictors_vary.alias("both_vary"),
            *(F.avg(term).alias(f"mean_{name}") for name, term in terms.items()),
            *(F.covar_pop(terms[a], terms[b]).alias(a + b) for a, b in _COVARIANCES),
        )
        .select(
            "forecast_day",
            "readings",
            *(
                F.when(is_identifiable, round_float_noise(value)).alias(name)
                for name, value in coefficients.items()
            ),
        )
    )


def query_daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level and amplitude of each stored location's daily temperature cycle."""
    return fit_daily_cycle(read_input(spark, data_dir, "weather_forecast"))


def query_lapse_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored day's temperature gradient per degree north and per km of elevation."""
    return fit_lapse_rate(read_input(spark, data_dir, "weather_forecast"))
