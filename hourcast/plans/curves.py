"""Daily temperature curves: an array of 24 hourly values per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.times import (
    HOUR,
    HOURS_PER_DAY,
    micros_since_period_start,
    utc_hour,
)
from hourcast.plans.climate import get_finite_readings
from hourcast.schema import DAY_KEY


def build_daily_curves(forecasts: DataFrame) -> DataFrame:
    """Pivot each location-day's temperatures into a `curve` array, indexed by hour.

    Missing hours are null. Readings that are not on the hour form separate curves, one per
    `past_hour` offset in microseconds.
    """
    exprs = (
        f"max(temperature_2m) FILTER (WHERE hour = {hour})"
        for hour in range(HOURS_PER_DAY)
    )
    return (
        get_finite_readings(forecasts)
        .withColumn("hour", utc_hour("time"))
        .groupBy(*DAY_KEY, micros_since_period_start("time", HOUR).alias("past_hour"))
        .agg(F.array(*map(F.expr, exprs)).alias("curve"))
    )


def build_daily_profiles(forecasts: DataFrame) -> DataFrame:
    """Return the daily curves that have an on-the-hour temperature for all 24 hours."""
    is_complete = F.size(F.array_compact("curve")) == HOURS_PER_DAY
    return (
        build_daily_curves(forecasts)
        .filter((F.col("past_hour") == 0) & is_complete)
        .drop("past_hour")
    )
