"""Reports over the stored forecast table.

All reports treat non-finite numbers as null. Descending sorts on a measure put nulls first and
break ties by location name and then time, both ascending.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.numeric import (
    finite_or_null,
    round_half_up,
    round_float_noise,
    nullify_non_finite,
)
from hourcast.functions.times import calendar_day, calendar_month, start_of_day
from hourcast.functions.weather import (
    DEFAULT_EXTREME_THRESHOLDS,
    ExtremeThresholds,
    condition_label,
)
from hourcast.operators.frames import TimeFrame, with_rolling_totals
from hourcast.operators.ordered import Lag, with_location_windows
from hourcast.operators.ranking import with_rank
from hourcast.schema import DAY_KEY, KEY
from hourcast.sources.inputs import read_input

# Default pair of locations for the comparison reports.
COMPARED_LOCATIONS = ("Ostrelmoor", "Kelvarrick")

# Default period for the precipitation report; the end is exclusive.
REPORT_PERIOD = (datetime(2026, 6, 1, tzinfo=UTC), datetime(2026, 7, 1, tzinfo=UTC))


def location_summary(forecasts: DataFrame) -> DataFrame:
    """Summarise hour count, temperature, humidity and total precipitation for each location."""
    return (
        nullify_non_finite(forecasts)
        .groupBy("location_name")
        .agg(
            F.count("*").alias("total_hours"),
            round_half_up(F.avg("temperature_2m"), 1).alias("avg_temp_c"),
            round_half_up(F.min("temperature_2m"), 1).alias("min_temp_c"),
            round_half_up(F.max("temperature_2m"), 1).alias("max_temp_c"),
            round_half_up(F.avg("relative_humidity_2m"), 1).alias("avg_humidity_pct"),
            round_half_up(F.sum("precipitation"), 2).alias("total_precip_mm"),
        )
        .orderBy("location_name")
    )


def summarise_days(forecasts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute the `daily_summary` aggregates without sorting."""
    return (
        nullify_non_finite(forecasts)
        .groupBy("location_name", calendar_day("time", zone).alias("forecast_day"))
        .agg(
            round_half_up(F.avg("temperature_2m"), 1).alias("daily_avg_temp"),
            F.min("temperature_2m").alias("daily_min_temp"),
            F.max("temperature_2m").alias("daily_max_temp"),
            round_half_up(F.avg("wind_speed_10m"), 1).alias("daily_avg_wind_kmh"),
            F.sum("precipitation").alias("daily_precip_mm"),
        )
    )


def daily_summary(forecasts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return mean, min and max temperature, mean wind and precipitation per location and day."""
    return summarise_days(forecasts, zone).orderBy(*DAY_KEY)


def windiest_hours(forecasts: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` hours by wind speed across all locations."""
    return (
        forecasts.select(
            *KEY,
            finite_or_null("wind_speed_10m").alias("wind_speed_kmh"),
            finite_or_null("wind_direction_10m").alias("wind_direction_10m"),
            finite_or_null("temperature_2m").alias("temperature_2m"),
        )
        .orderBy(F.desc_nulls_first("wind_speed_kmh"), *KEY)
        .limit(count)
    )


def daily_temperature_rank(forecasts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Rank each day's locations warmest first, before rounding the mean to one decimal place."""
    daily_means = forecasts.groupBy(
        calendar_day("time", zone).alias("forecast_day"), "location_name"
    ).agg(round_float_noise(F.avg(finite_or_null("temperature_2m"))).alias("mean"))
    return (
        with_rank(daily_means, ["forecast_day"], "mean", "temp_rank")
        .select(
            "forecast_day",
            "location_name",
            F.round("mean", 1).alias("avg_temp"),
            "temp_rank",
        )
        .orderBy("forecast_day", "temp_rank", "location_name")
    )


def latest_conditions(forecasts: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest forecast hours that have a weather code, with its condition label."""
    return (
        forecasts.filter(F.col("weather_code").isNotNull())
        .orderBy(F.desc("time"), "location_name")
        .limit(count)
        .select(
            *KEY,
            "weather_code",
            condition_label("weather_code").alias("weather_condition"),
            finite_or_null("temperature_2m").alias("temperature_2m"),
            finite_or_null("precipitation").alias("precipitation"),
        )
    )


def largest_hourly_changes(forecasts: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest temperature changes between consecutive rows of the same location."""
    hourly_temps = nullify_non_finite(forecasts.select(*KEY, "temperature_2m"))
    return (
        with_location_windows(hourly_temps, prev_temp=Lag("temperature_2m"))
        .filter(F.col("prev_temp").isNotNull())
        .withColumn(
            "change", round_float_noise(F.col("temperature_2m") - F.col("prev_temp"))
        )
        .orderBy(F.abs("change").desc_nulls_first(), *KEY)
        .limit(count)
        .select(
            *KEY,
            "temperature_2m",
            "prev_temp",
            F.round("change", 1).alias("temp_change_1h"),
        )
    )


def monthly_precipitation(
    forecasts: DataFrame,
    start: datetime = REPORT_PERIOD[0],
    end: datetime = REPORT_PERIOD[1],
    zone: str = "UTC",
) -> DataFrame:
    """Aggregate precipitation and wet hours per location and month over [`start`, `end`)."""
    precipitation = finite_or_null("precipitation")
    return (
        forecasts.filter((F.col("time") >= start) & (F.col("time") < end))
        .groupBy("location_name", calendar_month("time", zone).alias("month"))
        .agg(
            round_half_up(F.sum(precipitation), 1).alias("total_precip_mm"),
            round_half_up(F.avg(precipitation), 2).alias("avg_hourly_precip_mm"),
            F.count_if(precipitation > 0).alias("wet_hours"),
        )
        .withColumn("month", start_of_day("month", zone))
        .orderBy("location_name", "month")
    )


def extreme_conditions(
    forecasts: DataFrame, extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> DataFrame:
    """Return every hour that is hot, freezing, windy or very wet, with a flag per condition."""
    flags = {f"is_{kind}": flag for kind, flag in extremes.flags().items()}
    readings = forecasts.select(
        *KEY, "temperature_2m", "wind_speed_10m", "precipitation"
    )
    return nullify_non_finite(readings.withColumns(flags).filter(F.greatest(*flags)))


def moving_average(forecasts: DataFrame, hours: int = 7) -> DataFrame:
    """Compute the trailing mean temperature over `hours`. Gaps leave fewer rows in the window."""
    trailing_frame = TimeFrame(-timedelta(hours=hours - 1), timedelta(0))
    rolling_totals = with_rolling_totals(
        nullify_non_finite(forecasts.select(*KEY, "temperature_2m")),
        total=trailing_frame.of(F.sum, "temperature_2m"),
        count=trailing_frame.of(F.sum, F.isnotnull("temperature_2m").cast("int")),
    )
    mean = round_half_up(F.try_divide("total", "count"), 1)
    return rolling_totals.select(*KEY, "temperature_2m", mean.alias("moving_avg_temp"))


def compare_locations(
    forecasts: DataFrame, pair: tuple[str, str] = COMPARED_LOCATIONS, count: int = 10
) -> DataFrame:
    """Return the shared hours with the largest temperature difference (first minus second)."""

    def select_temperatures(location: str, alias: str) -> DataFrame:
        location_forecasts = forecasts.filter(F.col("location_name") == location)
        return location_forecasts.select(
            "time", finite_or_null("temperature_2m").alias(alias)
        )

    return (
        select_temperatures(pair[0], "temp_a")
        .join(select_temperatures(pair[1], "temp_b"), "time")
        .withColumn("gap", round_float_noise(F.col("temp_a") - F.col("temp_b")))
        .orderBy(F.abs("gap").desc_nulls_first(), "time")
        .limit(count)
        .select("time", "temp_a", "temp_b", F.round("gap", 1).alias("temp_diff_c"))
    )


def avg_city_temp(forecasts: DataFrame) -> DataFrame:
    """Compute each location's mean temperature, matching the catalog view of the same name."""
    return forecasts.groupBy("location_name").agg(
        F.avg(finite_or_null("temperature_2m")).alias("avg_temp")
    )


def query_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each stored location."""
    return location_summary(read_input(spark, data_dir, "weather_forecast"))


def query_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature, wind and precipitation for each location and UTC day."""
    return daily_summary(read_input(spark, data_dir, "weather_forecast"))


def query_windiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five windiest stored hours."""
    return windiest_hours(read_input(spark, data_dir, "weather_forecast"))


def query_daily_temperature_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by mean temperature for each UTC day, warmest first."""
    return daily_temperature_rank(read_input(spark, data_dir, "weather_forecast"))


def query_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest forecast hours with their weather condition labels."""
    return latest_conditions(read_input(spark, data_dir, "weather_forecast"))


def query_largest_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest temperature changes between consecutive stored hours."""
    return largest_hourly_changes(read_input(spark, data_dir, "weather_forecast"))


def query_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's precipitation for June 2026."""
    return monthly_precipitation(read_input(spark, data_dir, "weather_forecast"))


def query_extreme_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored hours with extreme heat, cold, wind or rain."""
    return extreme_conditions(read_input(spark, data_dir, "weather_forecast"))


def query_moving_average_7h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored temperature with its trailing seven-hour mean."""
    return moving_average(read_input(spark, data_dir, "weather_forecast"))


def query_compare_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hours at which the two default locations differ most in temperature."""
    return compare_locations(read_input(spark, data_dir, "weather_forecast"))
