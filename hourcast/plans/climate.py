"""Summaries of the stored table by day, month, wind sector and grid cell.

Hourly rows are aggregated before any per-location window is applied, so each window partition
holds at most one row per calendar day, however many rows the location has.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.geo import grid_cell_columns, is_valid_coordinate
from hourcast.functions.numeric import (
    finite_or_null,
    is_finite,
    round_half_up,
    round_float_noise,
    nullify_non_finite,
)
from hourcast.functions.times import (
    DEFAULT_TIMEZONE,
    HOUR,
    calendar_day,
    calendar_month,
    to_micros,
    micros_between,
    start_of_day,
)
from hourcast.functions.weather import compass_sector, condition_label
from hourcast.operators.ordered import Lag, Series, transform_series
from hourcast.operators.ranking import with_rank
from hourcast.operators.top_rows import top_n_per_key
from hourcast.schema import DAY_KEY, KEY
from hourcast.sources.inputs import read_input

# The measure and sort direction used to rank each kind of weather record.
RECORD_KINDS = {
    "windiest": ("wind_speed_10m", F.desc),
    "hottest": ("temperature_2m", F.desc),
    "coldest": ("temperature_2m", F.asc),
    "wettest": ("precipitation", F.desc),
}


def get_finite_readings(
    forecasts: DataFrame, measure: str = "temperature_2m"
) -> DataFrame:
    """Return the rows where `measure` is finite, adding their UTC date as `forecast_day`."""
    return forecasts.filter(is_finite(measure)).withColumn(
        "forecast_day", calendar_day("time")
    )


def daily_summary_local_time(
    forecasts: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Aggregate temperature and precipitation by calendar day in `zone`, with each day's length."""
    day_length_micros = micros_between(
        start_of_day("local_day", zone), start_of_day(F.date_add("local_day", 1), zone)
    )
    metrics = {
        "stored_hours": F.count("*"),
        "daily_avg_temp": round_half_up(F.avg("temperature_2m"), 1),
        "daily_min_temp": F.min("temperature_2m"),
        "daily_max_temp": F.max("temperature_2m"),
        "daily_precip_mm": round_half_up(F.sum("precipitation"), 2),
    }
    return (
        nullify_non_finite(forecasts)
        .groupBy("location_name", calendar_day("time", zone).alias("local_day"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn(
            "hours_in_day", F.round(day_length_micros / to_micros(HOUR)).cast("int")
        )
        .select("location_name", "local_day", "hours_in_day", *metrics)
    )


def monthly_precipitation_trend(forecasts: DataFrame) -> DataFrame:
    """Compute the daily rain rate per location and month, its month-over-month change and rank."""
    month_number = F.year("month") * 12 + F.month("month")
    prev_month = (
        Window.partitionBy("location_name").orderBy(month_number).rangeBetween(-1, -1)
    )
    change = F.col("mm_per_day") - F.max("mm_per_day").over(prev_month)
    monthly_df = (
        forecasts.filter(is_finite("precipitation"))
        .groupBy("location_name", calendar_month("time").alias("month"))
        .agg(
            F.count("*").alias("valid_hours"),
            round_half_up(F.sum("precipitation"), 1).alias("total_precip_mm"),
            round_half_up(24 * F.avg("precipitation"), 2).alias("mm_per_day"),
        )
        .withColumn("change_mm_per_day", round_half_up(change, 2))
    )
    return with_rank(monthly_df, ["month"], "mm_per_day", "wet_rank").select(
        *monthly_df.columns, "wet_rank"
    )


def daily_conditions(forecasts: DataFrame) -> DataFrame:
    """Find the most frequent weather code and count code changes per location and day."""
    code_changed = F.col("weather_code") != F.col("code_before")
    most_frequent_code = F.max_by("weather_code", F.struct("hours", "weather_code"))

    def summarise_conditions(df: DataFrame, series: Series) -> DataFrame:
        return (
            series.scan(df, code_before=Lag("weather_code"))
            .groupBy(*DAY_KEY, "weather_code")
            .agg(F.count("*").alias("hours"), F.count_if(code_changed).alias("changes"))
            .groupBy(*DAY_KEY)
            .agg(
                F.sum("hours").alias("coded_hours"),
                most_frequent_code.alias("weather_code"),
                condition_label(most_frequent_code).alias("weather_condition"),
                F.max("hours").alias("condition_hours"),
                F.sum("changes").alias("code_changes"),
            )
        )

    codes_df = forecasts.filter(F.isnotnull("weather_code")).select(
        *KEY, "weather_code"
    )
    dated_codes_df = codes_df.withColumn("forecast_day", calendar_day("time"))
    return transform_series(dated_codes_df, DAY_KEY, "time", summarise_conditions)


def heatwaves(
    forecasts: DataFrame, threshold_c: float = 28.0, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days that each reach `threshold_c`."""
    hottest_first = F.struct((-F.col("temperature_2m")).alias("coldness"), "time")
    location_window = Window.partitionBy("location_name").orderBy("forecast_day")
    return (
        get_finite_readings(forecasts)
        .groupBy(*DAY_KEY)
        .agg(
            F.max("temperature_2m").alias("high"),
            F.min("temperature_2m").alias("low"),
            F.min(hottest_first).alias("peak"),
        )
        .filter(F.col("high") >= threshold_c)
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn(
            "stretch", F.date_sub("forecast_day", F.row_number().over(location_window))
        )
        .groupBy("location_name", "stretch")
        .agg(
            F.min("forecast_day").alias("start_day"),
            F.max("forecast_day").alias("end_day"),
            F.count("*").alias("hot_days"),
            F.max("high").alias("peak_temp_c"),
            F.min("peak")["time"].alias("peak_time"),
            F.max("low").alias("highest_low_c"),
        )
        .filter(F.col("hot_days") >= min_days)
        .drop("stretch")
    )


def degree_days(
    forecasts: DataFrame, heating_base_c: float = 15.5, cooling_base_c: float = 22.0
) -> DataFrame:
    """Compute heating and cooling degree days with running totals, a proxy for energy demand."""
    temperature = F.col("temperature_2m")
    cumulative_window = Window.partitionBy("location_name").orderBy("forecast_day")
    heating_degrees = F.greatest(heating_base_c - temperature, F.lit(0.0))
    cooling_degrees = F.greatest(temperature - cooling_base_c, F.lit(0.0))
    return (
        get_finite_readings(forecasts)
        .groupBy(*DAY_KEY)
        .agg(
            F.avg(heating_degrees).alias("heating_degree_days"),
            F.avg(cooling_degrees).alias("cooling_degree_days"),
        )
        .withColumn(
            "heating_to_date", F.sum("heating_degree_days").over(cumulative_window)
        )
        .withColumn(
            "cooling_to_date", F.sum("cooling_degree_days").over(cumulative_window)
        )
    )


def wind_rose(
    forecasts: DataFrame, moderate_kmh: float = 20.0, strong_kmh: float = 40.0
) -> DataFrame:
    """Summarise wind frequency and speed per location for each of eight compass sectors."""
    speed = F.col("wind_speed_10m")
    direction = F.col("wind_direction_10m")
    total_hours = F.sum("sector_hours").over(Window.partitionBy("location_name"))
    return (
        forecasts.filter(is_finite(speed) & (speed >= 0) & direction.between(0, 360))
        .groupBy("location_name", compass_sector(direction).alias("sector"))
        .agg(
            F.count("*").alias("sector_hours"),
            F.count_if(speed < moderate_kmh).alias("light_hours"),
            F.count_if((speed >= moderate_kmh) & (speed < strong_kmh)).alias(
                "moderate_hours"
            ),
            F.count_if(speed >= strong_kmh).alias("strong_hours"),
            F.avg(speed).alias("avg_wind_kmh"),
        )
        .withColumn("share", F.col("sector_hours") / total_hours)
    )


def location_records(forecasts: DataFrame, n: int = 5) -> DataFrame:
    """Return each location's `n` windiest, hottest, coldest and wettest hours."""

    def get_top_hours(kind: str) -> DataFrame:
        measure, sort_order = RECORD_KINDS[kind]
        readings = forecasts.filter(is_finite(measure)).select(
            *KEY, F.col(measure).alias("value")
        )
        top_df = top_n_per_key(
            readings, ["location_name"], [sort_order("value"), "time"], n
        )
        return top_df.select(
            "location_name", F.lit(kind).alias("kind"), "place", "time", "value"
        )

    return reduce(DataFrame.unionByName, map(get_top_hours, RECORD_KINDS))


def area_rollup(forecasts: DataFrame) -> DataFrame:
    """Aggregate forecasts by one-degree grid cell and day, by cell, by day and overall."""
    cell_cols = ["lat_cell", "lon_cell"]
    day_cols = ["forecast_day"]
    temperature = finite_or_null("temperature_2m")
    by_cell = F.grouping("lat_cell") == 0
    by_day = F.grouping("forecast_day") == 0
    level = (
        F.when(by_cell & by_day, "cell_day").when(by_cell, "cell").when(by_day, "day")
    )
    metrics = {
        "locations": F.count_distinct("location_name"),
        "total_hours": F.sum("hours"),
        "avg_temp_c": round_float_noise(
            F.try_divide(F.sum("temp_sum"), F.sum("temp_count"))
        ),
        "max_wind_kmh": F.max("wind"),
        "wet_hours": F.sum("wet"),
    }
    return (
        forecasts.filter(is_valid_coordinate())
        .withColumns({**grid_cell_columns(1), "forecast_day": calendar_day("time")})
        # Grouping sets replicate each input row per level, so pre-aggregate to daily rows.
        .groupBy(*cell_cols, *day_cols, "location_name")
        .agg(
            F.count("*").alias("hours"),
            F.sum(temperature).alias("temp_sum"),
            F.count(temperature).alias("temp_count"),
            F.max(finite_or_null("wind_speed_10m")).alias("wind"),
            F.count_if(finite_or_null("precipitation") > 0).alias("wet"),
        )
        .groupingSets(
            [cell_cols + day_cols, cell_cols, day_cols, []], *cell_cols, *day_cols
        )
        .agg(
            level.otherwise("all").alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", *cell_cols, *day_cols, *metrics)
    )


def query_daily_summary_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics by London calendar day, accounting for DST transitions."""
    return daily_summary_local_time(read_input(spark, data_dir, "weather_forecast"))


def query_monthly_precipitation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precipitation across all months and locations."""
    return monthly_precipitation_trend(read_input(spark, data_dir, "weather_forecast"))


def query_daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent weather condition for each location and day."""
    return daily_conditions(read_input(spark, data_dir, "weather_forecast"))


def query_heatwaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's streaks of three or more consecutive days that reach 28 °C."""
    return heatwaves(read_input(spark, data_dir, "weather_forecast"))


def query_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heating and cooling demand for each location and day."""
    return degree_days(read_input(spark, data_dir, "weather_forecast"))


def query_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's wind rose."""
    return wind_rose(read_input(spark, data_dir, "weather_forecast"))


def query_location_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's top five hours for each kind of weather record."""
    return location_records(read_input(spark, data_dir, "weather_forecast"))


def query_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored forecasts by grid cell and day, with subtotals and a grand total."""
    return area_rollup(read_input(spark, data_dir, "weather_forecast"))
