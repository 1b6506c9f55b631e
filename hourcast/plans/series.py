"""Per-location time series analysis: gaps, wet spells, rolling totals and smoothing.

Skewed locations are split across multiple tasks: see `hourcast.operators.ordered`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hourcast.functions.numeric import (
    is_finite,
    round_half_up,
    round_float_noise,
    nullify_non_finite,
)
from hourcast.functions.times import (
    DAY,
    HOUR,
    calendar_month,
    to_micros,
    micros_between,
    micros_since_period_start,
    period_number,
    period_start,
)
from hourcast.operators.frames import TimeFrame, with_rolling_totals
from hourcast.operators.ordered import (
    Lag,
    RunningAggregate,
    Series,
    transform_series,
    with_location_windows,
)
from hourcast.operators.recurrence import solve_linear_recurrence
from hourcast.operators.top_rows import deduplicate_by_key
from hourcast.schema import KEY
from hourcast.session import get_shuffle_partitions
from hourcast.sources.inputs import read_input

# Fill gaps in chunks of this many hours, so an outlier timestamp cannot create a huge array.
HOURS_PER_CHUNK = 10_000

_ZERO_OFFSET = timedelta(0)
_TIME_RESOLUTION = timedelta.resolution


def readings(forecasts: DataFrame, measure: str = "temperature_2m") -> DataFrame:
    """Select location, time and `measure` from rows where `measure` is finite."""
    return forecasts.filter(is_finite(measure)).select(*KEY, measure)


def _last_hour_before(time_col: str) -> Column:
    return period_number(F.timestamp_micros(F.unix_micros(time_col) - 1), HOUR)


def coverage_gaps(forecasts: DataFrame) -> DataFrame:
    """Find consecutive rows in each location's series with missing whole hours between them."""
    return (
        with_location_windows(forecasts.select(*KEY), time_before=Lag("time"))
        .select(
            "location_name",
            "time_before",
            F.col("time").alias("time_after"),
            (_last_hour_before("time") - period_number("time_before", HOUR)).alias(
                "missing_hours"
            ),
        )
        .filter(F.col("missing_hours") > 0)
    )


def fill_hourly_gaps(forecasts: DataFrame, max_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Resample temperature to every whole hour between a location's first and last reading.

    `origin` is 'stored', 'interpolated' between readings at most `max_gap` apart, or 'missing'.
    """
    lagged = with_location_windows(
        readings(forecasts), time_before=Lag("time"), temp_before=Lag("temperature_2m")
    )
    # Each reading generates the whole hours in the interval (time_before, time].
    first_hour = (
        F.coalesce(period_number("time_before", HOUR), _last_hour_before("time")) + 1
    )
    last_hour = period_number("time", HOUR)
    hour = period_start(F.col("hour_number"), HOUR)
    gap_micros = micros_between("time_before", "time")
    temp_delta = F.col("temperature_2m") - F.col("temp_before")
    interpolated = round_float_noise(
        F.col("temp_before")
        + temp_delta * (micros_between("time_before", hour) / gap_micros)
    )
    is_stored = hour == F.col("time")
    can_interpolate = gap_micros <= to_micros(max_gap)
    origin = (
        F.when(is_stored, "stored")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return _explode_hours(lagged, first_hour, last_hour).select(
        "location_name",
        hour.alias("time"),
        F.when(is_stored, F.col("temperature_2m"))
        .when(can_interpolate, interpolated)
        .alias("temperature_2m"),
        origin.alias("origin"),
    )


def _explode_hours(df: DataFrame, first_hour: Column, last_hour: Column) -> DataFrame:
    """Emit a row per `hour_number` in the inclusive range, splitting long gaps across tasks."""
    short_gaps = df.filter(
        (last_hour - first_hour).between(0, HOURS_PER_CHUNK - 1)
    ).withColumn("chunk", first_hour)
    long_gaps = (
        df.filter(last_hour - first_hour >= HOURS_PER_CHUNK)
        .withColumn(
            "chunk",
            F.explode(F.sequence(first_hour, last_hour, F.lit(HOURS_PER_CHUNK))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "location_name", "chunk")
    )
    hours = F.sequence(
        "chunk", F.least(F.col("chunk") + HOURS_PER_CHUNK - 1, last_hour)
    )
    return short_gaps.unionByName(long_gaps).withColumn("hour_number", F.explode(hours))


def wet_spells(forecasts: DataFrame) -> DataFrame:
    """Sessionise wet rows at most an hour apart into spells, with their length, total and peak."""
    rain, time = F.col("precipitation"), F.col("time")
    continues_spell = micros_between("wet_before", time) <= to_micros(HOUR)
    spell_start = F.when(~continues_spell.eqNullSafe(True), time)
    peak_sort_key = F.struct((-rain).alias("dryness"), time)

    def aggregate_spells(df: DataFrame, series: Series) -> DataFrame:
        wet_rows = series.scan(df, wet_before=Lag(F.when(rain > 0, time))).filter(
            rain > 0
        )
        return (
            series.scan(
                series.settle(wet_rows), start_time=RunningAggregate(spell_start, F.max)
            )
            .groupBy("location_name", "start_time")
            .agg(
                F.max(time).alias("end_time"),
                F.count("*").alias("wet_hours"),
                F.sum(rain).alias("total_precip_mm"),
                F.max(rain).alias("peak_precip_mm"),
                F.min(peak_sort_key)["time"].alias("peak_time"),
            )
        )

    hourly_precip = nullify_non_finite(forecasts.select(*KEY, "precipitation"))
    return transform_series(hourly_precip, ["location_name"], "time", aggregate_spells)


def peak_24h_rain(forecasts: DataFrame) -> DataFrame:
    """Return each location's wettest rolling 24-hour window ending in each month."""
    trailing_24h = TimeFrame(_TIME_RESOLUTION - DAY, _ZERO_OFFSET)
    totals = with_rolling_totals(
        readings(forecasts, "precipitation"),
        total=trailing_24h.of(F.sum, "precipitation"),
        hours=trailing_24h.of(F.sum, F.lit(1)),
    ).select(
        "location_name",
        calendar_month("time").alias("month"),
        F.col("time").alias("window_end"),
        F.round("total", 6).alias("precip_24h_mm"),
        F.col("hours").alias("window_hours"),
    )
    return deduplicate_by_key(
        totals, ["location_name", "month"], F.desc("precip_24h_mm"), "window_end"
    )


def rain_after_pressure_falls(
    forecasts: DataFrame, min_fall_hpa: float = 3.0
) -> DataFrame:
    """Find 3-hour pressure falls of at least `min_fall_hpa` and summarise the next 12 hours."""
    lag_3h = TimeFrame(-3 * HOUR, -3 * HOUR)
    next_12h = TimeFrame(_TIME_RESOLUTION, 12 * HOUR)
    rain = F.col("precipitation")
    return (
        with_rolling_totals(
            nullify_non_finite(
                forecasts.select(*KEY, "surface_pressure", "wind_speed_10m", rain)
            ),
            pressure_before=lag_3h.of(F.max, "surface_pressure"),
            hours=next_12h.of(F.sum, F.lit(1)),
            rain=next_12h.of(F.sum, rain),
            max_wind_next_12h_kmh=next_12h.of(F.max, "wind_speed_10m"),
            first_rain_time=next_12h.of(F.min, F.when(rain > 0, F.col("time"))),
        )
        .withColumn(
            "fall_hpa", F.round(F.col("pressure_before") - F.col("surface_pressure"), 6)
        )
        .filter(F.col("fall_hpa") >= min_fall_hpa)
        .select(
            *KEY,
            "fall_hpa",
            F.coalesce("hours", F.lit(0)).alias("following_hours"),
            round_half_up("rain", 6).alias("precip_next_12h_mm"),
            "max_wind_next_12h_kmh",
            "first_rain_time",
        )
    )


def _moments(value: Column, window: WindowSpec) -> Column:
    """Return a struct of count, mean, sum of squared deviations, min and max over `window`."""
    count = F.count(value).over(window)
    return F.struct(
        count.alias("count"),
        F.coalesce(F.avg(value).over(window), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop(value).over(window) * count, F.lit(0.0)).alias("squares"),
        F.min(value).over(window).alias("low"),
        F.max(value).over(window).alias("high"),
    )


def temperature_anomalies(
    forecasts: DataFrame,
    min_z_score: float = 3.0,
    peer_days: int = 7,
    min_peers: int = 5,
) -> DataFrame:
    """Find z-score outliers relative to the same location and time of day on surrounding days.

    The preceding and following days are aggregated separately and then pooled. Subtracting the
    current reading from a single window would cause catastrophic cancellation for extreme outliers.
    """
    # Each window partition has at most one row per calendar day.
    same_time_of_day = Window.partitionBy("location_name", "time_of_day").orderBy("day")
    temperature = F.col("temperature_2m")
    peer_count = F.col("peers")
    before, after = F.col("before"), F.col("after")
    pooled_mean = F.try_divide(
        sum(stats["count"] * stats["mean"] for stats in (before, after)), peer_count
    )
    sum_of_squares = sum(
        stats["squares"] + stats["count"] * (stats["mean"] - F.col("mean")) ** 2
        for stats in (before, after)
    )
    has_variance = F.least(before["low"], after["low"]) < F.greatest(
        before["high"], after["high"]
    )
    return (
        readings(forecasts)
        .withColumns(
            {
                "time_of_day": micros_since_period_start("time", DAY),
                "day": period_number("time", DAY),
            }
        )
        .select(
            *KEY,
            temperature,
            _moments(temperature, same_time_of_day.rangeBetween(-peer_days, -1)).alias(
                "before"
            ),
            _moments(temperature, same_time_of_day.rangeBetween(1, peer_days)).alias(
                "after"
            ),
        )
        .withColumn("peers", before["count"] + after["count"])
        .filter((peer_count >= min_peers) & has_variance)
        .withColumn("mean", pooled_mean)
        .withColumn("peer_mean", round_float_noise("mean"))
        .withColumn("peer_stddev", F.sqrt(F.try_divide(sum_of_squares, peer_count - 1)))
        .withColumn("z_score", F.try_divide(temperature - F.col("mean"), "peer_stddev"))
        # Include z-scores that reach the threshold when rounded to six decimals.
        .filter(F.abs("z_score") >= min_z_score - 5e-7)
        .drop("before", "after", "mean")
    )


def smoothed_temperature(
    forecasts: DataFrame, alpha: float = 0.25, max_gap: timedelta = 6 * HOUR
) -> DataFrame:
    """Apply exponential smoothing to temperature, restarting after gaps longer than `max_gap`."""
    temperature = F.col("temperature_2m")
    restarted = F.col("restarted")
    within_max_gap = micros_between("time_before", "time") <= to_micros(max_gap)

    def smooth(df: DataFrame, series: Series) -> DataFrame:
        coefficients = (
            series.scan(df, time_before=Lag("time"))
            .select(
                *KEY, temperature, (~within_max_gap.eqNullSafe(True)).alias("restarted")
            )
            .withColumn("weight", F.when(restarted, 0.0).otherwise(1 - alpha))
            .withColumn(
                "term", F.when(restarted, temperature).otherwise(alpha * temperature)
            )
        )
        return solve_linear_recurrence(coefficients, series)

    return transform_series(
        readings(forecasts), ["location_name"], "time", smooth
    ).select(
        *KEY, temperature, round_float_noise("level").alias("smoothed_temp"), restarted
    )


def query_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps that failed or missed runs left in the stored table."""
    return coverage_gaps(read_input(spark, data_dir, "weather_forecast"))


def query_fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's temperature resampled to a regular hourly series."""
    return fill_hourly_gaps(read_input(spark, data_dir, "weather_forecast"))


def query_wet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's periods of continuous rain."""
    return wet_spells(read_input(spark, data_dir, "weather_forecast"))


def query_peak_24h_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wettest 24-hour window per location and month."""
    return peak_24h_rain(read_input(spark, data_dir, "weather_forecast"))


def query_rain_after_pressure_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rapid pressure falls with the rain and wind that follow them."""
    return rain_after_pressure_falls(read_input(spark, data_dir, "weather_forecast"))


def query_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures at least three standard deviations from the surrounding two-week mean."""
    return temperature_anomalies(read_input(spark, data_dir, "weather_forecast"))


def query_smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored temperature with its exponentially smoothed value."""
    return smoothed_temperature(read_input(spark, data_dir, "weather_forecast"))
