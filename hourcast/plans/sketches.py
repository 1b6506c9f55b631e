"""Approximate aggregations using fixed-size, mergeable sketches.

Each task aggregates its own rows and only the sketches are shuffled, so a hot location or
day causes no shuffle skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.geo import grid_cell_columns, is_valid_coordinate
from hourcast.functions.numeric import finite_or_null
from hourcast.functions.times import calendar_day
from hourcast.plans.climate import get_finite_readings
from hourcast.plans.revisions import drop_null_version_keys
from hourcast.schema import KEY
from hourcast.session import new_scratch_path
from hourcast.sources.files import write_and_read
from hourcast.sources.inputs import read_input

ALERT_MEASURES = ["temperature_2m", "wind_speed_10m", "precipitation"]
CELL_DAY = ["lat_cell", "lon_cell", "forecast_day"]

# A KLL sketch of this size has a rank error under 0.35% with 99% confidence.
KLL_SIZE = 800

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LOG_BUCKETS = 14


def _percentiles(sketch_col: str, **ranks: float) -> list[Column]:
    """Return a KLL sketch's exact `value_count` and one percentile column per named rank."""
    return [F.kll_sketch_get_n_double(sketch_col).alias("value_count")] + [
        F.kll_sketch_get_quantile_double(sketch_col, F.lit(rank)).alias(name)
        for name, rank in ranks.items()
    ]


def approx_location_percentiles(batches: DataFrame) -> DataFrame:
    """Estimate each location's 5th, 50th and 95th forecast percentiles, for alert thresholds."""
    sketches = (
        F.kll_sketch_agg_double(finite_or_null(measure), KLL_SIZE).alias(measure)
        for measure in ALERT_MEASURES
    )
    percentiles = _percentiles("sketch", p05=0.05, p50=0.5, p95=0.95)
    return (
        batches.filter(F.col("location_name").isNotNull())
        .groupBy("location_name")
        .agg(*sketches)
        .unpivot("location_name", ALERT_MEASURES, "variable_name", "sketch")
        .filter(F.kll_sketch_get_n_double("sketch") > 0)
        .select("location_name", "variable_name", *percentiles)
    )


def build_daily_wind_sketches(forecasts: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch of wind speed per one-degree grid cell and day."""
    return (
        get_finite_readings(forecasts.filter(is_valid_coordinate()), "wind_speed_10m")
        .withColumns(grid_cell_columns(1))
        .groupBy(*CELL_DAY)
        .agg(F.kll_sketch_agg_double("wind_speed_10m", KLL_SIZE).alias("sketch"))
    )


def trailing_wind_percentiles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each cell's p50 and p95 wind speed by merging the trailing `days` of sketches."""
    trailing_window = (
        Window.partitionBy("lat_cell", "lon_cell")
        .orderBy(F.unix_date("forecast_day"))
        .rangeBetween(1 - days, 0)
    )
    merged = F.kll_merge_agg_double("sketch", KLL_SIZE).over(trailing_window)
    percentiles = _percentiles("merged", p50_kmh=0.5, p95_kmh=0.95)
    return sketches.withColumn("merged", merged).select(*CELL_DAY, *percentiles)


def approx_distinct_coverage(batches: DataFrame) -> DataFrame:
    """Estimate distinct locations, location-hours and cumulative location-hours per fetch day."""
    # An unpartitioned window is safe here: its input is only one sketch per calendar day.
    cumulative_window = Window.orderBy("fetch_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    keys_to_date = F.hll_union_agg("keys").over(cumulative_window)
    return (
        drop_null_version_keys(batches)
        .groupBy(calendar_day("fetched_at").alias("fetch_day"))
        .agg(
            F.count("*").alias("row_count"),
            # Hash the name first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("location_name"), HLL_LOG_BUCKETS).alias(
                "names"
            ),
            F.hll_sketch_agg(F.xxhash64(*KEY), HLL_LOG_BUCKETS).alias("keys"),
        )
        .select(
            "fetch_day",
            "row_count",
            F.hll_sketch_estimate("names").alias("approx_locations"),
            F.hll_sketch_estimate("keys").alias("approx_keys"),
            F.hll_sketch_estimate(keys_to_date).alias("approx_keys_to_date"),
        )
    )


def approx_busiest_locations(batches: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the locations that account for at least `min_share` of the rows (heavy hitters).

    A frequent-items pass yields at most `2 / min_share` candidates, regardless of cardinality,
    and only those are counted.
    """
    name = F.col("location_name")
    location_names = batches.select(name).filter(name.isNotNull())
    candidates = location_names.freqItems(["location_name"], min_share / 2).first()[0]
    return (
        location_names.groupBy(
            F.when(name.isin(candidates), name).alias("location_name")
        )
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", F.sum("approx_rows").over(Window.partitionBy()))
        .filter(
            name.isNotNull() & (F.col("approx_rows") / F.col("total_rows") >= min_share)
        )
    )


def query_approx_location_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of all temperature, wind and precipitation forecasts per location."""
    return approx_location_percentiles(read_input(spark, data_dir, "forecast_batches"))


def query_approx_weekly_wind_percentiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Write daily wind sketches per grid cell and compute trailing 7-day percentiles from them."""
    sketches = build_daily_wind_sketches(
        read_input(spark, data_dir, "weather_forecast")
    )
    stored_sketches = write_and_read(sketches, new_scratch_path(spark, "wind-sketches"))
    return trailing_wind_percentiles(stored_sketches)


def query_approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the table size that the pending batches will produce, by fetch day."""
    return approx_distinct_coverage(read_input(spark, data_dir, "forecast_batches"))


def query_approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations that each account for at least 1% of the incoming rows."""
    return approx_busiest_locations(read_input(spark, data_dir, "forecast_batches"))
