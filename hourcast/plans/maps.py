"""Daily temperature maps on a quarter-degree grid."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.geo import (
    DISTANCE_TOLERANCE_KM,
    EARTH_RADIUS_KM,
    COORDINATE_COLUMNS,
    distance_km,
    grid_cell_columns,
    is_valid_coordinate,
)
from hourcast.functions.numeric import round_float_noise
from hourcast.plans.climate import get_finite_readings
from hourcast.plans.neighbours import build_sites
from hourcast.schema import DAY_KEY
from hourcast.session import stash
from hourcast.sources.inputs import read_input, read_inputs

CELLS_PER_DEGREE = 4


def _grid_weights(sites: DataFrame, radius_km: float) -> DataFrame:
    """Compute each site's inverse-distance weight at every grid point within `radius_km`."""
    angular_radius = (radius_km + DISTANCE_TOLERANCE_KM) / EARTH_RADIUS_KM
    cells_per_180 = 180 * CELLS_PER_DEGREE
    grid_y, grid_x = (F.col(name) * CELLS_PER_DEGREE for name in COORDINATE_COLUMNS)

    half_height = math.degrees(angular_radius) * CELLS_PER_DEGREE
    row_indices = F.sequence(
        F.floor(grid_y - half_height), F.ceil(grid_y + half_height)
    )
    # A fixed radius spans more longitude at high latitudes, and all longitudes if it covers a pole.
    sin_half_width = math.sin(angular_radius) / F.cos(F.radians("latitude"))
    half_width = F.degrees(F.asin(sin_half_width)) * CELLS_PER_DEGREE
    column_indices = F.when(
        sin_half_width < 1,
        F.sequence(F.floor(grid_x - half_width), F.ceil(grid_x + half_width)),
    ).otherwise(F.sequence(F.lit(-cells_per_180), F.lit(cells_per_180 - 1)))
    wrapped_x = (
        F.pmod(F.col("column") + cells_per_180, F.lit(2 * cells_per_180))
        - cells_per_180
    )

    distance = distance_km(COORDINATE_COLUMNS, ("grid_latitude", "grid_longitude"))
    return (
        sites.withColumn("row", F.explode(row_indices))
        .withColumn("column", F.explode(column_indices))
        .withColumn("grid_latitude", F.col("row") / CELLS_PER_DEGREE)
        .withColumn("grid_longitude", wrapped_x / CELLS_PER_DEGREE)
        .filter((F.abs("grid_latitude") <= 90) & (distance <= radius_km))
        .withColumn("weight", F.pow(F.greatest(distance, F.lit(1.0)), -2))
        .select("location_name", "grid_latitude", "grid_longitude", "weight")
    )


def daily_temperature_grid(
    locations: DataFrame, forecasts: DataFrame, radius_km: float = 30.0
) -> DataFrame:
    """Interpolate daily mean temperatures onto the grid, weighted by inverse squared distance."""
    means = (
        get_finite_readings(forecasts)
        .groupBy(*DAY_KEY)
        .agg(F.avg("temperature_2m").alias("mean"))
    )
    weights = stash(_grid_weights(build_sites(locations), radius_km))
    return (
        means.join(weights, "location_name")
        .groupBy(
            "forecast_day",
            F.col("grid_latitude").alias("latitude"),
            F.col("grid_longitude").alias("longitude"),
        )
        .agg(
            F.count("*").alias("sites"),
            round_float_noise(
                F.sum(F.col("weight") * F.col("mean")) / F.sum("weight")
            ).alias("temp_c"),
        )
    )


def grid_hole_fill(forecasts: DataFrame, max_steps: int = 4) -> DataFrame:
    """Build daily temperature grids and iteratively fill empty cells from their neighbours.

    Each iteration sets an empty cell to the mean of the filled cells that share an edge with it.
    `fill_round` is the iteration that filled the cell, or 0 if it has its own forecasts.
    """
    cell_key = ["forecast_day", "lat_cell", "lon_cell"]
    filled = (
        get_finite_readings(forecasts.filter(is_valid_coordinate()))
        .withColumns(grid_cell_columns(CELLS_PER_DEGREE))
        .groupBy(*cell_key)
        .agg(F.lit(0).alias("fill_round"), F.avg("temperature_2m").alias("temp_c"))
    )
    zero_offset, *neighbour_offsets = (
        F.struct(F.lit(north).alias("north"), F.lit(east).alias("east"))
        for north, east in [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)]
    )
    is_same_cell = (F.col("north") == 0) & (F.col("east") == 0)
    existing_temp = F.max(F.when(is_same_cell, F.col("temp_c")))
    for step in range(1, max_steps + 1):
        # Only cells filled in the previous iteration can still have an empty neighbour.
        offsets = F.when(
            F.col("fill_round") == step - 1, F.array(zero_offset, *neighbour_offsets)
        )
        filled = (
            filled.select("*", F.inline(offsets.otherwise(F.array(zero_offset))))
            .groupBy(
                "forecast_day",
                (F.col("lat_cell") + F.col("north")).alias("lat_cell"),
                (F.col("lon_cell") + F.col("east")).alias("lon_cell"),
            )
            .agg(
                F.min(F.when(is_same_cell, F.col("fill_round")).otherwise(step)).alias(
                    "fill_round"
                ),
                F.coalesce(existing_temp, F.avg("temp_c")).alias("temp_c"),
            )
        )
    return filled.withColumn("temp_c", round_float_noise("temp_c"))


def query_daily_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations' daily mean temperatures interpolated onto a regular grid."""
    tables = read_inputs(spark, data_dir, "forecast_locations", "weather_forecast")
    return daily_temperature_grid(*tables)


def query_grid_hole_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperature grids with gaps filled up to four cells from existing data."""
    return grid_hole_fill(read_input(spark, data_dir, "weather_forecast"))
