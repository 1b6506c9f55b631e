"""Detect weather systems as connected components of grid cells in space and time."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.geo import (
    COORDINATE_COLUMNS,
    bearing,
    distance_km,
    grid_cell_columns,
    is_valid_coordinate,
)
from hourcast.functions.numeric import is_finite, round_half_up
from hourcast.functions.times import HOUR, period_number, period_start
from hourcast.functions.weather import sea_level_pressure
from hourcast.operators.components import connected_components
from hourcast.session import checkpoint
from hourcast.sources.inputs import read_input

# A patch is one grid cell in one hour. Patch IDs sort by hour, then from south to north,
# then from west to east, so each neighbour's ID is at a fixed offset.
_LON_STRIDE = 1
_LAT_STRIDE = 2**11
_HOUR_STRIDE = 2**22
_CELL_OFFSET = 2**10

# Components are first computed locally within tiles this many cells wide and hours long.
_TILE_SIZE = 32

# The lowest sea-level pressure ever recorded; anything lower is treated as invalid.
LOWEST_PRESSURE_HPA = 870.0


def _encode_patch_id(cells_per_degree: int) -> Column:
    lat_cell, lon_cell = (
        cell + _CELL_OFFSET for cell in grid_cell_columns(cells_per_degree).values()
    )
    return (
        period_number("time", HOUR) * _HOUR_STRIDE
        + lat_cell * _LAT_STRIDE
        + lon_cell * _LON_STRIDE
    )


def _decode_patch_id(patch_col: str) -> tuple[Column, Column, Column]:
    def divide_by_stride(stride: int) -> Column:
        return F.shiftright(patch_col, stride.bit_length() - 1)

    def decode_cell(stride: int) -> Column:
        return (
            divide_by_stride(stride).bitwiseAND(_LAT_STRIDE - 1).cast("int")
            - _CELL_OFFSET
        )

    return (
        divide_by_stride(_HOUR_STRIDE),
        decode_cell(_LAT_STRIDE),
        decode_cell(_LON_STRIDE),
    )


def _with_system_id(df: DataFrame, neighbour_offsets: list[int]) -> DataFrame:
    """Add `system`, the minimum patch ID in each row's connected component.

    Two patches share an undirected edge if their IDs differ by one of `neighbour_offsets`.
    """
    df = checkpoint(df)
    patches = df.select(F.col("patch").alias("src")).distinct()
    edges = patches.withColumn(
        "dst",
        F.explode(F.array(*(F.col("src") + offset for offset in neighbour_offsets))),
    ).join(patches.toDF("dst"), "dst", "left_semi")
    tile_key = F.xxhash64(
        *(F.floor(coord / _TILE_SIZE) for coord in _decode_patch_id("src"))
    )
    systems = connected_components(edges, tile_key).toDF("patch", "system")
    return df.join(systems, "patch", "left").withColumn(
        "system", F.coalesce("system", "patch")
    )


def _filter_wet_rows(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(
        is_valid_coordinate()
        & is_finite("precipitation")
        & (F.col("precipitation") > 0)
    )


def detect_rain_systems(forecasts: DataFrame) -> DataFrame:
    """Group wet quarter-degree cells into systems, linked by shared edges or consecutive hours.

    A system is identified by its first patch: `start_time`, `lat_cell` and `lon_cell`.
    """
    wet_rows = _filter_wet_rows(forecasts).select(
        _encode_patch_id(4).alias("patch"), "location_name", "precipitation"
    )
    first_hour, lat_cell, lon_cell = _decode_patch_id("system")
    aggregations = {
        "end_time": period_start(F.max(_decode_patch_id("patch")[0]), HOUR),
        "patches": F.count_distinct("patch"),
        "locations": F.count_distinct("location_name"),
        "peak_precip_mm": F.max("precipitation"),
    }
    return (
        _with_system_id(wet_rows, [_LON_STRIDE, _LAT_STRIDE, _HOUR_STRIDE])
        .groupBy("system")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            period_start(first_hour, HOUR).alias("start_time"),
            lat_cell.alias("lat_cell"),
            lon_cell.alias("lon_cell"),
            *aggregations,
        )
    )


def track_storms(
    forecasts: DataFrame, max_pressure_hpa: float = 1005.0, min_wind_kmh: float = 30.0
) -> DataFrame:
    """Compute each storm's hourly centre, intensity, speed and heading.

    A storm row has rain, strong wind and low pressure, adjusted to sea level to avoid false
    positives at high elevations. Half-degree cells with storm rows form one storm if they are
    adjacent, including diagonally, in the same or consecutive hours. The centre is the centroid
    of the storm's rows, weighted by pressure deficit. The grid does not wrap at the antimeridian.
    """
    pressure = sea_level_pressure(F.col("surface_pressure"), F.col("elevation_m"))
    storm_rows = (
        _filter_wet_rows(forecasts)
        .filter(is_finite("wind_speed_10m") & (F.col("wind_speed_10m") >= min_wind_kmh))
        .filter(pressure.between(LOWEST_PRESSURE_HPA, max_pressure_hpa))
        .select(
            _encode_patch_id(2).alias("patch"),
            pressure.alias("pressure"),
            *["location_name", *COORDINATE_COLUMNS, "wind_speed_10m", "precipitation"],
        )
    )
    deltas = product(
        [0, _HOUR_STRIDE],
        [-_LAT_STRIDE, 0, _LAT_STRIDE],
        [-_LON_STRIDE, 0, _LON_STRIDE],
    )
    neighbour_offsets = [sum(delta) for delta in deltas if sum(delta) > 0]
    weight = 1 + max_pressure_hpa - F.col("pressure")

    # A storm has exactly one row per hour of its duration, so lag gives the previous hour.
    track_window = Window.partitionBy("storm_id").orderBy("time")
    prev_position = (
        F.lag("latitude").over(track_window),
        F.lag("longitude").over(track_window),
    )
    heading = F.pmod(F.round(bearing(prev_position, COORDINATE_COLUMNS)), F.lit(360.0))
    return (
        _with_system_id(storm_rows, neighbour_offsets)
        .groupBy(
            F.col("system").alias("storm_id"),
            period_start(_decode_patch_id("patch")[0], HOUR).alias("time"),
        )
        .agg(
            *(
                round_half_up(F.sum(weight * F.col(axis)) / F.sum(weight), 4).alias(
                    axis
                )
                for axis in COORDINATE_COLUMNS
            ),
            F.count_distinct("location_name").alias("locations"),
            round_half_up(F.min("pressure"), 1).alias("min_pressure_hpa"),
            F.max("wind_speed_10m").alias("max_wind_kmh"),
            F.max("precipitation").alias("peak_precip_mm"),
        )
        .withColumn("storm_hour", F.row_number().over(track_window))
        .withColumn("speed_kmh", distance_km(prev_position, COORDINATE_COLUMNS))
        .withColumn("heading_deg", F.when(F.col("speed_kmh") > 0, heading))
    )


def query_rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rain systems in the stored table, with their extent and duration."""
    return detect_rain_systems(read_input(spark, data_dir, "weather_forecast"))


def query_storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track of every storm in the stored table."""
    return track_storms(read_input(spark, data_dir, "weather_forecast"))
