"""Distance and grid cell expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.functions.numeric import as_column

EARTH_RADIUS_KM = 6371.0

# Distances are rounded to the nearest metre, so search radii are padded by this tolerance.
DISTANCE_TOLERANCE_KM = 0.002

Point = tuple[Column | str, Column | str]
COORDINATE_COLUMNS: Point = ("latitude", "longitude")


def is_valid_coordinate(point: Point = COORDINATE_COLUMNS) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]. NaN is invalid."""
    latitude, longitude = map(as_column, point)
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(start: Point, end: Point) -> Column:
    """Return the great-circle (haversine) distance in kilometres, rounded to the nearest metre."""
    lat_a, lon_a, lat_b, lon_b = map(F.radians, (*start, *end))
    haversine = F.sin((lat_b - lat_a) / 2) ** 2 + (
        F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    )
    half_angle = F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    return F.round(2 * EARTH_RADIUS_KM * half_angle, 3)


def bearing(start: Point, end: Point) -> Column:
    """Return the initial bearing from `start` to `end`, in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(F.radians, (*start, *end))
    east = F.sin(lon_b - lon_a) * F.cos(lat_b)
    north = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(
        lon_b - lon_a
    )
    return F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))


def grid_cell_columns(cells_per_degree: int) -> dict[str, Column]:
    """Return the `lat_cell` and `lon_cell` grid index columns. Assumes valid coordinates."""
    return {
        "lat_cell": F.floor(F.col("latitude") * cells_per_degree).try_cast("int"),
        "lon_cell": F.floor(F.col("longitude") * cells_per_degree).try_cast("int"),
    }


def cartesian_position_km() -> dict[str, Column]:
    """Return Cartesian `x`, `y` and `z` columns, relative to a corner of the Earth's bounding box.

    Unlike latitude and longitude, these are continuous at the poles and the antimeridian.
    """
    latitude, longitude = map(F.radians, COORDINATE_COLUMNS)
    unit_vector = {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }
    return {axis: (value + 1) * EARTH_RADIUS_KM for axis, value in unit_vector.items()}
