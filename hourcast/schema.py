"""Column groups and the declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = ["location_name", "time"]
DAY_KEY = ["location_name", "forecast_day"]
RUN_KEY = [*KEY, "run_id"]
RESPONSE_KEY = ["run_id", "location_seq"]
GEO_COLUMNS = ["latitude", "longitude", "elevation_m"]

# The hourly variables in the stored table, in column order.
MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "weather_code",
    "surface_pressure",
]

# Columns overwritten when a newer forecast is upserted for the same location and hour.
UPDATE_COLUMNS = [*MEASURES, "fetched_at"]

TIDY_COLUMNS = ["location_name", *GEO_COLUMNS, "time", *UPDATE_COLUMNS]
FORECAST_COLUMNS = ["id", *TIDY_COLUMNS]

MAX_NAME_LENGTH = 100


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TIDY_TYPES = dict.fromkeys(TIDY_COLUMNS, DoubleType()) | {
    "location_name": StringType(),
    "time": TimestampType(),
    "weather_code": IntegerType(),
    "fetched_at": TimestampType(),
}

FORECAST_SCHEMA = build_schema(id=LongType(), **_TIDY_TYPES)

BATCH_SCHEMA = build_schema(row_id=LongType(), run_id=LongType(), **_TIDY_TYPES)

RESPONSE_SCHEMA = build_schema(
    run_id=LongType(),
    location_seq=LongType(),
    location_name=StringType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    error=StringType(),
    body=StringType(),
)

LOCATION_SCHEMA = build_schema(
    location_seq=LongType(),
    list_id=LongType(),
    name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

RUN_SCHEMA = build_schema(
    run_id=LongType(),
    list_id=LongType(),
    started_at=TimestampType(),
    variable_names=ArrayType(StringType()),
)

VARIABLE_SCHEMA = build_schema(
    variable_name=StringType(),
    unit=StringType(),
    min_value=DoubleType(),
    max_value=DoubleType(),
)

DUMP_LINE_SCHEMA = build_schema(
    line_id=LongType(), file_name=StringType(), line=StringType()
)
