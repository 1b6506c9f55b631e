"""Readers for the input tables, each at `<data_dir>/<name>.parquet` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourcast import schema

INPUT_SCHEMAS = {
    "weather_forecast": schema.FORECAST_SCHEMA,
    "forecast_batches": schema.BATCH_SCHEMA,
    "forecast_responses": schema.RESPONSE_SCHEMA,
    "forecast_locations": schema.LOCATION_SCHEMA,
    "forecast_runs": schema.RUN_SCHEMA,
    "hourly_variables": schema.VARIABLE_SCHEMA,
    "backup_lines": schema.DUMP_LINE_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in argument order."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_files(spark: SparkSession, path: str, file_schema: StructType) -> DataFrame:
    """Stream Parquet files as they arrive at `path`.

    Each micro-batch reads all available files. The streaming jobs rewrite every partition a batch
    touches, so splitting a backlog into small batches would rewrite the same ones repeatedly.
    """
    # By default Spark ignores files more than a week older than the newest file it has seen.
    return (
        spark.readStream.schema(file_schema)
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, with its declared schema."""
    # The braces make the path a glob pattern, which lets a file stream read a single file too.
    return stream_files(spark, f"{data_dir}/{{{name}}}.parquet", INPUT_SCHEMAS[name])
