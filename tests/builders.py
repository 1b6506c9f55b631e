"""Helpers for building test data. All names, values and response bodies are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hourcast.sources.inputs import INPUT_SCHEMAS

START = datetime(2026, 6, 1, tzinfo=UTC)


def hours_after_start(hours):
    """Return the timestamp `hours` hours after START."""
    return None if hours is None else START + timedelta(hours=hours)


def hour(name, hours, **values):
    """Build a forecast row. Omitted columns default to null."""
    return {"location_name": name, "time": hours_after_start(hours), **values}


def body(hours=(0, 1), latitude=50.0, **arrays):
    """Build a JSON response body for the given hour offsets from START."""
    times = [
        f"{hours_after_start(h):%Y-%m-%dT%H:%M}" if isinstance(h, int) else h
        for h in hours
    ]
    hourly = {"time": times, **arrays}
    return json.dumps({"latitude": latitude, "longitude": -1.25, "hourly": hourly})


def response(run_id, location_seq, name, body_text, **values):
    """Build a response row with `body_text` as its body."""
    key_fields = {"run_id": run_id, "location_seq": location_seq, "location_name": name}
    return {
        **key_fields,
        "fetched_at": START,
        "http_status": 200,
        "body": body_text,
        **values,
    }


def build_arrow_table(name, rows):
    """Build an Arrow table with an input table's schema. Omitted IDs default to the row number."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def frame(spark, name, rows):
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(build_arrow_table(name, rows))


def write_input(data_dir, name, rows):
    """Append `rows` to an input table in `data_dir` as a single Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write then rename, so that a running stream never reads a partial file.
    pq.write_table(build_arrow_table(name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect `columns` as tuples, preserving row order."""
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns))]


def collect_sorted_tuples(df, *columns):
    """Collect `columns` as tuples, sorted by those columns."""
    return values(df.orderBy(*columns), *columns)
