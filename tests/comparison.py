"""Helpers for comparing query results against their reference SQL in DuckDB."""

import os

import duckdb
import numpy as np
import pyarrow as pa

from hourcast.sources.inputs import INPUT_SCHEMAS
from hourcast.sql_text import load_sql


def run_sql(sql, data_dir):
    """Run `sql` against the input tables in `data_dir`, and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if name in sql and os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.read_parquet(file_pattern).create(name)
        return connection.sql(sql).to_arrow_table()


def _normalise_types(table):
    def normalise_field(field):
        is_tz_aware = pa.types.is_timestamp(field.type) and field.type.tz is not None
        return pa.field(
            field.name, pa.timestamp("us", "UTC") if is_tz_aware else field.type
        )

    return table.cast(pa.schema(map(normalise_field, table.schema)))


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two Arrow tables have the same schema and rows, with a tolerance for floats."""
    actual, expected = _normalise_types(actual), _normalise_types(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        sort_fields = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in sort_fields]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
            actual_col, expected_col = actual_col.is_null(), expected_col.is_null()
        if not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{field.name} differs:\n{actual_row}\nis not\n{expected_row}"
            )


def assert_matches_sql(df, name, data_dir, ordered=False):
    """Assert that `df` matches the result of the reference SQL `name` run against `data_dir`."""
    assert_same_rows(df.toArrow(), run_sql(load_sql(name), data_dir), ordered)
