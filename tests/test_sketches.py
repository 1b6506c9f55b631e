"""Check that approximate query results are within their error bounds of the exact results."""

import numpy as np
import pytest

from hourcast.plans import sketches
from tests.builders import frame, hour, values
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_results(sql, data_dir):
    """Run the SQL and return a dict of the last column, keyed by the preceding columns."""
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def assert_percentiles(actual, populations, quantiles, rank_error):
    assert len(actual) == len(populations)
    for row in actual:
        *key, count = row[: -len(quantiles)]
        population = np.array(populations[tuple(key)])
        assert count == len(population)
        for quantile, estimate in zip(quantiles, row[-len(quantiles) :]):
            assert (population < estimate).sum() <= (quantile + rank_error) * count + 1
            assert (population <= estimate).sum() >= (quantile - rank_error) * count - 1
            assert estimate in population


def test_location_percentiles(spark, data_dir):
    populations = get_exact_results(
        """
        SELECT location_name, name, list(value)
        FROM (UNPIVOT forecast_batches ON temperature_2m, wind_speed_10m, precipitation)
        WHERE location_name IS NOT NULL AND isfinite(value)
        GROUP BY ALL
        """,
        data_dir,
    )
    actual = values(sketches.query_approx_location_percentiles(spark, data_dir), "*")
    assert_percentiles(actual, populations, [0.05, 0.5, 0.95], 0.01)


def test_weekly_wind_percentiles(spark, data_dir):
    populations = get_exact_results(
        """
        SELECT y, x, day, flatten(list(list(wind_speed_10m)) OVER (
            PARTITION BY y, x ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING
        ))
        FROM (
            SELECT floor(latitude) AS y, floor(longitude) AS x, time::DATE AS day, wind_speed_10m
            FROM weather_forecast
            WHERE isfinite(wind_speed_10m) AND abs(latitude) <= 90 AND abs(longitude) <= 180
        )
        GROUP BY y, x, day
        """,
        data_dir,
    )
    actual = values(sketches.query_approx_weekly_wind_percentiles(spark, data_dir), "*")
    assert_percentiles(actual, populations, [0.5, 0.95], 0.02)


def test_distinct_coverage(spark, data_dir):
    keys_by_day = get_exact_results(
        """
        SELECT fetched_at::DATE, list([location_name, time::VARCHAR])
        FROM forecast_batches
        WHERE location_name IS NOT NULL AND time IS NOT NULL AND fetched_at IS NOT NULL
        GROUP BY ALL
        """,
        data_dir,
    )
    actual = sorted(
        values(sketches.query_approx_distinct_coverage(spark, data_dir), "*")
    )
    assert [row[:1] for row in actual] == sorted(keys_by_day)
    cumulative_keys = set()
    for day, row_count, *estimates in actual:
        keys = set(map(tuple, keys_by_day[day,]))
        cumulative_keys |= keys
        exact_counts = [
            len({name for name, _ in keys}),
            len(keys),
            len(cumulative_keys),
        ]
        assert row_count == len(keys_by_day[day,])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_busiest_locations_finds_heavy_hitters(spark):
    names = (
        [f"rare {n}" for n in range(2866)] + ["busy"] * 90 + [""] * 30 + ["quiet"] * 14
    )
    batches_df = frame(
        spark,
        "forecast_batches",
        [hour(name, 0) for name in names[::-1] + [None] * 500],
    )
    actual = values(sketches.approx_busiest_locations(batches_df.repartition(3)), "*")
    assert sorted(actual) == [("", 30, 3000), ("busy", 90, 3000)]
