"""Compare the skew-safe operators with their plain window or brute-force equivalents."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourcast.operators import components, proximity, skew
from hourcast.operators.frames import TimeFrame, with_rolling_totals
from hourcast.operators.ordered import (
    Lead,
    SeriesAggregate,
    Lag,
    RunningAggregate,
    transform_series,
)
from hourcast.operators.ranking import number_rows, with_rank
from hourcast.operators.recurrence import compose_steps
from hourcast.plans import neighbours
from tests.brute_force import label_components
from tests.builders import frame, hour, collect_sorted_tuples, values, write_input
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: half the rows share one key, and `position` has large gaps."""
    return spark.range(600).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 250).alias("key"),
        (F.col("id") ** 6).cast("long").alias("position"),
        F.nullif(F.col("id") % 7, F.lit(3)).alias("value"),
    )


@pytest.fixture
def tiny_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("everything_is_hot")
def test_sliced_series_matches_plain_window(lopsided):
    def add_window_columns(df, series):
        return series.scan(
            df,
            before=Lag("value"),
            after=Lead("value"),
            so_far=RunningAggregate("value", F.sum),
            total=SeriesAggregate("value", F.sum),
        )

    window = Window.partitionBy("key").orderBy("position")
    expected_columns = {
        "before": F.lag("value").over(window),
        "after": F.lead("value").over(window),
        "so_far": F.sum("value").over(window),
        "total": F.sum("value").over(Window.partitionBy("key")),
    }
    sliced_df = transform_series(lopsided, ["key"], "position", add_window_columns)
    assert_same_rows(
        sliced_df.toArrow(), lopsided.withColumns(expected_columns).toArrow()
    )


def max_slice_size(df):
    def count_slice_rows(subset_df, series):
        slice_key = F.lit("whole") if series.slice_by is None else series.slice_by
        return subset_df.groupBy("key", slice_key).count().select("count")

    return max(
        values(transform_series(df, ["key"], "position", count_slice_rows), "count")
    )[0]


@pytest.mark.usefixtures("everything_is_hot")
def test_hot_key_series_is_split_into_balanced_slices(lopsided):
    assert max_slice_size(lopsided) <= 300 / 4


def test_sampling_detects_hot_key_with_a_third_of_rows(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(900_000).select(key.alias("key"), F.col("id").alias("position"))
    assert max_slice_size(df) <= 300_000 / 8


def test_series_without_hot_keys_are_not_sliced(lopsided):
    assert max_slice_size(lopsided) == 300


@pytest.mark.parametrize("hot", [False, True])
def test_rolling_totals_match_brute_force_for_any_frame_length(spark, request, hot):
    if hot:
        request.getfixturevalue("everything_is_hot")
    df = frame(spark, "weather_forecast", [hour("a", n * n / 4) for n in range(80)])
    frames = {
        "weeks": TimeFrame(-timedelta(days=16), timedelta(days=9)),
        "aligned": TimeFrame(timedelta(0), timedelta(hours=4) - timedelta.resolution),
        "instant": TimeFrame(-timedelta(hours=3), -timedelta(hours=3)),
    }
    totals_df = with_rolling_totals(
        df, **{name: frames[name].of(F.sum, "id") for name in frames}
    )
    times = dict(values(df, "id", "time"))

    def sum_ids_in_frame(row_id, bounds):
        ids = [
            other
            for other in times
            if bounds.start <= times[other] - times[row_id] <= bounds.end
        ]
        return sum(ids) if ids else None

    assert collect_sorted_tuples(totals_df, "id", *frames) == [
        (row_id, *(sum_ids_in_frame(row_id, bounds) for bounds in frames.values()))
        for row_id in sorted(times)
    ]


@pytest.mark.usefixtures("everything_is_hot")
def test_salted_join_matches_plain_join(spark, lopsided):
    right_df = spark.createDataFrame(
        [(0, "x"), (0, "y"), (1, "z"), (-1, "none")], ["key", "tag"]
    )
    salted_df = skew.salted_join(lopsided, right_df, ["key"])
    assert_same_rows(salted_df.toArrow(), lopsided.join(right_df, "key").toArrow())


@pytest.mark.usefixtures("everything_is_hot")
def test_ranks_match_plain_window(lopsided):
    df = lopsided.withColumn("value", F.col("value") / 300 - 0.01)
    window = Window.partitionBy("key").orderBy(F.desc_nulls_first("value"))
    expected_df = df.withColumn("rank", F.rank().over(window).cast("long"))
    assert_same_rows(
        with_rank(df, ["key"], "value", "rank").toArrow(), expected_df.toArrow()
    )


def test_row_numbers_are_contiguous_across_partitions(spark, lopsided):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df, last_number = number_rows(
            lopsided, [F.desc("position")], "number", after=2**40
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    numbers = [
        number
        for (number,) in values(numbered_df.orderBy(F.desc("position")), "number")
    ]
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbers == list(range(2**40 + 1, last_number + 1)) and len(numbers) == 600


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_recurrence_state_spans_arrow_batches_and_resets_per_group(spark):
    rng = random.Random(1)
    steps = [
        (n % 3, n, rng.choice([0.0, *[0.99] * 50]), rng.random()) for n in range(500)
    ]
    state = defaultdict(lambda: (1.0, 0.0))
    expected = []
    for key, _, weight, term in steps:
        state[key] = (weight * state[key][0], weight * state[key][1] + term)
        expected.append(pytest.approx(state[key]))
    df = spark.createDataFrame(steps, "key int, n int, weight double, term double")
    assert (
        values(compose_steps(df, ["key"], "n").orderBy("n"), "weight", "term")
        == expected
    )


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_finds_connected_components_spanning_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    rng = random.Random(2)
    nodes = rng.sample(range(-5000, 5000), 1200)
    edges = [*pairwise(nodes[:500]), *((nodes[500], leaf) for leaf in nodes[500:800])]
    edges += [tuple(rng.sample(nodes[800:], 2)) for _ in range(200)]
    components_df = components.connected_components(
        spark.createDataFrame(edges, "src long, dst long"), F.col("src")
    )
    assert collect_sorted_tuples(components_df, "node", "component") == sorted(
        label_components(edges).items()
    )


@pytest.fixture(scope="module")
def crowded_towns(tmp_path_factory):
    """Write a spatially skewed dataset and return its directory.

    It has dense clusters just under or over 10 km apart, many locations at one coordinate,
    and a few remote locations.
    """
    rng = random.Random(3)
    latitudes = [50.0, 50.0935, 50.189, 50.281, 50.378]
    coordinates = [
        (rng.choice(latitudes) + rng.uniform(0, 0.004), rng.uniform(0, 0.02))
        for _ in range(300)
    ]
    coordinates += [(50.0, 0.0)] * 100
    coordinates += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    data_dir = tmp_path_factory.mktemp("towns")
    entries = [
        dict(name=f"{rng.random()}", list_id=1, latitude=latitude, longitude=longitude)
        for latitude, longitude in coordinates
    ]
    temperatures = [10.0, 10.4, 11.0] * 8 + [2.3, 2.4, 18.4, 18.5, 40.0, float("nan")]
    readings = [
        # Simulate a weather front in the second hour: northern locations are 9 degrees warmer.
        hour(
            entry["name"],
            n,
            temperature_2m=rng.choice(temperatures) + n * 9 * (latitude > 50.19),
        )
        for entry, (latitude, _) in zip(entries, coordinates)
        for n in range(2)
    ]
    write_input(data_dir, "forecast_locations", entries)
    write_input(data_dir, "weather_forecast", readings)
    return str(data_dir)


def test_nearest_locations_are_exact_in_dense_and_sparse_regions(spark, crowded_towns):
    nearest_df = neighbours.query_nearest_locations(spark, crowded_towns)
    assert_matches_sql(nearest_df, "nearest_locations", crowded_towns)


def test_subdividing_dense_grid_cells_preserves_connectivity(
    spark, crowded_towns, monkeypatch
):
    monkeypatch.setattr(proximity, "MAX_DIRECT_COMPARISONS", 300)
    clusters_df = neighbours.query_location_clusters(spark, crowded_towns)
    assert_matches_sql(clusters_df, "location_clusters", crowded_towns)


def test_outliers_are_not_pruned_in_dense_regions(spark, crowded_towns):
    outliers_df = neighbours.query_neighbour_outliers(spark, crowded_towns)
    assert not outliers_df.isEmpty()
    assert_matches_sql(outliers_df, "neighbour_outliers", crowded_towns)


def test_outliers_are_detected_at_region_boundaries(spark, crowded_towns, monkeypatch):
    monkeypatch.setattr(proximity, "REGION_EDGE_BLOCKS", 1)
    outliers_df = neighbours.query_neighbour_outliers(spark, crowded_towns)
    assert_matches_sql(outliers_df, "neighbour_outliers", crowded_towns)
