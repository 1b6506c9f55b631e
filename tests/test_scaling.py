"""Check that task count, not task size, grows with row count and that shuffles stay small."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hourcast import session
from hourcast.jobs import load
from hourcast.plans import neighbours
from hourcast.plans.batch_checks import drop_repeats
from hourcast.plans.series import peak_24h_rain
from hourcast.sources.inputs import INPUT_SCHEMAS
from tests.builders import hours_after_start, frame, hour, collect_sorted_tuples


def hourly(spark, table, num_rows, num_locations=10):
    """Generate `num_rows` hourly rows of `table` across `num_locations`, in two partitions."""
    id_field, *_ = schema = INPUT_SCHEMAS[table]
    exprs = {
        id_field.name: F.col("id") + 1,
        "run_id": F.lit(1),
        "location_name": F.col("id") % num_locations,
        "time": F.timestamp_seconds(
            hours_after_start(0).timestamp()
            + F.floor(F.col("id") / num_locations) * 3600
        ),
        "precipitation": F.col("id") % 7,
    }
    columns = (
        exprs.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in schema
    )
    return spark.range(num_rows, numPartitions=2).select(*columns)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)


def spy_on_shuffle_partitions(monkeypatch, target, func_name, df_arg_index=0):
    """Patch a function and return a list that records the shuffle partition count at each call."""
    partition_counts = []
    original = getattr(target, func_name)

    def spy(*args, **kwargs):
        partition_counts.append(
            session.get_shuffle_partitions(args[df_arg_index].sparkSession)
        )
        return original(*args, **kwargs)

    monkeypatch.setattr(target, func_name, spy)
    return partition_counts


@pytest.mark.parametrize("count", [0, 1, 4])
def test_materialise_partitioned_preserves_rows_and_restores_conf(spark, count):
    original_conf = spark.conf.getAll
    materialised_df = session.materialise_partitioned(
        spark.range(count).withColumn("_odd", F.col("id") % 2 == 1), "_odd"
    )
    assert collect_sorted_tuples(materialised_df, "id", "_odd") == [
        (n, n % 2 == 1) for n in range(count)
    ]
    assert spark.conf.getAll == original_conf


def test_task_sizing_scales_with_row_count_and_restores_conf_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), session.tasks_sized_for(
        spark, 100 * session.ROWS_PER_TASK
    ):
        assert session.get_shuffle_partitions(spark) == 100
        for conf_key, max_bytes in session.MAX_TASK_BYTES.items():
            assert int(spark.conf.get(conf_key)) == max_bytes
        raise OSError("no space left")
    assert spark.conf.getAll == original_conf


def test_rolling_total_partitions_scale_with_row_count(spark, monkeypatch):
    df = hourly(spark, "weather_forecast", 400)
    expected = sorted(peak_24h_rain(df).collect())
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    peaks_df = peak_24h_rain(df)
    assert peaks_df.rdd.getNumPartitions() >= 20
    assert sorted(peaks_df.collect()) == expected


@pytest.mark.usefixtures("small_tasks", "everything_is_hot")
def test_deduplication_partitions_scale_with_row_count(spark):
    duplicate_rows = [hour(f"p{location}", 0, run_id=1) for location in range(50)] * 2
    hot_key_rows = [hour(None, None, run_id=1)] * 5
    deduped_df = drop_repeats(
        frame(spark, "forecast_batches", [*duplicate_rows, *hot_key_rows])
    )
    assert deduped_df.rdd.getNumPartitions() >= 20
    assert collect_sorted_tuples(deduped_df, "row_id") == [
        (row_id,) for row_id in [*range(1, 51), 101]
    ]


def test_outliers_avoid_histogram_shuffle_by_block_and_keep_duplicates(
    spark, monkeypatch, capsys
):
    # All entries have the same location_seq, and the first two have the same coordinates.
    entries = [
        dict(location_seq=1, name=name, latitude=50 + offset / 100, longitude=0.0)
        for name, offset in [("a", 0), ("", 0), ("c", 1), ("d", 2), ("e", 3), (None, 4)]
    ]
    temperatures = {"a": 30.0, "": 10.0, "c": 10.0, "d": 10.0, "e": -5.0, None: 99.0}
    forecast_rows = [
        hour(name, hours, temperature_2m=temperature)
        for name, temperature in [
            *temperatures.items(),
            ("c", None),
            ("d", float("nan")),
        ]
        for hours in (0, 0, None)
    ]
    original_far_readings = neighbours._far_readings

    def explain_far_readings(*args):
        original_far_readings(*args).explain()
        return original_far_readings(*args)

    monkeypatch.setattr(neighbours, "_far_readings", explain_far_readings)
    outliers_df = neighbours.neighbour_outliers(
        frame(spark, "forecast_locations", entries),
        frame(spark, "weather_forecast", forecast_rows),
    )
    actual = collect_sorted_tuples(
        outliers_df, "location_name", "time", "neighbours", "diff_c"
    )
    assert (
        actual
        == [("a", hours_after_start(0), 9, 20.0)] * 2
        + [("e", hours_after_start(0), 9, -15.0)] * 2
    )
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", capsys.readouterr().out)
    assert shuffle_keys and not [keys for keys in shuffle_keys if "block#" in keys]
