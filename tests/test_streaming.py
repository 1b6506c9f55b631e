"""Check that streaming results match batch results regardless of order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from hourcast.sources.inputs import read_inputs, stream_input
from hourcast.sources.versioned import Manifests
from hourcast.streaming import monitors, outlook
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    hours_after_start,
    body,
    frame,
    hour,
    response,
    values,
    write_input,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def rough_ride(spark, tmp_path, monkeypatch):
    """Return a runner that streams shuffled rows in two parts, crashing once just after a commit."""
    original_publish = Manifests.publish

    def publish_and_crash(store, snapshot):
        original_publish(store, snapshot)
        raise RuntimeError("crashed on purpose")

    def run_with_crash(source, start):
        rows = generate_edge_case_tables()[source]
        input_dir = tmp_path / "arrivals"

        def process_available():
            return start(
                stream_input(spark, str(input_dir), source), str(tmp_path)
            ).finish()

        write_input(input_dir, source, rows[1::2])
        process_available()
        write_input(input_dir, source, rows[::2])
        with monkeypatch.context() as patched:
            patched.setattr(Manifests, "publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                process_available()
        return process_available()

    return run_with_crash


@pytest.mark.parametrize(
    ("source", "start"),
    [
        ("forecast_batches", outlook.stream_daily_outlook),
        ("forecast_batches", outlook.stream_extreme_alerts),
        ("forecast_batches", outlook.stream_compare_locations),
        ("forecast_responses", monitors.stream_fetch_health),
        ("forecast_responses", monitors.stream_failure_bursts),
    ],
)
def test_live_tables_handle_late_data_and_crash_recovery(
    rough_ride, awkward_dir, source, start
):
    assert_matches_sql(rough_ride(source, start), start.__name__, awkward_dir)


def test_run_completion_handles_late_data_and_crash_recovery(
    spark, rough_ride, awkward_dir
):
    static_dfs = read_inputs(spark, awkward_dir, "forecast_runs", "forecast_locations")

    def start(responses, folder):
        return monitors.stream_run_completion(responses, *static_dfs, folder)

    completion_df = rough_ride("forecast_responses", start)
    assert_matches_sql(completion_df, "stream_run_completion", awkward_dir)


def start_run_completion(responses, folder):
    spark = responses.sparkSession
    runs_df = frame(spark, "forecast_runs", [{"list_id": 1}] * 30)
    locations_df = frame(spark, "forecast_locations", [{"list_id": 1}] * 2)
    return monitors.stream_run_completion(responses, runs_df, locations_df, folder)


def hot_hour(place, turn):
    return hour(
        f"p{place}",
        turn,
        run_id=1,
        fetched_at=hours_after_start(0),
        temperature_2m=35.0,
    )


def answer(place, turn):
    return response(place, turn, f"p{place}", body([turn]))


def failure(place, turn):
    return response(place, turn, f"p{place}", None, error="timed out")


@pytest.mark.usefixtures("many_buckets")
@pytest.mark.parametrize(
    ("source", "row", "start"),
    [
        ("forecast_batches", hot_hour, outlook.stream_daily_outlook),
        ("forecast_batches", hot_hour, outlook.stream_extreme_alerts),
        ("forecast_responses", failure, monitors.stream_failure_bursts),
        ("forecast_responses", answer, start_run_completion),
    ],
)
def test_single_row_micro_batch_rewrites_one_bucket(
    spark, tmp_path, source, row, start
):
    for rows in ([row(place, 1) for place in range(30)], [row(3, 2)]):
        write_input(tmp_path, source, rows)
        start(stream_input(spark, str(tmp_path), source), str(tmp_path)).finish()
    table_paths = [
        str(manifest_dir.parent) for manifest_dir in tmp_path.glob("*/manifests")
    ]
    assert table_paths
    for table_path in table_paths:
        before, after = (
            snapshot.writes for snapshot in Manifests(spark, table_path).recent(2)
        )
        assert len(before) > 4 and len(after.items() - before.items()) == 1
