"""Tests for requests, transports and the landing zone. The service is stubbed, with no network."""

from datetime import UTC, datetime

import pytest

from hourcast.jobs import extract
from hourcast.jobs.etl import create_runs
from hourcast.jobs.extract import (
    fetch_within_allowance,
    land_responses,
    read_landed_responses,
)
from hourcast.sources.service import Transport, build_requests, build_location_list
from tests.builders import (
    START,
    hours_after_start,
    collect_sorted_tuples,
    values,
    write_input,
)
from tests.stand_in import REFUSED, SILENT


def build_locations(spark, *latitudes):
    return build_location_list(
        spark, [(f"p{n}", latitude, -1.5) for n, latitude in enumerate(latitudes)]
    )


def test_request_includes_service_parameters(spark, service):
    locations = build_locations(spark, 51.5)
    requests = build_requests(
        create_runs(locations, ["temperature_2m", "a&b"]), locations
    )
    service.transport.send(requests).collect()
    assert service.calls() == [
        {
            "latitude": "51.5",
            "longitude": "-1.5",
            "hourly": "temperature_2m,a&b",
            "timezone": "Europe/London",
            "forecast_days": "7",
            "timeout": "15.0",
        }
    ]


def test_failed_requests_are_landed_and_not_retried(spark, service, tmp_path, caplog):
    locations = build_locations(spark, 1, REFUSED, SILENT)
    requests = build_requests(create_runs(locations), locations)
    for _ in range(2):
        landed_df = land_responses(
            requests, service.transport, str(tmp_path / "landing")
        )
    assert collect_sorted_tuples(
        landed_df, "location_name", "http_status", "error"
    ) == [
        ("p0", 200, None),
        ("p1", 429, "status 429"),
        ("p2", None, "TimeoutError: timed out"),
    ]
    assert len(service.calls()) == 3
    assert "status 429" in caplog.text


def test_resume_after_failure_sends_only_pending_requests(spark, service, tmp_path):
    locations = build_locations(spark, *range(10, 30))
    requests = build_requests(create_runs(locations, started_at=START), locations)
    landing_dir = str(tmp_path / "landing")

    def fail_after_first_batch(batch):
        if service.calls():
            raise ConnectionError
        return service.transport.send(batch)

    with pytest.raises(ConnectionError):
        land_responses(
            requests, Transport(fail_after_first_batch, wave_size=10), landing_dir
        )
    assert 0 < read_landed_responses(spark, landing_dir).count() < 20
    assert land_responses(requests, service.transport, landing_dir).count() == 20
    assert len(service.calls()) == 20


def test_enforces_allowance_and_deduplicates_requests(spark, service, tmp_path):
    locations = build_locations(spark, 9, 9, 9, REFUSED, 5, 95)
    runs = create_runs(locations)

    def fetch_statuses(allowance):
        fetched_df = fetch_within_allowance(
            runs, locations, service.transport, tmp_path, allowance
        )
        return [
            status
            for _, status in collect_sorted_tuples(fetched_df, "location_seq", "status")
        ]

    expected = [
        "fetched",
        "fetched",
        "fetched",
        "failed",
        "deferred",
        "bad_coordinates",
    ]
    assert fetch_statuses(2) == expected
    assert fetch_statuses(2) == expected
    assert len(service.calls()) == 2
    assert fetch_statuses(3)[4] == "fetched"
    assert len(service.calls()) == 3


def test_next_run_prioritises_deferred_locations(spark, service, tmp_path, monkeypatch):
    # Treat each run as a new day so that the daily allowance resets.
    monkeypatch.setattr(extract, "_start_of_today", lambda: datetime.now(UTC))
    locations = build_locations(spark, 10, 11, 12, 13)

    def fetch_new_run():
        runs = create_runs(locations)
        entries = fetch_within_allowance(
            runs, locations, service.transport, tmp_path, allowance=2
        )
        return {
            name
            for (name,) in values(entries.filter("status = 'fetched'"), "location_name")
        }

    assert [fetch_new_run() for _ in range(3)] == [
        {"p0", "p1"},
        {"p2", "p3"},
        {"p0", "p1"},
    ]


def test_live_queries_share_daily_allowance(spark, service, tmp_path, monkeypatch):
    monkeypatch.setattr(extract, "http_transport", lambda _endpoint: service.transport)
    monkeypatch.setattr(extract, "DAILY_ALLOWANCE", 2)
    entries = [
        dict(list_id=1, name=f"p{n}", latitude=10.0 + n, longitude=0.0)
        for n in range(3)
    ]
    write_input(tmp_path, "forecast_locations", entries)
    write_input(
        tmp_path,
        "forecast_runs",
        [dict(list_id=1, started_at=START, variable_names=[])],
    )
    live_session = spark.newSession()
    live_session.conf.set(extract.ENDPOINT_SETTING, "stand-in")
    for _ in range(2):
        statuses = collect_sorted_tuples(
            extract.query_fetch_live_forecasts(live_session, str(tmp_path)), "status"
        )
    assert statuses == [("deferred",), ("fetched",), ("fetched",)]
    assert len(service.calls()) == 2


def test_each_batch_reads_only_its_own_request_file(spark, service, tmp_path):
    locations = build_locations(spark, *range(10, 22))
    input_files = []

    def send(batch):
        input_files.append(batch.inputFiles())
        return service.transport.send(batch)

    requests = build_requests(create_runs(locations, started_at=START), locations)
    assert (
        land_responses(requests, Transport(send, 4), str(tmp_path / "landing")).count()
        == 12
    )
    assert len(input_files) == len({name for (name,) in input_files}) == 3
