"""Tests for decoding, classifying and flattening responses. The malformed bodies are synthetic."""

import pytest

from hourcast.jobs.transform import (
    transform_responses,
    classify_and_quarantine_responses,
)
from hourcast.plans.responses import (
    decode_responses,
    flatten_hourly,
    local_time_correction,
)
from tests.builders import (
    hours_after_start,
    body,
    frame,
    response,
    collect_sorted_tuples,
    values,
)

VALID_BODY = body(temperature_2m=[1, 2])

# Valid JSON despite the duplicate key.
DUPLICATE_KEY_JSON = '{"a": 1, "a": 2}'

BODIES_BY_STATUS = {
    "ok": [
        VALID_BODY.replace("[1, 2]", f"[1, {DUPLICATE_KEY_JSON}]"),
        VALID_BODY.replace("50.0", DUPLICATE_KEY_JSON),
        VALID_BODY.replace("50.0", DUPLICATE_KEY_JSON).replace("-1.25", "null"),
        VALID_BODY,
        f" \n{VALID_BODY}\n",
        body(hours=[]),
        body(latitude=None),
        body(weather_code=[3.0, "3e0"]),
        body(weather_code=["2,5", "NaN"]),
        body(weather_code=[3, "Infinity"]),
        '{"latitude": 1, "longitude": 2, "hourly": {"time": [], "snow": [], "snow": []}}',
    ],
    "unreadable": [
        None,
        "",
        " ",
        "<html>",
        VALID_BODY[:-1],
        VALID_BODY + " x",
        VALID_BODY + "]}",
        VALID_BODY + "," + VALID_BODY,
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("[1, 2]", "[1, NaN]"),
        VALID_BODY.replace("[1, 2]", "[1, 02]"),
    ],
    "incomplete": [
        VALID_BODY.replace("50.0", DUPLICATE_KEY_JSON).replace("longitude", "east"),
        VALID_BODY.replace("50.0", DUPLICATE_KEY_JSON).replace('"time"', '"when"'),
        "null",
        "42",
        f"[{VALID_BODY}]",
        VALID_BODY.replace("latitude", "Latitude"),
        VALID_BODY.replace('"time"', '"Time"'),
        '{"latitude": 1, "longitude": 2, "hourly": []}',
        '{"latitude": 1, "longitude": 2, "hourly": {"time": "[]"}}',
    ],
    "ragged": [
        VALID_BODY.replace("[1, 2]", DUPLICATE_KEY_JSON),
        VALID_BODY.replace("[1, 2]", f"[{DUPLICATE_KEY_JSON}]"),
        body(snow="[1, 2]").replace("50.0", DUPLICATE_KEY_JSON),
        body(snow=[1]),
        body(snow=None),
        body(snow="[1, 2]"),
        body(hours=[0], snow=1),
        body(hours=[0], snow={"a": 1}),
        body(weather_code=[2.5]),
    ],
    "bad_code": [
        body(weather_code=[2.5, 77]).replace("77", DUPLICATE_KEY_JSON),
        body(weather_code=[3, 2.5]),
        body(weather_code=[3, "2.5"]),
        body(weather_code=[3, 77]).replace("77", "1e999"),
        body(**{" Weather Code\t": [3, 2**31]}),
    ],
}


def landed(spark, *bodies):
    rows = [response(1, seq, "a", payload) for seq, payload in enumerate(bodies)]
    return frame(spark, "forecast_responses", rows)


@pytest.mark.parametrize("status", BODIES_BY_STATUS)
def test_decode_assigns_expected_status(spark, status):
    bodies = BODIES_BY_STATUS[status]
    statuses = collect_sorted_tuples(
        decode_responses(landed(spark, *bodies)), "location_seq", "status"
    )
    assert {bodies[seq]: actual for seq, actual in statuses} == dict.fromkeys(
        bodies, status
    )


def test_casts_only_valid_json_numbers(spark):
    invalid_values = [
        "x",
        "NaN",
        "Infinity",
        "",
        " 1",
        "1f",
        "0x10",
        ".5",
        "1\n",
        "1e999",
        True,
        [1],
        None,
    ]
    payload = body(
        range(len(invalid_values) + 2), temperature_2m=[1.5, "-2e1", *invalid_values]
    )
    df = flatten_hourly(decode_responses(landed(spark, payload))).orderBy("hour_index")
    assert values(df, "temperature_2m") == [(1.5,), (-20.0,)] + [(None,)] * len(
        invalid_values
    )


def test_value_with_duplicate_key_becomes_null_without_aborting_run(spark, tmp_path):
    payload = VALID_BODY.replace("[1, 2]", f"[1.5, {DUPLICATE_KEY_JSON}]").replace(
        "50.0", DUPLICATE_KEY_JSON
    )
    df = transform_responses(landed(spark, payload), str(tmp_path)).rows
    assert collect_sorted_tuples(
        df, "time", "latitude", "longitude", "temperature_2m"
    ) == [
        (hours_after_start(0), None, -1.25, 1.5),
        (hours_after_start(1), None, -1.25, None),
    ]


def test_normalises_variable_names_and_keeps_first_duplicate(spark):
    payload = body([0], **{" Wind Speed 10M\t": [5], "wind_speed_10m": [6]})
    df = flatten_hourly(decode_responses(landed(spark, payload)))
    assert values(df, "wind_speed_10m", "precipitation", "elevation_m") == [
        (5.0, None, None)
    ]


def test_local_times_are_corrected_across_dst_transitions(spark):
    expected = {
        "2026-03-29T01:00": ("2026-03-29 01:00", False),
        "2026-03-29T02:00": ("2026-03-29 01:00", True),
        "2026-10-25T01:30": ("2026-10-25 00:30", False),
        "2026-06-01T12:00-02:30": ("2026-06-01 14:30", False),
        "2026-06-01T12:00:00Z": ("2026-06-01 12:00", False),
        "2026-06-01T12:00:30+23:59": ("2026-05-31 12:01", False),
        "2026-06-01T12:00-00:30": ("2026-06-01 12:30", False),
        "2026-06-01T12:00+01:60": (None, False),
        "2026-06-01T24:00": (None, False),
        "2026-06-01 12:00": (None, False),
    }
    df = local_time_correction(decode_responses(landed(spark, body(expected))))
    actual = values(df.orderBy("hour_index"), "time_corrected", "collides")
    assert [(time and f"{time:%F %R}", flag) for time, flag in actual] == list(
        expected.values()
    )


def test_invalid_responses_are_quarantined_with_raw_body(spark, tmp_path):
    classify_and_quarantine_responses(
        landed(spark, VALID_BODY, "<html>"), str(tmp_path)
    )
    assert values(spark.read.parquet(str(tmp_path)), "body", "status") == [
        ("<html>", "unreadable")
    ]


def test_transform_reports_metrics_for_every_run(spark, tmp_path, caplog):
    responses = [
        response(1, 1, "a", body([0, 0, 1], temperature_2m=[10, 20, None])),
        response(1, 2, "a", body([1], temperature_2m=[30])),
        response(1, 3, "b", None, error="timed out"),
        response(2, 1, "a", VALID_BODY),
        response(2, 2, "b", body(snow=[])),
        response(3, 1, "a", "<html>"),
    ]
    result = transform_responses(
        frame(spark, "forecast_responses", responses), str(tmp_path)
    )

    def read_report(name):
        return spark.read.parquet(str(tmp_path / name))

    expected = [(1, hours_after_start(0), 10.0), (1, hours_after_start(1), None)]
    assert (
        collect_sorted_tuples(result.rows, "run_id", "time", "temperature_2m")
        == expected
    )
    assert (
        collect_sorted_tuples(
            read_report("preview"), "run_id", "time", "temperature_2m"
        )
        == expected
    )
    assert collect_sorted_tuples(
        read_report("run_metrics"), "run_id", "status", "duplicates_dropped"
    ) == [
        (1, "ok", 2),
        (2, "aborted", None),
        (3, "no_data", None),
    ]
    assert (
        dict(values(read_report("null_audit"), "column_name", "null_count"))[
            "temperature_2m"
        ]
        == 1
    )
    assert "aborted" in caplog.text and "no_data" in caplog.text
