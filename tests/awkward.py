"""Input tables covering edge cases. All data, including the corrupt records, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from hourcast.schema import MEASURES

LOCATION_NAMES = [
    "Ostrelmoor",
    "Kelvarrick",
    "Ostrelmoor ",
    "ostrelmoor",
    "Fjärd",
    "Fjärd",
    "Tab\tand\\t",
    "\U0001f326" * 100,
    "～",
    "",
]
OVERLONG_NAME = "x" * 101

# Cluster centres: a dense town, one spanning the antimeridian, and one near a pole.
TOWN_COORDINATES = [(54.0, -0.1), (-16.0, 179.95), (89.9, 10.0)]

# Periods spanning the May/June boundary, both DST transitions and the Unix epoch.
PERIODS = [
    (datetime(2026, 5, 26, tzinfo=UTC), 260),
    (datetime(2026, 3, 28, 20, tzinfo=UTC), 30),
    (datetime(2026, 10, 24, 20, tzinfo=UTC), 30),
    (datetime(1969, 12, 31, 18, tzinfo=UTC), 12),
]

COPY_LINE = "COPY public.weather_forecast (id, location_name) FROM stdin;"


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    locations = _generate_locations(rng)
    runs = _generate_runs(rng)
    stored_rows = _generate_stored_forecasts(rng)
    return {
        "hourly_variables": [
            {"variable_name": "temperature_2m", "min_value": 0.0, "max_value": 28.0},
            {"variable_name": "wind_speed_10m", "min_value": None, "max_value": 40.0},
            {"variable_name": "weather_code", "min_value": 1.0, "max_value": 99.0},
            {"variable_name": "Precipitation", "min_value": 5.0, "max_value": 6.0},
        ],
        "forecast_locations": locations,
        "forecast_runs": runs,
        "forecast_responses": _generate_responses(rng, runs, locations),
        "forecast_batches": _generate_batches(rng),
        "weather_forecast": stored_rows,
        "backup_lines": _generate_backup_lines(rng, stored_rows),
    }


def _maybe_missing(rng, value, rate=0.06):
    return (
        rng.choice([None, math.nan, math.inf, -math.inf])
        if rng.random() < rate
        else value
    )


def _generate_weather(rng):
    temperature = round(rng.gauss(15, 1.5), 1)
    float_fields = {
        "latitude": rng.choice([54.0, 54.1, 54.25, 54.6, -0.1, 90.0, 91.0]),
        "longitude": rng.choice([-0.3, -0.1, 0.0, 0.1, 180.0, -181.0]),
        "elevation_m": float(rng.randrange(400)),
        "temperature_2m": rng.choice([temperature] * 20 + [28.0, 31.5, 0.0, -0.25]),
        "relative_humidity_2m": float(rng.randrange(30, 101)),
        "precipitation": rng.choice(
            [0.0, 0.0, -0.1, 0.1, 0.1, 0.4, 0.4, 1.2, 3.0, 3.0]
        ),
        "wind_speed_10m": rng.choice([-1.0, 0.0, 12.5, 20.0, 39.9, 40.0, 55.0]),
        "wind_direction_10m": rng.choice([0.0, 22.5, 90.0, 200.0, 337.5, 360.0, 361.0]),
        "surface_pressure": rng.choice([960.0, 1000.1, 1003.1, 1004.0]),
    }
    code_field = {"weather_code": rng.choice([None, 0, 3, 3, 48, 61, 80, 255])}
    return {
        name: _maybe_missing(rng, value) for name, value in float_fields.items()
    } | code_field


def _generate_times(rng, start, hours):
    for offset in range(hours):
        time = start + timedelta(hours=offset)
        if rng.random() < 0.9:
            yield time
        if rng.random() < 0.08:
            yield time + rng.choice([timedelta(minutes=30), timedelta.resolution])


def _generate_stored_forecasts(rng):
    rows = []
    for name in LOCATION_NAMES + ["Unlisted"]:
        fetched_at = rng.choice(
            [None, *(PERIODS[0][0] + timedelta(days=d) for d in range(3))]
        )
        for start, hours in PERIODS:
            outage_start = start + timedelta(hours=rng.randrange(hours))
            outage_end = outage_start + timedelta(hours=rng.choice([5, 6, 30]))
            rows += [
                {
                    "location_name": name,
                    "time": time,
                    "fetched_at": fetched_at,
                    **_generate_weather(rng),
                }
                for time in _generate_times(rng, start, hours)
                if not outage_start <= time < outage_end
            ]
    rng.shuffle(rows)
    return [{"id": 3 * index + 1, **row} for index, row in enumerate(rows)]


def _generate_batches(rng):
    base_time = PERIODS[0][0] + timedelta(hours=245)
    weather_samples = [_generate_weather(rng) for _ in range(12)]
    rows = []
    for run_id in range(-2, 22):
        fetch_times = [
            None,
            *[base_time + timedelta(hours=6 * rng.randrange(-12, 4))] * 12,
        ]
        for name in LOCATION_NAMES[:2] + rng.sample(LOCATION_NAMES + ["Newcomer"], 3):
            start = rng.choice([base_time, base_time, base_time + timedelta(hours=55)])
            metadata = {
                "run_id": run_id,
                "location_name": name,
                "fetched_at": rng.choice(fetch_times),
            }
            rows += [
                {
                    **metadata,
                    "time": time,
                    **weather_samples[(time.hour + rng.randrange(3)) % 12],
                }
                for time in _generate_times(rng, start, 24)
            ]
    for run_id, invalid_fields in enumerate(
        [{"time": None}, {"location_name": None}] * 2
    ):
        rows += [{**rows[0], "run_id": 4 * run_id, **invalid_fields}] * 2
    rows.append({**rows[0], "run_id": 21, "location_name": OVERLONG_NAME})
    rng.shuffle(rows)
    return [{**row, "row_id": 10**15 * index - 5} for index, row in enumerate(rows)]


def _generate_locations(rng):
    def jitter(centre):
        latitude = min(90.0, centre[0] + round(rng.uniform(-0.2, 0.2), 2))
        spread = 180 if centre[0] > 89 else 0.2
        return (
            latitude,
            (centre[1] + round(rng.uniform(-spread, spread), 2) + 180) % 360 - 180,
        )

    locations = [
        ("Ostrelmoor", math.nan, 0.0),
        ("Nowhere", 540.0, 0.0),
        (OVERLONG_NAME, 0.0, 0.0),
    ]
    locations += [(name, *jitter(TOWN_COORDINATES[0])) for name in LOCATION_NAMES[:5]]
    locations += [(name, *TOWN_COORDINATES[0]) for name in LOCATION_NAMES[5:8]]
    locations += [
        (LOCATION_NAMES[8], *jitter(TOWN_COORDINATES[1])),
        (LOCATION_NAMES[9], *jitter(TOWN_COORDINATES[2])),
        ("  ", -90.0, 3.0),
    ]
    locations += [
        (f"Hamlet {n}", *jitter(rng.choice(TOWN_COORDINATES))) for n in range(45)
    ]
    locations += [(f"Twin {n}", -16.0, rng.choice([180.0, -180.0])) for n in range(12)]
    locations += [
        (name, *TOWN_COORDINATES[0]) for name in rng.choices(LOCATION_NAMES[:4], k=20)
    ]
    return [
        dict(
            location_seq=seq,
            list_id=rng.randrange(20),
            name=name,
            latitude=lat,
            longitude=lon,
        )
        for seq, (name, lat, lon) in enumerate(locations)
    ]


def _generate_runs(rng):
    variable_lists = [
        MEASURES,
        MEASURES[::-1],
        [" Cloud Cover", None, "time", *MEASURES[:2] * 2],
        [],
    ]
    return [
        {
            "run_id": run_id,
            "list_id": rng.randrange(22),
            "started_at": PERIODS[0][0] + timedelta(hours=12 * rng.randrange(12)),
            "variable_names": rng.choice(variable_lists),
        }
        for run_id in range(60)
    ]


def _generate_body(rng):
    start = rng.choice(PERIODS[:3])[0]
    suffix = rng.choice(["", "", "", ":00", "Z", ":30+01:00", "-02:30"])
    times = [
        f"{start + timedelta(hours=offset):%Y-%m-%dT%H:%M}{suffix}"
        for offset in range(8)
    ]
    times[3] = rng.choice(
        [times[3], times[0]] * 20 + [None, "soon", "2026-02-30T00:00"]
    )
    dirty_values = [
        None,
        "12.5",
        "-3e1",
        "12,5",
        "NaN",
        "",
        " 1",
        "+1",
        "01",
        True,
        [1],
        {"a": 1},
    ]

    def sample_values(clean_values):
        return rng.choices(
            rng.choice([clean_values, clean_values * 4 + dirty_values]), k=len(times)
        )

    hourly = {"time": times}
    for name in rng.sample(
        MEASURES + ["cloud_cover", " Cloud Cover\t", "PRECIPITATION"], 8
    ):
        hourly[name] = sample_values([0, 1.5, -0.1, 29.25, 1e-7, 1e21])
    hourly["weather_code"] = rng.choices([3, 61.0, "45", "n/a", None], k=len(times))
    payload = {
        "latitude": rng.choice([54.0, "54.125", "unknown", None, 95]),
        "longitude": -0.125,
        **rng.choice([{}, {"elevation": 20}, {"elevation": "31.5"}]),
        "hourly": rng.choice([hourly] * 15 + [{"time": [], "cloud_cover": []}]),
    }
    text = json.dumps(payload, indent=rng.choice([None, 1]))
    malformed_json = [None, "", "<html>", text[:-3], text + "}", text.replace('"', "'")]
    schema_violations = [
        [payload],
        {"hourly": hourly},
        {**payload, "hourly": {"time": "[]"}},
        {**payload, "hourly": {**hourly, "snow": [1]}},
        {**payload, "hourly": {**hourly, "snow": None}},
        {**payload, "hourly": {**hourly, "weather_code": [2.5] * len(times)}},
    ]
    candidates = [
        text,
        rng.choice(malformed_json),
        json.dumps(rng.choice(schema_violations)),
    ]
    return rng.choices(candidates, weights=[85, 9, 6])[0]


def _generate_responses(rng, runs, locations):
    outcomes = [(200, None)] * 8 + [(429, "status 429"), (None, "timed out")]
    rows = []
    for run in runs:
        listed = [
            location for location in locations if location["list_id"] == run["list_id"]
        ]
        unlisted = [{"location_seq": 999, "name": "Stray"}] * (rng.random() < 0.2)
        for location in listed + unlisted:
            status, error = rng.choice(outcomes)
            row = {
                "run_id": run["run_id"],
                "location_seq": location["location_seq"],
                "location_name": rng.choice(
                    [location["name"]] * 3 + LOCATION_NAMES[:1]
                ),
                "fetched_at": run["started_at"]
                + timedelta(minutes=rng.choice([0, 0, 7, 15])),
                "http_status": status,
                "error": error,
                "body": _generate_body(rng),
            }
            rows += [row] * rng.choice([0, 2] + [1] * 8)
    rng.shuffle(rows)
    return rows


def _generate_backup_lines(rng, stored_rows):
    def format_field(value):
        if isinstance(value, datetime):
            return f"{value + timedelta(hours=1):%Y-%m-%d %H:%M:%S.%f}+01"
        return (
            "\\N"
            if value is None
            else str(value).replace("\\", "\\\\").replace("\t", "\\t")
        )

    def generate_line(row):
        corruptions = [
            {"id": 1},
            {"id": None},
            {"id": row["id"] + 1},
            {"time": None},
            {"location_name": OVERLONG_NAME},
            {"location_name": "Gone"},
            {"temperature_2m": "1#.?"},
            {"temperature_2m": 99.5},
            {"weather_code": 2.5},
            {"fetched_at": "2026-13-01 00:00:00+00"},
        ]
        row = row | rng.choice(corruptions + [{}] * 30)
        columns = [
            "id",
            "location_name",
            "latitude",
            "longitude",
            "elevation_m",
            "time",
        ]
        text = "\t".join(
            format_field(row[name]) for name in [*columns, *MEASURES, "fetched_at"]
        )
        return rng.choice([text] * 20 + [text[:20], text + "\t1"])

    def sample_lines(count):
        return [generate_line(row) for row in rng.choices(stored_rows[:400], k=count)]

    other_copy_line = COPY_LINE.replace("forecast", "forecast_aside")
    end_marker = "\\."
    files = {
        "a.sql": [
            "-- start",
            COPY_LINE,
            *sample_lines(200),
            end_marker,
            *sample_lines(5),
            COPY_LINE,
            *sample_lines(50),
            end_marker,
        ],
        "b.sql": [
            other_copy_line,
            *sample_lines(20),
            end_marker,
            COPY_LINE,
            *sample_lines(100),
        ],
        "c.sql": sample_lines(10),
    }
    return [
        {"file_name": name, "line": text}
        for name, lines in files.items()
        for text in lines
    ]
