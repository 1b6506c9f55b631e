"""Test rain systems against a flood-fill reference and storm tracking against known paths."""

from collections import defaultdict

import pytest

from hourcast.functions.times import HOUR
from hourcast.plans.systems import query_rain_systems, track_storms
from tests.brute_force import label_components
from tests.builders import frame, hour, collect_dicts, values
from tests.comparison import run_sql

WET_ROWS_SQL = """
    SELECT date_trunc('hour', time), floor(latitude * 4)::INTEGER, floor(longitude * 4)::INTEGER,
           location_name, precipitation
    FROM weather_forecast
    WHERE isfinite(precipitation) AND precipitation > 0
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
"""


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_rain_systems_match_flood_fill(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = [tuple(row.values()) for row in run_sql(WET_ROWS_SQL, data_dir).to_pylist()]
    wet_cells = {row[:3] for row in rows}
    component_by_cell = label_components(
        ((time, y, x), neighbour)
        for time, y, x in wet_cells
        for neighbour in [
            (time, y, x),
            (time + HOUR, y, x),
            (time, y + 1, x),
            (time, y, x + 1),
        ]
        if neighbour in wet_cells
    )
    systems = defaultdict(list)
    for row in rows:
        systems[component_by_cell[row[:3]]].append(row)
    expected = [
        (
            *first_cell,
            max(row[0] for row in members),
            len({row[:3] for row in members}),
            len({row[3] for row in members}),
            max(row[4] for row in members),
        )
        for first_cell, members in systems.items()
    ]
    assert sorted(values(query_rain_systems(spark, data_dir), "*")) == sorted(expected)


def test_track_storms_matches_known_paths_and_excludes_non_storms(spark):
    def build_storm_row(name, hours, latitude, longitude, **overrides):
        weather = dict(precipitation=2.0, wind_speed_10m=60.0, surface_pressure=990.0)
        position = dict(latitude=latitude, longitude=longitude, elevation_m=0.0)
        return hour(name, hours, **(weather | position | overrides))

    eastbound = [build_storm_row(f"coast {n}", n, 0.0, 0.5 * n - 1) for n in range(40)]
    northbound = [
        build_storm_row(f"inland {n}", n, 50.0 + 0.25 * n, 0.0) for n in range(3)
    ]
    non_storm_rows = [
        build_storm_row(
            "hilltop", 0, 20.0, 20.0, elevation_m=1000.0, surface_pressure=900.0
        ),
        build_storm_row("broken barometer", 0, 30.0, 30.0, surface_pressure=99.0),
        build_storm_row("unknown wind", 0, 40.0, 40.0, wind_speed_10m=float("nan")),
        build_storm_row("nowhere", 0, None, 0.0),
    ]
    forecast_df = frame(
        spark, "weather_forecast", eastbound + northbound + non_storm_rows
    )
    tracks = defaultdict(list)
    for point in collect_dicts(
        track_storms(forecast_df).orderBy("storm_id", "storm_hour")
    ):
        tracks[point["storm_id"]].append((point["speed_kmh"], point["heading_deg"]))
    assert list(tracks.values()) == [
        [(None, None)] + [(55.597, 90.0)] * 39,
        [(None, None)] + [(27.799, 0.0)] * 2,
    ]
