"""Test queries against small hand-computed examples covering ties, boundaries and missing values."""

import math
from datetime import date

import pytest

from hourcast.catalogue import discover_queries
from tests.builders import (
    hours_after_start,
    body,
    hour,
    response,
    collect_sorted_tuples,
    values,
    write_input,
)

QUERIES = discover_queries()
NAN = float("nan")
JULY_OFFSET_HOURS = 30 * 24

# A tenth of a degree along a meridian or the equator, in kilometres.
TENTH_DEGREE_KM = 11.119


def june_date(day):
    return date(2026, 6, day)


def build_hourly_rows(measure, values_by_hour, name="a", **extra_fields):
    return [
        hour(name, hours, **{measure: value}, **extra_fields)
        for hours, value in values_by_hour.items()
    ]


def fetches(measure, hours, versions):
    return [
        hour("a", hours, fetched_at=hours_after_start(fetch_hour), **{measure: value})
        for fetch_hour, value in versions
    ]


def site(name, latitude, longitude=0.0, list_id=1):
    return {
        "list_id": list_id,
        "name": name,
        "latitude": latitude,
        "longitude": longitude,
    }


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, forecasts=(), **tables):
        for table, rows in {"weather_forecast": forecasts, **tables}.items():
            write_input(tmp_path, table, rows)
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_latest_conditions_breaks_ties_by_name_and_skips_null_codes(query):
    tied_rows = [hour(f"p{n:02}", 5, weather_code=61) for n in range(20)]
    rows = [
        *tied_rows,
        hour("Z", 5, weather_code=80),
        hour("q", 9),
        hour("q", 6, weather_code=48),
    ]
    rows[-1]["temperature_2m"] = NAN
    result = query("latest_conditions", rows)
    assert values(result, "location_name", "weather_condition", "temperature_2m") == [
        ("q", "Depositing rime fog", None),
        ("Z", "Other", None),
        *((f"p{n:02}", "Slight rain", None) for n in range(18)),
    ]


def test_extra_variables_keeps_nulls_and_first_of_colliding_names(query):
    payload = body([0, "soon"], **{" Snow Depth": ["2", "n/a"], "snow_depth": [8, 9]})
    responses = [response(1, 1, "a", payload)] * 2 + [
        response(1, 2, "b", body(haze=[1]))
    ]
    result = query("extra_variables", forecast_responses=responses)
    assert collect_sorted_tuples(
        result, "variable_name", "hour_index", "time", "value"
    ) == [
        ("snow_depth", 0, hours_after_start(0), 2.0),
        ("snow_depth", 1, None, None),
    ]


def test_local_days_start_at_london_midnight_and_handle_dst(query):
    forecasts = build_hourly_rows(
        "temperature_2m", {-64 * 24: NAN, 21: 1.0, 22: 1.5, 23: 7.0}
    )
    result = query("daily_summary_local_time", forecasts)
    assert collect_sorted_tuples(
        result, "local_day", "hours_in_day", "stored_hours", "daily_avg_temp"
    ) == [
        (date(2026, 3, 29), 23, 1, None),
        (june_date(1), 24, 2, 1.3),
        (june_date(2), 24, 1, 7.0),
    ]


def test_precipitation_trend_ranks_ties_equally_and_has_null_change_after_missing_month(
    query,
):
    forecasts = build_hourly_rows(
        "precipitation", {0: 1.0, 1: 0.0, JULY_OFFSET_HOURS: 0.25, 2208: 1.0, 2209: NAN}
    )
    forecasts += build_hourly_rows("precipitation", {0: 0.5}, "b") + build_hourly_rows(
        "precipitation", {0: -1.0}, "c"
    )
    result = query("monthly_precipitation_trend", forecasts).orderBy(
        "location_name", "month"
    )
    assert values(result, "mm_per_day", "change_mm_per_day", "wet_rank") == [
        (12.0, None, 1),
        (6.0, -6.0, 1),
        (24.0, None, 1),
        (12.0, None, 1),
        (-24.0, None, 3),
    ]


def test_daily_conditions_breaks_ties_by_highest_code(query):
    forecasts = build_hourly_rows(
        "weather_code", {0: 3, 1: None, 2: 3, 3: 61, 23: 61, 24: 99}
    )
    assert values(
        query("daily_conditions", forecasts).orderBy("forecast_day"), "*"
    ) == [
        ("a", june_date(1), 4, 61, "Slight rain", 2, 1),
        ("a", june_date(2), 1, 99, "Other", 1, 0),
    ]


def test_heatwave_requires_three_consecutive_days_of_at_least_28_degrees(query):
    temps_by_hour = {0: 28.0, 24: 30.0, 25: 12.0, 48: 30.0, 49: 15.0}
    temps_by_hour |= {72: NAN, 96: 35.0, 120: 35.0, 144: 27.9}
    result = query("heatwaves", build_hourly_rows("temperature_2m", temps_by_hour))
    assert values(result, "*") == [
        ("a", june_date(1), june_date(3), 3, 30.0, hours_after_start(24), 28.0)
    ]


def test_degree_days_average_heating_and_cooling_separately_and_accumulate_across_gaps(
    query,
):
    forecasts = build_hourly_rows(
        "temperature_2m", {0: 11.5, 1: 25.0, 2: NAN, 48: 15.5, 49: 14.5}
    )
    assert values(query("degree_days", forecasts).orderBy("forecast_day"), "*") == [
        ("a", june_date(1), 2.0, 1.5, 2.0, 1.5),
        ("a", june_date(3), 0.5, 0.0, 2.5, 1.5),
    ]


def test_wind_sectors_and_speed_classes_include_lower_bound(query):
    winds = [
        (337.5, 0.0),
        (360.0, 20.0),
        (22.4, 40.0),
        (22.5, 19.9),
        (360.1, 5.0),
        (0.0, -1.0),
    ]
    forecasts = [
        hour("a", hours, wind_direction_10m=direction, wind_speed_10m=speed)
        for hours, (direction, speed) in enumerate(winds)
    ]
    assert values(query("wind_rose", forecasts).orderBy("sector"), "*") == [
        ("a", "N", 3, 1, 1, 1, 20.0, 0.75),
        ("a", "NE", 1, 1, 0, 0, 19.9, 0.25),
    ]


def test_location_records_breaks_ties_by_earliest_hour(query):
    forecasts = build_hourly_rows(
        "temperature_2m", {0: 1.0, 1: 9.0, 2: 9.0, 3: NAN, 4: 1.0, 5: 1.0, 6: 1.0}
    )
    result = collect_sorted_tuples(
        query("location_records", forecasts), "kind", "place", "time"
    )
    expected = {"coldest": [0, 4, 5, 6, 1], "hottest": [1, 2, 0, 4, 5]}
    assert result == [
        (kind, rank, hours_after_start(h))
        for kind in expected
        for rank, h in enumerate(expected[kind], 1)
    ]


def test_area_rollup_floors_coordinates_and_counts_distinct_locations(query):
    forecasts = build_hourly_rows(
        "temperature_2m", {0: 2.0, 24: NAN}, latitude=-0.5, longitude=180.0
    )
    forecasts += build_hourly_rows(
        "temperature_2m", {0: 50.0}, "off", latitude=90.5, longitude=0.0
    )
    result = query("area_rollup", forecasts).orderBy("level", "forecast_day")
    assert values(
        result, "level", "lat_cell", "locations", "total_hours", "avg_temp_c"
    ) == [
        ("all", None, 1, 2, 2.0),
        ("cell", -1, 1, 2, 2.0),
        ("cell_day", -1, 1, 1, 2.0),
        ("cell_day", -1, 1, 1, None),
        ("day", None, 1, 1, 2.0),
        ("day", None, 1, 1, None),
    ]


def test_coverage_gaps_counts_whole_hours_excluding_endpoints(query):
    result = query(
        "coverage_gaps", [hour("a", hours) for hours in (0, 1, 1.5, 2.25, 3, 6)]
    )
    assert collect_sorted_tuples(result, "time_before", "missing_hours") == [
        (hours_after_start(1.5), 1),
        (hours_after_start(3), 2),
    ]


def test_fill_hourly_gaps_only_interpolates_gaps_up_to_six_hours(query):
    forecasts = build_hourly_rows(
        "temperature_2m", {0.5: 0.0, 3: NAN, 6.5: 12.0, 13: 1.0}
    )
    result = query("fill_hourly_gaps", forecasts).orderBy("time")
    assert values(result, "temperature_2m", "origin") == [
        *(
            (temperature, "interpolated")
            for temperature in (1.0, 3.0, 5.0, 7.0, 9.0, 11.0)
        ),
        *[(None, "missing")] * 6,
        (1.0, "stored"),
    ]


def test_fill_hourly_gaps_emits_one_row_per_hour_for_multi_year_gap(query):
    result = query(
        "fill_hourly_gaps", build_hourly_rows("temperature_2m", {0: 1.0, 25_000: 2.0})
    )
    assert collect_sorted_tuples(result, "time") == [
        (hours_after_start(hours),) for hours in range(25_001)
    ]


def test_wet_spell_spans_midnight_but_ends_at_gap_or_missing_value(query):
    forecasts = build_hourly_rows(
        "precipitation", {23: 2.0, 24: 2.0, 25.5: 1.0, 26: NAN, 26.5: 3.0, 27: 0.0}
    )
    assert values(query("wet_spells", forecasts).orderBy("start_time"), "*") == [
        (
            "a",
            hours_after_start(23),
            hours_after_start(24),
            2,
            4.0,
            2.0,
            hours_after_start(23),
        ),
        (
            "a",
            hours_after_start(25.5),
            hours_after_start(25.5),
            1,
            1.0,
            1.0,
            hours_after_start(25.5),
        ),
        (
            "a",
            hours_after_start(26.5),
            hours_after_start(26.5),
            1,
            3.0,
            3.0,
            hours_after_start(26.5),
        ),
    ]


def test_rolling_rain_window_excludes_start_and_extends_into_previous_month(query):
    forecasts = build_hourly_rows(
        "precipitation",
        {0: 5.0, 24: 5.0, JULY_OFFSET_HOURS - 1: 4.0, JULY_OFFSET_HOURS: -1.0},
    )
    assert values(query("peak_24h_rain", forecasts).orderBy("month"), "*") == [
        ("a", june_date(1), hours_after_start(0), 5.0, 1),
        ("a", date(2026, 7, 1), hours_after_start(JULY_OFFSET_HOURS), 3.0, 2),
    ]


def test_pressure_fall_threshold_is_inclusive_with_twelve_hour_lookahead(query):
    forecasts = build_hourly_rows("surface_pressure", {0: 1003.1, 3: 1000.1, 6: 997.2})
    forecasts += build_hourly_rows("precipitation", {4: 0.0, 15: 2.0, 16: 9.0})
    result = values(query("rain_after_pressure_falls", forecasts), "*")
    assert result == [
        ("a", hours_after_start(3), 3.0, 3, 2.0, None, hours_after_start(15))
    ]


def test_anomaly_is_flagged_at_exactly_three_standard_deviations(query):
    temps_by_hour = {0: 9.0, 24: 9.0, 48: 10.0, 72: 11.0, 96: 11.0, 168: 7.0}
    flat_baseline_temps = dict.fromkeys(temps_by_hour, 10.0) | {168: 50.0}
    forecasts = build_hourly_rows("temperature_2m", temps_by_hour) + build_hourly_rows(
        "temperature_2m", flat_baseline_temps, "b"
    )
    (anomaly,) = values(query("temperature_anomalies", forecasts), "*")
    assert anomaly[:4] == ("a", hours_after_start(168), 7.0, 5) and anomaly[
        4:
    ] == pytest.approx((10, 1, -3))


def test_smoothing_restarts_after_gap_over_six_hours(query):
    forecasts = build_hourly_rows(
        "temperature_2m", {0: 4.0, 6: 8.0, 7: 1.0, 10: NAN, 13.5: 20.0}
    )
    result = query("smoothed_temperature", forecasts).orderBy("time")
    expected = [(4.0, True), (5.0, False), (4.0, False), (20.0, True)]
    assert values(result, "smoothed_temp", "restarted") == expected


def test_forecast_as_of_includes_fetch_at_cutoff_even_if_value_is_null(query):
    cutoff = JULY_OFFSET_HOURS + 60
    versions = [(cutoff - 5, 1.0), (cutoff, None), (cutoff, 2.0), (cutoff + 1, 3.0)]
    result = query(
        "forecast_as_of", forecast_batches=fetches("temperature_2m", 900, versions)
    )
    assert values(result, "fetched_at", "temperature_2m", "versions") == [
        (hours_after_start(cutoff), None, 2)
    ]


def test_reverting_to_earlier_values_creates_new_revision(query):
    batches = fetches(
        "temperature_2m", 9, [(4, 1.0), (1, 1.0), (2, None), (3, NAN), (3, 8.0)]
    )
    result = query("forecast_revision_history", forecast_batches=batches)
    assert collect_sorted_tuples(
        result, "revision", "valid_from", "valid_to", "fetches"
    ) == [
        (1, hours_after_start(1), hours_after_start(2), 1),
        (2, hours_after_start(2), hours_after_start(4), 2),
        (3, hours_after_start(4), None, 1),
    ]


def test_drift_floors_lead_days_and_requires_final_lead_time_under_one_day(query):
    batches = fetches(
        "temperature_2m", 50, [(26, 13.0), (3, 9.0), (51, 8.0), (52, 10.0)]
    )
    batches += fetches("temperature_2m", 99, [(0, 50.0), (75, 0.0)])
    result = query("forecast_drift_by_lead", forecast_batches=batches).orderBy(
        "lead_days"
    )
    assert values(result, "*") == [
        ("a", -1, 1, -2.0, 2.0, 2.0),
        ("a", 1, 2, 1.0, 2.0, math.sqrt(5)),
    ]


def test_rain_skill_score_is_null_when_all_forecasts_are_dry(query):
    batches = fetches("precipitation", 50, [(20, 0.1), (21, 0.0), (49, 2.0), (50, NAN)])
    batches += fetches("precipitation", 51, [(0, 0.0), (20, 1.0), (49, 0.0)])
    result = query("rain_forecast_skill", forecast_batches=batches).orderBy("lead_days")
    assert values(result, "*") == [(1, 1, 1, 1, 0, 1 / 3), (2, 0, 0, 0, 1, None)]


def test_location_list_audit_distinguishes_five_issue_types(query):
    locations = [site("a", 90.0), site("a", NAN), site(" A", 1.0)]
    locations += [site(" ", 1.0), site(" ", 2.0, list_id=2)]
    result = query("location_list_audit", forecast_locations=locations).orderBy(
        "location_seq"
    )
    assert values(result, *result.columns[3:]) == [
        (False, False, False, False, True),
        (False, True, True, False, True),
        (False, False, False, False, True),
        (True, False, False, True, False),
        (True, False, False, True, False),
    ]


def test_location_is_stale_only_after_more_than_one_day(query):
    fetch_hours = {"a": 24, "b": 23.5, "c": None, "e": 48}
    forecasts = [
        hour(name, 0, fetched_at=hours_after_start(fetch_hour))
        for name, fetch_hour in fetch_hours.items()
    ]
    result = query(
        "location_freshness",
        forecasts,
        forecast_locations=[site(n, 1.0) for n in "abcd"],
    )
    statuses = [
        status for _, status in collect_sorted_tuples(result, "location_name", "status")
    ]
    assert statuses == ["fresh", "stale", "stale", "never_loaded", "unlisted"]


def test_request_deduplication_ignores_location_name_and_variable_order(query):
    run_specs = [
        (1, ["x", "y"]),
        (1, ["y", None, "x", "x"]),
        (1, ["X", "y"]),
        (9, ["x"]),
    ]
    runs = [
        dict(list_id=list_id, started_at=hours_after_start(23), variable_names=names)
        for list_id, names in run_specs
    ]
    locations = [site("a", 1.0), site("b", 1.0)]
    result = query("daily_call_quota", forecast_runs=runs, forecast_locations=locations)
    assert values(result, "*") == [(june_date(1), 3, 6, 2, 4, 0.0006)]


def test_variable_drift_counts_usable_responses_by_normalised_name(query):
    runs = [
        dict(
            list_id=1,
            started_at=hours_after_start(0),
            variable_names=["Snow", "haze", None, "time"],
        )
    ]
    payloads = [body([], snow=[], haze=[]), body([], SNOW=[], dust=[]), body(fog=[])]
    responses = [response(1, seq, "a", payload) for seq, payload in enumerate(payloads)]
    result = query("variable_drift", forecast_runs=runs, forecast_responses=responses)
    assert values(result.orderBy("variable_name"), "*") == [
        (1, "dust", False, 2, 1, "unexpected"),
        (1, "haze", True, 2, 1, "missing"),
        (1, "snow", True, 2, 2, "none"),
    ]


def test_grid_offsets_parses_numeric_strings_and_drops_out_of_range_coordinates(query):
    responses = [
        response(run_id, 1, "x", body(latitude=latitude))
        for run_id, latitude in enumerate([50, "50", 91])
    ]
    locations = [site("a", 50.1, -1.25)]
    result = query(
        "grid_offsets", forecast_locations=locations, forecast_responses=responses
    )
    assert values(result, "*") == [(1, 50.0, -1.25, "a", 2, TENTH_DEGREE_KM)]


def test_temperature_grid_weights_by_inverse_squared_distance_with_one_km_minimum(
    query,
):
    forecasts = build_hourly_rows(
        "temperature_2m", {0: 9.0, 1: 11.0}
    ) + build_hourly_rows("temperature_2m", {0: 20.0}, "b")
    locations = [site("a", 0.0), site("b", 0.1), site("without values", 0.0)]
    result = query("daily_temperature_grid", forecasts, forecast_locations=locations)
    weight = TENTH_DEGREE_KM**-2
    meridian_df = result.filter("longitude = 0 AND latitude <= 0").orderBy("latitude")
    expected = [(1, 10.0), (2, pytest.approx((10 + 20 * weight) / (1 + weight)))]
    assert values(meridian_df, "sites", "temp_c") == expected and result.count() == 5


def test_grid_hole_fill_uses_all_previously_filled_neighbours_for_four_rounds(query):
    forecasts = build_hourly_rows(
        "temperature_2m", {0: 2.0}, latitude=0.1, longitude=-0.1
    )
    forecasts += build_hourly_rows(
        "temperature_2m", {0: 6.0}, "b", latitude=0.0, longitude=0.25
    )
    result = query("grid_hole_fill", forecasts).filter("lon_cell = 0 AND lat_cell >= 0")
    expected = [(0, 1, 4.0), (1, 2, 4.0), (2, 3, 4.0), (3, 4, 4.0)]
    assert collect_sorted_tuples(result, "lat_cell", "fill_round", "temp_c") == expected


def test_nearest_locations_crosses_antimeridian_and_breaks_ties_by_name(query):
    locations = [
        site("a", 95.0),
        site("a", 0.0, 180.0),
        site("a", 5.0),
        site("twin", 0.0, 180.0),
    ]
    locations += [
        site("west", 0.0, 179.9),
        site("east", 0.0, -179.9),
        site("North", 0.1, 180.0),
    ]
    result = query("nearest_locations", forecast_locations=locations).filter(
        "location_name = 'a'"
    )
    expected = [
        (1, "twin", 0.0),
        (2, "North", TENTH_DEGREE_KM),
        (3, "east", TENTH_DEGREE_KM),
    ]
    assert (
        collect_sorted_tuples(result, "place", "neighbour_name", "distance_km")
        == expected
    )


def test_clusters_link_locations_transitively_within_ten_km_inclusive(query):
    offsets_km = {"c": 0, "b": 10, "d": 20, "a": 30.001}
    locations = [site(name, math.degrees(km / 6371)) for name, km in offsets_km.items()]
    result = query("location_clusters", forecast_locations=locations).orderBy(
        "location_name"
    )
    assert values(result, "*") == [
        ("a", "a", 1),
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
    ]


def test_largest_neighbour_temperature_gap_keeps_sign_and_breaks_ties_by_earliest_hour(
    query,
):
    forecasts = build_hourly_rows("temperature_2m", {0: 1.0, 1: 7.0, 2: NAN, 24: 7.0})
    forecasts += build_hourly_rows(
        "temperature_2m", {0: 4.0, 1: 4.0, 2: 4.0, 3: 4.0, 24: 4.0}, "b"
    )
    locations = [site("b", 0.0), site("a", 0.1)]
    result = query(
        "neighbour_temperature_gaps", forecasts, forecast_locations=locations
    )
    assert values(result, "*") == [
        ("a", "b", TENTH_DEGREE_KM, 3, 1.0, -3.0, hours_after_start(0))
    ]


def test_outlier_is_over_eight_degrees_from_median_of_at_least_three_neighbours(query):
    temps_by_hour = {
        0: [19.1, 10, 10, 12, 12],
        1: [19, 10, 10, 12, 12],
        2: [50, 10, 10, NAN, None],
    }
    forecasts = [
        hour(name, hours, temperature_2m=temperature)
        for hours, temperatures in temps_by_hour.items()
        for name, temperature in zip("abcde", temperatures)
    ]
    locations = [site(name, index / 100) for index, name in enumerate("abcde")]
    result = query("neighbour_outliers", forecasts, forecast_locations=locations)
    assert values(result, "*") == [("a", hours_after_start(0), 19.1, 4, 11.0, 8.1)]


def test_constraints_allow_100_character_names_and_count_duplicate_keys_once(query):
    batches = [
        hour(name, 0, run_id=1) for name in ("a", "a", "a", "", "\N{CYCLONE}" * 100)
    ]
    batches += [
        hour(None, 0, run_id=2),
        hour(None, 0, run_id=2),
        hour("x" * 101, None, run_id=2),
    ]
    result = query(
        "check_constraints", [hour("a", 0)], forecast_batches=batches
    ).orderBy("run_id")
    assert values(result, "*") == [
        (1, 5, 0, 0, 0, 1, 1, True),
        (2, 3, 2, 1, 1, 0, 0, False),
    ]


DUPLICATE_NULL_KEY_ROWS = [
    hour("", None, run_id=1, temperature_2m=NAN),
    hour("", None, run_id=1, temperature_2m=1.0),
    hour("", 0, run_id=1, temperature_2m=1.0),
]


def test_null_audit_counts_after_deduplication(query):
    result = query("null_audit", forecast_batches=DUPLICATE_NULL_KEY_ROWS)
    filtered_df = result.filter(
        "column_name IN ('location_name', 'time', 'temperature_2m')"
    )
    expected = [("temperature_2m", 1, 2), ("time", 1, 2)]
    assert (
        collect_sorted_tuples(filtered_df, "column_name", "null_count", "batch_rows")
        == expected
    )


def test_duplicate_count_treats_null_keys_as_equal(query):
    result = query("duplicate_count", forecast_batches=DUPLICATE_NULL_KEY_ROWS)
    assert values(result, "*") == [(1, 3, 2, 1)]


def test_plausibility_bounds_are_inclusive_and_optional(query):
    batches = build_hourly_rows(
        "precipitation", {0: 0.0, 1: -0.1, 2: 1e9, 3: float("-inf")}, run_id=1
    )
    batches += build_hourly_rows("weather_code", {None: 100}, run_id=1)
    bounds = [
        dict(variable_name="precipitation", min_value=0.0),
        dict(variable_name="weather_code", min_value=0.0, max_value=99.0),
    ]
    result = query(
        "implausible_values", forecast_batches=batches, hourly_variables=bounds
    )
    assert collect_sorted_tuples(result, "row_id", "value", "side") == [
        (2, -0.1, "low"),
        (5, 100.0, "high"),
    ]


def test_load_change_counts_compares_each_run_with_previous_state(query):
    forecasts = [
        hour(
            "a",
            0,
            temperature_2m=1.0,
            precipitation=1.0,
            fetched_at=hours_after_start(5),
        )
    ]
    batches = [
        hour("a", 0, run_id=3, temperature_2m=NAN, fetched_at=hours_after_start(4)),
        hour("a", 0, run_id=1, fetched_at=hours_after_start(4)),
        hour("b", 0, run_id=1),
        hour("a", 0, run_id=2, temperature_2m=9.0),
        hour("a", None, run_id=2),
    ]
    result = query("load_change_counts", forecasts, forecast_batches=batches).orderBy(
        "run_id"
    )
    assert values(result, "*") == [(1, 1, 1, 0, 1, 2), (3, 0, 0, 1, 0, 0)]
