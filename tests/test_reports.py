"""Hand-computed report edge cases that a naive Spark implementation would get wrong."""

from datetime import date

from pyspark.sql import functions as F

from hourcast.functions.numeric import round_half_up
from hourcast.functions.weather import ExtremeThresholds
from hourcast.plans import reports
from tests.builders import hours_after_start, frame, hour, collect_sorted_tuples, values


def stored(spark, *rows):
    return frame(spark, "weather_forecast", rows)


def build_temperature_rows(name, temps_by_hour):
    return [
        hour(name, hours, temperature_2m=value)
        for hours, value in temps_by_hour.items()
    ]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    df = spark.createDataFrame([(0.35 - 0.1,), (-0.25,), (1.15,), (1e300,)], "x double")
    assert values(df, round_half_up("x", 1)) == [(0.3,), (-0.3,), (1.2,), (1e300,)]


def test_windiest_hours_sorts_nulls_first_and_breaks_ties_by_name(spark):
    speeds = {"a": 10.0, "e": None, "d": 20.0, "c": 20.0, "b": float("nan")}
    df = stored(
        spark, *(hour(name, 0, wind_speed_10m=speed) for name, speed in speeds.items())
    )
    windiest = values(reports.windiest_hours(df, 4), "location_name", "wind_speed_kmh")
    assert windiest == [("b", None), ("e", None), ("c", 20.0), ("d", 20.0)]


def test_locations_are_ranked_by_unrounded_mean(spark):
    means = {"a": 10.04, "b": 10.04, "c": 10.01, "d": None}
    df = stored(
        spark, *(hour(name, 0, temperature_2m=mean) for name, mean in means.items())
    )
    ranks = values(
        reports.daily_temperature_rank(df), "location_name", "avg_temp", "temp_rank"
    )
    assert ranks == [("d", None, 1), ("a", 10.0, 2), ("b", 10.0, 2), ("c", 10.0, 4)]


def test_hourly_change_uses_previous_row_regardless_of_time_gap(spark):
    df = stored(
        spark, *build_temperature_rows("a", {0: 10.0, 1: None, 2: 14.0, 5000: 11.0})
    )
    changes = values(reports.largest_hourly_changes(df), "time", "temp_change_1h")
    assert changes == [(hours_after_start(1), None), (hours_after_start(5000), -3.0)]


def test_moving_average_uses_time_range_not_row_count(spark):
    df = stored(
        spark, *build_temperature_rows("a", {0: 10.0, 1: 12.0, 2: 14.0, 8: 20.0})
    )
    means = values(reports.moving_average(df).orderBy("time"), "moving_avg_temp")
    assert means == [(10.0,), (11.0,), (12.0,), (17.0,)]


def test_month_range_includes_start_and_excludes_end(spark):
    df = stored(
        spark, *(hour("a", hours, precipitation=1.0) for hours in (-1, 0, 719, 720))
    )
    assert values(reports.monthly_precipitation(df), "month", "wet_hours") == [
        (hours_after_start(0), 2)
    ]


def test_total_of_all_null_values_is_null(spark):
    summary_df = reports.location_summary(stored(spark, hour("a", 0), hour("a", 1)))
    assert values(summary_df, "total_hours", "total_precip_mm") == [(2, None)]


def test_daily_summary_uses_requested_timezone(spark):
    df = stored(spark, *(hour("a", hours, precipitation=1.0) for hours in range(24)))
    columns = ["forecast_day", "daily_precip_mm"]
    assert values(reports.daily_summary(df), *columns) == [(date(2026, 6, 1), 24.0)]
    assert values(reports.daily_summary(df, "Europe/London"), *columns) == [
        (date(2026, 6, 1), 23.0),
        (date(2026, 6, 2), 1.0),
    ]


def test_compares_only_shared_hours_and_swapping_locations_flips_sign(spark):
    df = stored(
        spark,
        *build_temperature_rows("a", {0: 10.0, 1: 30.0}),
        *build_temperature_rows("b", {0: 12.5})
    )
    for pair, expected_diff in [(("a", "b"), -2.5), (("b", "a"), 2.5)]:
        comparison_df = reports.compare_locations(df, pair)
        assert values(comparison_df, "time", "temp_diff_c") == [
            (hours_after_start(0), expected_diff)
        ]


def test_extreme_conditions_applies_thresholds_and_ignores_non_finite_values(spark):
    df = stored(
        spark,
        *build_temperature_rows(
            "a", {0: 19.9, 1: 20.0, 2: float("inf"), 3: float("nan")}
        )
    )
    extremes_df = reports.extreme_conditions(df, ExtremeThresholds(hot_c=20))
    flags = collect_sorted_tuples(
        extremes_df, "time", "is_hot", F.col("is_windy") | F.col("is_wet")
    )
    assert flags == [(hours_after_start(1), True, False)]
