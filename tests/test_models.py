"""Test fits against NumPy, and trained models against simple baselines on held-out data."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.models import (
    analogs,
    calibration,
    day_types,
    fits,
    profiles,
    weather_codes,
)
from hourcast.models.unusual_days import (
    NormalDays,
    compute_daily_departures,
    rank_anomalous_days,
)
from hourcast.sources.inputs import read_input
from hourcast.sql_text import load_sql
from tests.builders import (
    hours_after_start,
    frame,
    hour,
    collect_dicts,
    collect_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows, run_sql

PROFILES_SQL = """
    SELECT location_name, time::DATE AS day, list(temperature_2m ORDER BY time) AS curve
    FROM weather_forecast
    WHERE isfinite(temperature_2m) AND time = date_trunc('hour', time)
    GROUP BY ALL
    HAVING count(*) = 24
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql_as_pandas(query_name, data_dir):
    return run_sql(load_sql(query_name), data_dir).to_pandas()


def fit_least_squares(target, *predictors):
    design = np.column_stack([np.ones(len(target)), *predictors])
    coefficients = np.linalg.lstsq(design, target)[0]
    return coefficients, np.sqrt(np.mean((design @ coefficients - target) ** 2))


def test_daily_cycle_requires_enough_distinct_hours(spark):
    hours = {"few": range(11), "one": [0], "enough": range(12)}
    rows = [
        hour(location, n, temperature_2m=5.0)
        for location in hours
        for n in hours[location]
    ]
    fitted = fits.fit_daily_cycle(frame(spark, "weather_forecast", rows))
    assert values(fitted, "location_name", "level_c", "rmse_c") == [
        ("enough", 5.0, 0.0)
    ]


def test_lapse_rate_is_null_when_elevation_and_latitude_are_collinear(spark):
    rows = [
        hour(f"{n}", 0, temperature_2m=9.0, latitude=50.1 + n, elevation_m=n)
        for n in (0, 1)
    ]
    fitted = fits.fit_lapse_rate(frame(spark, "weather_forecast", rows))
    assert values(fitted, "readings", "c_per_km_up") == [(2, None)]


def test_profile_components_match_numpy(spark, sample_dir):
    curves = np.array(run_sql(PROFILES_SQL, sample_dir)["curve"].to_pylist())
    variances, vectors = np.linalg.eigh(np.cov(curves.T))
    actual = profiles.query_daily_profile_components(spark, sample_dir).toPandas()
    assert len(actual) == 72 and set(actual.profiles) == {len(curves)}
    for component, rows in actual.sort_values("hour_of_day").groupby("component"):
        vector = vectors[:, -component]
        assert list(rows.loading) == pytest.approx(
            vector * np.sign(max(vector, key=abs))
        )
        assert rows.variance_share.iloc[0] == pytest.approx(
            variances[-component] / variances.sum()
        )


@pytest.mark.parametrize("block_size", [16, 512])
def test_analog_days_are_earlier_and_within_tolerance(spark, sample_dir, block_size):
    table = run_sql(PROFILES_SQL, sample_dir).to_pydict()
    days = np.array(table["day"])
    curves = np.array(table["curve"])
    curves_by_key = dict(zip(zip(table["location_name"], days), curves))
    forecasts = read_input(spark, sample_dir, "weather_forecast")
    matches = values(
        analogs.find_approx_analog_days(forecasts, block_size=block_size), "*"
    )
    assert len(matches) == (days > days.min()).sum()
    num_within_tolerance = 0
    for location, day, analog_location, analog_day, distance in matches:
        curve = curves_by_key[location, day]
        assert analog_day < day
        assert distance == pytest.approx(
            np.linalg.norm(curve - curves_by_key[analog_location, analog_day])
        )
        num_within_tolerance += (
            distance <= 1.25 * np.linalg.norm(curves[days < day] - curve, axis=1).min()
        )
    assert num_within_tolerance >= 0.95 * len(matches)


def test_analog_search_falls_back_to_exact_when_audit_keeps_failing(spark, monkeypatch):
    monkeypatch.setattr(analogs, "MAX_BLOCK_SIZE", 16)
    curves = np.random.default_rng(0).normal(size=(2, 100, 24))
    rows = [
        hour(f"{location:02}", 24 * day + n, temperature_2m=value)
        for (day, location, n), value in np.ndenumerate(curves)
    ]
    forecasts = frame(spark, "weather_forecast", rows)
    matches = analogs.find_approx_analog_days(
        forecasts, tolerance=1.0, min_share=1.0, block_size=9
    )
    exact_distances = np.linalg.norm(curves[1][:, None] - curves[0], axis=2).min(axis=1)
    distances = [
        distance
        for _, distance in collect_sorted_tuples(matches, "location_name", "distance")
    ]
    assert distances == pytest.approx(exact_distances)


def test_handles_identical_and_incomplete_days(spark):
    rows = [
        hour("a", n, temperature_2m=float("nan") if n == 30 else 5.0) for n in range(72)
    ]
    forecasts = frame(
        spark, "weather_forecast", [*rows, hour("a", 30.5, temperature_2m=5.0)]
    )
    assert profiles.compute_daily_profile_components(forecasts).isEmpty()
    matches = values(
        analogs.find_approx_analog_days(forecasts),
        "forecast_day",
        "analog_day",
        "distance",
    )
    assert matches == [(hours_after_start(48).date(), hours_after_start(0).date(), 0.0)]


def split_examples(query_name, data_dir):
    examples = run_sql_as_pandas(query_name, data_dir).sort_values(
        ["location_name", "time", "fetched_at"]
    )
    train_mask = examples.time < calibration.TRAIN_BEFORE
    return examples[train_mask], examples[~train_mask].reset_index()


def to_sorted_pandas(predictions):
    return (
        predictions.orderBy("location_name", "time", "fetched_at").toArrow().to_pandas()
    )


def test_rain_brier_score_is_no_worse_than_frequency_baseline(
    spark, sample_dir, tmp_path
):
    training, holdout = split_examples("early_rain_forecasts", sample_dir)
    batches = read_input(spark, sample_dir, "forecast_batches")
    model_dir = str(tmp_path / "model")
    predictions = to_sorted_pandas(
        calibration.rain_probability_model(batches, model_dir)
    )
    assert list(predictions.final_wet) == list(holdout.final > 0)

    wet_rates = (training.final > 0).groupby(training.precipitation > 0).mean()
    baseline = (
        (predictions.forecast_wet.map(wet_rates) - predictions.final_wet) ** 2
    ).mean()
    assert (
        (predictions.wet_probability - predictions.final_wet) ** 2
    ).mean() <= baseline
    assert predictions.wet_probability.between(0, 1).all()
    loaded_model = calibration.RainChance.load(spark, model_dir)
    assert loaded_model.shares.after_wet == pytest.approx(wet_rates[True])


def build_revised_forecasts(spark, measure, final_fn, early_fn):
    """Build batches from `final_fn(hour)` and `early_fn(hour, value)`, keyed by lead in days."""
    rows = []
    for hours in range(2400):
        value = final_fn(hours)
        for lead_days, forecast in {0: value, **early_fn(hours, value)}.items():
            rows.append(
                hour(
                    "a",
                    hours,
                    fetched_at=hours_after_start(hours - 24 * lead_days),
                    **{measure: forecast},
                )
            )
    return frame(spark, "forecast_batches", rows)


@pytest.mark.parametrize("wave", [0.0, 2.0])
def test_fits_bias_per_long_lead_and_diurnal_term_only_if_present(
    spark, tmp_path, wave
):
    rng = random.Random(1)

    def make_early_forecasts(hours, value):
        shifted = value + wave * np.cos(hours * np.pi / 12)
        return {17: rng.gauss(shifted + 1, 0.5), 25: rng.gauss(shifted + 3, 0.5)}

    batches = build_revised_forecasts(
        spark, "temperature_2m", lambda _: rng.uniform(0, 20), make_early_forecasts
    )
    predictions = to_sorted_pandas(
        calibration.temperature_correction_model(
            batches, str(tmp_path), hours_after_start(1800)
        )
    )
    noise_mae = 0.5 * np.sqrt(2 / np.pi)
    assert (
        predictions.corrected_temp - predictions.final_temp
    ).abs().mean() <= 1.05 * noise_mae
    model = calibration.TemperatureCorrection.load(spark, str(tmp_path))
    assert model.biases == pytest.approx([1, 3], abs=0.05)
    assert model.wave == pytest.approx([wave, 0], abs=wave / 20)


def test_calibration_preserves_perfect_early_rain_forecasts(spark, tmp_path):
    def get_precipitation(hours):
        return float(hours % 3)

    batches = build_revised_forecasts(
        spark, "precipitation", get_precipitation, lambda _, mm: {2: mm, 30: mm}
    )
    predictions = to_sorted_pandas(
        calibration.rain_probability_model(
            batches, str(tmp_path), hours_after_start(1800)
        )
    )
    assert list(predictions.wet_probability) == list(
        predictions.final_wet.astype(float)
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (calibration.temperature_correction_model, "corrected_temp"),
        (calibration.rain_probability_model, "wet_probability"),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, model, prediction):
    def predict(outcome, cut_off):
        forecasts = [(0, -48, 1.0), (0, -1, 0.0), (24, -24, 1.0), (24, 23, outcome)]
        rows = [
            hour(
                "a",
                hours,
                fetched_at=hours_after_start(fetch_hour),
                temperature_2m=value,
                precipitation=value,
            )
            for hours, fetch_hour, value in forecasts
        ]
        model_dir = str(tmp_path / f"{outcome}-{cut_off}")
        predictions = model(
            frame(spark, "forecast_batches", rows),
            model_dir,
            hours_after_start(cut_off),
        )
        return predictions.select(prediction).toArrow()

    assert_same_rows(predict(0.0, cut_off=12), predict(9.0, cut_off=12))
    untrained = predict(0.0, cut_off=-1)[prediction].to_pylist()
    assert untrained == [1.0 if prediction == "corrected_temp" else 0.5] * 2


def test_predicts_most_frequent_code_when_features_are_uninformative(spark, tmp_path):
    rng, rows = random.Random(2), []
    for location in range(10):
        for hours in range(720):
            rain = rng.choice([0.0, 1.5])
            (code,) = rng.choices([61, 63, 65] if rain else [0, 1, 2], [40, 30, 30])
            noise = {
                name: rng.uniform(0, 60)
                for name in ("temperature_2m", "wind_speed_10m")
            }
            rows.append(
                hour(
                    f"{location}", hours, precipitation=rain, weather_code=code, **noise
                )
            )
    predictions = weather_codes.fit_predict_weather_codes(
        frame(spark, "weather_forecast", rows), str(tmp_path)
    )
    codes_by_rain_flag = predictions.select(
        F.col("weather_code") > 60, "predicted_code"
    ).distinct()
    assert set(values(codes_by_rain_flag, "*")) == {(False, 0), (True, 61)}


def best_kmeans_cost(points, num_clusters):
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            points, num_clusters, replace=False
        )
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == index].mean(axis=0) for index in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_day_type_clustering_is_comparable_to_reference_kmeans(
    spark, data_dir, tmp_path
):
    forecasts = read_input(spark, data_dir, "weather_forecast")
    days = day_types.cluster_weather_days(forecasts, str(tmp_path)).toPandas()
    model = json.loads((tmp_path / "day_types.json").read_text())
    features = days[model["features"]]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[days.day_type == index].mean(axis=0) for index in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == days.day_type).mean() >= 0.95
    assert ((points - centroids[days.day_type]) ** 2).sum() <= 1.25 * best_kmeans_cost(
        points, 6
    )
    assert np.array(model["centres"]) == pytest.approx(centroids, abs=0.1)

    relabelled = day_types.DayTypes.load(spark, str(tmp_path)).label(
        day_types.build_day_features(forecasts)
    )
    columns = ["location_name", "forecast_day", "day_type"]
    assert set(values(relabelled, *columns)) == set(
        days[columns].itertuples(index=False, name=None)
    )


@pytest.mark.parametrize("different_days", [1, 4, 6])
def test_day_type_clustering_handles_mostly_identical_days(
    spark, tmp_path, different_days
):
    constant_measures = dict(
        relative_humidity_2m=50.0, wind_speed_10m=0.1, precipitation=0.0
    )
    temperatures = [0.0] * 30 + [10.0**-n for n in range(1, different_days)]
    rows = [
        hour(f"{location}", n, temperature_2m=temperature, **constant_measures)
        for location, temperature in enumerate(temperatures)
        for n in range(12)
    ]
    days = day_types.cluster_weather_days(
        frame(spark, "weather_forecast", rows), str(tmp_path)
    )
    actual = collect_sorted_tuples(days.select("day_type").distinct(), "day_type")
    assert actual == [(index,) for index in range(different_days)]


def test_multivariate_outlier_ranks_as_most_anomalous(spark, tmp_path):
    rng = random.Random(4)
    temperatures = [rng.uniform(10, 20) for _ in range(80)]
    humidities = [130 - 4 * value + rng.gauss(0, 1) for value in temperatures]
    temperatures[17], humidities[17] = 18.0, 82.0
    rows = [
        hour(
            "a", 24 * day + n, temperature_2m=temperature, relative_humidity_2m=humidity
        )
        for day, (temperature, humidity) in enumerate(zip(temperatures, humidities))
        for n in range(12)
    ]
    forecasts = frame(spark, "weather_forecast", rows).withColumn(
        "precipitation", F.lit(float("inf"))
    )
    days = collect_dicts(
        rank_anomalous_days(forecasts, str(tmp_path)).orderBy("forecast_day")
    )

    departures = np.column_stack([temperatures, humidities])
    departures -= departures.mean(axis=0)
    precision = np.linalg.inv(np.cov(departures.T, ddof=0))
    expected_scores = np.sqrt((departures @ precision * departures).sum(axis=1))
    assert [day["score"] for day in days] == pytest.approx(expected_scores, abs=1e-5)
    assert days[17]["unusual_rank"] == 1
    rescored = NormalDays.load(spark, str(tmp_path)).score(
        compute_daily_departures(forecasts)
    )
    assert values(rescored.orderBy("forecast_day"), "score") == [
        (day["score"],) for day in days
    ]
