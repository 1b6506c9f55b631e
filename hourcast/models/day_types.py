"""Cluster days into weather types by temperature, humidity, wind and precipitation."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.arrays import index_of, squared_distance
from hourcast.functions.numeric import is_finite, round_float_noise
from hourcast.models.saved import SavedModel
from hourcast.plans.climate import get_finite_readings
from hourcast.schema import DAY_KEY
from hourcast.session import checkpoint, run_concurrently, new_scratch_path
from hourcast.sources.inputs import read_input

# Days with fewer hourly readings than this are dropped as unrepresentative.
MIN_HOURS = 12

# k-means can converge to a poor local optimum, so fit once per seed and keep the best model.
KMEANS_SEEDS = [1, 2, 3]


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return the squared distance from a row's `point` to each centroid."""
    return F.transform(
        F.lit(centroids), lambda centroid: squared_distance("point", centroid)
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = _squared_distances(centroids)
    return index_of(distances, F.array_min(distances))


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Fit centroids for `k` non-empty clusters, or fewer if there are too few distinct points."""
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=0.01) for seed in KMEANS_SEEDS
    ]
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    while True:
        # With many duplicate points, Spark can return too few centroids. Drop empty clusters and
        # add the point farthest from its nearest centroid as a new centroid.
        assigned_ids = sorted(
            row[0]
            for row in points.select(_nearest_centroid(centroids)).distinct().collect()
        )
        centroids = [centroids[index] for index in assigned_ids]
        if len(centroids) == k:
            return centroids
        distance_and_point = F.struct(
            F.array_min(_squared_distances(centroids)), "point"
        )
        distance, farthest_point = points.agg(F.max(distance_and_point)).first()[0]
        if distance == 0:
            return centroids
        centroids.append(farthest_point)


def build_day_features(forecasts: DataFrame) -> DataFrame:
    """Aggregate features per location-day from rows where all four measurements are finite."""
    return (
        get_finite_readings(forecasts)
        .filter(is_finite("relative_humidity_2m"))
        .filter(is_finite("wind_speed_10m") & is_finite("precipitation"))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("hours"),
            round_float_noise(F.avg("temperature_2m")).alias("avg_temp"),
            round_float_noise(F.avg("relative_humidity_2m")).alias("avg_humidity"),
            round_float_noise(F.avg("wind_speed_10m")).alias("avg_wind"),
            (F.count_if(F.col("precipitation") > 0) / F.count("*")).alias("wet_share"),
        )
        .filter(F.col("hours") >= MIN_HOURS)
        .drop("hours")
    )


@dataclass(frozen=True)
class DayTypes(SavedModel):
    """A k-means model: feature scaling parameters and centroids in the standardised space."""

    file_name = "day_types.json"

    features: list[str]
    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, days: DataFrame, num_clusters: int) -> "DayTypes | None":
        """Fit k-means on `build_day_features` output. Return None if `days` is empty."""
        features = [name for name in days.columns if name not in DAY_KEY]
        count, means, stddevs = days.agg(
            F.count("*"),
            F.array(*map(F.avg, features)),
            F.array(*map(F.stddev_pop, features)),
        ).first()
        if count == 0:
            return None
        scaler = cls(features, means, stddevs, centres=[])
        return replace(
            scaler, centres=_fit_centroids(scaler._with_point(days), num_clusters)
        )

    def label(self, days: DataFrame) -> DataFrame:
        """Add `day_type`, the index of the nearest centroid, to `build_day_features` output."""
        day_type = _nearest_centroid(self.centres).alias("day_type")
        return self._with_point(days).select(*days.columns, day_type)

    def _with_point(self, days: DataFrame) -> DataFrame:
        scaled = (
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.spreads)
        )
        return days.withColumn("point", F.array(*scaled))


def cluster_weather_days(
    forecasts: DataFrame, model_dir: str, num_clusters: int = 6
) -> DataFrame:
    """Fit and save `DayTypes`, and label all location-days."""
    days = checkpoint(build_day_features(forecasts))
    model = DayTypes.fit(days, num_clusters)
    if model is None:
        return days.withColumn("day_type", F.lit(None).cast("int"))
    model.save(forecasts.sparkSession, model_dir)
    return model.label(days)


def query_weather_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored location-day with one of six weather types."""
    forecasts = read_input(spark, data_dir, "weather_forecast")
    return cluster_weather_days(forecasts, new_scratch_path(spark, "model"))
