"""Principal component analysis (PCA) of daily temperature profiles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.times import HOURS_PER_DAY
from hourcast.plans.curves import build_daily_profiles
from hourcast.session import checkpoint
from hourcast.sources.inputs import read_input


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA result: unit `vectors` as rows, explained variance ratios and the count of `profiles`."""

    vectors: np.ndarray
    variance_shares: np.ndarray
    profiles: int


def compute_principal_components(
    profiles: DataFrame, num_components: int
) -> PrincipalComponents:
    """Compute the leading principal components of the output of `build_daily_profiles`.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Returns no
    components unless at least two profiles differ.
    """
    profile_count, has_variance = profiles.agg(
        F.count("*"), F.min("curve") < F.max("curve")
    ).first()
    if not has_variance:
        return PrincipalComponents(
            np.empty((0, HOURS_PER_DAY)), np.empty(0), profile_count
        )
    curves = profiles.select(array_to_vector(F.col("curve")).alias("curve"))
    model = PCA(k=num_components, inputCol="curve").fit(curves)
    vectors = model.pc.toArray().T
    top_loadings = vectors[
        np.arange(num_components), np.abs(vectors).round(12).argmax(axis=1)
    ]
    return PrincipalComponents(
        vectors * np.sign(top_loadings)[:, None],
        model.explainedVariance.toArray(),
        profile_count,
    )


def compute_daily_profile_components(
    forecasts: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return the principal components of complete daily profiles, with one `loading` per hour."""
    pca_result = compute_principal_components(
        checkpoint(build_daily_profiles(forecasts).select("curve")), num_components
    )
    component, hour = np.indices(pca_result.vectors.shape, np.int32).reshape(2, -1)
    loadings = {
        "component": component + 1,
        "hour_of_day": hour,
        "loading": pca_result.vectors[component, hour],
        "variance_share": pca_result.variance_shares[component],
        "profiles": np.full(len(hour), pca_result.profiles),
    }
    return forecasts.sparkSession.createDataFrame(pa.table(loadings))


def query_daily_profile_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the stored daily temperature profiles."""
    return compute_daily_profile_components(
        read_input(spark, data_dir, "weather_forecast")
    )
