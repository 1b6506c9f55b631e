"""Calibration models for early forecasts, trained on past forecast revisions.

Both train on the hours before a cut-off, are saved to `model_dir`, and predict the later hours.
Each has a baseline of group means, plus a regression that is kept only if it significantly
outperforms the baseline.
"""

import math
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.arrays import dot, index_of, array_literal
from hourcast.functions.numeric import clamp, finite_or_null
from hourcast.functions.times import lead_days, utc_hour
from hourcast.models.saved import SavedModel
from hourcast.models.validation import has_significant_gain, split_for_validation
from hourcast.plans.revisions import VERSION_KEY, get_early_forecasts
from hourcast.session import checkpoint, new_scratch_path
from hourcast.sources.files import HadoopFileSystem
from hourcast.sources.inputs import read_input

TRAIN_BEFORE = datetime(2026, 7, 5, tzinfo=UTC)


def _feature_array(*features: Column) -> Column:
    return F.array(*(feature.cast("double") for feature in features))


def _harmonic_features() -> Column:
    angle = utc_hour("time") * (2 * math.pi / 24)
    return _feature_array(F.cos(angle), F.sin(angle))


def _rain_features() -> Column:
    is_wet = (F.col("precipitation") > 0).cast("int")
    amount = F.log1p(clamp(F.rint(F.col("precipitation") * 10), 0, 100))
    humidity = clamp(
        F.coalesce(F.rint(finite_or_null("relative_humidity_2m") / 5), F.lit(14)), 0, 20
    )
    lead = F.asinh(lead_days())
    return _feature_array(
        is_wet, amount, humidity, lead, is_wet * lead, is_wet * humidity
    )


def _aggregate_examples(
    examples: DataFrame, features: Column, *group_cols: Column, **agg_exprs: Column
) -> DataFrame:
    """Merge examples with equal features into weighted rows so duplicates add no training cost."""
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    return checkpoint(
        examples.groupBy(features.alias("terms"), *group_cols)
        .agg(F.count("*").alias("weight"), *aggregates)
        .withColumn("features", array_to_vector(F.col("terms")))
    )


@dataclass(frozen=True)
class TemperatureCorrection(SavedModel):
    """Bias correction: the mean error per lead time seen in training, plus a diurnal harmonic."""

    file_name = "temperature_correction.json"

    leads: list[int]
    biases: list[float]
    wave: list[float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "TemperatureCorrection":
        """Fit on `get_early_forecasts` output. The date range bounds the number of lead times."""
        error = F.col("temperature_2m") - F.col("final")
        biases = dict(sorted(examples.groupBy(lead_days()).agg(F.avg(error)).collect()))
        baseline = cls(list(biases), list(biases.values()), [0.0, 0.0])
        train_df, validation_df = split_for_validation(examples)
        residual = baseline.corrected() - F.col("final")
        weighted_df = _aggregate_examples(
            train_df, _harmonic_features(), label=F.avg(residual)
        )
        if weighted_df.filter("label != 0").count() < 3:
            return baseline
        model = LinearRegression(
            weightCol="weight", regParam=1e-4, solver="normal"
        ).fit(weighted_df)
        candidate = replace(baseline, wave=model.coefficients.toArray().tolist())
        gain = F.abs(residual) - F.abs(candidate.corrected() - F.col("final"))
        return candidate if has_significant_gain(validation_df, gain) else baseline

    def corrected(self) -> Column:
        """Return the forecast temperature minus its expected error. Unseen leads have zero bias."""
        lead_index = index_of(array_literal(self.leads, "int"), lead_days())
        bias = F.zeroifnull(F.get(array_literal(self.biases, "double"), lead_index))
        diurnal_bias = dot(array_literal(self.wave, "double"), _harmonic_features())
        return F.col("temperature_2m") - bias - diurnal_bias


@dataclass(frozen=True)
class WetHourRates(SavedModel):
    """The fraction of hours with a wet outcome, conditional on a dry or a wet forecast."""

    file_name = "wet_shares.json"

    after_dry: float
    after_wet: float

    def chance(self) -> Column:
        """Return the conditional probability of rain for each forecast."""
        return F.when(F.col("precipitation") > 0, self.after_wet).otherwise(
            self.after_dry
        )


@dataclass(frozen=True)
class RainChance:
    """Rain probability from a logistic `regression` on precipitation, humidity and lead time.

    Falls back to the baseline rates in `shares` if the regression does not outperform them.
    """

    shares: WetHourRates
    regression: LogisticRegressionModel | None = None

    @classmethod
    def fit(cls, examples: DataFrame) -> "RainChance":
        """Fit on `get_early_forecasts` output. A baseline rate with no examples defaults to 0.5."""
        label = (F.col("final") > 0).cast("double")
        wet_rates = dict(
            examples.groupBy(F.col("precipitation") > 0).agg(F.avg(label)).collect()
        )
        baseline = cls(
            WetHourRates(wet_rates.get(False, 0.5), wet_rates.get(True, 0.5))
        )
        train_df, validation_df = split_for_validation(examples)
        weighted_df = _aggregate_examples(
            train_df, _rain_features(), label.alias("label")
        )
        if weighted_df.isEmpty():
            return baseline
        regression = LogisticRegression(
            weightCol="weight", family="binomial", regParam=1e-4
        )
        candidate = replace(baseline, regression=regression.fit(weighted_df))
        gain = (baseline.shares.chance() - label) ** 2 - (
            F.col("wet_probability") - label
        ) ** 2
        return (
            candidate
            if has_significant_gain(candidate.predict(validation_df), gain)
            else baseline
        )

    def predict(self, forecasts: DataFrame) -> DataFrame:
        """Add a `wet_probability` column."""
        if self.regression is None:
            return forecasts.withColumn("wet_probability", self.shares.chance())
        features_df = forecasts.withColumn(
            "features", array_to_vector(_rain_features())
        )
        probability = vector_to_array(F.col("probability"))[1].alias("wet_probability")
        return self.regression.transform(features_df).select(
            *forecasts.columns, probability
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to `model_dir`. Fails if a model already exists there."""
        if self.regression is not None:
            self.regression.save(f"{model_dir}/regression")
        self.shares.save(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RainChance":
        """Load the model from `model_dir`."""
        path = f"{model_dir}/regression"
        regression = (
            LogisticRegressionModel.load(path)
            if HadoopFileSystem(spark).exists(path)
            else None
        )
        return cls(WetHourRates.load(spark, model_dir), regression)


def temperature_correction_model(
    batches: DataFrame, model_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit and save the model. Return early, final and corrected temperatures for holdout hours."""
    examples = checkpoint(
        get_early_forecasts(batches, "temperature_2m").drop("lead_days")
    )
    model = TemperatureCorrection.fit(examples.filter(F.col("time") < train_before))
    model.save(batches.sparkSession, model_dir)
    holdout_df = examples.filter(F.col("time") >= train_before)
    corrected = holdout_df.withColumn("corrected_temp", model.corrected())
    return corrected.withColumnsRenamed(
        {"temperature_2m": "forecast_temp", "final": "final_temp"}
    )


def rain_probability_model(
    batches: DataFrame, model_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit and save the model. Return holdout rain forecasts with outcomes and probabilities."""
    examples = checkpoint(
        get_early_forecasts(batches, "precipitation", "relative_humidity_2m")
    )
    model = RainChance.fit(examples.filter(F.col("time") < train_before))
    model.save(batches.sparkSession, model_dir)
    return model.predict(examples.filter(F.col("time") >= train_before)).select(
        *VERSION_KEY,
        (F.col("precipitation") > 0).alias("forecast_wet"),
        (F.col("final") > 0).alias("final_wet"),
        "wet_probability",
    )


def query_temperature_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a temperature correction on the hours before 5 July 2026 and apply it to the rest."""
    batches = read_input(spark, data_dir, "forecast_batches")
    return temperature_correction_model(batches, new_scratch_path(spark, "model"))


def query_rain_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rain probability model on the hours before 5 July 2026 and score the rest."""
    batches = read_input(spark, data_dir, "forecast_batches")
    return rain_probability_model(batches, new_scratch_path(spark, "model"))
