"""Weather code prediction from the other measures.

Predicts the most frequent code, except where a decision tree is significantly more accurate.
"""

from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.numeric import clamp, finite_or_null
from hourcast.functions.times import calendar_day
from hourcast.models.saved import SavedModel
from hourcast.models.validation import (
    find_groups_with_significant_gain,
    split_for_validation,
)
from hourcast.schema import KEY
from hourcast.session import checkpoint, new_scratch_path
from hourcast.sources.files import HadoopFileSystem
from hourcast.sources.inputs import read_input

# Features are binned by rounding up, so trace precipitation does not fall into the dry bin.
BIN_WIDTHS = {
    "temperature_2m": 1.0,
    "relative_humidity_2m": 2.0,
    "precipitation": 0.1,
    "wind_speed_10m": 10.0,
    "wind_direction_10m": 90.0,
    "surface_pressure": 10.0,
}
_BINNED_FEATURES = {f"{measure}_steps": measure for measure in BIN_WIDTHS}

# Far outside the range of real values, so the tree can split missing values into their own branch.
_MAX_BIN_INDEX = 1e6

# Minimum leaf size, as a row count and as a fraction of the training rows. The smaller applies.
MIN_LEAF_ROWS, MIN_LEAF_SHARE = 20, 0.01

# Labelled rows on these days of the month are held out from training to evaluate the model.
HELD_OUT_DAYS = [5, 10, 15, 20, 25, 30]


def _with_binned_features(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumns(
        {
            name: F.ceil(
                clamp(
                    finite_or_null(measure) / BIN_WIDTHS[measure],
                    -_MAX_BIN_INDEX,
                    _MAX_BIN_INDEX,
                )
            )
            for name, measure in _BINNED_FEATURES.items()
        }
    )


def _is_wet() -> Column:
    return (finite_or_null("precipitation") > 0).eqNullSafe(True)


def _fit_tree(forecasts: DataFrame) -> PipelineModel | None:
    """Fit the decision tree pipeline, or return None if the input is empty.

    Rows with identical binned features and label are aggregated into one weighted example, so the
    input is scanned only once.
    """
    examples = checkpoint(
        _with_binned_features(forecasts)
        .groupBy("weather_code", *_BINNED_FEATURES)
        .count()
    )
    row_count = examples.agg(F.sum("count")).first()[0]
    if row_count is None:
        return None
    label_indexer = StringIndexer(inputCol="weather_code", outputCol="label").fit(
        examples
    )
    tree = DecisionTreeClassifier(maxDepth=8, maxBins=64, weightCol="count", seed=1)
    stages = [
        VectorAssembler(inputCols=list(_BINNED_FEATURES), outputCol="features"),
        tree.setMinWeightFractionPerNode(
            min(MIN_LEAF_ROWS / row_count, MIN_LEAF_SHARE)
        ),
        IndexToString(
            inputCol="prediction", outputCol="tree_code", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(examples))


def _with_tree_prediction(forecasts: DataFrame, tree: PipelineModel) -> DataFrame:
    predictions = tree.transform(_with_binned_features(forecasts))
    return predictions.select(*forecasts.columns, F.col("tree_code").cast("int"))


@dataclass(frozen=True)
class BaselineCodes(SavedModel):
    """The most frequent codes for dry and wet hours, and the tree predictions that override them."""

    file_name = "usual_codes.json"

    dry: int | None
    wet: int | None
    trusted_if_dry: list[int]
    trusted_if_wet: list[int]

    def commonest(self) -> Column:
        """Return the baseline prediction: the most frequent code for the row's wet or dry class."""
        return F.when(_is_wet(), self.wet).otherwise(self.dry).cast("int")

    def trusts(self, code: Column) -> Column:
        """Return whether the tree significantly outperformed the baseline when predicting `code`."""
        trusted_if_wet = code.isin(self.trusted_if_wet)
        trusted_if_dry = code.isin(self.trusted_if_dry)
        return F.when(_is_wet(), trusted_if_wet).otherwise(trusted_if_dry)


@dataclass(frozen=True)
class WeatherCodes:
    """Classifier that combines a baseline (`usual`) with a decision `tree` that may override it."""

    usual: BaselineCodes
    tree: PipelineModel | None = None

    @classmethod
    def fit(cls, forecasts: DataFrame) -> "WeatherCodes":
        """Fit the model on the labelled rows. Ties for the mode resolve to the lowest code."""
        labelled_df = forecasts.filter(F.isnotnull("weather_code")).withColumn(
            "wet", _is_wet()
        )
        modes = dict(
            labelled_df.rollup("wet")
            .agg(F.mode("weather_code", deterministic=True))
            .collect()
        )
        overall_mode = modes.get(None)
        baseline = BaselineCodes(
            modes.get(False, overall_mode), modes.get(True, overall_mode), [], []
        )
        train_df, validation_df = split_for_validation(labelled_df)
        if (tree := _fit_tree(train_df)) is None:
            return cls(baseline)

        def is_correct(code: Column) -> Column:
            return (code == F.col("weather_code")).cast("int")

        gain = is_correct(F.col("tree_code")) - is_correct(baseline.commonest())
        significant_groups = find_groups_with_significant_gain(
            _with_tree_prediction(validation_df, tree), gain, "wet", "tree_code"
        )
        dry_codes, wet_codes = (
            [row.tree_code for row in significant_groups if row.wet == is_wet]
            for is_wet in (False, True)
        )
        return cls(
            replace(
                baseline,
                trusted_if_dry=sorted(dry_codes),
                trusted_if_wet=sorted(wet_codes),
            ),
            tree,
        )

    def predict(self, forecasts: DataFrame) -> DataFrame:
        """Add `predicted_code`, which is null only if there were no labelled training rows."""
        if self.tree is None:
            return forecasts.withColumn("predicted_code", self.usual.commonest())
        tree_code = F.col("tree_code")
        prediction = F.when(self.usual.trusts(tree_code), tree_code).otherwise(
            self.usual.commonest()
        )
        return (
            _with_tree_prediction(forecasts, self.tree)
            .withColumn("predicted_code", prediction)
            .drop(tree_code)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to `model_dir`. Fails if one already exists there."""
        if self.tree is not None:
            self.tree.save(f"{model_dir}/tree")
        self.usual.save(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "WeatherCodes":
        """Load the model from `model_dir`."""
        tree_dir = f"{model_dir}/tree"
        tree = (
            PipelineModel.load(tree_dir)
            if HadoopFileSystem(spark).exists(tree_dir)
            else None
        )
        return cls(BaselineCodes.load(spark, model_dir), tree)


def fit_predict_weather_codes(forecasts: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save the model, then predict codes for held-out and unlabelled rows."""
    is_held_out = F.dayofmonth(calendar_day("time")).isin(HELD_OUT_DAYS)
    model = WeatherCodes.fit(forecasts.filter(~is_held_out))
    model.save(forecasts.sparkSession, model_dir)
    unseen_df = forecasts.filter(is_held_out | F.isnull("weather_code"))
    return model.predict(unseen_df).select(*KEY, "weather_code", "predicted_code")


def query_weather_code_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weather codes for the stored hours that are unlabelled or held out."""
    forecasts = read_input(spark, data_dir, "weather_forecast")
    return fit_predict_weather_codes(forecasts, new_scratch_path(spark, "model"))
