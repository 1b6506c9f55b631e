"""Holdout validation within the training data, to test whether a model beats its baseline."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hourcast.functions.times import calendar_day

# One in this many location-days is held out for validation.
VALIDATION_FOLDS = 4

# A gain is significant if it exceeds this many standard errors.
SIGNIFICANCE_THRESHOLD = 3.0


def _location_day_key() -> Column:
    """Return a hash of the location and calendar day.

    Errors within a location-day are correlated, so its hours are split and counted as one unit.
    """
    return F.xxhash64("location_name", calendar_day("time"))


def split_for_validation(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and validation sets by location-day."""
    is_validation = F.pmod(_location_day_key(), F.lit(VALIDATION_FOLDS)) == 0
    return df.filter(~is_validation), df.filter(is_validation)


def find_groups_with_significant_gain(
    df: DataFrame, gain: Column, *group_cols: str
) -> list[Row]:
    """Return the groups whose total `gain` is statistically significant.

    Results are collected to the driver, so `group_cols` must have low cardinality.
    """
    daily_gains = df.groupBy(*group_cols, _location_day_key()).agg(
        F.sum(gain).alias("gain")
    )
    is_significant = F.sum("gain") > SIGNIFICANCE_THRESHOLD * F.sqrt(
        F.sum(F.pow("gain", 2))
    )
    return (
        daily_gains.groupBy(*group_cols)
        .agg(is_significant.alias("clear"))
        .filter("clear")
        .collect()
    )


def has_significant_gain(df: DataFrame, gain: Column) -> bool:
    """Return whether the total `gain` is statistically significant."""
    return bool(find_groups_with_significant_gain(df, gain))
