"""Pre-load validation of tidy batches, and a preview of the changes a load would make."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.numeric import is_finite, nullify_non_finite
from hourcast.functions.times import calendar_week
from hourcast.operators.hour_sets import pack_hours, repeated_hours
from hourcast.operators.ordered import Lag, Series, transform_series
from hourcast.operators.skew import repartition_for_window, transform_with_skew_handling
from hourcast.operators.top_rows import deduplicate_by_key
from hourcast.schema import (
    KEY,
    MAX_NAME_LENGTH,
    MEASURES,
    UPDATE_COLUMNS,
    RUN_KEY,
    TIDY_COLUMNS,
)
from hourcast.session import run_concurrently, stash
from hourcast.sources.inputs import read_input, read_inputs

_MIN_RUN_ID = -(2**63)


def constraint_violations() -> dict[str, Column]:
    """Map each row-level table constraint to a predicate that is true when it is violated."""
    return {
        "null_name": F.col("location_name").isNull(),
        "null_time": F.col("time").isNull(),
        "long_name": F.length("location_name") > MAX_NAME_LENGTH,
    }


def first_violation() -> Column:
    """Return the name of the first constraint a row violates, or null if the row is valid."""
    return F.coalesce(
        *(F.when(violated, rule) for rule, violated in constraint_violations().items())
    )


def validate_runs(batches: DataFrame, partition: Column | None = None) -> DataFrame:
    """Validate and summarise each `run_id` for loading, in one pass over the key columns.

    `reason` lists the violated constraints and is null if the run can load. `keys` is the distinct
    key count, and `parts` lists the run's values of `partition`, which defaults to the week.
    """
    rules = constraint_violations().items()
    partition = calendar_week("time").cast("string") if partition is None else partition
    reason = F.concat_ws(
        ",", *(F.when(F.bool_or(violated), rule) for rule, violated in rules)
    )
    return (
        pack_hours(batches, "run_id", "location_name")
        .groupBy("run_id")
        .agg(
            F.when(reason != "", reason).alias("reason"),
            F.sum(F.bit_count("hours")).alias("keys"),
            F.collect_set(partition).alias("parts"),
        )
    )


def filter_accepted_rows(
    batches: DataFrame, validation_df: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Return the rows of runs with no rejection `reason`, and the partitions they belong to."""
    # Rejected runs are far fewer than accepted ones, so they are more likely to fit a broadcast.
    rejected_runs, partitions = run_concurrently(
        batches.sparkSession,
        lambda: stash(validation_df.filter(F.isnotnull("reason")).select("run_id")),
        validation_df.filter(F.isnull("reason"))
        .select(F.explode("parts"))
        .distinct()
        .collect,
    )
    return batches.join(rejected_runs, "run_id", "left_anti"), {
        value for (value,) in partitions
    }


def drop_repeats(batches: DataFrame) -> DataFrame:
    """Deduplicate each run by location and time, keeping the first row.

    Deduplicating before the shuffle sorts whole file splits, so in a large backlog this is done
    only for a run's hot locations.
    """
    series_keys = ["run_id", "location_name"]
    return transform_with_skew_handling(
        batches,
        series_keys,
        usual=lambda df: deduplicate_by_key(
            repartition_for_window(df, series_keys), RUN_KEY, "row_id"
        ),
        hot=lambda df, _count: deduplicate_by_key(df, RUN_KEY, "row_id"),
    )


def check_constraints(batches: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count violations, duplicate keys and existing keys per run, and flag loadable runs."""

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    violation_counts = {
        f"{rule}s": sum_if(F.col("rows"), violated)
        for rule, violated in constraint_violations().items()
    }
    existing_key_count = F.bit_count(F.col("hours").bitwiseAND(F.col("stored")))
    stored_df = pack_hours(forecasts, "location_name").select(
        *KEY, F.col("hours").alias("stored")
    )
    return (
        pack_hours(batches, "run_id", "location_name", repeated=repeated_hours())
        .join(stash(stored_df), KEY, "left")
        .groupBy("run_id")
        .agg(
            F.sum("rows").alias("row_count"),
            *(count.alias(name) for name, count in violation_counts.items()),
            sum_if(F.col("repeated"), F.isnotnull("location_name")).alias(
                "repeated_keys"
            ),
            sum_if(existing_key_count, F.isnotnull("stored")).alias("stored_keys"),
            (sum(violation_counts.values()) == 0).alias("loadable"),
        )
    )


def count_constraint_violations(forecasts: DataFrame) -> DataFrame:
    """Count the stored rows that violate each table constraint, as Parquet does not enforce them.

    When rows share an id or a key, all but one count as violations.
    """

    def sum_violations(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        totals = (
            F.coalesce(F.sum(count), F.lit(0)).alias(rule)
            for rule, count in counts.items()
        )
        return df.agg(*totals).unpivot([], list(counts), "rule", "violations")

    row_count = F.col("rows")
    duplicate_keys = F.when(
        F.isnotnull("location_name"), row_count - F.bit_count("hours")
    )
    key_checks = {
        rule: F.when(violated, row_count)
        for rule, violated in constraint_violations().items()
    }
    id_checks = {
        "null_id": F.when(F.isnull("id"), row_count),
        "repeated_id": F.when(F.isnotnull("id"), row_count - 1),
    }
    daily_df = pack_hours(forecasts, "location_name")
    id_counts = forecasts.groupBy("id").agg(F.count("*").alias("rows"))
    return sum_violations(
        daily_df, key_checks | {"repeated_key": duplicate_keys}
    ).union(sum_violations(id_counts, id_checks))


def duplicate_count(batches: DataFrame) -> DataFrame:
    """Count each run's duplicate rows by location and time. Nulls compare equal."""
    distinct_times = F.coalesce(F.bit_count("hours"), F.lit(1))
    return (
        pack_hours(batches, "run_id", "location_name")
        .groupBy("run_id")
        .agg(F.sum("rows").alias("rows_in"), F.sum(distinct_times).alias("rows_out"))
        .withColumn("duplicates_dropped", F.col("rows_in") - F.col("rows_out"))
    )


def null_audit(tidy_df: DataFrame) -> DataFrame:
    """Count null or non-finite values per run and column, omitting columns that have none."""
    return (
        nullify_non_finite(tidy_df)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("batch_rows"),
            *(F.count_if(F.isnull(name)).alias(name) for name in TIDY_COLUMNS),
        )
        .unpivot(["run_id", "batch_rows"], TIDY_COLUMNS, "column_name", "null_count")
        .filter(F.col("null_count") > 0)
        .select("run_id", "column_name", "null_count", "batch_rows")
    )


def _plausible_ranges(variables: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the plausible (min, max) of each measure, using infinity for missing bounds."""

    def bound_or_default(bound: float | None, default: float) -> float:
        return default if bound is None or math.isnan(bound) else bound

    # Variable names are unique, so this collects seven rows at most.
    variable_rows = variables.filter(F.col("variable_name").isin(MEASURES)).collect()
    return dict.fromkeys(MEASURES, (-math.inf, math.inf)) | {
        row.variable_name: (
            bound_or_default(row.min_value, -math.inf),
            bound_or_default(row.max_value, math.inf),
        )
        for row in variable_rows
    }


def implausible_values(batches: DataFrame, variables: DataFrame) -> DataFrame:
    """Return every finite measure value outside its variable's plausible range."""
    ranges = _plausible_ranges(variables)

    def check_range(measure: str) -> Column:
        value, (low, high) = F.col(measure).cast("double"), ranges[measure]
        side = F.when(value < low, "low").when(value > high, "high")
        return F.struct(
            F.lit(measure).alias("variable_name"),
            value.alias("value"),
            side.alias("side"),
        )

    # This filter is pushed down to the scan, so only the rare out-of-range rows are unpivoted.
    out_of_range = reduce(
        or_, (~F.col(measure).between(*ranges[measure]) for measure in MEASURES)
    )
    return (
        batches.filter(out_of_range)
        .select(
            "row_id", "run_id", *KEY, F.inline(F.array(*map(check_range, MEASURES)))
        )
        .filter(F.isnotnull("side") & is_finite("value"))
        .select("row_id", "variable_name", "run_id", *KEY, "value", "side")
    )


def load_change_counts(batches: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count the changes each accepted run would make to the table after earlier runs are loaded.

    The state before a run is simply the previous version of each key, so all runs are compared
    in one pass rather than replayed one by one.
    """
    incoming_df, weeks = filter_accepted_rows(batches, stash(validate_runs(batches)))
    in_affected_week = calendar_week("time").isin(
        [F.lit(week).cast("date") for week in weeks]
    )
    stored_df = forecasts.filter(in_affected_week).withColumn(
        "run_id", F.lit(_MIN_RUN_ID)
    )
    versions = incoming_df.unionByName(stored_df, allowMissingColumns=True)
    versions = nullify_non_finite(versions.select(*RUN_KEY, "row_id", *UPDATE_COLUMNS))

    def with_previous_version(df: DataFrame, series: Series) -> DataFrame:
        return series.scan(
            series.drop_repeats(df, "row_id"), before=Lag(F.struct(*UPDATE_COLUMNS))
        )

    previous = F.col("before")
    is_unchanged = F.least(
        *(F.col(name).eqNullSafe(previous[name]) for name in MEASURES)
    )
    nulled_count = sum(
        (previous[name].isNotNull() & F.isnull(name)).cast("int") for name in MEASURES
    )
    return (
        transform_series(versions, KEY, "run_id", with_previous_version)
        .filter(F.col("row_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count_if(previous.isNull()).alias("inserted"),
            F.count_if(previous.isNotNull() & ~is_unchanged).alias("changed"),
            F.count_if(previous.isNotNull() & is_unchanged).alias("unchanged"),
            F.count_if(F.col("fetched_at") < previous["fetched_at"]).alias("went_back"),
            F.sum(nulled_count).alias("values_lost"),
        )
    )


def query_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pending runs can be loaded and why the others would be rejected."""
    return check_constraints(
        *read_inputs(spark, data_dir, "forecast_batches", "weather_forecast")
    )


def query_table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored table against its primary key, unique key and column constraints."""
    return count_constraint_violations(read_input(spark, data_dir, "weather_forecast"))


def query_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication removes from each pending run."""
    return duplicate_count(read_input(spark, data_dir, "forecast_batches"))


def query_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per pending run and column, after deduplication."""
    return null_audit(drop_repeats(read_input(spark, data_dir, "forecast_batches")))


def query_implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming measure values outside their plausible range."""
    return implausible_values(
        *read_inputs(spark, data_dir, "forecast_batches", "hourly_variables")
    )


def query_load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, no-ops, stale overwrites and nulled values per pending run."""
    return load_change_counts(
        *read_inputs(spark, data_dir, "forecast_batches", "weather_forecast")
    )
