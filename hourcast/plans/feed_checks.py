"""Data quality checks on forecast service requests and responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.geo import COORDINATE_COLUMNS, distance_km, is_valid_coordinate
from hourcast.functions.text import plain_spelling, variable_name
from hourcast.functions.times import DAY, calendar_day, to_micros, micros_between
from hourcast.operators.skew import salted_lookup_join
from hourcast.plans.responses import read_decoded_responses, filter_usable_responses
from hourcast.schema import MAX_NAME_LENGTH
from hourcast.session import checkpoint, materialise_all
from hourcast.sources.inputs import read_input, read_inputs
from hourcast.sources.service import DAILY_ALLOWANCE, variable_set


def location_list_audit(locations: DataFrame) -> DataFrame:
    """Flag list entries that would fail, be fetched twice, or merge or split stored locations.

    `ambiguous_name` marks a name with several coordinates, whose forecasts would overwrite each
    other. `respelled` marks names that differ only in case, surrounding spaces or Unicode form.
    """
    entries = checkpoint(locations.withColumn("spelling", plain_spelling("name")))
    point = F.when(is_valid_coordinate(), F.struct(*COORDINATE_COLUMNS))
    # Each lookup keeps only the names that fail its check.
    duplicates_df = (
        entries.groupBy("list_id", "name")
        .agg(F.min("location_seq").alias("first_seq"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    ambiguous_df = (
        entries.groupBy("name")
        .agg((F.min(point) < F.max(point)).alias("ambiguous"))
        .filter("ambiguous")
    )
    variants_df = (
        entries.groupBy("spelling")
        .agg((F.min("name") < F.max("name")).alias("varies"))
        .filter("varies")
    )
    duplicates_df, ambiguous_df, variants_df = materialise_all(
        duplicates_df, ambiguous_df, variants_df
    )
    for lookup_df, join_keys in [
        (duplicates_df, ["list_id", "name"]),
        (ambiguous_df, ["name"]),
        (variants_df, ["spelling"]),
    ]:
        entries = salted_lookup_join(entries, lookup_df, join_keys, "left")
    return entries.select(
        "location_seq",
        "list_id",
        "name",
        ((F.trim("name") == "") | (F.length("name") > MAX_NAME_LENGTH)).alias(
            "bad_name"
        ),
        (~is_valid_coordinate()).alias("bad_coordinates"),
        (F.col("location_seq") > F.col("first_seq"))
        .eqNullSafe(True)
        .alias("repeated_in_list"),
        F.isnotnull("ambiguous").alias("ambiguous_name"),
        F.isnotnull("varies").alias("respelled"),
    )


def location_freshness(
    locations: DataFrame, forecasts: DataFrame, max_age: timedelta = DAY
) -> DataFrame:
    """Classify each listed or stored location as 'never_loaded', 'unlisted', 'stale' or 'fresh'.

    Age is measured against the latest fetch in the table, so the result does not depend on when
    the query runs.
    """
    listed_df = locations.groupBy(F.col("name").alias("location_name")).agg(
        F.count("*").alias("list_entries")
    )
    stored_df = checkpoint(
        forecasts.groupBy("location_name").agg(
            F.count("*").alias("stored_hours"),
            F.max("time").alias("last_time"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    latest_fetch = stored_df.select(F.max("last_fetched_at")).scalar()
    status = (
        F.when(F.isnull("stored_hours"), "never_loaded")
        .when(F.isnull("list_entries"), "unlisted")
        .when(
            micros_between("last_fetched_at", latest_fetch) <= to_micros(max_age),
            "fresh",
        )
        .otherwise("stale")
    )
    return (
        listed_df.join(stored_df, "location_name", "full")
        .withColumn("status", status)
        .fillna(0, ["list_entries", "stored_hours"])
    )


def daily_call_quota(
    runs: DataFrame, locations: DataFrame, quota: int = DAILY_ALLOWANCE
) -> DataFrame:
    """Compute daily quota usage and the calls saved by deduplicating identical requests."""
    run_counts = runs.groupBy(
        calendar_day("started_at").alias("run_day"),
        "list_id",
        variable_set().alias("variables"),
    ).agg(F.count("*").alias("runs"))
    points = locations.groupBy("list_id", *COORDINATE_COLUMNS).agg(
        F.count("*").alias("entries")
    )
    list_sizes = points.groupBy("list_id").agg(F.sum("entries").alias("entries"))
    daily_totals = (
        run_counts.join(list_sizes, "list_id")
        .groupBy("run_day")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum(F.col("runs") * F.col("entries")).alias("requests"),
        )
    )
    distinct_counts = (
        run_counts.join(points, "list_id")
        .groupBy("run_day")
        .agg(
            F.count_distinct(*COORDINATE_COLUMNS, "variables").alias(
                "distinct_requests"
            )
        )
    )
    return (
        daily_totals.join(distinct_counts, "run_day")
        .withColumn("calls_saved", F.col("requests") - F.col("distinct_requests"))
        .withColumn("quota_share", F.col("requests") / quota)
    )


def variable_drift(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Flag each run's variables that are missing from any response or were not requested."""
    # Every usable response has `time`, so that name's count is the run's number of responses.
    returned_df = checkpoint(
        filter_usable_responses(responses)
        .withColumn(
            "variable_name", F.explode(F.array_union("variables", F.lit(["time"])))
        )
        .groupBy("run_id", "variable_name")
        .agg(F.count("*").alias("returned_in"))
    )
    is_time = F.col("variable_name") == "time"
    response_counts = (
        returned_df.filter(is_time)
        .select("run_id", F.col("returned_in").alias("responses"))
        .join(runs, "run_id", "left_semi")
    )
    requested_names = F.array_distinct(
        F.transform(F.array_compact("variable_names"), variable_name)
    )
    requested_df = runs.select(
        "run_id",
        F.explode(requested_names).alias("variable_name"),
        F.lit(True).alias("requested"),
    )
    drift = (
        F.when(~F.col("requested"), "unexpected")
        .when(F.col("returned_in") < F.col("responses"), "missing")
        .otherwise("none")
    )
    return (
        requested_df.join(returned_df, ["run_id", "variable_name"], "full")
        .filter(~is_time)
        .fillna({"requested": False, "returned_in": 0})
        .join(response_counts, "run_id")
        .select("run_id", "variable_name", "requested", "responses", "returned_in")
        .withColumn("drift", drift)
    )


def grid_offsets(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the distance from each list entry's coordinates to the grid points returned."""
    grid_cols = ("grid_latitude", "grid_longitude")
    response_counts = (
        filter_usable_responses(responses)
        .filter(is_valid_coordinate())
        .groupBy("location_seq", *COORDINATE_COLUMNS)
        .agg(F.count("*").alias("responses"))
        .withColumnsRenamed(dict(zip(COORDINATE_COLUMNS, grid_cols)))
    )
    return response_counts.join(
        locations.filter(is_valid_coordinate()), "location_seq"
    ).select(
        "location_seq",
        *grid_cols,
        "name",
        "responses",
        distance_km(COORDINATE_COLUMNS, grid_cols).alias("offset_km"),
    )


def query_location_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry of the hand-edited location lists with its data quality flags."""
    return location_list_audit(read_input(spark, data_dir, "forecast_locations"))


def query_location_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the location lists with the stored table and report each location's freshness."""
    tables = read_inputs(spark, data_dir, "forecast_locations", "weather_forecast")
    return location_freshness(*tables)


def query_daily_call_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the daily API quota the runs use."""
    return daily_call_quota(
        *read_inputs(spark, data_dir, "forecast_runs", "forecast_locations")
    )


def query_variable_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the requested and returned variables of each run."""
    runs = read_input(spark, data_dir, "forecast_runs")
    return variable_drift(runs, read_decoded_responses(spark, data_dir))


def query_grid_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance from each listed location to the grid points returned for it."""
    locations = read_input(spark, data_dir, "forecast_locations")
    return grid_offsets(locations, read_decoded_responses(spark, data_dir))
