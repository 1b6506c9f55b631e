"""Spatial queries: nearest neighbours, clustering, temperature differences and outliers."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.arrays import array_sum, index_of
from hourcast.functions.geo import (
    COORDINATE_COLUMNS,
    distance_km,
    is_valid_coordinate,
    cartesian_position_km,
)
from hourcast.functions.numeric import STABLE_DECIMALS, round_float_noise
from hourcast.functions.times import HOUR, calendar_day, to_micros, start_of_day
from hourcast.operators.proximity import (
    OTHER_COORDINATES,
    cluster_sites,
    clique_edge_km,
    cube_index,
    assign_districts,
    find_nearest_sites,
    find_pairs_within_radius,
)
from hourcast.operators.skew import salted_join, salted_lookup_join
from hourcast.operators.top_rows import deduplicate_by_key
from hourcast.plans.curves import build_daily_curves
from hourcast.plans.series import readings
from hourcast.schema import KEY
from hourcast.session import (
    checkpoint,
    get_shuffle_partitions,
    stash,
    materialise_all,
    stash_compressed,
    estimate_task_count,
    tasks_sized_for,
)
from hourcast.sources.inputs import read_input, read_inputs

# Readings that match on these columns have the same neighbours, regardless of location name.
_READING_COLUMNS = [*COORDINATE_COLUMNS, "time", "temperature_2m"]

# Maximum number of blocks that a district can belong to.
_BLOCKS_PER_DISTRICT = 8


def build_sites(locations: DataFrame) -> DataFrame:
    """Deduplicate locations by name, keeping the first entry with valid coordinates."""
    valid_locations = locations.filter(is_valid_coordinate()).select(
        F.col("location_seq").alias("site_id"),
        F.col("name").alias("location_name"),
        *COORDINATE_COLUMNS,
    )
    return stash(deduplicate_by_key(valid_locations, ["location_name"], "site_id"))


def nearest_locations(locations: DataFrame, count: int = 3) -> DataFrame:
    """Find each site's nearest neighbours as fallbacks for a failed fetch. Ties sort by name."""
    return find_nearest_sites(build_sites(locations), count).select(
        "location_name",
        "place",
        F.col("other_name").alias("neighbour_name"),
        "distance_km",
    )


def location_clusters(locations: DataFrame, hop_km: float = 10.0) -> DataFrame:
    """Cluster sites linked by hops of up to `hop_km`, labelling each cluster by its lowest name."""
    sites = checkpoint(cluster_sites(build_sites(locations), hop_km))
    clusters = sites.groupBy("chain").agg(
        F.min("location_name").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return salted_join(sites, clusters, ["chain"]).select(
        "location_name", "cluster_name", "cluster_size"
    )


def neighbour_temperature_gaps(
    locations: DataFrame, forecasts: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Compute the mean and largest temperature difference for each site pair within `radius_km`.

    Pairs are joined on daily curves rather than hourly rows, which shuffles 24 times fewer rows.
    """
    pair_columns = ["location_a", "location_b", "distance_km"]
    day_columns = ["forecast_day", "past_hour"]
    curves = checkpoint(build_daily_curves(forecasts))
    stored_names = curves.select(F.col("location_name").alias("name")).distinct()
    sites = build_sites(locations.join(stash(stored_names), "name", "left_semi"))
    pairs = stash(find_pairs_within_radius(sites, radius_km).toDF(*pair_columns))

    # Repartition explicitly because the input size does not reflect the join fan-out.
    repartitioned = curves.repartition(
        get_shuffle_partitions(curves.sparkSession), "location_name", *day_columns
    )
    return (
        repartitioned.toDF("location_a", *day_columns, "curve_a")
        .join(pairs, "location_a")
        .join(
            curves.toDF("location_b", *day_columns, "curve_b"),
            ["location_b", *day_columns],
        )
        .transform(_compare_curves)
        .groupBy(*pair_columns)
        .agg(
            F.sum("hours").alias("shared_hours"),
            round_float_noise(F.try_divide(F.sum("total"), F.sum("hours"))).alias(
                "mean_diff_c"
            ),
            F.min("widest")["gap"].alias("widest_diff_c"),
            F.min("widest")["time"].alias("widest_time"),
        )
        .filter(F.col("shared_hours") > 0)
    )


def _compare_curves(days: DataFrame) -> DataFrame:
    """Compare `curve_a` with `curve_b` hour by hour.

    Adds the number of shared `hours`, the `total` difference and the largest difference (`widest`).
    """
    scale = 10.0**STABLE_DECIMALS
    diffs = F.zip_with(
        "curve_a", "curve_b", lambda a, b: F.rint((a - b) * scale) / scale
    )
    max_abs_diff = F.array_max("sizes")
    hour = index_of("sizes", max_abs_diff)
    time_micros = (
        F.unix_micros(start_of_day("forecast_day"))
        + F.col("past_hour")
        + hour * to_micros(HOUR)
    )
    largest_diff = F.struct(
        (-max_abs_diff).alias("closeness"),
        F.timestamp_micros(time_micros).alias("time"),
        F.get("gaps", hour).alias("gap"),
    )
    return (
        days.withColumn("gaps", diffs)
        .withColumns(
            {"sizes": F.transform("gaps", F.abs), "shared": F.array_compact("gaps")}
        )
        .withColumns({"hours": F.size("shared"), "total": array_sum("shared")})
        .withColumn("widest", F.when(max_abs_diff.isNotNull(), largest_diff))
    )


def neighbour_outliers(
    locations: DataFrame,
    forecasts: DataFrame,
    radius_km: float = 25.0,
    max_diff_c: float = 8.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find temperatures more than `max_diff_c` from the median of nearby sites at the same time.

    A reading can only be that far from the median if it is that far from at least half of its
    neighbours, so histograms prune nearly all readings. Only the remaining candidates are joined
    to their neighbours, with identical readings at one point collapsed into a single weighted row.

    Readings are shuffled at most twice: to join their sites, and to join the searched districts.
    They carry a numeric site ID, and location names are joined back only for the outliers.
    """
    sites_with_position = build_sites(locations).withColumns(cartesian_position_km())
    sites_with_id = sites_with_position.withColumn(
        "site", F.monotonically_increasing_id()
    )
    sites, covers = materialise_all(*assign_districts(sites_with_id, radius_km))
    covers = stash(covers.join(sites.select("district").distinct(), "district"))
    deviating_count = F.col("far")
    row_count = forecasts.count()
    with tasks_sized_for(forecasts.sparkSession, row_count):
        site_readings = salted_lookup_join(
            readings(forecasts), sites, ["location_name"]
        )
        site_readings = stash_compressed(
            site_readings.select("site", "district", "block", *_READING_COLUMNS)
        )
        bin_counts = _far_readings(site_readings, covers, max_diff_c, row_count)
        candidate_bins = stash(bin_counts.filter(2 * deviating_count >= min_neighbours))
    nearby = checkpoint(
        _get_candidate_readings(site_readings, candidate_bins.join(covers, "block"))
    )
    nearby = nearby.withColumns(cartesian_position_km()).withColumns(
        {
            "degree": F.rint("temperature_2m"),
            "clique": cube_index(clique_edge_km(radius_km)),
        }
    )

    # All sites in a clique are neighbours, so an outlier in a large clique must deviate from
    # many readings.
    clique_counts = nearby.groupBy("clique", "time").agg(
        (F.count("*") - 1).alias("certain")
    )
    candidates = stash(
        nearby.filter("extreme")
        .join(candidate_bins, ["block", "time", "degree"])
        .join(clique_counts, ["clique", "time"])
        .filter(2 * deviating_count >= F.col("certain"))
        .select("site", "block", *_READING_COLUMNS)
    )
    search_keys = (
        candidates.drop("site")
        .distinct()
        .join(covers, "block")
        .select("district", *_READING_COLUMNS)
    )
    # Reuse one shuffle for both counting identical readings and joining them to the candidates.
    weighted = (
        nearby.repartition("district", "time")
        .groupBy("district", *_READING_COLUMNS)
        .count()
    )
    outliers = (
        _compute_neighbour_medians(stash(search_keys), weighted, radius_km)
        .withColumn(
            "diff_c", F.round(F.col("temperature_2m") - F.col("neighbour_median"), 6)
        )
        .filter(
            (F.col("neighbours") >= min_neighbours) & (F.abs("diff_c") > max_diff_c)
        )
    )
    flagged = stash(candidates.join(outliers, _READING_COLUMNS))
    return salted_lookup_join(flagged, sites, ["site"]).select(
        *KEY, "temperature_2m", "neighbours", "neighbour_median", "diff_c"
    )


def _far_readings(
    sited: DataFrame, covers: DataFrame, max_diff_c: float, row_count: int
) -> DataFrame:
    """Compute an upper bound on the deviating readings per block, time and one-degree bin.

    `far` bounds the number of readings more than `max_diff_c` colder or warmer, whichever count is
    larger. `warm` is true if that is the colder side. Each district's histogram is shuffled once
    per region that needs it, and is only exploded to blocks after the shuffle. A region receives
    one row per district, time and degree, regardless of how many sites it contains.
    """
    blocks = covers.groupBy("district", "region").agg(
        F.collect_list("block").alias("blocks")
    )
    num_partitions = max(estimate_task_count(_BLOCKS_PER_DISTRICT * row_count), 1)
    histogram_key = ["region", "day", "block", "time"]
    by_degree = Window.partitionBy(*histogram_key).orderBy("degree")
    bin_offset = math.floor(max_diff_c)
    colder_count = F.sum("count").over(
        by_degree.rangeBetween(Window.unboundedPreceding, -bin_offset)
    )
    warmer_count = F.sum("count").over(
        by_degree.rangeBetween(bin_offset, Window.unboundedFollowing)
    )
    return (
        sited.groupBy("district", "time", F.rint("temperature_2m").alias("degree"))
        .count()
        # Every district has blocks; the left join only prevents broadcasting the histograms.
        .join(blocks, "district", "left")
        .withColumn("day", calendar_day("time"))
        .repartition(num_partitions, "region", "day")
        .withColumn("block", F.explode_outer("blocks"))
        .groupBy(*histogram_key, "degree")
        .agg(F.sum("count").alias("count"))
        .withColumns({"colder": colder_count, "warmer": warmer_count})
        .withColumn("far", F.greatest("colder", "warmer"))
        .withColumn("warm", F.col("far").eqNullSafe(F.col("colder")))
        .select("block", "time", "degree", "far", "warm")
    )


def _get_candidate_readings(sited: DataFrame, candidate_bins: DataFrame) -> DataFrame:
    """Return the readings for every district and time in `candidate_bins`.

    Readings at or beyond a candidate bin are flagged `extreme`; the rest only serve as neighbours.
    """
    is_warm, degree = F.col("warm"), F.col("degree")
    join_keys = ["district", "time"]
    thresholds = stash(
        candidate_bins.groupBy(*join_keys).agg(
            F.max(F.when(~is_warm, degree)).alias("cold_up_to"),
            F.min(F.when(is_warm, degree)).alias("warm_from"),
        )
    )
    rounded_temp = F.rint("temperature_2m")
    is_extreme = (rounded_temp <= F.col("cold_up_to")) | (
        rounded_temp >= F.col("warm_from")
    )
    # In an inner join, Spark might broadcast the readings, whose compressed files look small.
    matched = sited.join(thresholds, join_keys, "left_semi").join(
        thresholds, join_keys, "left"
    )
    return matched.select(*sited.columns, is_extreme.alias("extreme"))


def _compute_neighbour_medians(
    candidates: DataFrame, nearby: DataFrame, radius_km: float
) -> DataFrame:
    """Compute each candidate's exact neighbour median, given one row per district to search."""
    neighbours = nearby.select(
        "district",
        *(
            F.col(name).alias(alias)
            for name, alias in zip(COORDINATE_COLUMNS, OTHER_COORDINATES)
        ),
        "time",
        F.col("temperature_2m").alias("other_temp"),
        "count",
    )
    is_self_match = F.array(*COORDINATE_COLUMNS, "temperature_2m") == F.array(
        *OTHER_COORDINATES, "other_temp"
    )
    weight = F.col("count") - is_self_match.cast("long")
    return (
        salted_lookup_join(candidates, neighbours, ["district", "time"])
        .filter(
            (distance_km(COORDINATE_COLUMNS, OTHER_COORDINATES) <= radius_km)
            & (weight > 0)
        )
        .groupBy(*_READING_COLUMNS)
        .agg(
            F.sum(weight).alias("neighbours"),
            F.percentile("other_temp", 0.5, weight).alias("neighbour_median"),
        )
    )


def query_nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest neighbours of every listed location."""
    return nearest_locations(read_input(spark, data_dir, "forecast_locations"))


def query_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listed locations that are connected by hops of up to 10 km."""
    return location_clusters(read_input(spark, data_dir, "forecast_locations"))


def query_neighbour_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperatures for each pair of locations within 25 km."""
    tables = read_inputs(spark, data_dir, "forecast_locations", "weather_forecast")
    return neighbour_temperature_gaps(*tables)


def query_neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored temperatures that are outliers relative to nearby locations."""
    tables = read_inputs(spark, data_dir, "forecast_locations", "weather_forecast")
    return neighbour_outliers(*tables)
