"""Geospatial proximity search without a cross join.

Points are converted to 3D Cartesian coordinates and binned into a grid of cubes, so every search
is an equi-join on the cube index. Euclidean distance never exceeds great-circle distance, so no
matches are missed, even at the poles or across the antimeridian.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.geo import (
    DISTANCE_TOLERANCE_KM,
    COORDINATE_COLUMNS,
    distance_km,
    cartesian_position_km,
)
from hourcast.operators.components import connected_components
from hourcast.operators.skew import salted_join
from hourcast.operators.top_rows import deduplicate_by_key, top_n_per_key
from hourcast.session import checkpoint, stash

AXES = ["x", "y", "z"]
OTHER_COORDINATES = ("other_latitude", "other_longitude")

# Cube edge lengths, from about a metre up to a single cube that contains the whole Earth.
CUBE_EDGES_KM = [2.0**power for power in range(-10, 15)]

# Maximum number of point pairs for a brute-force comparison of two cubes.
MAX_DIRECT_COMPARISONS = 4096

# Region width in blocks, large enough that few districts span multiple regions.
REGION_EDGE_BLOCKS = 16

# Coordinates are not precise enough to subdivide cubes below this edge length.
_MIN_EDGE_KM = 1e-9


def cube_index(edge_km: Column | float) -> Column:
    """Return the index of the cube that contains a row's position."""
    return F.struct(*(F.floor(F.col(axis) / edge_km).alias(axis) for axis in AXES))


def clique_edge_km(radius_km: float) -> float:
    """Return an edge length that keeps any two points in a cube within `radius_km`.

    Assumes a regional-scale radius, where chord and great-circle distances are nearly equal.
    """
    return 0.99 * radius_km / math.sqrt(3)


def explode_nearby_cubes(
    rows: DataFrame, edge_km: Column | float, radius_km: Column | float
) -> DataFrame:
    """Explode each row into one row per `cube` that may contain a point within `radius_km`."""
    for axis in AXES:
        low, high = (
            F.floor((F.col(axis) + sign * radius_km) / edge_km) for sign in (-1, 1)
        )
        rows = rows.withColumn(f"_{axis}", F.explode(F.sequence(low, high)))
    cube = F.struct(*(F.col(f"_{axis}").alias(axis) for axis in AXES))
    return rows.withColumn("cube", cube).drop(*(f"_{axis}" for axis in AXES))


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _rename_as_other(sites: DataFrame) -> DataFrame:
    return sites.withColumnsRenamed(
        {
            "location_name": "other_name",
            **dict(zip(COORDINATE_COLUMNS, OTHER_COORDINATES)),
        }
    )


def assign_districts(
    sites_xyz: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return the sites with `district` and `block` added, and each block's `region` and districts.

    Districts are cubes twice as wide as the radius, so every point within `radius_km` of a site
    lies in a 2x2x2 block of districts. A region is a cube of adjacent blocks. All three use hashed
    IDs as efficient join keys; a hash collision only widens a search.
    """
    search_radius_km = radius_km + DISTANCE_TOLERANCE_KM
    edge_km = 2 * search_radius_km
    min_corner = [F.floor((F.col(axis) - search_radius_km) / edge_km) for axis in AXES]
    region = F.xxhash64(*(F.floor(index / REGION_EDGE_BLOCKS) for index in min_corner))
    block = F.xxhash64(*min_corner)
    sites = sites_xyz.withColumns(
        {"district": F.xxhash64(cube_index(edge_km)), "block": block}
    )
    block_districts = explode_nearby_cubes(sites, edge_km, search_radius_km).select(
        region.alias("region"), "block", F.xxhash64("cube").alias("district")
    )
    return sites, block_districts.distinct()


def find_pairs_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return site pairs (`location_name` < `other_name`) with `distance_km` at most `radius_km`."""
    search_radius_km = radius_km + DISTANCE_TOLERANCE_KM
    sites_xyz = sites.select("location_name", *COORDINATE_COLUMNS).withColumns(
        cartesian_position_km()
    )
    indexed_sites = (
        _rename_as_other(sites_xyz)
        .withColumn("cube", cube_index(2 * search_radius_km))
        .drop(*AXES)
    )
    return (
        salted_join(
            indexed_sites,
            explode_nearby_cubes(sites_xyz, 2 * search_radius_km, search_radius_km),
            ["cube"],
            max_rows=500,
        )
        .filter(F.col("location_name") < F.col("other_name"))
        .select(
            "location_name",
            "other_name",
            distance_km(COORDINATE_COLUMNS, OTHER_COORDINATES).alias("distance_km"),
        )
        .filter(F.col("distance_km") <= radius_km)
    )


def find_nearest_sites(sites: DataFrame, count: int) -> DataFrame:
    """Return each site's exact `count` nearest neighbours, with no distance limit.

    The smallest enclosing cube with enough sites bounds a point's search radius and sets its grid
    resolution. A single join therefore searches dense areas at a fine resolution and sparse areas
    at a coarse one. Sites with identical coordinates share one search, and only the first
    `count` + 1 of them by name are neighbour candidates.
    """
    count_with_self = count + 1
    edge_km = F.col("edge_km")

    def explode_resolutions(points: DataFrame) -> DataFrame:
        points_xyz = points.withColumns(cartesian_position_km())
        points_xyz = points_xyz.withColumn("edge_km", F.explode(F.lit(CUBE_EDGES_KM)))
        return points_xyz.withColumn("cube", cube_index(edge_km))

    sites = sites.select("location_name", *COORDINATE_COLUMNS)
    indexed_sites = explode_resolutions(
        checkpoint(
            top_n_per_key(
                sites, [*COORDINATE_COLUMNS], ["location_name"], count_with_self
            )
        )
    )
    eligible_cubes = (
        indexed_sites.groupBy("edge_km", "cube")
        .agg(F.count("*").alias("sites"), *_bounding_box_aggs())
        .filter((F.col("sites") >= count_with_self) | (edge_km == CUBE_EDGES_KM[-1]))
    )
    farthest_corner_km = _euclidean_norm(
        [
            F.greatest(F.col(a) - F.col(f"min_{a}"), F.col(f"max_{a}") - F.col(a))
            for a in AXES
        ]
    )
    enclosing_cubes = salted_join(
        indexed_sites.filter(F.col("place") == 1), eligible_cubes, ["edge_km", "cube"]
    )
    query_points = deduplicate_by_key(
        enclosing_cubes, [*COORDINATE_COLUMNS], "edge_km"
    ).select(
        *COORDINATE_COLUMNS,
        *AXES,
        "edge_km",
        (farthest_corner_km + DISTANCE_TOLERANCE_KM).alias("reach_km"),
    )
    candidates = salted_join(
        _rename_as_other(indexed_sites).select(
            "other_name", *OTHER_COORDINATES, "edge_km", "cube"
        ),
        explode_nearby_cubes(query_points, edge_km, F.col("reach_km")),
        ["edge_km", "cube"],
    ).select(
        *COORDINATE_COLUMNS,
        "other_name",
        distance_km(COORDINATE_COLUMNS, OTHER_COORDINATES).alias("distance_km"),
    )

    order_cols = ["distance_km", "other_name"]
    point_neighbours = top_n_per_key(
        candidates, [*COORDINATE_COLUMNS], order_cols, count_with_self
    ).drop("place")
    site_neighbours = salted_join(
        sites, point_neighbours, [*COORDINATE_COLUMNS]
    ).filter(F.col("other_name") != F.col("location_name"))
    return top_n_per_key(site_neighbours, ["location_name"], order_cols, count).drop(
        *COORDINATE_COLUMNS
    )


def _bounding_box_aggs() -> list[Column]:
    min_aggs = [F.min(axis).alias(f"min_{axis}") for axis in AXES]
    return min_aggs + [F.max(axis).alias(f"max_{axis}") for axis in AXES]


def _compute_bounding_boxes(sites_xyz: DataFrame, edge_km: float) -> DataFrame:
    """Return the point count, bounding box and a representative site for each non-empty cube."""
    return sites_xyz.groupBy(cube_index(edge_km).alias("cube")).agg(
        F.count("*").alias("points"),
        F.min("site_id").alias("site_id"),
        *(
            F.min_by(coordinate, "site_id").alias(coordinate)
            for coordinate in COORDINATE_COLUMNS
        ),
        *_bounding_box_aggs(),
    )


def _boxes_within_radius(radius_km: float) -> Column:
    """Return whether bounding boxes `a` and `b` are within `radius_km` of each other."""
    a, b = F.col("a"), F.col("b")
    gaps = [
        F.greatest(
            a[f"min_{x}"] - b[f"max_{x}"], b[f"min_{x}"] - a[f"max_{x}"], F.lit(0.0)
        )
        for x in AXES
    ]
    return _euclidean_norm(gaps) <= radius_km + DISTANCE_TOLERANCE_KM


def _find_neighbouring_boxes(
    sites_xyz: DataFrame, edge_km: float, radius_km: float
) -> DataFrame:
    """Return box pairs (`a`, `b`) that may contain points within `radius_km` of each other.

    The result includes self-pairs and both orderings of each pair.
    """
    # Maximum per-axis distance between the minimum corners of two such boxes.
    max_offset_km = edge_km + radius_km + DISTANCE_TOLERANCE_KM
    corners = _compute_bounding_boxes(sites_xyz, edge_km).select(
        F.struct("*").alias("box"), *(F.col(f"min_{axis}").alias(axis) for axis in AXES)
    )
    probes = explode_nearby_cubes(corners, 2 * max_offset_km, max_offset_km).select(
        "cube", F.col("box").alias("a")
    )
    indexed_boxes = corners.select(
        cube_index(2 * max_offset_km).alias("cube"), F.col("box").alias("b")
    )
    # Force a sort-merge join, or Spark would underestimate the exploded side and broadcast it.
    return (
        probes.hint("merge")
        .join(indexed_boxes, "cube")
        .filter(_boxes_within_radius(radius_km))
        .drop("cube")
    )


def cluster_sites(sites: DataFrame, max_hop_km: float) -> DataFrame:
    """Cluster sites connected by hops of at most `max_hop_km` (single-linkage clustering).

    Adds `chain`, the lowest `site_id` in each site's cluster. Cubes are small enough that all
    sites within one are connected, so the graph has one node per cube and a bounded degree,
    regardless of site density.
    """
    edge_km = clique_edge_km(max_hop_km)
    sites_xyz = sites.withColumns(cartesian_position_km())
    links = _find_linked_cubes(sites_xyz, edge_km, max_hop_km)
    nodes = _compute_bounding_boxes(sites_xyz, edge_km).select(
        "cube", F.col("site_id").alias("node")
    )
    clusters = nodes.join(
        connected_components(links, F.col("src")), "node", "left"
    ).select("cube", F.coalesce("component", "node").alias("chain"))
    indexed_sites = sites_xyz.withColumn("cube", cube_index(edge_km))
    return salted_join(indexed_sites, clusters, ["cube"]).select(
        *sites.columns, "chain"
    )


def _find_linked_cubes(
    sites_xyz: DataFrame, edge_km: float, max_hop_km: float
) -> DataFrame:
    """Return cube pairs with points within `max_hop_km`, identified by their lowest `site_id`.

    Comparing one representative point per cube resolves most pairs. Of the rest, sparse pairs are
    compared by brute force, and dense pairs are subdivided into smaller cubes, most of which are
    pruned by bounding-box distance.
    """
    link_key = ["src", "dst"]
    pairs = (
        _find_neighbouring_boxes(sites_xyz, edge_km, max_hop_km)
        .withColumns({"src": F.col("a.site_id"), "dst": F.col("b.site_id")})
        .filter(F.col("src") < F.col("dst"))
    )
    is_within_hop = (
        distance_km(("a.latitude", "a.longitude"), ("b.latitude", "b.longitude"))
        <= max_hop_km
    )

    def expand_pairs(cube_pairs: DataFrame, contents: DataFrame) -> DataFrame:
        return (
            cube_pairs.select(
                *link_key, F.col("a.cube").alias("in_a"), F.col("b.cube").alias("in_b")
            )
            .join(contents.toDF("in_a", "a"), "in_a")
            .join(contents.toDF("in_b", "b"), "in_b")
        )

    links = []
    while True:
        pairs = stash(pairs.select(*link_key, "a", "b"))
        links.append(pairs.filter(is_within_hop).select(*link_key))
        unresolved_pairs = pairs.join(links[-1], link_key, "left_anti")
        should_subdivide = F.lit(edge_km > _MIN_EDGE_KM) & (
            F.col("a.points") > MAX_DIRECT_COMPARISONS / F.col("b.points")
        )
        points = sites_xyz.select(
            cube_index(edge_km), F.struct(*COORDINATE_COLUMNS)
        ).distinct()
        links.append(
            expand_pairs(unresolved_pairs.filter(~should_subdivide), points)
            .filter(is_within_hop)
            .select(*link_key)
        )
        if unresolved_pairs.filter(should_subdivide).isEmpty():
            return reduce(DataFrame.union, links).distinct()
        edge_km /= 2
        parent_cube = F.struct(
            *(F.shiftright(F.col("cube")[axis], 1).alias(axis) for axis in AXES)
        )
        child_boxes = _compute_bounding_boxes(sites_xyz, edge_km).select(
            parent_cube, F.struct("*")
        )
        pairs = expand_pairs(
            unresolved_pairs.filter(should_subdivide), child_boxes
        ).filter(_boxes_within_radius(max_hop_km))
