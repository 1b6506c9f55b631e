"""Build connected components of verified links from candidate buckets without listing all pairs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.tables import join_summary, materialize
from hourcast.llm.union_find import find_roots, union_links
from hourcast.operators.skew import transform_with_skew_handling

# Approximate maximum number of nodes on each side of a comparison tile.
TILE_SIDE = 512

# Buckets with more nodes than this are merged for comparison if their node sets mostly overlap.
CROWDED = 32

_COMPONENT_SENTINEL = 2**63 - 1


def filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Return the rows of `postings` whose `bucket` occurs more than once."""
    size = F.count("*").over(Window.partitionBy("bucket"))
    shared = transform_with_skew_handling(
        postings.filter(F.col("bucket").isNotNull()),
        ["bucket"],
        usual=lambda df: df.withColumn("size", size).filter("size > 1").drop("size"),
        # A hot bucket (too large for one task) always has multiple rows, so skip the count.
        hot=lambda df, _count: df,
    )
    return materialize(shared)


def link_within_buckets(
    postings: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a union-find forest equivalent to verifying every pair of nodes that share a bucket.

    `postings` has `bucket`, `node` and `rank`. The first pass compares each node only with its
    bucket's leader, the node of lowest rank, which merges a near-duplicate cluster in linear time.
    The second pass compares every pair still in different components, so no connection is missed.

    `verify` receives tiles as rows of `tile`, `node`, `component` and `probe`. It compares each
    probe with the tile's non-probes of a higher component id, and returns matches as `src`, `dst`.
    """
    forest = union_links(verify(materialize(_build_leader_tiles(postings))))
    members = materialize(
        find_roots(postings.drop("rank"), forest, "node", "component")
    )
    unresolved = materialize(_find_unresolved_groups(members))
    if unresolved.isEmpty():
        return forest
    return union_links(verify(materialize(_build_grid_tiles(unresolved))), forest)


def _build_leader_tiles(postings: DataFrame) -> DataFrame:
    leaders = postings.groupBy("bucket").agg(
        F.min(F.struct("rank", "node"))["node"].alias("leader"),
        _block_count(F.count("*")).alias("blocks"),
    )
    followers = join_summary(postings, leaders, "bucket").filter("node != leader")
    assignments = followers.select(
        F.xxhash64("leader", _node_block_id("blocks")).alias("tile"),
        "leader",
        F.explode(F.array("leader", "node")).alias("node"),
    )
    is_probe = F.col("node") == F.col("leader")
    return assignments.distinct().select(
        "tile",
        "node",
        (~is_probe).cast("long").alias("component"),
        is_probe.alias("probe"),
    )


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Return each bucket's `size`, `largest` component, and XOR and MinHash node fingerprints."""
    node_hash = F.xxhash64("node")
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.bit_xor(node_hash).alias("roster"),
        F.min(node_hash).alias("least_tag"),
    )
    return component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(F.struct("size", "component")).alias("largest"),
        F.bit_xor("roster").alias("roster"),
        F.min("least_tag").alias("least_tag"),
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, merging the many that near-duplicates share."""
    fingerprint = F.when(F.col("size") > CROWDED, F.col("least_tag")).otherwise(
        F.col("roster")
    )
    group_key = F.xxhash64("largest.component", fingerprint).alias("group")
    groups = (
        _compute_bucket_stats(members)
        .filter("size > largest.size")
        .select("bucket", group_key)
    )
    regrouped = join_summary(members, groups, "bucket").select(
        "group", "node", "component"
    )
    return regrouped.distinct().withColumnRenamed("group", "bucket")


def _build_grid_tiles(members: DataFrame) -> DataFrame:
    """Tile each bucket to compare the nodes outside its largest component with all its nodes."""
    grids = _compute_bucket_stats(members).select(
        "bucket",
        F.col("largest.component").alias("largest"),
        _block_count(F.col("size") - F.col("largest.size")).alias("rows"),
        _block_count(F.col("size")).alias("columns"),
    )

    def assign_tile(row: Column, col: Column, is_probe: bool) -> Column:
        tile = F.xxhash64("bucket", row, col)
        return F.struct(tile.alias("tile"), F.lit(is_probe).alias("probe"))

    def map_blocks(block_count_col: str, func: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(block_count_col) - 1), func)

    target_tiles = map_blocks(
        "rows", lambda row: assign_tile(row, _node_block_id("columns"), False)
    )
    probe_tiles = map_blocks(
        "columns", lambda col: assign_tile(_node_block_id("rows"), col, True)
    )
    outside_largest = F.col("component") != F.col("largest")
    tiles = F.when(outside_largest, F.concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    component = F.when(outside_largest, F.col("component")).otherwise(
        _COMPONENT_SENTINEL
    )
    members_with_grid = join_summary(members, grids, "bucket")
    return members_with_grid.select(
        "node", component.alias("component"), F.inline(tiles)
    )


def _block_count(node_count: Column) -> Column:
    return F.ceil(node_count / TILE_SIDE)


def _node_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))
