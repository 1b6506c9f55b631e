"""Connected components of a graph given as a DataFrame of edges."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import checkpoint, pickle_module_by_value

pickle_module_by_value(__name__)

# A task contracts this many Arrow batches of edges at a time, which bounds its memory usage.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, partition_key: Column) -> DataFrame:
    """Map each `node` in `edges` (bigint `src`, `dst`) to the lowest node ID in its `component`.

    Each iteration splits the edges into chunks and contracts each chunk independently. A node
    that appears in several chunks links their roots, and those links form a much smaller graph
    for the next iteration. The first iteration co-locates edges by `partition_key`. Later ones
    partition by the lower seeded hash of the two endpoints, so even a single long path shrinks
    by a constant factor per iteration. No component has to fit in a single task.
    """
    mappings = []
    for seed in count():
        # Each window partition holds at most one row per chunk.
        node_window = Window.partitionBy("node").orderBy("root")
        node_roots = checkpoint(
            edges.withColumn("_locality", partition_key)
            .hint("rebalance", "_locality")
            # Use a total order so that a retried task produces the same chunks.
            .sortWithinPartitions("_locality", "src", "dst")
            .select("src", "dst")
            .mapInArrow(_contract_chunks, "node long, root long")
            .withColumn("lowest", F.first("root").over(node_window))
            .withColumn("leads", F.row_number().over(node_window) == 1)
        )
        mappings.append(
            node_roots.filter("leads").select("node", F.col("root").alias("component"))
        )
        root_links = node_roots.filter(F.col("root") != F.col("lowest"))
        if root_links.isEmpty():
            break
        edges = root_links.select(
            F.col("root").alias("src"), F.col("lowest").alias("dst")
        ).distinct()
        partition_key = F.least(
            F.xxhash64("src", F.lit(seed)), F.xxhash64("dst", F.lit(seed))
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = components.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
        )
        roots = _find_component_roots(len(nodes), endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _find_component_roots(node_count: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, using union-find with path compression."""
    parent = np.arange(node_count)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return parent
