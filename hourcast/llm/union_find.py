"""Union-find (connected components) over an edge list, using only the DataFrame API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import materialize


def union_links(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Compute connected components of `edges` (`src`, `dst`), extending `forest` if given.

    The result maps each non-root `node` to its `root`, the smallest node in its component. Each
    iteration hooks every root to its smallest neighbour, then compresses paths by pointer jumping.
    Every step is a partial aggregation or a join, so no component has to fit in a single task,
    and the number of iterations is logarithmic in the size of the largest component.
    """
    edges = _between_roots(edges, forest)
    if forest is None:
        forest = edges.toDF("node", "root").limit(0)
    while not edges.isEmpty():
        new_roots = _flatten(
            edges.groupBy("src").agg(F.min("dst")).toDF("node", "root")
        )
        forest = materialize(
            find_roots(forest, new_roots, "root", "root").unionByName(new_roots)
        )
        edges = _between_roots(edges, new_roots)
    return forest


def find_roots(
    df: DataFrame, forest: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Look up the root of each node in `node_col` and store it in `root_col`."""
    root_lookup = forest.select(
        F.col("node").alias(node_col), F.col("root").alias("_found")
    )
    joined = df.join(root_lookup, node_col, "left")
    return joined.withColumn(root_col, F.coalesce("_found", node_col)).drop("_found")


def _between_roots(edges: DataFrame, forest: DataFrame | None) -> DataFrame:
    """Return the edges between different trees, directed from the larger root to the smaller."""
    if forest is not None:
        edges = find_roots(
            find_roots(edges, forest, "src", "src"), forest, "dst", "dst"
        )
    endpoints = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias(
        "dst"
    )
    return materialize(edges.filter("src != dst").select(*endpoints))


def _flatten(parents: DataFrame) -> DataFrame:
    while True:
        grandparents = materialize(find_roots(parents, parents, "root", "grandparent"))
        parents = grandparents.select("node", F.col("grandparent").alias("root"))
        if grandparents.filter("grandparent != root").isEmpty():
            return parents
