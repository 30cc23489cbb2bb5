"""Distributed union-find, using only DataFrame operations.

Each iteration hooks every node to its smallest lower-numbered neighbour, compresses the resulting
forest by pointer jumping, and contracts the edges onto the roots. Every two iterations at least
halve the remaining nodes. No step collects a node's neighbours: minima are partially aggregated
before the shuffle, and adaptive query execution splits joins skewed by a high-degree root.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from martwright.llm.staging import materialise_and_count

_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each `node` and its `component` for undirected edges given as two integer columns.

    A component's id is its smallest node, which has no row of its own; `with_component` fills it
    in. Pass a previous result as `existing` to update it incrementally. Self-loops, duplicate
    edges and edges with a null endpoint are ignored.
    """
    forest = edges.toDF("node", "component").limit(0) if existing is None else existing
    pending, edge_count = materialise_and_count(
        _contract_edges(edges.toDF("low", "high"), forest)
    )
    while edge_count:
        # The graph shrinks quickly, so reduce the number of tasks and output files to match.
        num_partitions = math.ceil(edge_count / _EDGES_PER_TASK)
        parents = pending.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("component")
        )
        roots = _compress_paths(parents, num_partitions)
        forest = with_component(forest, "component", roots).unionByName(roots)
        pending, edge_count = materialise_and_count(
            _contract_edges(pending, roots).coalesce(num_partitions)
        )
    return forest


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, name: str = "component"
) -> DataFrame:
    """Set column `name` to the component of each row's node, defaulting to the node itself."""
    lookup = components.toDF("_node", "_component")
    joined = df.join(lookup, col(node_col) == col("_node"), "left")
    return joined.withColumn(name, coalesce("_component", node_col)).drop(
        "_node", "_component"
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, dropping self-loops and duplicate edges."""
    for endpoint in ("low", "high"):
        edges = with_component(edges, endpoint, roots, name=endpoint)
    endpoints = least("low", "high").alias("low"), greatest("low", "high").alias("high")
    return edges.filter(col("low") != col("high")).select(*endpoints).distinct()


def _compress_paths(forest: DataFrame, num_partitions: int) -> DataFrame:
    """Point every node at its root by pointer jumping, doubling the distance each iteration."""
    changed = True
    while changed:
        ancestors = with_component(forest, "component", forest, name="ancestor")
        ancestors, changed = materialise_and_count(
            ancestors.coalesce(num_partitions), "ancestor != component"
        )
        forest = ancestors.select("node", col("ancestor").alias("component"))
    return forest
