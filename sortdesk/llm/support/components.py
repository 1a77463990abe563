"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortdesk.llm.support.batches import map_tuples
from sortdesk.llm.support.joins import HotKeys
from sortdesk.llm.support.workspace import Store

# Maximum number of edges a task contracts at once, to bound its memory usage.
MAX_EDGES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame, materialize: Store) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Component roots are omitted.

    ``edges`` must have two non-null integer columns. Each iteration contracts the edges within each
    partition, then applies pointer jumping (linking nodes to their grandparents), so paths shrink geometrically.
    Edges are partitioned by their larger endpoint to avoid skew when many point to the same root.
    """
    endpoint_cols = edges.columns
    forest = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("component"),
    )
    while True:
        # Contract before the shuffle so each node has one edge per task, regardless of its degree.
        forest = materialize(
            _contract_edges(_contract_edges(forest).repartition("node"))
        )
        degrees_df = _count_node_degrees(forest)
        if degrees_df.where("parents > 1 OR (parents = 1 AND children > 0)").isEmpty():
            return forest
        parents_df = (
            forest.groupBy("node")
            .agg(F.min("component"))
            .toDF("component", "grandparent")
        )
        joined_df = HotKeys.from_counts(degrees_df, "component", "children").join(
            forest, parents_df, "node", "left"
        )
        forest = joined_df.select(
            "node", F.coalesce("grandparent", "component").alias("component")
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if it has no match."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _count_node_degrees(forest: DataFrame) -> DataFrame:
    nodes_df = forest.selectExpr(
        "stack(2, node, true, component, false) AS (component, is_child)"
    )
    is_child = F.col("is_child")
    return nodes_df.groupBy("component").agg(
        F.count_if(is_child).alias("parents"), F.count_if(~is_child).alias("children")
    )


def _contract_edges(forest: DataFrame) -> DataFrame:
    return map_tuples(forest, _to_star_edges, "node bigint, component bigint")


def _to_star_edges(edges: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Run union-find on each chunk of ``edges``, yielding edges that link nodes directly to their smallest root."""
    for chunk in batched(edges, MAX_EDGES_IN_MEMORY):
        parent: dict[int, int] = {}
        for src, dst in chunk:
            min_root, max_root = sorted(
                (_find_root(parent, src), _find_root(parent, dst))
            )
            if min_root != max_root:
                parent[max_root] = min_root
        yield from ((node, _find_root(parent, node)) for node in parent)


def _find_root(parent: dict[int, int], node: int) -> int:
    root = node
    while root in parent:
        root = parent[root]
    while node != root:
        parent[node], node = root, parent[node]
    return root
