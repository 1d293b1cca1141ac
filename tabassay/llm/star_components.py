"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation followed by a join, so a node's adjacency list is never collected.
"""

from pyspark.sql import DataFrame

from tabassay.functions.frames import aggregate
from tabassay.llm.storage import checkpoint_to_parquet


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list, where `component` is the smallest reachable node id.

    The smallest node of each component is omitted from the output. Self-loops and duplicate edges are ignored.
    """
    oriented_edges = (
        edge_list.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = checkpoint_to_parquet(oriented_edges.distinct())
    while True:
        large_star_edges = _large_star(edges)
        edges = _small_star(large_star_edges)
        if large_star_edges.union(edges).where("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _find_min_neighbors(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return _deduplicate_edges(
        joined.selectExpr(
            "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_find_min_neighbors(edges), "high")
    return _deduplicate_edges(
        joined.selectExpr(
            "if(low = smallest, high, low) AS high",
            "smallest AS low",
            "low != smallest AS moved",
        )
    )


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(aggregate(edges, ["high"], smallest="min(low)"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(
        aggregate(edges, ["high", "low"], moved="bool_or(moved)")
    )
