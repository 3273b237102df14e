"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and adjacency lists are never materialized.
"""

from pyspark.sql import DataFrame

from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate, union_all
from skyferry.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component."""
    current_edges = checkpoint(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    return current_edges.selectExpr("a AS node", "b AS root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = Lookup.of(
        aggregate(edges, ["a AS node"], "min(b) AS lowest")
    ).select("node AS b", "lowest")
    return join_lookup(edges, min_neighbours, ["b"], "left").selectExpr(
        "a", "coalesce(lowest, b) AS b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    min_neighbours = Lookup.of(aggregate(edges, ["a"], "min(b) AS lowest"))
    neighbour_edges = join_lookup(edges, min_neighbours, ["a"]).selectExpr(
        "b AS a", "lowest AS b"
    )
    return _canonicalize_edges(
        union_all(neighbour_edges, min_neighbours.rows.selectExpr("a", "lowest AS b"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = aggregate(
        _symmetrize_edges(edges), ["a"], "count(*) AS neighbours", "min(b) AS lowest"
    )
    return node_stats.where("lowest < a AND neighbours > 1").isEmpty()
