"""Connected components, using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.session import materialize_as_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with the smallest node in its component as `root`.

    Roots and isolated nodes are omitted. Paths shrink geometrically, so even a very long one takes few
    iterations, and no iteration collects a node's neighbours in one place.

    Each iteration is materialized as Parquet. A checkpoint would retain the plan's size estimate, which every join
    squares, and after about ten iterations Spark would spend minutes multiplying these estimates.
    """
    endpoint_cols = ", ".join(edges.columns)
    directed_edges = edges.selectExpr(
        f"greatest({endpoint_cols}) AS node", f"least({endpoint_cols}) AS root"
    ).where("node != root")
    directed_edges = materialize_as_parquet(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_as_parquet(
            _link_to_min_root(_shortcut_links(directed_edges))
        )
    return directed_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*exprs("min(root) AS lowest"))


def _shortcut_links(edges: DataFrame) -> DataFrame:
    """Large-star step: redirect each edge from its root to that root's own smallest root, if it has one."""
    next_roots_df = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_skewed(edges, next_roots_df, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _link_to_min_root(edges: DataFrame) -> DataFrame:
    """Small-star step: keep only each node's edge to its smallest root, and connect its other roots to that root."""
    return (
        join_skewed(edges, _min_root_per_node(edges), ["node"])
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a root has no other edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, has_root)"
    )
    nodes_df = endpoints_df.groupBy("end").agg(
        *exprs("bool_or(has_root) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.where("unsettled").isEmpty()
