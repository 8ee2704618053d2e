"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least

from faultcast.workspace import materialize_lookup, materialize, materialize_with_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has integer endpoints ``a`` and ``b``. Roots have no output row of their own. In each
    iteration, a node's parent is its smallest neighbour. The edge to the parent is shortcut to the
    grandparent, and every other edge is reattached to the parents of its endpoints (Liu and Tarjan,
    SOSA 2019). The edge count never grows, and path lengths halve in each iteration.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        parents = materialize_lookup(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        edges, stats = materialize_with_stats(
            edges.join(parents, "node")
            .join(parents.toDF("root", "root_parent"), "root", "left")
            .selectExpr(
                "IF(root = parent, node, parent) AS a",
                "coalesce(root_parent, root) AS b",
                "root != parent OR root_parent IS NOT NULL AS moved",
            )
            .groupBy(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
            .agg(bool_or("moved").alias("moved")),
            n_moved="count_if(moved)",
        )
        edges = edges.filter("node != root").select("node", "root")
        if not stats["n_moved"]:
            return edges
