"""Connected components using only joins and aggregations.

Large-star and small-star steps alternate until every component is a star around its minimum node (Kiveris et al.,
SoCC 2014). The edge count never grows, and no step collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from sightline.operators.skew import attach
from sightline.storage.scratch import materialize, materialize_measured, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by the ``(a, b)`` rows of ``input_edges``.

    A component's id is its minimum node. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    stale_dfs: list[DataFrame] = []
    while True:
        edges = materialize(edges.distinct())
        release(*stale_dfs)
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes, metrics = materialize_measured(
            symmetric_edges.groupBy("node").agg(
                expr("least(node, min(other)) AS component"), expr("count(*) AS degree")
            ),
            unsettled=expr("count_if(component < node AND degree > 1)"),
        )
        if not metrics["unsettled"]:
            release(edges)
            return nodes.drop("degree")
        stale_dfs = [edges, nodes]
        edges = _small_star(_large_star(edges, nodes))


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with ``new_edges``."""
    new_edges, metrics = materialize_measured(new_edges, count=count("*"))
    if not metrics["count"]:
        return components
    return connected_components(
        new_edges.unionByName(components.selectExpr("node AS a", "component AS b"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    min_neighbors = nodes.filter("component < node AND degree > 1").selectExpr(
        "node AS low", "component"
    )
    return edges.join(min_neighbors, "low", "left").selectExpr(
        "high", "coalesce(component, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(expr("min(low) AS hub"))
    return attach(edges, min_neighbors, "high", "inner").selectExpr(
        "if(low = hub, high, low) AS high", "hub AS low"
    )
