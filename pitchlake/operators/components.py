"""Connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.operators.graph import Graph
from pitchlake.relational import aggregate
from pitchlake.runtime import materialize

_HOPS_PER_PASS = 8


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of each ``node``.

    ``edges`` holds undirected edges between ``node`` and ``neighbour``. Each pass assigns every
    node the label with the smallest hash within a few hops. Nodes with the same label are then
    contracted, and the next pass runs on the remaining edges. Even a path graph shrinks by a
    constant factor per pass, so the number of passes is logarithmic.
    """
    components_df = nodes.selectExpr("*", "node AS component")
    graph = _build_undirected_graph(edges)
    while graph.size:
        with graph:
            labels = _propagate_labels(graph)
            neighbour_labels = graph.attach(labels).selectExpr(
                "neighbour AS node", "label AS neighbour"
            )
            label_pairs = neighbour_labels.distinct().join(labels, "node")
            graph = _build_undirected_graph(
                label_pairs.selectExpr("label AS node", "neighbour")
            )
        components_df = components_df.join(
            labels.toDF("component", "label"), "component", "left"
        ).selectExpr(*nodes.columns, "coalesce(label, component) AS component")
    return components_df


def _build_undirected_graph(edges: DataFrame) -> Graph:
    """Build a graph with edges in both directions, plus self-loops so nodes see their own label."""
    endpoint_pairs = (
        "node, neighbour, neighbour, node, node, node, neighbour, neighbour"
    )
    symmetric_edges = edges.filter("node != neighbour").selectExpr(
        f"stack(4, {endpoint_pairs}) AS (node, neighbour)"
    )
    return Graph(symmetric_edges.distinct())


def _propagate_labels(graph: Graph) -> DataFrame:
    labels = graph.nodes().selectExpr("node", "node AS label")
    for _ in range(_HOPS_PER_PASS):
        labels = aggregate(
            graph.attach(labels),
            ["neighbour AS node"],
            "min_by(label, xxhash64(label)) AS label",
        )
    return materialize(labels)
