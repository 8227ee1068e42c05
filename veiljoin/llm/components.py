"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from veiljoin.llm.tables import store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two integer columns. Each iteration makes a node's smallest neighbour its
    parent, connects the node to its grandparent, and rewires its other edges to the parents of both
    endpoints, until every component is a star. Path lengths halve per iteration and the edge count
    never grows. High-degree nodes only skew a partial aggregate and joins that Spark can split.
    """
    endpoints = [edge_list[name] for name in edge_list.columns]
    ordered = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = store(ordered.where("node > root").distinct(), "links")
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        parents = store(parents, "parents")
        root_parents = parents.selectExpr("node AS root", "parent AS above")
        rewired_edges = (
            edges.join(parents, "node")
            .join(root_parents, "root", "left")
            .selectExpr(
                "IF(root = parent, node, parent) AS one",
                "coalesce(above, root) AS other",
                "root <> parent OR above IS NOT NULL AS moved",
            )
            .selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS root", "moved"
            )
            .groupBy("node", "root")
            .agg(F.bool_or("moved").alias("moved"))
        )
        observation = Observation()
        observed_edges = rewired_edges.observe(
            observation, F.count_if("moved").alias("moved")
        )
        edges = store(observed_edges, "links").where("node > root").drop("moved")
        if not observation.get["moved"]:
            return edges
