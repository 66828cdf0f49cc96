"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from panelworks.operators.partitions import materialize_summary


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node ``id`` with the smallest id in its ``component``, given ``edges`` with columns ``a`` and ``b``.
    Isolated nodes and the smallest node of each component are their own labels and are omitted from the result.

    In each iteration, a node's parent is its smallest neighbour. An edge to a parent is redirected to the grandparent,
    and any other edge to the parents of its endpoints (Liu and Tarjan, "Simple Concurrent Connected Components
    Algorithms", 2022). The edge count never grows, and chains halve in length per iteration. Each iteration is
    materialized, so losing an executor reruns only its own tasks, and both sides of each join are stored tables whose
    skewed partitions Spark can split.
    """
    while True:
        oriented = edges.select(
            greatest("a", "b").alias("id"), least("a", "b").alias("lower")
        )
        distinct_edges = materialize_summary(
            oriented.filter("id > lower").distinct(), "links"
        )
        endpoints = distinct_edges.selectExpr(
            "inline(array(struct(id, lower, 1 AS down), struct(lower AS id, lower, 0 AS down)))"
        )
        nodes = endpoints.groupBy("id").agg(
            F.min("lower").alias("parent"),
            expr("max(down) = 1 AND count(*) > 1").alias("unsettled"),
        )
        nodes = materialize_summary(nodes, "parents")
        if nodes.filter("unsettled").isEmpty():
            return distinct_edges.withColumnRenamed("lower", "component")
        lower_parents = nodes.selectExpr("id AS lower", "parent AS b")
        edges_with_parents = distinct_edges.join(nodes, "id").join(
            lower_parents, "lower"
        )
        edges = edges_with_parents.selectExpr(
            "IF(lower = parent, id, parent) AS a", "b"
        )
