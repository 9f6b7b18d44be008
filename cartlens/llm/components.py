"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import skew_aware_lookup
from cartlens.workspace import materialize


def _canonical_edges(
    edges: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return materialize(oriented_edges.filter(F.col("high") != F.col("low")).distinct())


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's parent, degree and number of edges to smaller nodes.

    The parent is the minimum of the node and its neighbours.
    """
    endpoints = edges.select("low", F.explode(F.array("high", "low")).alias("node"))
    return endpoints.groupBy("node").agg(
        F.min("low").alias("parent"),
        F.count("*").alias("degree"),
        F.count_if(F.col("low") < F.col("node")).alias("downwards"),
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each node connected to another node in a two-column edge list.

    The root is the smallest node in the component. Each iteration sets a node's parent to the
    minimum of itself and its neighbours. The edge to the parent is redirected to the grandparent
    (pointer jumping), and every other edge to the parents of its endpoints. Path lengths halve,
    the edge count never grows, and each component converges to a star centred on its root.
    """
    edges = _canonical_edges(input_edges, *input_edges.columns)
    while True:
        nodes = materialize(_aggregate_neighbours(edges))
        if nodes.filter((F.col("downwards") > 0) & (F.col("degree") > 1)).isEmpty():
            return nodes.select("node", F.col("parent").alias("root"))
        for endpoint in ("high", "low"):
            parents = nodes.drop("downwards").toDF(
                endpoint, f"{endpoint}_parent", "degree"
            )
            edges = skew_aware_lookup(edges, parents, endpoint, "degree").drop("degree")
        is_parent_edge = F.col("low") == F.col("high_parent")
        new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        edges = _canonical_edges(edges, new_src, "low_parent")


def group_linked_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes in multi-row components, with each component's ``leader`` and ``group_size``.

    Each ``node`` represents ``copies`` identical rows, and ``first`` is the sort key of the
    top-ranked one. The leader is the component's minimum ``first``; the size is its row count.
    """
    members = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .filter(F.isnotnull("root") | (F.col("copies") > 1))
        .withColumn("root", F.coalesce("root", "node"))
    )
    groups = members.groupBy("root").agg(
        F.min("first").alias("leader"),
        F.sum("copies").alias("group_size"),
        F.count("*").alias("members"),
    )
    return skew_aware_lookup(members, materialize(groups), "root", "members").drop(
        "root", "members", "first"
    )
