"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.frames import salted_lookup, materialize, materialize_and_count


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``input_edges`` has node id columns ``left`` and ``right``. In each iteration, a node takes the
    smallest of its lower-id neighbours as its parent, moves its other edges to that parent, and
    points to its grandparent (pointer jumping), which halves path lengths. Each iteration is
    materialized to shared storage. Joins are salted by the opposite endpoint to handle skew from
    high-degree nodes.
    """
    edges = input_edges.filter("left != right").select(
        *_orient_edge(F.col("left"), F.col("right"))
    )
    edges = materialize(edges.distinct(), "edges")
    n_moved = 1
    while n_moved:
        parents = materialize(
            edges.groupBy("node").agg(F.min("target").alias("parent")), "parents"
        )
        joined = salted_lookup(edges, parents, ["node"], "target")
        joined = salted_lookup(
            joined, parents.toDF("target", "beyond"), ["target"], "node"
        )
        is_parent_edge = F.col("target") == F.col("parent")
        source = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        has_moved = (~is_parent_edge | F.isnotnull("beyond")).alias("moved")
        edges = joined.select(
            *_orient_edge(source, F.coalesce("beyond", "target")), has_moved
        )
        edges, n_moved = materialize_and_count(
            edges.filter("node != target"), "edges", F.col("moved")
        )
    return parents.withColumnRenamed("parent", "root")


def _orient_edge(left: Column, right: Column) -> tuple[Column, Column]:
    return F.greatest(left, right).alias("node"), F.least(left, right).alias("target")
