"""Connected components by repeated hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.tables import skew_aware_join, checkpoint_to_storage


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("lower")
    return checkpoint_to_storage(
        edges.where(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", F.lit(1).alias("down")).union(
        edges.select("lower", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), F.count("*").alias("edges")
    )
    return degrees.where("down > 0 AND edges > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node reachable via (left, right).

    The smallest node of each component is omitted. In each iteration, a node takes its smallest
    neighbour as parent; that edge is redirected to the grandparent and every other edge to the
    parents of its endpoints. The edge count never grows, and a path takes O(log n) iterations.
    """
    edges = _canonicalize_edges(input_edges)
    while not _is_star_forest(edges):
        parents = checkpoint_to_storage(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        with_parents = skew_aware_join(edges, parents, "node", ["lower"])
        with_parents = skew_aware_join(
            with_parents,
            parents.toDF("lower", "lower_parent"),
            "lower",
            ["node"],
            "left",
        )
        upper = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        lower = F.coalesce("lower_parent", "lower")
        edges = _canonicalize_edges(
            with_parents.select(upper.alias("left"), lower.alias("right"))
        )
    return edges.toDF("node", "component")
