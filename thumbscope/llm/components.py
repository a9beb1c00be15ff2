"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a path of ``n`` nodes converges in about ``log n`` iterations. Adjacency lists are
never collected: minima are aggregated and joined back. Both sides of each join are materialized,
so adaptive query execution can split the skewed partitions of high-degree nodes across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from thumbscope.runtime import Stage


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's minimum smaller neighbour and whether it is a star leaf or centre."""
    endpoints = edges.select(col("high").alias("node"), "low").unionByName(
        edges.select(col("low").alias("node")), allowMissingColumns=True
    )
    is_converged = (count("low") == 0) | (count("*") == 1)
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), is_converged.alias("is_settled")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(nodes.select(col("node").alias("low"), "least"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = stage(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges.join(min_neighbours, "high").select(
        new_high.alias("high"), col("least").alias("low")
    )


def smallest_reachable(pairs: DataFrame, stage: Stage) -> DataFrame:
    """Compute connected components, returning ``node`` and ``root`` for every non-root node.

    ``pairs`` is an undirected edge list with two id columns and may contain duplicates. The root
    is the smallest node in its component. The result is materialized by ``stage``.
    """
    src, dst = (col(name) for name in pairs.columns)
    edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    while True:
        edges = stage(edges.distinct())
        nodes = stage(_summarize_nodes(edges))
        if nodes.filter(~col("is_settled")).isEmpty():
            return edges.toDF("node", "root")
        edges = _small_star(stage(_large_star(edges, nodes)), stage)


def with_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add or replace ``output_col`` with the root of ``node_col``, defaulting to the node id."""
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")
