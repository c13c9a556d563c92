"""Connected components by alternating star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm shortens paths
geometrically and needs only a per-node minimum and a join, so no node's adjacency list is ever collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.operators.balance import lookup_join
from catalogflow.workspace import materialize, release


def component_roots(edges: DataFrame) -> DataFrame:
    """Given undirected edges (a, b), return each `node` with its `root`, the smallest node in its component.

    Roots themselves, including isolated nodes, have no row.
    """
    pointers = edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    pointers = materialize(pointers.distinct())
    while not _is_star_forest(pointers):
        for contract in (_small_star, _large_star):
            previous = pointers
            pointers = materialize(contract(pointers))
            release(previous)
    return pointers


def _min_roots(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(pointers: DataFrame) -> DataFrame:
    """Keep only each node's smallest root and point its other roots to that one."""
    joined = lookup_join(pointers, _min_roots(pointers), ["node"], "inner")
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _large_star(pointers: DataFrame) -> DataFrame:
    """Point each node to its root's smallest root, if there is one (pointer jumping)."""
    joined = lookup_join(
        pointers, _min_roots(pointers).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another node."""
    endpoints = pointers.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == "node").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").count() == 0
