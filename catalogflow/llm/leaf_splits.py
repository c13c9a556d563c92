"""Extend a random projection forest beyond the depth that its training sample supports.

These levels grow with the data, so they are stored as DataFrames. All nodes on one such level of a tree share a random
direction (Hyvönen et al., 2016), so each vector needs only one projection per level (`heights`). The projections are
shuffled instead of the vector. Each node's threshold is aggregated over all its rows. In a forest with
`n_top_leaves` fitted leaves, leaf x splits into n_top_leaves + 2x and n_top_leaves + 2x + 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.llm.sharing import join_lookup, materialize_narrow
from catalogflow.workspace import materialize, release


def split_leaves(
    members: DataFrame, n_top_leaves: int, n_levels: int, max_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split leaves with more than `max_rows` members (leaf, heights) in two, for up to `n_levels` levels.

    Returns the members with their final leaf assignments, and one (leaf, threshold) DataFrame per level. Each side of a
    split gets at least a quarter of the rows, so a leaf is not split once half its rows are duplicates of one vector.
    """
    members, levels = materialize(members), []
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    threshold = F.when(median < q3, median).otherwise(q1).alias("threshold")
    for level in range(n_levels):
        quartiles = F.percentile_approx(
            F.col("heights")[level], [0.25, 0.5, 0.75]
        ).alias("quartiles")
        leaf_stats = members.groupBy("leaf").agg(F.count("*").alias("size"), quartiles)
        splits = materialize_narrow(
            leaf_stats.filter((F.col("size") > max_rows) & (q1 < q3)).select(
                "leaf", threshold
            )
        )
        if splits.isEmpty():
            break
        levels.append(splits)
        reassigned = join_lookup(members, splits, ["leaf"], "left").withColumn(
            "leaf", _child_leaf_id(n_top_leaves, _split_margin(level) > 0)
        )
        members, previous_members = materialize(reassigned.drop("threshold")), members
        release(previous_members)
    return members, levels


def descend_levels(
    queues: DataFrame, levels: Sequence[DataFrame], n_top_leaves: int, budget: int
) -> DataFrame:
    """Expand the queries' priority queues (query_id, leaf, cost, weight, spent, heights) through each level.

    `spent` is the cumulative weight of a query's lower-cost entries, and an entry is pruned once it reaches `budget`.
    The child on the query's side of a split inherits its parent's cost, so a pruned entry could never have been
    dequeued within the budget.
    """
    cost_window = (
        Window.partitionBy("query_id")
        .orderBy("cost", "leaf")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for level, splits in enumerate(levels):
        margin = _split_margin(level)
        near = F.struct(_child_leaf_id(n_top_leaves, margin > 0).alias("leaf"), "cost")
        far = F.struct(
            _child_leaf_id(n_top_leaves, margin <= 0).alias("leaf"),
            (F.col("cost") + margin * margin).alias("cost"),
        )
        children = F.inline(
            F.when(margin.isNull(), F.array(near)).otherwise(F.array(near, far))
        )
        expanded = join_lookup(queues, splits, ["leaf"], "left").select(
            "query_id", "weight", "heights", children
        )
        ranked = expanded.withColumn(
            "spent", F.zeroifnull(F.sum("weight").over(cost_window))
        )
        queues = materialize(ranked.filter(F.col("spent") < budget))
    return queues


def _split_margin(level: int) -> Column:
    """Return a point's projection minus its leaf's threshold, or null if the leaf is not split."""
    return F.col("heights")[level].cast("double") - F.col("threshold")


def _child_leaf_id(n_top_leaves: int, is_upper: Column) -> Column:
    return F.coalesce(n_top_leaves + 2 * F.col("leaf") + is_upper.cast("long"), "leaf")
