import heapq
from collections import Counter

import numpy as np

from catalogflow.llm.leaf_splits import descend_levels, split_leaves
from catalogflow.operators.small import create_local_df
from tests.support.compare import assert_rows

N_TOP = 3


def member_table(spark, leaves, projections):
    return create_local_df(
        spark,
        list(zip(leaves, projections.tolist())),
        "leaf long, heights array<float>",
    )


def reference_leaf_order(entries, projections, thresholds):
    """Yield leaves in best-first order using a single priority queue across all levels."""
    queue = sorted((cost, leaf, 0) for leaf, cost in entries)
    while queue:
        cost, leaf, level = heapq.heappop(queue)
        if level == len(thresholds):
            yield leaf
        elif leaf not in thresholds[level]:
            heapq.heappush(queue, (cost, leaf, level + 1))
        else:
            margin = projections[level] - thresholds[level][leaf]
            heapq.heappush(queue, (cost, N_TOP + 2 * leaf + (margin > 0), level + 1))
            heapq.heappush(
                queue, (cost + margin**2, N_TOP + 2 * leaf + (margin <= 0), level + 1)
            )


def test_descend_levels_matches_priority_queue_order(spark):
    rng = np.random.default_rng(4)
    members_df = member_table(
        spark, [0] * 300 + [1] * 90 + [2] * 20, rng.normal(size=(410, 3))
    )
    _, levels = split_leaves(members_df, N_TOP, n_levels=3, max_rows=50)
    thresholds = [dict(level.collect()) for level in levels]
    assert list(map(len, thresholds)) == [2, 2, 4]

    entries, expected = [], []
    for query_id in range(30):
        projections, costs = (
            rng.normal(size=3).astype(np.float32).tolist(),
            rng.uniform(size=N_TOP).tolist(),
        )
        entries += [
            (query_id, leaf, cost, 10, projections) for leaf, cost in enumerate(costs)
        ]
        probed_leaves = zip(
            reference_leaf_order(enumerate(costs), projections, thresholds),
            range(0, 35, 10),
        )
        expected += [
            (query_id, leaf, budget_used) for leaf, budget_used in probed_leaves
        ]
    queues = create_local_df(
        spark,
        entries,
        "query_id long, leaf long, cost double, weight long, heights array<float>",
    )
    assert_rows(
        descend_levels(queues, levels, N_TOP, budget=35).select(
            "query_id", "leaf", "spent"
        ),
        expected,
    )


def test_split_keeps_duplicates_together_and_avoids_undersized_leaves(spark):
    projections = np.vstack(
        (np.zeros((150, 4)), np.random.default_rng(5).normal(size=(250, 4)))
    )
    members_df, _ = split_leaves(
        member_table(spark, [0] * 400, projections), N_TOP, n_levels=4, max_rows=80
    )
    rows = members_df.collect()
    sizes, (duplicate_leaf,) = Counter(row.leaf for row in rows), {
        row.leaf for row in rows if not any(row.heights)
    }
    assert sizes.total() == 400 and sizes.pop(duplicate_leaf) <= 300
    assert all(20 <= size <= 80 for size in sizes.values())
