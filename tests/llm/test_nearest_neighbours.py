import math
from collections import defaultdict

import numpy as np
import pytest

from catalogflow.llm import nearest_neighbours
from catalogflow.llm.jobs import embedding_neighbours
from catalogflow.llm.nearest_neighbours import build_index, search, get_probed_leaves
from catalogflow.llm.projection_forest import ProjectionForest
from catalogflow.operators.small import create_local_df
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import load


def vector_table(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", "'extra' AS leaves", "'extra' AS query_id", "'extra' AS score"
    )


def brute_force(vectors, query_ids, k):
    def get_top_k(query_id):
        scores = (
            (math.fsum(np.multiply(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        return sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]

    return [
        (qid, rank, vec_id, -score)
        for qid in query_ids
        for rank, (score, vec_id) in enumerate(get_top_k(qid), 1)
    ]


def assert_recall(result, vectors, query_ids, k):
    actual = sorted(collect_rows(result))
    expected = brute_force(vectors, query_ids, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [np.dot(vectors[row[0]], vectors[row[2]]) for row in actual]
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def members_by_leaf(index):
    members = defaultdict(set)
    for vec_id, leaf in index.rows.selectExpr("vec_id", "explode(leaves)").collect():
        members[leaf].add(vec_id)
    return members


def clustered_vectors(n_rows):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=n_rows)] + rng.normal(
        0, 0.25, (n_rows, 16)
    )
    return dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in load(sample_dir, "embeddings")
    }
    result = embedding_neighbours(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_recall(
        result, vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )


def test_recall_with_deep_trees_fitted_on_sampled_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.normal(size=(4000, 12)) * rng.uniform(0.2, 3, (4000, 1))).tolist()
        )
    )
    df = vector_table(spark, vectors.items())
    index = build_index(df, n_trees=8, leaf_rows=64, sample_rows=800)
    assert index.leaf_sizes.sum() == 8 * len(vectors)
    result = search(index, df.filter("vec_id % 40 = 0"), 10, calibration_queries=40)
    assert_recall(result, vectors, range(0, 4000, 40), 10)


def test_bounds_leaf_size_with_small_sample_and_ranks_only_probed_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest_neighbours, "FIRST_TRY_LEAVES", 4)
    vectors = clustered_vectors(6000)
    query_ids = range(0, 6000, 100)
    df = vector_table(spark, vectors.items())
    index = build_index(df, n_trees=6, leaf_rows=40, sample_rows=128)
    queries = df.filter("vec_id % 100 = 0")
    members = members_by_leaf(index)
    assert index.leaf_sizes.max() > 300 and max(map(len, members.values())) <= 80
    assert sum(map(len, members.values())) == 6 * len(vectors)

    candidates = {query_id: {query_id} for query_id in query_ids}
    for query_id, leaf in get_probed_leaves(index, queries, 10).collect():
        candidates[query_id] |= members[leaf]
    assert (
        np.mean([len(candidate_ids) for candidate_ids in candidates.values()])
        < len(vectors) / 10
    )
    result = search(index, queries, 10)
    subsets = (
        {vec_id: vectors[vec_id] for vec_id in candidates[query_id]}
        for query_id in query_ids
    )
    assert_rows(
        result,
        [
            row
            for qid, subset in zip(query_ids, subsets)
            for row in brute_force(subset, [qid], 10)
        ],
    )
    assert_recall(result, vectors, query_ids, 10)


def test_oversized_leaf_breaks_ties_by_smallest_id_across_tiles(
    spark, monkeypatch, as_if_large, configure
):
    monkeypatch.setattr(nearest_neighbours, "TILE_ROWS", 40)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    vectors = {
        vec_id: [0.3, 0.7, 0.1] if vec_id % 2 == 0 else [-vec_id / 999, 0.0, 0.1]
        for vec_id in range(400)
    }
    df = vector_table(spark, vectors.items())
    result = search(
        build_index(df, n_trees=2, leaf_rows=50), df.filter("vec_id % 4 = 0"), 5
    )
    assert_rows(result, brute_force(vectors, range(0, 400, 4), 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 4.0]),
        (None, [9.0, 9.0]),
    ]
    df = vector_table(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    expected = brute_force(
        {1: [1.0, 2.0], 2: [-3.0, 0.0], 3: [0.0, 4.0]}, [1, 2, 3], 20
    )
    assert_rows(search(build_index(df), df, 20), expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    df = vector_table(spark, rows)
    assert search(build_index(df), df, 3).count() == 0


def test_traversal_starts_with_query_leaves_and_visits_each_leaf_once():
    points = np.random.default_rng(2).normal(size=(501, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = ProjectionForest.fit(points[1:], 1.0, n_trees=3, depth=4, seed=0)
    visited, costs = map(list, zip(*forest.visit(points[0])))
    assert costs == sorted(costs)
    assert visited[:3] == forest.leaves(points[:1])[0].tolist()
    assert sorted(visited) == list(range(3 * 16))
