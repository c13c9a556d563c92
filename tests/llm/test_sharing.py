import pytest

from catalogflow.llm import sharing
from catalogflow.llm.sharing import (
    join_sparse_lookup,
    partitions_for,
    split_by_bloom_filter,
)
from catalogflow.operators.small import create_local_df
from tests.support.compare import assert_rows

LIMITS = {
    "broadcast": {},
    "filtered": {"BROADCAST_NUMBERS": -1},
    "crowded filter": {"BROADCAST_NUMBERS": -1, "FILTER_WORDS": 2},
    "shuffled": {"BROADCAST_NUMBERS": -1, "FILTER_WORDS": 1},
}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limits", LIMITS.values(), ids=LIMITS)
def test_all_lookup_strategies_match_regular_join(
    spark, as_if_large, monkeypatch, limits, how
):
    for name, value in limits.items():
        monkeypatch.setattr(sharing, name, value)
    texts = [
        (doc_id, f"text {n}")
        for n, doc_id in enumerate([*range(-200, 200), *[7] * 200, None, None])
    ]
    labels = {doc_id: doc_id % 2 for doc_id in range(-70, 350, 7)}
    docs_df = create_local_df(spark, texts, "doc_id int, text string")
    lookup_df = create_local_df(
        spark, [*labels.items(), (None, 1)], "doc_id long, label int"
    )
    expected = [
        (doc_id, text, labels.get(doc_id))
        for doc_id, text in texts
        if how == "left" or doc_id in labels
    ]
    assert_rows(join_sparse_lookup(docs_df, lookup_df, "doc_id", how), expected)


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(sharing, "FILTER_WORDS", 250)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    )
    assert unmatched_df.filter("id % 100 = 0").isEmpty()
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 2500
    assert (
        "hashpartitioning"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, 8), (20 * sharing.PARTITION_ROWS + 1, 21)]
)
def test_shuffle_partitions_scale_with_row_count_and_session_config_is_restored(
    spark, as_if_large, n_rows, expected
):
    with partitions_for(spark, n_rows):
        assert spark.range(9).repartition("id").rdd.getNumPartitions() == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
