"""Substring joins, checked against a brute-force comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from catalogflow.operators import substrings
from catalogflow.operators.small import create_local_df
from tests.support.compare import assert_rows


def joined(spark, texts, patterns, **options):
    dfs = create_local_df(spark, zip(texts), "text string"), create_local_df(
        spark, zip(patterns), "part string"
    )
    return substrings.substring_join(
        dfs[0], F.col("text"), dfs[1], F.col("part"), **options
    )


@pytest.mark.parametrize("at_start", [False, True])
def test_finds_each_matching_pair_once_for_any_length(spark, as_if_large, at_start):
    rng = random.Random(4)
    texts, patterns = (
        [
            "".join(rng.choices("aab\n\N{ROCKET}", k=rng.randrange(length_limit)))
            for _ in range(count)
        ]
        + [None]
        for count, length_limit in ((300, 40), (120, 12))
    )
    matches = str.startswith if at_start else str.__contains__
    expected = [
        (text, pattern)
        for text in texts[:-1]
        for pattern in patterns[:-1]
        if matches(text, pattern)
    ]
    assert_rows(joined(spark, texts, patterns, at_start=at_start), expected)
    assert joined(spark, texts, [], at_start=at_start).isEmpty()


def test_join_keys_are_bounded_by_text_length_and_common_suffix_adds_no_candidates(
    spark, monkeypatch
):
    rng = random.Random(6)
    row_counts = []
    find_candidates = substrings._sharing_a_key
    patterns = [
        rng.randbytes(length).hex() + " database system" for length in range(4, 300)
    ]
    texts = [f"{rng.randbytes(1000).hex()} {pattern}" for pattern in patterns[:50]]

    def find_candidates_spy(text_keys, pattern_keys):
        row_counts.extend(
            [text_keys.count(), find_candidates(text_keys, pattern_keys).count()]
        )
        assert {dtype for _, dtype in text_keys.dtypes} == {"bigint"}
        return find_candidates(text_keys, pattern_keys)

    monkeypatch.setattr(substrings, "_sharing_a_key", find_candidates_spy)
    assert_rows(joined(spark, texts, patterns), zip(texts, patterns))
    assert row_counts[0] <= sum(map(len, texts)) and row_counts[1] == len(texts)
