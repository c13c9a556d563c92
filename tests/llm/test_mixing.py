import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalogflow.llm import mixing, sharing
from catalogflow.llm.jobs import MIX_KEEP_FRACTION, source_mix
from catalogflow.llm.mixing import (
    summarize_achieved_mix,
    calibrate_sampling_probabilities,
    draw,
)
from catalogflow.llm.tokenizing import broadcast_encoder
from catalogflow.llm.topics import with_topics
from catalogflow.operators.small import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support.compare import assert_rows, collect_rows

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": 0.0,
}


@pytest.fixture
def skewed(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(3 if lang == "en" else 2),
                rng.randrange(1, 200),
            )
        )
    return create_local_df(spark, rows, SCHEMA)


def calibrate_and_sample(df, targets, keep_fraction, **options):
    return draw(
        df,
        calibrate_sampling_probabilities(df, targets, keep_fraction, **options),
        targets,
    )


def test_sample_matches_all_target_marginals(skewed):
    sampled_df = calibrate_and_sample(skewed, TARGETS, 0.2)
    budget = 0.2 * skewed.agg(F.sum("n_tokens")).first()[0]
    target_fractions = {
        "web": 0.5,
        "books": 0.25,
        None: 0.25,
        "en": 0.5,
        "de": 0.5,
        0: 1 / 3,
        1: 1 / 3,
        2: 1 / 3,
    }
    for column in TARGETS:
        for value, _, expected, selected in summarize_achieved_mix(
            sampled_df, column
        ).collect():
            assert expected == pytest.approx(target_fractions[value] * budget, rel=1e-4)
            assert selected == pytest.approx(expected, rel=0.1)


def test_distributed_raking_matches_in_memory_raking(skewed, monkeypatch):
    targets = {"source": 0.5, "topic": 1.0}
    expected = collect_rows(calibrate_and_sample(skewed, targets, 0.3, tolerance=1e-3))
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    assert_rows(
        calibrate_and_sample(skewed.repartition(5), targets, 0.3, tolerance=1e-3),
        expected,
    )


def test_probabilities_match_reference_raking(skewed):
    token_counts = Counter()
    for row in skewed.collect():
        token_counts[row.source, row.lang] += row.n_tokens
    targets = [{"web": 0.1, "books": 0.05, None: 0.05}, {"en": 0.1, "de": 0.1}]
    probabilities = dict.fromkeys(token_counts, 1.0)
    for axis in [0, 1] * 100:
        marginals = Counter()
        for cell, count in token_counts.items():
            marginals[cell[axis]] += probabilities[cell] * count / token_counts.total()
        probabilities = {
            cell: p * targets[axis][cell[axis]] / marginals[cell[axis]]
            for cell, p in probabilities.items()
        }
    df = calibrate_and_sample(
        skewed,
        {name: TARGETS[name] for name in ("source", "lang")},
        0.2,
        tolerance=1e-12,
    )
    assert_rows(
        df.select("source", "lang", "probability").distinct(),
        [(*cell, p) for cell, p in probabilities.items()],
    )


def test_unconverged_raking_reports_residual(skewed):
    assert (
        calibrate_sampling_probabilities(
            skewed, {"source": 0.5, "lang": 0.0}, 0.2, max_sweeps=2
        )
        .first()
        .residual
        > 1e-3
    )


def test_skewed_cell_is_spread_across_partitions(spark, as_if_large, monkeypatch):
    df = spark.range(40_000).selectExpr(
        "id AS doc_id", "id % 2 * (id % 99) AS source", "1 AS n_tokens", "map(1, 2)"
    )
    cells = calibrate_sampling_probabilities(df, {"source": 1.0}, 0.5)
    monkeypatch.setattr(sharing, "BROADCAST_NUMBERS", -1)
    sizes = Counter(
        collect_rows(
            draw(df, cells, ["source"]).select(
                F.spark_partition_id(), F.isnull("probability")
            )
        )
    )
    assert max(sizes.values()) <= 3 * 40_000 / 8


def test_encoder_token_counts_match_tokenizer(spark, odd_docs, tokenizer):
    expected = [
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        with_topics(odd_docs, encoder=broadcast_encoder(spark)).select(
            "doc_id", "n_tokens"
        ),
        expected,
    )


def test_handles_underrepresented_sources_unlisted_sources_and_edge_cases(spark):
    rows = [
        (1, "big", 450),
        (1, "big", 450),
        (2, "scarce", 10),
        (3, "unlisted", 90),
        (None, "big", None),
        (4, "bare", 0),
    ]
    df = create_local_df(
        spark, rows, "doc_id long, source string, n_tokens long"
    ).selectExpr("*", "7 AS cell", "7 AS selected")
    sampled_df = calibrate_and_sample(
        df, {"source": {"big": 1, "scarce": 1, "bare": 1, "absent": 5}}, 0.9
    )
    expected = [
        (1, 0.5, 7),
        (1, 0.5, 7),
        (2, 1.0, 7),
        (3, 0.0, 7),
        (None, 0.5, 7),
        (4, 0.0, 7),
    ]
    assert_rows(sampled_df.select("doc_id", "probability", "cell"), expected)
    assert_rows(
        sampled_df.filter("doc_id > 1").select("doc_id", "selected"),
        [(2, True), (3, False), (4, False)],
    )


def test_conflicting_targets_prioritize_first_column(spark):
    df = create_local_df(
        spark, [(1, "a", "en", 0, 100), (2, "b", "de", 0, 100)], SCHEMA
    )
    sampled_df = calibrate_and_sample(
        df, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}, 0.5
    )
    assert_rows(sampled_df.select("doc_id", "probability"), [(1, 0.75), (2, 0.25)])


def test_rejects_invalid_parameters(skewed):
    with pytest.raises(ValueError, match="keep_share"):
        calibrate_sampling_probabilities(skewed, TARGETS, 0)
    with pytest.raises(ValueError, match="negative"):
        calibrate_sampling_probabilities(skewed, {"source": {"web": -1}}, 0.5)


def test_topics_separate_documents_with_disjoint_vocabularies(spark):
    vocabularies = ["river forest meadow valley", "engine piston gasket throttle"]
    rows = [
        (n, " ".join(random.Random(n).choices(vocabularies[n % 2].split(), k=40)))
        for n in range(100, 200)
    ]
    result = (
        with_topics(documents(spark, rows + EDGE_CASE_ROWS))
        .select("doc_id", "n_tokens", "topic")
        .collect()
    )
    assert [row.n_tokens for row in result] == [
        len(split_words(text)) for _, text in rows + EDGE_CASE_ROWS
    ]
    assert not {row.topic for row in result[0:100:2]} & {
        row.topic for row in result[1:100:2]
    }


def test_topic_fitting_uses_documents_outside_initial_sample(spark):
    vocabularies = [
        [f"{prefix}{n}" for n in range(60)] for prefix in ("river", "engine")
    ]
    docs = documents(
        spark,
        [
            (n, " ".join(random.Random(n).choices(vocabularies[n % 2], k=8)))
            for n in range(600)
        ],
    )
    topics = dict(
        with_topics(docs, n_topics=2, sample_size=6).select("doc_id", "topic").collect()
    )
    assert topics[0] != topics[1]
    assert topics == {n: topics[n % 2] for n in range(600)}


def test_topics_use_short_words_and_ignore_words_common_to_all_documents(spark):
    vocabularies = ["cat dog hen ox", "sql cpu ram io"]
    prefix = "however therefore moreover " * 30
    rows = [
        (
            n,
            prefix
            + " ".join(random.Random(n).choices(vocabularies[n % 2].split(), k=9)),
        )
        for n in range(200)
    ]
    for n_partitions in (1, 7):
        topics_df = with_topics(
            documents(spark, rows).repartition(n_partitions), n_topics=2
        )
        topics = dict(topics_df.select("doc_id", "topic").collect())
        assert topics[0] != topics[1]
        assert topics == {n: topics[n % 2] for n in range(200)}


def test_topics_handle_duplicate_rows_exceeding_sample_size(spark):
    topics_df = with_topics(
        documents(spark, [(1, "river forest")] * 500), sample_size=2
    )
    assert_rows(topics_df.select("n_tokens", "topic"), [(2, 0)] * 500)


def test_source_mix_preserves_language_proportions(spark, sample_dir):
    for _, n_tokens, expected, _ in summarize_achieved_mix(
        source_mix(spark, sample_dir), "lang"
    ).collect():
        assert expected == pytest.approx(MIX_KEEP_FRACTION * n_tokens, rel=1e-4)
