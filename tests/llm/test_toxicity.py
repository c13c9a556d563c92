"""The abusive sentences in these tests are synthetic."""

import random
import zlib

import pytest

from catalogflow.llm.jobs import toxicity_scores
from catalogflow.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from catalogflow.llm.toxicity_grammar import (
    ATTACK,
    SYMBOLS,
    attack_grammar,
    build_cascade,
)
from catalogflow.llm.toxicity_lexicon import learn_insults
from catalogflow.operators.small import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import load

WEIGHTS = {
    "That plan is stupid.": 0,
    "What a total idiot.": 1.5,
    "YOU ARE AN IDIOT!": 2.5,
    "You’re a stupid idiot": 2.5 + 2.5 * 1.5,
    "You are not an idiot.": 2.5 * 0.1,
    "It is not far. You idiot.": 2.5,
    "She said you are an idiot.": 2.5 * 0.15,
    "The note read “Go. You idiot” and nothing else.": 2.5 * 0.15,
    'An open " quote\nyou idiot': 2.5,
    '"Hello", you idiot': 2.5,
    "I will kill you.": 3,
    "I will never hurt you.": 3 * 0.1,
    "He shouted I will kill you": 3 * 0.15,
    "I will kill the process for you.": 0,
    "The idiom is stupendous.": 0,
    "I don't care, you idiot": 2.5,
    "Not now: you moron,": 2.5,
    "Well, you are not an idiot": 2.5 * 0.1,
    "The frost will kill, you know": 0,
    "I said you are an idiot.": 2.5,
    "I think he said you are an idiot.": 2.5 * 0.15,
    "He said: I will kill you": 3 * 0.15,
    "She is worthless.": 2.5,
    "I will kill all of you.": 3,
    "I will kill you a thousand times.": 3,
    "I will shoot you.": 3,
    "I will shoot you an email.": 0,
    "Nobody likes you idiot": 2.5,
    "I don't think you're stupid": 2.5 * 0.1,
    "You said it, you idiot.": 2.5,
    "You called me, I will kill you.": 3,
    'A 5" nail, you idiot, and a 3" one': 2.5,
    'An open " quote, you idiot': 2.5,
}


def scores(spark, texts, model):
    return score_toxicity(documents(spark, enumerate(texts)), model).collect()


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    rows = scores(spark, WEIGHTS, ToxicityModel())
    assert dict(zip(WEIGHTS, (row.weight for row in rows))) == pytest.approx(WEIGHTS)
    assert [row.score >= THRESHOLD for row in rows if row.weight != 1.5] == [
        w > 2 for w in WEIGHTS.values() if w != 1.5
    ]
    assert (rows[5].n_clauses, rows[5].worst_clause) == (1, "you idiot")


def test_composed_grammar_matches_sequential_transducers():
    rng = random.Random(1)
    for _ in range(3000):
        tape = clause = [
            (symbol, rng.random()) for symbol in rng.choices(SYMBOLS, k=12)
        ]
        for transducer in build_cascade():
            state, output_tape = transducer.start, []
            for symbol, weight in tape:
                state, output, factor = transducer.step(state, symbol)
                output_tape.append((output, weight * factor))
            tape = output_tape
        assert attack_grammar().score(clause) == pytest.approx(
            sum(weight for label, weight in tape if label == ATTACK)
        )


def test_edge_case_rows_score_near_zero_and_long_text_is_not_truncated(
    spark, odd_docs, no_docs
):
    null_labels = create_local_df(
        spark, [(None, 1), (4, None)], "doc_id long, toxic int"
    )
    model = train_toxicity(odd_docs, null_labels)
    rows = score_toxicity(odd_docs, model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 < row.score < 0.01 and row.worst_clause is None for row in rows)
    assert (
        scores(spark, [prose(1, 200_000) + ". You moron. You loser."], model)[
            0
        ].worst_clause
        == "you moron"
    )
    assert score_toxicity(no_docs, model).isEmpty()


def test_learns_insults_but_ignores_benign_words_in_duplicated_text(spark):
    clean = [prose(n, 40) for n in range(400)]
    toxic = [
        f"{prose(n, 20)} grözzle {prose(-n, 20)} grözzler" for n in range(400, 430)
    ]
    duplicates = ["the quince orchard blossoms grözzle idiot"] * 30
    labels = create_local_df(
        spark, [(n, int(n >= 400)) for n in range(460)], "doc_id long, toxic int"
    )
    model = train_toxicity(
        documents(spark, enumerate(clean + toxic + duplicates)), labels
    )
    rows = scores(
        spark,
        ["such Grözzle and grözzling", "the quince orchard blossoms", prose(999, 40)],
        model,
    )
    assert [row.score >= THRESHOLD for row in rows] == [True, False, False]
    assert rows[0].weight == pytest.approx(2.5) and rows[1].weight == 0


def test_learns_variable_length_stems_only_from_multiple_word_forms(spark):
    suffixes = ["a", "en", "ish", "oid", "um", "y"]
    clean = [f"{prose(n, 40)} snorkel" for n in range(400)]
    toxic = [
        f"{prose(n, 9)} vorp{suffixes[n % 6]} {prose(-n, 9)} snorfl{suffixes[n % 6]} {prose(2 * n, 9)} worthless"
        for n in range(400, 430)
    ]
    labels = create_local_df(
        spark, [(n, int(n >= 400)) for n in range(430)], "doc_id long, toxic int"
    )
    model = train_toxicity(documents(spark, enumerate(clean + toxic)), labels)
    rows = scores(
        spark,
        ["vorpling", "snorfling", "snorkelling", "worthy", "worthlessness"],
        model,
    )
    assert [row.weight for row in rows] == pytest.approx([1, 1, 0, 0, 0])


def test_large_lexicon_is_not_truncated_in_memory_or_as_dataframe(spark):
    terms = [f"{n:05x}" for n in range(105_000)]
    toxic = [
        (" ".join(random.Random(n).sample(terms, len(terms))), 1) for n in range(5)
    ]
    examples = create_local_df(
        spark, toxic + [("kind words", 0)] * 1000, "text string, label int"
    )
    in_memory = learn_insults(examples)
    assert len(in_memory) >= len(terms)
    assert dict(learn_insults(examples, max_insults=100_000).collect()) == in_memory


def test_joined_lexicon_scores_match_in_memory_lexicon(spark, as_if_large):
    suffixes = ["", "ish", "ling", "oid"]
    abuse = {
        n: f"you glorbnak{suffixes[n % 4]} {prose(n + 1, 3)}"
        for n in range(100, 300, 5)
    }
    rows = [(n, prose(n, 30) + abuse.get(n, "")) for n in range(100, 300)]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    labels = create_local_df(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    in_memory_model = train_toxicity(docs, labels)
    join_model = train_toxicity(docs, labels, max_insults=1)
    assert join_model.lexicon.count() > 1 and join_model.curve == in_memory_model.curve
    assert_rows(
        score_toxicity(docs, join_model),
        collect_rows(score_toxicity(docs, in_memory_model)),
    )
    clean_docs = drop_toxic(docs, join_model)
    assert (clean_docs.columns, clean_docs.count()) == (
        docs.columns,
        160 + len(EDGE_CASE_ROWS),
    )


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in load(large_dir, "labels")}
    rows = toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert pairs.count((1, 1)) >= 0.85 * sum(label for label, _ in pairs)
    assert pairs.count((0, 1)) <= 0.01 * len(pairs)
