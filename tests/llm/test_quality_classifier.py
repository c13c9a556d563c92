import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from catalogflow.llm import random_indexing
from catalogflow.llm.arrays import GOLDEN_GAMMA, mix64
from catalogflow.llm.jobs import quality_scores, toxicity_scores
from catalogflow.llm.network import Network, sigmoid
from catalogflow.llm.quality_classifier import score_quality, train_quality
from catalogflow.llm.random_indexing import learn_word_vectors
from catalogflow.llm.texts import TextBuffer
from catalogflow.operators.small import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import load


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    labels = {row["doc_id"]: row["quality"] for row in load(large_dir, "labels")}
    rows = quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


@pytest.mark.parametrize(
    ("job", "n_folds", "held_out"), [(quality_scores, 5, 0), (toxicity_scores, 3, 1)]
)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, tiny_dir, tmp_path, job, n_folds, held_out
):
    labels = load(tiny_dir, "labels")
    for row in labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % n_folds == held_out:
            row |= {"quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_rows(job(spark, str(tmp_path)), collect_rows(job(spark, tiny_dir)))


@pytest.mark.parametrize(
    "labelled", [[], [(4, 1)], [(1, 0), (9, 1), (9, 0), (7, None), (None, 1), (99, 0)]]
)
def test_scores_edge_case_rows_with_missing_or_invalid_labels(
    spark, odd_docs, labelled
):
    model = train_quality(
        odd_docs, create_local_df(spark, labelled, "doc_id long, quality int")
    )
    rows = score_quality(odd_docs, model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == pytest.approx(rows[1].score) == pytest.approx(rows[2].score)
    assert (rows[8].score > rows[0].score) == (len(labelled) > 1)


def test_handles_empty_input(spark, no_docs):
    assert score_quality(
        no_docs,
        train_quality(no_docs, create_local_df(spark, [], "doc_id long, quality int")),
    ).isEmpty()


def test_similar_contexts_give_similar_vectors_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(1)
    contexts = [("the {} purrs", ["cat", "kitten"]), ("a {} rusts", ["bolt", "hinge"])]
    docs = documents(
        spark,
        [
            (n, contexts[n % 2][0].format(rng.choice(contexts[n % 2][1])))
            for n in range(200)
        ],
    )
    vectors = learn_word_vectors(docs)
    assert np.array_equal(vectors.table, learn_word_vectors(docs.repartition(7)).table)
    cat, kitten, bolt = vectors.pool(pa.array(["cat", "kitten", "bolt"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ kitten > 0.6 > cat @ bolt

    text = pa.array([prose(1, 100)])
    unbatched = vectors.pool(text)
    monkeypatch.setattr(random_indexing, "WORDS_AT_ONCE", 9)
    assert vectors.pool(text) == pytest.approx(unbatched, abs=1e-5)


def test_vectors_and_pooling_match_naive_neighbour_sums(spark):
    def hash_word(word):
        texts = TextBuffer(pa.array([word]))
        return texts.hashes(texts.runs().starts, texts.runs().ends)

    def build_index_vector(word):
        vector, hashed = np.zeros(48), hash_word(word)
        for _ in range(random_indexing.NON_ZEROS):
            hashed = mix64(hashed)
            vector[(int(hashed[0]) >> 32) * 48 >> 32] += 1 if int(hashed[0]) & 2 else -1
        return vector

    def normalize(vector):
        return vector / np.linalg.norm(vector)

    texts = [prose(seed % 20, 30 + seed) for seed in range(30)]
    sums = defaultdict(float)
    for first, second in (pair for text in texts for pair in pairwise(text.split())):
        sums[first] += build_index_vector(second)
        sums[second] += build_index_vector(first)
    model = learn_word_vectors(documents(spark, enumerate(texts)))
    signatures = {
        word: np.unpackbits(mix64(hash_word(word) + GOLDEN_GAMMA).view(np.uint8))[:48]
        - 0.5
        for word in sums
    }
    components = (
        (np.sign(sums[word]) * np.sqrt(np.abs(sums[word])), signatures[word])
        for word in texts[0].split()
    )
    vectors = np.array(
        [
            normalize(normalize(context) + normalize(signature) / 2)
            for context, signature in components
        ]
    )
    (pooled,) = model.pool(pa.array(texts[:1]))
    assert pooled[:48] == pytest.approx(vectors.mean(axis=0), abs=1e-5)
    assert pooled[-3] == pytest.approx(
        sum(a @ b for a, b in pairwise(vectors)) / len(vectors), abs=1e-5
    )


def test_rare_words_get_distinct_vectors(spark):
    words = [f"w{n}" for n in range(2000)]
    vectors = learn_word_vectors(documents(spark, [(1, " ".join(words))]))
    assert len(np.unique(vectors.pool(pa.array(words)), axis=0)) == len(words)

    docs = documents(spark, [(1, "the cat purrs " * 100), (2, "a bolt rusts")])
    vectors = learn_word_vectors(docs, rare_share=0.01)
    cat, bolt, rusts = vectors.pool(pa.array(["cat", "bolt", "rusts"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ bolt < 0.6 < bolt @ rusts < 0.95


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(12_000, 2))
    true_probs = sigmoid(3 * inputs[:, 0] * inputs[:, 1])
    network = Network.fit(
        inputs[:8000], (rng.random(8000) < true_probs[:8000]).astype(int)
    )
    assert (
        np.abs(network.probabilities(inputs[8000:]) - true_probs[8000:]).mean() < 0.05
    )
