import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from catalogflow.llm.term_vectors import VECTOR_LENGTH, WordCounts, build_vocabulary
from catalogflow.llm.topics import with_topics
from tests.llm.corpus import documents
from tests.support.compare import assert_rows


def reference_vectors(texts, min_share):
    counts = [Counter((text or "").lower().split()) for text in texts]
    doc_freq = Counter(word for term_freq in counts for word in term_freq)
    idf = {
        word: math.log((len(texts) + 1) / n)
        for word, n in doc_freq.items()
        if n >= min_share * doc_freq.total()
    }
    tfidf = np.array(
        [
            [math.sqrt(term_freq[word]) * weight for word, weight in idf.items()]
            for term_freq in counts
        ]
    )
    return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-30)


@pytest.mark.parametrize("min_share", [1e-6, 2e-3])
def test_stored_vectors_match_reference_tfidf_cosine_similarity(spark, min_share):
    rng = random.Random(6)
    words = [f"{'wW'[n % 2]}{n // 2}" for n in range(4000)]
    texts = [
        " ".join(rng.choices(words, [1 / (n + 1) for n in range(4000)], k=90))
        for _ in range(60)
    ]
    texts = [None, *texts, "", texts[0], "hapax"]
    vocabulary = build_vocabulary(
        documents(spark, list(enumerate(texts))).repartition(3), min_share
    )
    vectors = vocabulary.unpack(
        vocabulary.pack(vocabulary.vectors(WordCounts(pa.array(texts))))
    )
    dense = np.array(
        [vectors.dense_row(i, len(vocabulary.keys)) for i in range(len(texts))]
    )
    expected = reference_vectors(texts, min_share)
    assert dense.shape == expected.shape
    assert vectors.products(dense) / VECTOR_LENGTH**2 == pytest.approx(
        expected @ expected.T, abs=1e-3
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " \n")]], ids=["empty", "wordless"]
)
def test_corpus_without_words_has_one_topic(spark, rows):
    assert_rows(
        with_topics(documents(spark, rows)).select("n_tokens", "topic"),
        [(0, 0)] * len(rows),
    )
