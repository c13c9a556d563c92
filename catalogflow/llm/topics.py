"""Add topics and token counts to corpora that lack them, for use in data mixing."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.samples import bounded_sample
from catalogflow.llm.sharing import WorkerCachedObject
from catalogflow.llm.term_vectors import (
    VECTOR_LENGTH,
    TermVectors,
    Vocabulary,
    WordCounts,
    build_vocabulary,
)
from catalogflow.llm.texts import make_text_udf, iter_text_slices
from catalogflow.llm.tokenizing import Encoder
from catalogflow.workspace import materialize, scratch_scope

# Fitting stops when an iteration improves the mean document-to-centroid cosine similarity by no more than this.
TOLERANCE = 1e-5


def with_topics(
    docs: DataFrame,
    n_topics: int = 8,
    sample_size: int = 2048,
    seed: int = 0,
    encoder: WorkerCachedObject[Encoder] | None = None,
    min_word_share: float = 2e-5,
) -> DataFrame:
    """Add n_tokens and topic columns, where topic is the nearest of `n_topics` centroids of weighted word counts.

    Tokens are counted with `encoder` (see `broadcast_encoder`), or as whitespace-separated words if it is omitted.
    Each word that makes up at least `min_word_share` of the corpus, counted once per document, gets its own feature.
    Centroids are fitted by spherical k-means on all documents; the `sample_size` sample is only for initialization.

    Texts are never truncated, and null or empty texts get 0 tokens and topic 0. Ties go to the first centroid. Duplicate
    rows are counted and preserved. Existing n_tokens and topic columns are overwritten. Empty input returns no rows.
    """
    text = F.make_valid_utf8("text")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), text.alias("text"))
    vocabulary = build_vocabulary(texts, min_word_share)
    centres = _fit_centroids(texts, vocabulary, n_topics, sample_size, seed)

    def annotate_batch(batch: pa.Array) -> dict[str, np.ndarray]:
        word_counts = WordCounts(batch)
        n_tokens = (
            word_counts.n_words
            if encoder is None
            else encoder.value.encode(batch, 0)[1] - 1
        )
        topic_ids = vocabulary.vectors(word_counts).products(centres).argmax(axis=1)
        return {"n_tokens": n_tokens, "topic": topic_ids.astype(np.int32)}

    annotations = make_text_udf(annotate_batch, "n_tokens long, topic int")(text)
    return docs.withColumns(
        {"n_tokens": annotations["n_tokens"], "topic": annotations["topic"]}
    )


def _fit_centroids(
    texts: DataFrame, vocabulary: Vocabulary, n_topics: int, sample_size: int, seed: int
) -> np.ndarray:
    """Fit topic centroids. Non-empty term vectors are materialized once and scanned in each iteration."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                term_vectors = vocabulary.vectors(WordCounts(batch["text"][row_slice]))
                vector_batch = pa.record_batch(
                    {
                        "key": batch["key"][row_slice],
                        "terms": vocabulary.pack(term_vectors),
                    }
                )
                yield vector_batch.filter(term_vectors.sizes > 0)

    with scratch_scope(texts.sparkSession):
        vectors = materialize(texts.mapInArrow(vectorize, "key long, terms binary"))
        n_vectors = vectors.count()
        if not n_vectors:
            return np.zeros((1, len(vocabulary.keys)))
        # Duplicate rows are sampled together, so a corpus of mostly duplicates can produce an empty sample.
        sample_table = bounded_sample(vectors, sample_size, "key", seed=seed).toArrow()
        sample = vocabulary.unpack(
            (sample_table or vectors.orderBy("key").limit(sample_size).toArrow())[
                "terms"
            ]
        )
        initial_centres = _init_kmeans_plus_plus(
            sample, len(vocabulary.keys), n_topics, seed
        )
        sample_centres = _refine_centroids(
            initial_centres, partial(_sum_vectors_by_topic, [sample]), len(sample.sizes)
        )
        return _refine_centroids(
            sample_centres,
            partial(_sum_vectors_by_topic_distributed, vectors, vocabulary),
            n_vectors,
        )


def _init_kmeans_plus_plus(
    sample: TermVectors, n_terms: int, n_topics: int, seed: int
) -> np.ndarray:
    """Sample distinct initial centroids, weighted by squared distance to the nearest one already chosen (k-means++)."""
    rng = np.random.default_rng(seed)
    n_rows = len(sample.sizes)
    squared_norms = np.bincount(
        np.arange(n_rows).repeat(sample.sizes), sample.values**2
    )
    centres = []
    distances = np.full(n_rows, 4.0 * VECTOR_LENGTH**2)
    while len(centres) < n_topics and distances.any():
        row_index = rng.choice(n_rows, p=distances / distances.sum())
        centres.append(sample.dense_row(row_index, n_terms))
        distances = np.minimum(
            distances,
            squared_norms
            + squared_norms[row_index]
            - 2 * sample.products(centres[-1][None])[:, 0],
        )
    return np.array(centres)


def _refine_centroids(
    centres: np.ndarray,
    sum_by_topic: Callable[[np.ndarray], np.ndarray],
    n_vectors: int,
) -> np.ndarray:
    """Run spherical k-means iterations until convergence, dropping empty clusters."""
    previous_similarity = -1.0
    while True:
        sums = sum_by_topic(centres)
        similarity = (sums * centres).sum() / n_vectors / VECTOR_LENGTH**2
        if similarity <= previous_similarity + TOLERANCE:
            return centres
        sums = sums[sums.any(axis=1)]
        centres = np.rint(
            sums * (VECTOR_LENGTH / np.linalg.norm(sums, axis=1, keepdims=True))
        )
        previous_similarity = similarity


def _sum_vectors_by_topic(
    slices: Iterable[TermVectors], centres: np.ndarray
) -> np.ndarray:
    """Assign each vector to its nearest centroid and return the vector sum per centroid."""
    sums = np.zeros(centres.shape)
    for vectors in slices:
        vectors.add_to(sums, vectors.products(centres).argmax(axis=1))
    return sums


def _sum_vectors_by_topic_distributed(
    vectors: DataFrame, vocabulary: Vocabulary, centres: np.ndarray
) -> np.ndarray:
    """Run `_sum_vectors_by_topic` on a DataFrame, shuffling only non-zero partial sums and collecting only totals."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            vocabulary.unpack(batch["terms"][row_slice])
            for batch in batches
            for row_slice in iter_text_slices(batch["terms"])
        )
        sums = _sum_vectors_by_topic(slices, centres).ravel().astype(np.int64)
        yield pa.record_batch({"place": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums = vectors.select("terms").mapInArrow(
        sum_partition, "place long, total long"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    return np.bincount(
        totals["place"].to_numpy(), totals["total"].to_numpy(), centres.size
    ).reshape(centres.shape)
