"""Learn word vectors by random indexing and pool them into one vector per document.

Every word has a sparse *index vector* with a few +1 and -1 entries, derived from its hash, so no vocabulary is needed.
A word's *context vector* is the sum of its neighbours' index vectors over the whole corpus, so words used in similar
contexts get similar vectors. The sums are stored in a table with one row per frequent word, one row shared by all rare
words, and one row per word *shape*, such as 'capital first, symbol last'. A word's vector is its row plus a random
component derived from its hash, so even rare and out-of-vocabulary words get distinct vectors.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.arrays import GOLDEN_GAMMA, mix64
from catalogflow.llm.texts import Spans, TextBuffer, iter_text_slices
from catalogflow.workspace import materialize, scratch_scope

NON_ZEROS = 2
# Tasks emit their non-zero rows in batches of this size.
ROW_BATCH_SIZE = 8192
# Long documents are pooled in chunks of this many words.
WORDS_AT_ONCE = 8192

# A word's shape is the character class of its first and last byte. Class 0 covers lowercase letters and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:!?\"'()",
    "#$%&*+-/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id * (chr(byte) in chars)
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
        )
        for byte in range(256)
    ]
)
N_SHAPES = (len(_CHAR_CLASSES) + 1) ** 2


@dataclass(frozen=True)
class WordVectors:
    """L2-normalized context vectors for word shapes, `frequent` words (sorted by hash) and rare words, in that order."""

    table: np.ndarray
    frequent: np.ndarray
    seed: int

    @property
    def pooled_width(self) -> int:
        """Number of features that `pool` returns per text."""
        return 2 * self.table.shape[1] + 3

    def pool(self, batch: pa.Array) -> np.ndarray:
        """Mean-pool the word vectors and shape vectors of each text. Texts without words produce all zeros.

        Three extra features capture information lost by averaging: the mean similarity of adjacent words, the norm of
        the mean word vector, and the log word count.
        """
        words, unique_hashes, inverse, rows, shapes = _index_words(batch, self.frequent)
        word_vectors = self._vectors(unique_hashes, rows)
        sums = np.zeros((len(batch), self.table.shape[1]))
        similarity_sums = np.zeros(len(batch))
        for text_index, (text_start, text_end) in enumerate(
            pairwise(words.bounds.tolist())
        ):
            for start in range(text_start, text_end, WORDS_AT_ONCE):
                vectors = word_vectors.take(
                    inverse[start : min(start + WORDS_AT_ONCE + 1, text_end)], axis=0
                )
                sums[text_index] += np.einsum("ij->j", vectors[:WORDS_AT_ONCE])
                similarity_sums[text_index] += np.einsum(
                    "ij,ij->", vectors[1:], vectors[:-1]
                )
        shape_counts = np.bincount(
            words.owners * N_SHAPES + shapes, minlength=len(batch) * N_SHAPES
        )
        shape_ids = np.arange(N_SHAPES)
        shape_sums = shape_counts.reshape(-1, N_SHAPES) @ self._vectors(
            shape_ids.view(np.uint64), shape_ids
        )
        totals = np.column_stack(
            (sums, shape_sums, similarity_sums, np.linalg.norm(sums, axis=1))
        )
        return np.column_stack(
            (totals / np.maximum(words.counts, 1)[:, None], np.log1p(words.counts))
        )

    def _vectors(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up context vectors, add a random component to keep similar words distinct, and normalize.

        The random component has one sign per hash bit and half the norm of a context vector.
        """
        dimensions = self.table.shape[1]
        bits = np.unpackbits(
            mix64(hashes + GOLDEN_GAMMA + self.seed).view(np.uint8).reshape(-1, 8),
            axis=1,
            count=dimensions,
        )
        return _l2_normalize(
            self.table[rows] + (bits - np.float32(0.5)) / np.float32(dimensions**0.5)
        )


def learn_word_vectors(
    docs: DataFrame, dimensions: int = 48, seed: int = 0, rare_share: float = 1e-6
) -> WordVectors:
    """Learn context vectors from all texts, untruncated. Integer sums make the result independent of partitioning.

    Only words with a relative frequency above `rare_share` get their own context vector, so the table holds fewer than
    1 / rare_share of them regardless of corpus size.
    """
    if not 0 < dimensions <= 64 or rare_share <= 0:
        raise ValueError("dimensions must be 1 to 64, and rare_share above 0")
    frequent_hashes = _find_frequent_words(docs, rare_share)
    n_rows = N_SHAPES + len(frequent_hashes) + 1
    sum_columns = [f"sum_{i}" for i in range(dimensions)]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_rows, dimensions), np.int32)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                _accumulate_contexts(sums, batch["text"][text_slice], frequent_hashes)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        for start in range(0, len(nonzero_rows), ROW_BATCH_SIZE):
            rows = nonzero_rows[start : start + ROW_BATCH_SIZE]
            yield pa.record_batch([rows, *sums[rows].T], ["row", *sum_columns])

    partial_sums = docs.select("text").mapInArrow(
        compute_partial_sums,
        ", ".join(["row long", *(f"{name} int" for name in sum_columns)]),
    )
    # The signed square root prevents frequent neighbours from dominating.
    damped_sums = [
        F.expr(f"float(signum(sum({name})) * sqrt(abs(sum({name})))) AS {name}")
        for name in sum_columns
    ]
    table = np.zeros((n_rows, dimensions), np.float32)
    for batch in partial_sums.groupBy("row").agg(*damped_sums).toArrow().to_batches():
        table[batch["row"].to_numpy()] = _l2_normalize(
            np.column_stack([batch[name].to_numpy() for name in sum_columns])
        )
    return WordVectors(table, frequent_hashes, seed)


def _find_frequent_words(docs: DataFrame, rare_share: float) -> np.ndarray:
    """Return the sorted hashes of words whose exact relative frequency in the corpus exceeds `rare_share`."""
    with scratch_scope(docs.sparkSession):
        counts = docs.select("text").mapInArrow(_count_words, "word long, n long")
        counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
        n_words = counts.agg(F.zeroifnull(F.sum("n"))).first()[0]
        frequent_words = (
            counts.filter(F.col("n") > rare_share * n_words).select("word").toArrow()
        )
    return np.sort(frequent_words["word"].to_numpy().view(np.uint64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            texts = TextBuffer(batch["text"][text_slice])
            words = texts.runs()
            hashes, counts = np.unique(
                texts.hashes(words.starts, words.ends), return_counts=True
            )
            yield pa.record_batch({"word": hashes.view(np.int64), "n": counts})


def _index_words(
    batch: pa.Array, frequent_hashes: np.ndarray
) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the word spans, unique hashes, inverse indices, table row per unique hash, and shape per word."""
    texts = TextBuffer(batch)
    words = texts.runs()
    data = np.frombuffer(texts.data, np.uint8)
    shapes = (
        _BYTE_TO_CHAR_CLASS[data[words.starts]] * (len(_CHAR_CLASSES) + 1)
        + _BYTE_TO_CHAR_CLASS[data[words.ends - 1]]
    )
    unique_hashes, inverse = np.unique(
        texts.hashes(words.starts, words.ends), return_inverse=True
    )
    positions = np.searchsorted(frequent_hashes, unique_hashes)
    is_frequent = (
        np.searchsorted(frequent_hashes, unique_hashes, side="right") > positions
    )
    return (
        words,
        unique_hashes,
        inverse,
        N_SHAPES + np.where(is_frequent, positions, len(frequent_hashes)),
        shapes,
    )


def _accumulate_contexts(
    sums: np.ndarray, batch: pa.Array, frequent_hashes: np.ndarray
) -> None:
    words, unique_hashes, inverse, rows, shapes = _index_words(batch, frequent_hashes)
    same_text = np.diff(words.owners) == 0
    dimensions = sums.shape[1]
    flat_sums = sums.reshape(-1)
    row_starts = rows[inverse] * dimensions, shapes * dimensions
    for _ in range(NON_ZEROS):
        unique_hashes = mix64(unique_hashes)
        buckets = _hash_to_bucket(unique_hashes, dimensions)[inverse]
        signs = ((unique_hashes & 2).astype(sums.dtype) - 1)[inverse]
        for starts in row_starts:
            np.add.at(flat_sums, starts[1:] + buckets[:-1], signs[:-1] * same_text)
            np.add.at(flat_sums, starts[:-1] + buckets[1:], signs[1:] * same_text)


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
