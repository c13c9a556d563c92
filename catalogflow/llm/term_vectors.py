"""Sparse TF-IDF vectors with one dimension per term in a vocabulary built from the corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.arrays import to_binary_array, counts_to_offsets, concat_ranges
from catalogflow.llm.texts import TextBuffer, iter_text_slices
from catalogflow.workspace import materialize, release

# Vectors are scaled to this L2 norm and rounded, so their sums and products are exact regardless of partitioning.
VECTOR_LENGTH = 65_535
# Number of text slices that a task pre-aggregates before emitting word counts.
SLICES_PER_BATCH = 32

# The low bits of a word's hash are reserved for the index of its text within the slice.
_TEXT_INDEX_MASK = 0xFFFF
# Sentinel key for counting documents. It cannot collide with a word key, which never has these bits set.
_ANY_TEXT = _TEXT_INDEX_MASK


class WordCounts:
    """Per-text counts of the distinct ASCII-lowercased words in a slice of texts, sorted by `keys`."""

    def __init__(self, batch: pa.Array):
        texts = TextBuffer(pc.ascii_lower(batch))
        words = texts.runs()
        keys = texts.hashes(words.starts, words.ends).view(np.int64) & ~_TEXT_INDEX_MASK
        pairs, self.counts = np.unique(keys | words.owners, return_counts=True)
        self.keys = pairs & ~_TEXT_INDEX_MASK
        self.owners = pairs.astype(np.uint16)
        self.n_words = words.counts


@dataclass(frozen=True)
class TermVectors:
    """Sparse rows in a CSR-like layout: entry counts per row (`sizes`), column indices (`terms`) and `values`."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def products(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each dense vector in `centroids`."""
        result = np.zeros((len(centroids), len(self.sizes)))
        non_empty = self.sizes > 0
        starts = counts_to_offsets(self.sizes)[:-1][non_empty]
        for products, centroid in zip(result, centroids):
            products[non_empty] = np.add.reduceat(
                centroid[self.terms] * self.values, starts
            )
        return result.T

    def add_to(self, sums: np.ndarray, group_ids: np.ndarray) -> None:
        """Add each row, in place, to the row of `sums` indexed by its group id."""
        np.add.at(
            sums.ravel(),
            (group_ids * sums.shape[1]).repeat(self.sizes) + self.terms,
            self.values,
        )

    def dense_row(self, index: int, n_terms: int) -> np.ndarray:
        """Return the row at `index` as a dense vector."""
        row_slice = slice(*counts_to_offsets(self.sizes)[index : index + 2])
        return np.bincount(self.terms[row_slice], self.values[row_slice], n_terms)


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes in ascending order (`keys`) and their inverse document frequency (IDF) `weights`."""

    keys: np.ndarray
    weights: np.ndarray

    def vectors(self, words: WordCounts) -> TermVectors:
        """Return each text's sqrt(TF) * IDF vector, normalized to `VECTOR_LENGTH`."""
        starts = words.keys.searchsorted(self.keys)
        ends = words.keys.searchsorted(self.keys, "right")
        positions = concat_ranges(starts, ends - starts)
        terms = np.arange(len(self.keys)).repeat(ends - starts)
        text_order = np.argsort(words.owners[positions], kind="stable")
        positions = positions[text_order]
        terms = terms[text_order]
        text_indices = words.owners[positions]
        values = np.sqrt(words.counts[positions]) * self.weights[terms]
        values *= (
            VECTOR_LENGTH
            / np.sqrt(np.bincount(text_indices, values * values))[text_indices]
        )
        return TermVectors(
            np.bincount(text_indices, minlength=len(words.n_words)),
            terms,
            np.rint(values),
        )

    def pack(self, vectors: TermVectors) -> pa.Array:
        """Serialize each row to bytes for storage."""
        entries = np.empty(len(vectors.terms), self._entry)
        entries["term"], entries["value"] = vectors.terms, vectors.values
        return to_binary_array(
            entries.view(np.uint8), counts_to_offsets(vectors.sizes) * entries.itemsize
        )

    def unpack(self, packed: pa.Array | pa.ChunkedArray) -> TermVectors:
        """Deserialize rows produced by `pack`."""
        entries = np.frombuffer(b"".join(packed.to_pylist()), self._entry)
        sizes = pc.binary_length(packed).to_numpy() // entries.itemsize
        return TermVectors(
            sizes, entries["term"].astype(np.int64), entries["value"].astype(np.float64)
        )

    @property
    def _entry(self) -> np.dtype:
        return np.dtype(
            [("term", np.min_scalar_type(len(self.keys))), ("value", np.uint16)]
        )


def build_vocabulary(docs: DataFrame, min_share: float) -> Vocabulary:
    """Compute document frequencies over `text` and keep the words with at least `min_share` of their sum.

    The vocabulary adapts to the corpus but has at most 1 / min_share words, and only those are collected to the driver.
    """
    if min_share <= 0:
        raise ValueError("min_share must be above 0")
    partial_counts = docs.select("text").mapInArrow(
        _count_document_frequencies, "key long, holders long"
    )
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("holders").alias("holders"))
    )
    is_word = F.col("key") != _ANY_TEXT
    doc_freq = F.col("holders")
    total, n_docs = counts.agg(
        *(F.zeroifnull(F.sum(F.when(cond, doc_freq))) for cond in (is_word, ~is_word))
    ).first()
    frequent_terms = (
        counts.filter(is_word & (doc_freq >= min_share * total))
        .toArrow()
        .sort_by("key")
    )
    release(counts)
    return Vocabulary(
        frequent_terms["key"].to_numpy(),
        np.log((n_docs + 1) / frequent_terms["holders"].to_numpy()),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch["text"][text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    )
    key_arrays = (
        np.append(WordCounts(texts).keys, np.full(len(texts), _ANY_TEXT))
        for texts in slices
    )
    for chunk in batched(key_arrays, SLICES_PER_BATCH):
        yield pa.record_batch(
            list(np.unique(np.concatenate(chunk), return_counts=True)),
            ["key", "holders"],
        )
