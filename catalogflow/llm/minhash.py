"""Executor-side steps of near-duplicate detection: shingling, signatures, collision counting and exact verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catalogflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_lists,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    slices_by_weight,
)
from catalogflow.llm.texts import TextBuffer, window_hashes

# Pairs are compared in batches. After each stripe of coordinates, pairs that cannot reach the threshold are pruned.
PAIR_BATCH_SIZE = 1 << 16
STRIPE_SIZE = 48

SET_FIELDS = "n_shingles long, set_hash long, set_check long"


@dataclass(frozen=True)
class MinHash:
    """MinHash near-duplicate detection with a configurable similarity threshold and false negative rate.

    A text's shingle set holds its distinct n-grams of `shingle_words` words, with A-Z lowercased; a shorter text is a
    single shingle. Two texts are near duplicates if their Jaccard similarity is at least `percent` percent. The
    probability of missing such a pair because too few signature coordinates match is at most `miss_probability`.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_probability: float = 1e-6

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of matching coordinates for a candidate pair, derived from the binomial distribution."""
        p, n = self.percent / 100, self.coordinates
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(probability <= self.miss_probability for probability in cdf), 1)

    def sketch(self, batch: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Compute each text's `SET_FIELDS` and `keys`, one hash per (coordinate, value) pair of its signature."""
        shingles, offsets = self._sets(batch)
        keys, key_offsets = self._signatures(shingles, offsets)
        return _fingerprint_sets(shingles, offsets) | {
            "keys": to_list_array(keys.view(np.int64), key_offsets)
        }

    def full_set(self, batch: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Compute each text's `SET_FIELDS`, `shingles` and `marks`.

        `marks` holds each signature key truncated to one byte, which can add collisions but never removes any.
        """
        shingles, offsets = self._sets(batch)
        keys, key_offsets = self._signatures(shingles, offsets)
        return _fingerprint_sets(shingles, offsets) | {
            "shingles": to_list_array(shingles.view(np.int64), offsets),
            "marks": to_binary_array(keys.astype(np.uint8), key_offsets),
        }

    def matching_blocks(
        self, tiles: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count signature collisions between each tile's `probes` and its higher-ranked `targets`.

        Yields the block pairs that contain a pair reaching the threshold, rather than the individual pairs.
        """
        for batch in tiles:
            (probes, n_probes), (targets, n_targets) = flatten_lists(
                batch["probes"]
            ), flatten_lists(batch["targets"])
            entries = pa.concat_arrays([probes, targets])
            ranks, signatures = entries.field("rank").to_numpy(), self._marks(
                entries.field("marks")
            )
            blocks, block_indices = np.unique(
                entries.field("block").to_numpy(), return_inverse=True
            )
            first_target = len(probes) + counts_to_offsets(n_targets)[:-1].repeat(
                n_probes
            )
            n_candidates = n_targets.repeat(n_probes)
            for probe_slice in slices_by_weight(n_candidates, PAIR_BATCH_SIZE):
                left = np.arange(probe_slice.start, probe_slice.stop).repeat(
                    n_candidates[probe_slice]
                )
                right = concat_ranges(
                    first_target[probe_slice], n_candidates[probe_slice]
                )
                is_ordered = ranks[left] < ranks[right]
                a, b = (
                    block_indices[side]
                    for side in self._retain(
                        signatures, left[is_ordered], right[is_ordered]
                    )
                )
                low, high = np.divmod(
                    np.unique(np.minimum(a, b) * len(blocks) + np.maximum(a, b)),
                    len(blocks),
                )
                yield pa.record_batch({"low": blocks[low], "high": blocks[high]})

    def confirm(self, rows: pa.Table) -> pa.Table:
        """Verify the candidate pairs between blocks `low` and `high` by exact Jaccard similarity.

        Pairs that are already connected are skipped, so the edges (a, b) between `star` ids form a forest.
        """
        stars = rows["star"].to_numpy()
        block = rows["block"].to_numpy()
        in_low = block == rows["low"][0].as_py()
        in_high = block == rows["high"][0].as_py()
        pair_mask = (
            stars[:, None] < stars
            if in_low.all()
            else (stars[:, None] != stars) & in_low[:, None] & in_high
        )
        left, right = self._retain(self._marks(rows["marks"]), *np.nonzero(pair_mask))
        shingles, sizes = flatten_lists(rows["shingles"])
        vocabulary, codes = np.unique(shingles.to_numpy(), return_inverse=True)
        offsets = counts_to_offsets(sizes)
        components = stars.copy()
        edges = []
        for row in np.unique(left):
            candidates = right[left == row]
            candidates = candidates[components[candidates] != components[row]]
            present = np.zeros(len(vocabulary), bool)
            present[codes[offsets[row] : offsets[row + 1]]] = True
            hits = present[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
            n_common = np.add.reduceat(
                hits, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            for duplicate in candidates[
                100 * n_common
                >= self.percent * (sizes[row] + sizes[candidates] - n_common)
            ]:
                if components[duplicate] != components[row]:
                    components[components == components[duplicate]] = components[row]
                    edges.append((row, duplicate))
        a, b = stars[np.array(edges, np.int64).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    def _retain(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs with at least `min_matches` equal coordinates, pruning early those that cannot reach it."""
        mismatch_budget = np.full(
            len(left), self.coordinates - self.min_matches, np.int16
        )
        for start in range(0, self.coordinates, STRIPE_SIZE):
            stripe = signatures[:, start : start + STRIPE_SIZE]
            mismatch_budget -= (stripe[left] != stripe[right]).sum(
                axis=1, dtype=np.int16
            )
            within_budget = mismatch_budget >= 0
            left = left[within_budget]
            right = right[within_budget]
            mismatch_budget = mismatch_budget[within_budget]
        return left, right

    def _marks(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.coordinates
        )

    def _sets(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBuffer(pc.ascii_lower(batch))
        words, width = texts.runs(), self.shingle_words
        # Zero-pad each text so that its last window, or a short text's only window, does not overlap the next text.
        starts = counts_to_offsets(words.counts + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = texts.hashes(
            words.starts, words.ends
        )
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = shingles[1:] != shingles[:-1]
        is_new[offsets[:-1][counts > 0]] = True
        return shingles[is_new], counts_to_offsets(is_new)[offsets]

    def _signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(shingles)
        multipliers = (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            | 1
        )
        minima = [
            np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
            for factor in multipliers
        ]
        return mix64(np.column_stack(minima) + multipliers).ravel(), counts_to_offsets(
            non_empty * self.coordinates
        )


def _fingerprint_sets(
    shingles: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the size and a 128-bit fingerprint of each shingle set."""

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values.view(np.int64))[offsets])

    return {
        "n_shingles": np.diff(offsets),
        "set_hash": sum_per_set(shingles),
        "set_check": sum_per_set(mix64(shingles)),
    }
