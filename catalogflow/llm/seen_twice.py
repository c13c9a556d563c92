"""A pair of Bloom filters for detecting potentially duplicate hashes.

Each hash sets four bits in one 64-bit word. The once-seen filter holds the bits set at least once, and the twice-seen
filter those set at least twice. Filter pairs can be merged in any order, since a bit is set twice if it is in either
twice-seen filter or in both once-seen filters. Each task therefore builds its own pair and emits only the words it
updated, so even a hot key covering a third of the rows collapses to one word. The filters scale with the data and are
merged in fixed-size shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.operators.balance import lookup_join
from catalogflow.workspace import materialize

# This load factor gives a false positive rate of about 1% for unique hashes.
HASHES_PER_WORD = 4
# Number of words merged per task (2 MB of each filter).
SHARD_WORDS = 1 << 18
# Broadcast threshold for the twice-seen filter, in words (32 MB).
BROADCAST_WORDS = 1 << 22

_WORDS_PER_ROW = 16
# Each of a hash's four lowest nibbles selects a bit in one quarter of the word. The higher bits select the word.
_QUARTERS = range(4)
_WORD_SHIFT = 16


@dataclass(frozen=True)
class TwiceSeenFilter:
    """A twice-seen Bloom filter of `n_words` words (a power of two), stored as a table of indexed blocks."""

    blocks: DataFrame
    n_words: int

    @property
    def is_broadcast(self) -> bool:
        """Whether the filter is broadcast. If not, probing shuffles the rows, so they should be narrow."""
        return self.n_words <= BROADCAST_WORDS

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a duplicate `hash`, plus a few false positives."""
        word_index = F.shiftright("hash", _WORD_SHIFT).bitwiseAND(self.n_words - 1)
        with_block = rows.withColumn(
            "_block", _div_power_of_two(word_index, _WORDS_PER_ROW)
        )
        if self.is_broadcast:
            joined = with_block.join(F.broadcast(self.blocks), "_block")
        else:
            joined = lookup_join(with_block, self.blocks, ["_block"], "inner")
        bit_positions = (
            F.shiftright("hash", 4 * quarter).bitwiseAND(15).cast("int") + 16 * quarter
            for quarter in _QUARTERS
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
        filter_word = F.get("_words", (word_index % _WORDS_PER_ROW).cast("int"))
        return joined.filter(filter_word.bitwiseAND(mask) == mask).select(rows.columns)


def build_twice_seen_filter(rows: DataFrame) -> TwiceSeenFilter:
    """Build both filters from the 64-bit `hash` column of a materialized table and return the twice-seen filter.

    It holds only duplicates, so it is shrunk by OR-folding until its load factor matches the once-seen filter's.
    """
    n_words = _get_filter_word_count(rows.count())

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hash"].to_numpy()
            masks = reduce(
                np.bitwise_or,
                (
                    1 << ((hashes >> 4 * quarter & 15) + 16 * quarter)
                    for quarter in _QUARTERS
                ),
            )
            merged = _merge_filter_words(
                hashes >> _WORD_SHIFT & n_words - 1, masks, np.zeros_like(masks)
            )
            yield pa.record_batch(merged, ["word", "once", "twice"])

    partial_filters = rows.select("hash").mapInArrow(
        build_partial_filters, "word long, once long, twice long"
    )
    shards = partial_filters.withColumn(
        "shard", _div_power_of_two(F.col("word"), SHARD_WORDS)
    ).groupBy("shard")
    words = materialize(shards.applyInArrow(_merge_shard, "word long, twice long"))

    n_folded = _get_filter_word_count(words.count())
    word_index = F.col("word") % n_folded
    folded = (
        F.bit_or(F.when(word_index % _WORDS_PER_ROW == i, F.col("twice")))
        for i in range(_WORDS_PER_ROW)
    )
    blocks = words.groupBy(
        _div_power_of_two(word_index, _WORDS_PER_ROW).alias("_block")
    ).agg(F.array(*folded).alias("_words"))
    return TwiceSeenFilter(materialize(blocks), n_folded)


def _get_filter_word_count(n_hashes: int) -> int:
    return 1 << (n_hashes // HASHES_PER_WORD).bit_length()


def _div_power_of_two(dividend: Column, power_of_two: int) -> Column:
    # Use a shift because division is nullable, and Spark's null check before a join would recompute each hash.
    return F.shiftright(dividend, power_of_two.bit_length() - 1)


def _merge_filter_words(
    word_indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> list[np.ndarray]:
    """Merge entries by word index and return the distinct indices with their once-seen and twice-seen bits."""
    order = np.argsort(word_indices)
    word_indices = word_indices[order]
    once = once[order]
    twice = twice[order]
    # Segmented scan: merge each entry with the one `stride` before it, so a word's last entry holds the full result.
    stride = 1
    while len(
        targets := np.flatnonzero(word_indices[stride:] == word_indices[:-stride])
        + stride
    ):
        twice[targets] |= (
            twice[targets - stride] | once[targets - stride] & once[targets]
        )
        once[targets] |= once[targets - stride]
        stride *= 2
    last = np.flatnonzero(np.diff(word_indices, append=-1))
    return [word_indices[last], once[last], twice[last]]


def _merge_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_start = key[0].as_py() * SHARD_WORDS
    once, twice = np.zeros((2, SHARD_WORDS), np.int64)
    for batch in batches:
        word_indices, new_once, new_twice = _merge_filter_words(
            *(batch[name].to_numpy() for name in ("word", "once", "twice"))
        )
        twice[word_indices - shard_start] |= (
            new_twice | new_once & once[word_indices - shard_start]
        )
        once[word_indices - shard_start] |= new_once
    # Drop words with an all-zero quarter, since no hash can match them.
    matchable = np.flatnonzero(twice)
    matchable = matchable[
        twice[matchable].view(np.uint16).reshape(-1, len(_QUARTERS)).all(axis=1)
    ]
    yield pa.record_batch({"word": matchable + shard_start, "twice": twice[matchable]})
