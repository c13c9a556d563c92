"""Encode text with a `tokenizers` file, using a per-worker cache to avoid re-tokenizing repeated words."""

import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from catalogflow.llm.arrays import counts_to_offsets, concat_ranges
from catalogflow.llm.sharing import WorkerCachedObject
from catalogflow.llm.texts import TextBuffer, any_of, negated_byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-worker cache capacity in words and token ids, about 32 MB in total. The cache is cleared when the id pool is full.
CACHE_WORDS = 1 << 20
CACHE_IDS = 4_000_000
# Maximum number of uncached words concatenated into one tokenizer call.
WORDS_PER_CALL = 128

_SEPARATOR_CLASS = any_of(b" \n")
# Control characters, the space, and the UTF-8 lead bytes of all other Unicode whitespace.
_MAYBE_SPACE = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> WorkerCachedObject["Encoder"]:
    """Load a tokenizer and broadcast it to the executors. Defaults to the byte-level tokenizer in TOKENIZER_DIR."""
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return WorkerCachedObject(spark, Encoder(path.read_text(encoding="utf-8")))


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> "_WordCache | None":
        return (
            _WordCache(self._tokenizer) if _WordCache.suits(self._tokenizer) else None
        )

    def encode(self, batch: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with `end_id` after each text, and per-text counts including `end_id`."""
        if self._words:
            ids, counts = self._words.encode(TextBuffer(batch))
        else:
            ids, counts = _encode(self._tokenizer, batch.fill_null("").to_pylist())
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
    return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


class _WordCache:
    """Encodes texts word by word using a direct-mapped cache.

    A byte-level tokenizer always starts a new token at the last whitespace before a visible character, so the spans
    between these boundaries can be encoded independently or concatenated in any order.
    """

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer is compatible with word-level caching."""
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        matches_whitespace = any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
        return is_byte_level and tokenizer.normalizer is None and not matches_whitespace

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        tokens = (
            added_tokens.get(token_id) or tokenizer.id_to_token(token_id)
            for token_id in range(tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._visible = negated_byte_class(
            [*_MAYBE_SPACE, *(content[0] for content in added_tokens.values())]
        )
        # Each slot holds a word's hash and its packed span in the id pool: offset in the high 32 bits, count in the low.
        self._slots = np.zeros((CACHE_WORDS, 2), np.int64)
        self._pool = np.empty(CACHE_IDS, "<u4")
        self._used = 0

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each text."""
        text_starts = texts.offsets[:-1]
        text_ends = texts.offsets[1:] - 1
        is_space_boundary = texts.flags(_SEPARATOR_CLASS) & np.roll(
            texts.flags(self._visible), -1
        )
        is_space_boundary[text_ends] = False
        is_word_start = is_space_boundary.copy()
        is_word_start[text_starts] = True
        starts = np.flatnonzero(is_word_start)
        text_bounds = np.searchsorted(starts, texts.offsets)
        ends = np.roll(starts, -1)
        ends[text_bounds[1:] - 1] = text_ends

        self._make_room(len(texts.data))
        keys = texts.hashes(starts, ends).view(np.int64)
        cached_keys, pool_spans = self._slots.take(keys & (CACHE_WORDS - 1), axis=0).T
        cache_misses = np.flatnonzero(cached_keys != keys)
        if len(cache_misses):
            new_keys, first_indices, inverse_indices = np.unique(
                keys[cache_misses], return_index=True, return_inverse=True
            )
            unique_misses = cache_misses[first_indices]
            new_spans = self._learn(
                texts,
                starts[unique_misses],
                ends[unique_misses],
                is_space_boundary[starts[unique_misses]],
            )
            pool_spans[cache_misses] = new_spans[inverse_indices]
            self._slots[new_keys & (CACHE_WORDS - 1)] = np.column_stack(
                (new_keys, new_spans)
            )
        counts = pool_spans & 0xFFFFFFFF
        return self._pool[concat_ranges(pool_spans >> 32, counts)], np.add.reduceat(
            counts, text_bounds[:-1]
        )

    def _make_room(self, n_ids: int) -> None:
        if self._used + n_ids > len(self._pool):
            self._slots[:] = 0
            self._pool = np.empty(max(CACHE_IDS, n_ids), "<u4")
            self._used = 0

    def _learn(
        self,
        texts: TextBuffer,
        starts: np.ndarray,
        ends: np.ndarray,
        can_concat: np.ndarray,
    ) -> np.ndarray:
        """Tokenize the given words, append their ids to the pool and return their packed (offset, count) spans."""
        offsets = counts_to_offsets(ends - starts)
        word_bytes = np.frombuffer(texts.data, np.uint8)[
            concat_ranges(starts, ends - starts)
        ].tobytes()
        chunk_starts = offsets[:-1][
            ~can_concat | (np.arange(len(starts)) % WORDS_PER_CALL == 0)
        ].tolist()
        ids, _ = _encode(
            self._tokenizer,
            [
                word_bytes[start:end].decode()
                for start, end in pairwise([*chunk_starts, len(word_bytes)])
            ],
        )
        pool_offsets = self._used + np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), offsets
        )
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return (pool_offsets[:-1] << 32) | np.diff(pool_offsets)
