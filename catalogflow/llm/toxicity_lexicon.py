"""Map words to the attack grammar's word classes, and learn additional insults from labelled documents."""

import math
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.arrays import GOLDEN_GAMMA, mix64
from catalogflow.llm.texts import TextBuffer, any_of, iter_text_slices
from catalogflow.llm.toxicity_grammar import INSULT, OTHER, WORD_CLASSES
from catalogflow.operators.balance import lookup_join
from catalogflow.workspace import materialize, materialize_result

# Prefixes of these byte lengths also count as terms, so learned insults generalize to other forms of a word.
STEM_BYTES = (8, 6, 4)
# Training priors: the fraction of terms that are insults, and the fraction of documents with an insult that are toxic.
INSULT_SHARE = 0.0005
INSULT_PRECISION = 0.99
# Lexicons of up to this many terms (80 MB) are broadcast to every worker. Larger ones are joined to the texts.
MAX_INSULTS = 2_000_000

_WORD_BYTES = any_of(
    [
        *string.ascii_lowercase.encode(),
        *string.digits.encode(),
        *b"'",
        *range(0x80, 0x100),
    ]
)
# Normalize typographic punctuation to ASCII, and treat all other non-ASCII punctuation and symbols as word separators.
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "’": "'",
    "[。！？]": ".",
    r"[^\x00-\x7F\p{L}\p{M}\p{N}]": " ",
}
# Per-term toxic and clean document counts, plus 64-bit bitmaps of its contexts and word forms in toxic documents.
_TERM_COUNTS_SCHEMA = (
    "key long, is_stem boolean, toxic long, clean long, neighbourhoods long, forms long"
)


class Words:
    """The lowercased words in a batch of texts, with one hash per word in `keys`."""

    def __init__(self, batch: pa.Array):
        batch = pc.utf8_lower(batch)
        for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
            batch = pc.replace_substring_regex(batch, pattern, replacement)
        self.texts = TextBuffer(batch)
        self.spans = self.texts.runs(_WORD_BYTES)
        is_apostrophe = self.texts.flags(any_of(b"'"))
        self._starts = self.spans.starts + is_apostrophe[self.spans.starts]
        self._ends = np.maximum(
            self.spans.ends - is_apostrophe[self.spans.ends - 1], self._starts
        )
        self.keys = self.texts.hashes(self._starts, self._ends).view(np.int64)

    def stems(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each stem length, longest first, yield the indices of words exceeding that length and their stem keys."""
        for length in STEM_BYTES:
            word_indices = np.flatnonzero(self._ends - self._starts > length)
            if len(word_indices):
                starts = self._starts[word_indices]
                yield word_indices, ~self.texts.hashes(starts, starts + length).view(
                    np.int64
                )


class Lexicon:
    """A lookup table from term key to word class and weight, covering built-in words and learned insults."""

    def __init__(self, insults: Mapping[int, float]):
        entries = {key: (INSULT, weight) for key, weight in insults.items()}
        for symbol, class_words in WORD_CLASSES.items():
            entries |= dict.fromkeys(
                Words(pa.array([class_words])).keys.tolist(), (symbol, 1.0)
            )
        self._keys = np.array(sorted(entries), np.int64)
        self._symbols, self._weights = map(
            np.array, zip(*map(entries.get, self._keys.tolist()), (OTHER, 1.0))
        )
        # Most words are not in the lexicon, so prefilter on the low bits of the key to skip the binary search.
        self._may_hold = np.zeros(16 << len(entries).bit_length(), bool)
        self._may_hold[self._keys & len(self._may_hold) - 1] = True

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and weight, falling back to its longest known stem if there is no exact match."""
        entry_indices = self._find(words.keys)
        for word_indices, keys in words.stems():
            is_unmatched = entry_indices[word_indices] < 0
            entry_indices[word_indices[is_unmatched]] = self._find(keys[is_unmatched])
        return self._symbols[entry_indices], self._weights[entry_indices]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        entry_indices = np.full(len(keys), -1)
        candidates = np.flatnonzero(self._may_hold[keys & len(self._may_hold) - 1])
        positions = self._keys.searchsorted(keys[candidates]) % len(self._keys)
        entry_indices[candidates] = np.where(
            self._keys[positions] == keys[candidates], positions, -1
        )
        return entry_indices


def learn_insults(
    examples: DataFrame, max_insults: int = MAX_INSULTS
) -> dict[int, float] | DataFrame:
    """Return the terms that predict toxicity in `examples` (text, label), each with its probability of being an insult.

    A term's support is capped at its number of distinct contexts (adjacent word pairs) in toxic documents, so ordinary
    words in a toxic text are not learned as insults, however often it is duplicated. A stem must be a prefix of more
    than one distinct word in toxic documents: 'worthless' alone is not evidence about 'worthy'.

    All qualifying terms are kept. Above `max_insults` terms, the result is a DataFrame (key, weight) instead of a dict.
    """
    n_toxic, n_examples = examples.agg(
        F.zeroifnull(F.sum("label")), F.count("*")
    ).first()
    if n_toxic in (0, n_examples):
        return {}
    term_stats = (
        examples.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        .groupBy("key", "is_stem")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.bit_or("neighbourhoods").alias("bits"),
            F.bit_count(F.bit_or("forms")).alias("n_forms"),
        )
        .filter("NOT is_stem OR n_forms > 1")
    )
    # Estimate distinct contexts with linear counting. A saturated bitmap gives null, which leaves support uncapped.
    support = F.least("toxic", -64 * F.log(1 - F.bit_count("bits") / 64))
    base_rate = n_toxic / n_examples
    log_odds = (
        math.log(INSULT_SHARE)
        + support * math.log(INSULT_PRECISION / base_rate)
        + F.col("clean") * math.log((1 - INSULT_PRECISION) / (1 - base_rate))
    )
    likely_insults = (
        term_stats.filter("toxic > clean")
        .select("key", log_odds.alias("log_odds"))
        .filter("log_odds > 0")
    )
    insults = likely_insults.select(
        "key", (1 / (1 + F.exp(-F.col("log_odds")))).alias("weight")
    )
    collected_rows = insults.limit(max_insults + 1).collect()
    return (
        dict(collected_rows)
        if len(collected_rows) <= max_insults
        else materialize(insults)
    )


def with_matching_insults(docs: DataFrame, insults: DataFrame) -> DataFrame:
    """Add an `insults` column with the (key, weight) entries that match a word or stem in each row's `text`."""
    hashed_docs = docs.withColumn("text_hash", F.xxhash64("text"))

    def group_insults_by_text() -> DataFrame:
        terms = hashed_docs.select("text_hash", "text").mapInArrow(
            _extract_terms, "text_hash long, key long"
        )
        matched_terms = lookup_join(
            materialize(terms.distinct()), insults, ["key"], "inner"
        )
        return matched_terms.groupBy("text_hash").agg(
            F.collect_list(F.struct("key", "weight")).alias("insults")
        )

    return lookup_join(
        hashed_docs,
        materialize_result(docs.sparkSession, group_insults_by_text),
        ["text_hash"],
    ).drop("text_hash")


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = Words(batch["text"][row_slice])
            text_hashes = batch["text_hash"][row_slice].to_numpy()[words.spans.owners]
            for word_indices, keys in [(slice(None), words.keys), *words.stems()]:
                yield pa.record_batch(
                    {"text_hash": text_hashes[word_indices], "key": keys}
                )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word and stem counts (`_TERM_COUNTS_SCHEMA`) for each slice of texts."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = Words(batch["text"][row_slice])
            if len(words.keys):
                yield from _term_counts(
                    words, batch["label"][row_slice].to_numpy() == 1
                )


def _term_counts(words: Words, is_toxic: np.ndarray) -> Iterator[pa.RecordBatch]:
    word_hashes = words.keys.view(np.uint64)
    doc_indices = words.spans.owners
    previous_hashes, next_hashes = (
        np.roll(word_hashes, shift) * (np.roll(doc_indices, shift) == doc_indices)
        for shift in (1, -1)
    )
    previous_hashes[0] = next_hashes[-1] = 0
    context_bits, form_bits = (
        is_toxic[doc_indices].astype(np.uint64) << (hashes >> 58)
        for hashes in (mix64(previous_hashes * GOLDEN_GAMMA + next_hashes), word_hashes)
    )

    def aggregate_by_key(
        word_indices: np.ndarray, keys: np.ndarray, is_stem: bool
    ) -> pa.RecordBatch:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        word_indices = word_indices[order]
        is_new_term = np.append(True, keys[1:] != keys[:-1])
        is_new_doc = is_new_term | np.append(
            True, np.diff(doc_indices[word_indices]) != 0
        )
        group_starts = np.flatnonzero(is_new_term)
        in_toxic_doc = is_toxic[doc_indices[word_indices]]
        return pa.record_batch(
            {
                "key": keys[group_starts],
                "is_stem": np.full(len(group_starts), is_stem),
                "toxic": np.add.reduceat(
                    is_new_doc & in_toxic_doc, group_starts, dtype=np.int64
                ),
                "clean": np.add.reduceat(
                    is_new_doc & ~in_toxic_doc, group_starts, dtype=np.int64
                ),
                "neighbourhoods": np.bitwise_or.reduceat(
                    context_bits[word_indices], group_starts
                ).view(np.int64),
                "forms": np.bitwise_or.reduceat(
                    form_bits[word_indices], group_starts
                ).view(np.int64),
            }
        )

    yield aggregate_by_key(np.arange(len(word_hashes)), words.keys, is_stem=False)
    yield from (
        aggregate_by_key(word_indices, keys, is_stem=True)
        for word_indices, keys in words.stems()
    )
