"""Rule-based quality filtering backed by a metrics table.

Texts are scanned once. The table stores each document's metrics and a bitmask of failed rules, so applying a different
policy or measuring a rule's impact only takes bitwise operations on a narrow table.
"""

import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.arrays import GOLDEN_GAMMA
from catalogflow.llm.texts import (
    WHITE_SPACE,
    Spans,
    TextBuffer,
    any_of,
    negated_byte_class,
    make_text_udf,
    window_hashes,
)
from catalogflow.workspace import materialize

REPEAT_WINDOW = 8

METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_dup_line_words": "words in the lines that n_dup_lines counts",
    "n_echo_words": "words that equal the word before",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_stops": "full stops, question marks and exclamation marks",
}

# Failure conditions, as SQL predicates over the metrics. Append only: a rule's index is its bit in stored tables.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "stuttering": "100 * n_echo_words > 20 * n_words",
    "digit_heavy": "100 * n_digits > 30 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * n_dup_line_words > 20 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "unpunctuated": "n_words > 100 * (n_stops + 1)",
}

_CHARACTER_CLASSES = {
    "word_chars": negated_byte_class([*WHITE_SPACE, *range(0x80, 0xC0)]),
    "n_symbols": any_of(b"#*$%&|<>"),
    "n_capitals": any_of(string.ascii_uppercase.encode()),
    "n_digits": any_of(string.digits.encode()),
    "n_stops": any_of(b".?!"),
}
_IN_LINE = negated_byte_class(b"\n")


def rule_mask(names: Iterable[str], rules: Mapping[str, str] = RULES) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(rules).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Filter policy that keeps a document if it fails no `fatal` rule and at most `tolerated` of the `warnings`."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failure_bits: Column, rules: Mapping[str, str] = RULES) -> Column:
        """Return a boolean column that is true where `failure_bits` passes this policy."""
        fatal_bits = failure_bits.bitwiseAND(rule_mask(self.fatal, rules))
        warning_bits = failure_bits.bitwiseAND(rule_mask(self.warnings, rules))
        return (fatal_bits == 0) & (F.bit_count(warning_bits) <= self.tolerated)


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting", "stuttering", "digit_heavy"),
    warnings=("repeated_lines", "odd_word_length", "unpunctuated"),
)


def build_metrics_table(
    docs: DataFrame, rules: Mapping[str, str] = RULES, path: str | None = None
) -> DataFrame:
    """Return doc_id, the `METRICS` and failure_bits, written to the new directory `path` or else to scratch storage.

    Produces one row per input row, including duplicates and rows with a null doc_id. All metrics are 0 for null or
    empty text, and long texts are not truncated. Other columns are ignored. Empty input produces an empty table.
    """
    if len(rules) > 63:
        raise ValueError("a ledger has bits for 63 rules")
    metrics_udf = make_text_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    doc_metrics = docs.select("doc_id", metrics_udf("text").alias("measured")).select(
        "doc_id", "measured.*"
    )
    rule_bits = (
        F.when(F.expr(predicate), 1 << bit).otherwise(0)
        for bit, predicate in enumerate(rules.values())
    )
    metrics_table = doc_metrics.withColumn(
        "failure_bits",
        reduce(lambda mask, bit: mask.bitwiseOR(bit), rule_bits, F.lit(0).cast("long")),
    )
    if path is None:
        return materialize(metrics_table)
    metrics_table.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    metrics_table: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Add `kept` and `policy_version` columns, overwriting those from any earlier policy."""
    return metrics_table.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits"), rules),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_ablations(
    metrics_table: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Compute the impact of each rule under a policy. Empty input returns no rows.

    `failing` counts the documents that fail the rule. `regained` and `regained_words` count the additional documents
    and words the policy would keep without it. `ever_with` and `always_with` are bitmasks of the other rules failed by
    any and by all of the failing documents, respectively, or null if no document fails the rule.
    """
    mask_counts = metrics_table.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    mask_rule_pairs = mask_counts.select(
        "*", F.posexplode(F.lit(list(rules))).alias("bit", "rule")
    )
    fails_rule = F.getbit("failure_bits", "bit") == 1
    other_failures = F.expr("failure_bits & ~shiftleft(1L, bit)")
    is_regained = policy.keeps(other_failures, rules) & ~policy.keeps(
        F.col("failure_bits"), rules
    )
    return mask_rule_pairs.groupBy("bit", "rule").agg(
        F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias("failing"),
        F.sum(F.when(is_regained, F.col("documents")).otherwise(0)).alias("regained"),
        F.sum(F.when(is_regained, F.col("words")).otherwise(0)).alias("regained_words"),
        F.bit_or(F.when(fails_rule, other_failures)).alias("ever_with"),
        F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
    )


def _compute_metrics(batch: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBuffer(batch)
    words = texts.runs()
    metrics = {
        name: texts.count(byte_class) for name, byte_class in _CHARACTER_CLASSES.items()
    }
    metrics |= _compute_word_metrics(texts, words) | _compute_line_metrics(texts, words)
    return {name: metrics[name] for name in METRICS}


def _hash_spans_per_text(texts: TextBuffer, spans: Spans) -> np.ndarray:
    """Hash spans, salted by text index so that equal spans match only within the same text."""
    return texts.hashes(spans.starts, spans.ends) ^ (
        spans.owners.view(np.uint64) * GOLDEN_GAMMA
    )


def _compute_word_metrics(texts: TextBuffer, words: Spans) -> dict[str, np.ndarray]:
    hashes = _hash_spans_per_text(texts, words)
    ngram_starts = np.flatnonzero(
        np.arange(len(hashes)) + REPEAT_WINDOW <= words.bounds[1:].repeat(words.counts)
    )
    ngram_hashes = window_hashes(hashes, REPEAT_WINDOW)[ngram_starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    duplicate_starts = ngram_starts[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    in_duplicate_ngram = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        in_duplicate_ngram[duplicate_starts + offset] = True
    equals_previous = np.zeros(len(hashes), bool)
    equals_previous[1:] = hashes[1:] == hashes[:-1]
    return {
        "n_words": words.counts,
        "n_repeat_words": words.totals(in_duplicate_ngram),
        "n_echo_words": words.totals(equals_previous),
    }


def _compute_line_metrics(texts: TextBuffer, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.runs(_IN_LINE)
    n_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = n_words > 0
    is_duplicate[
        np.unique(_hash_spans_per_text(texts, lines), return_index=True)[1]
    ] = False
    return {
        "n_lines": lines.totals(n_words > 0),
        "n_dup_lines": lines.totals(is_duplicate),
        "n_dup_line_words": lines.totals(n_words * is_duplicate),
    }
