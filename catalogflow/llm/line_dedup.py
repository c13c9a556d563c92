"""Deduplicate lines shared by many documents, such as licence notices and navigation, keeping them in one document.

Most lines occur once. Two Bloom filters over the line hashes exclude those, so only candidate duplicates are shuffled
as text. Candidates are verified on their full keys, so a false positive costs time but does not affect the result.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.seen_twice import build_twice_seen_filter
from catalogflow.llm.texts import WHITE_SPACE
from catalogflow.operators.balance import KeyCounts, lookup_join
from catalogflow.workspace import materialize, materialize_result

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}
# The same doc_id can appear with different texts, so the row key includes the text hash.
_ROW_KEY = ["doc_id", "text_hash"]


def dedup_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, keep: str = "first"
) -> DataFrame:
    """Add `kept_text` (deduplicated text), `dropped_lines` (0-based line numbers) and `n_lines` (original line count).

    Texts are split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. If a
    key has at least `min_length` code points and appears under at least `min_documents` ids, its lines are dropped
    everywhere except in the 'first' or 'last' document by doc_id, as set by `keep`. Other lines are unchanged.

    Texts are never truncated. A null or empty text counts as one empty line and yields an empty `kept_text`. Rows with
    the same id count as one document and are all returned. A row with a null id does not count as a document, but its
    duplicate lines are still dropped. Existing columns with the three output names are overwritten and all others are
    preserved. Empty input yields an empty result.
    """
    if keep not in _KEEP_AGGREGATES or min_documents < 2:
        raise ValueError("keep must be 'first' or 'last', and min_documents at least 2")
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    key_counts = KeyCounts(texts, _ROW_KEY)

    def find_lines_to_drop() -> DataFrame:
        candidates = materialize_result(
            docs.sparkSession,
            lambda: _find_candidate_lines(texts, min_length, key_counts),
        )
        aggregates = F.count_distinct("doc_id").alias("n_documents"), _KEEP_AGGREGATES[
            keep
        ]("doc_id").alias("keeper")
        duplicates = (
            candidates.groupBy("key")
            .agg(*aggregates)
            .filter(F.col("n_documents") >= min_documents)
        )
        dropped = lookup_join(
            candidates, materialize(duplicates), ["key"], "inner"
        ).filter("NOT doc_id <=> keeper")
        return _collect_line_numbers(dropped)

    lines_to_drop = materialize_result(docs.sparkSession, find_lines_to_drop)
    joined = lookup_join(
        rows, lines_to_drop, _ROW_KEY, match_nulls=True, left_keys=key_counts
    )
    joined = joined.select("row", "line_nos", _split_lines("row.text").alias("lines"))
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "line_nos"
    )
    deduplicated_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    row = (
        F.col("row")
        .withField("kept_text", F.coalesce(deduplicated_text, "row.text", F.lit("")))
        .withField("dropped_lines", F.coalesce("line_nos", F.array()))
        .withField("n_lines", F.size("lines").cast("long"))
    )
    return joined.select(F.inline(F.array(row)))


def _find_candidate_lines(
    texts: DataFrame, min_length: int, key_counts: KeyCounts
) -> DataFrame:
    """Return the keyed lines that the Bloom filters flag as possible duplicates."""
    all_lines = texts.select(
        *_ROW_KEY, F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    keyed = _with_line_key(all_lines, min_length).withColumn("hash", F.xxhash64("key"))
    hashes = materialize(keyed.drop("key"))
    bloom_filter = build_twice_seen_filter(hashes)
    if bloom_filter.is_broadcast:
        return bloom_filter.suspects(keyed).drop("hash")
    # The filter cannot be broadcast, so probe it with the hashes only and join the matching line numbers back.
    matches = materialize(_collect_line_numbers(bloom_filter.suspects(hashes)))
    candidate_texts = lookup_join(
        texts, matches, _ROW_KEY, "inner", match_nulls=True, left_keys=key_counts
    )
    # The outer transform splits each text once rather than once per line number.
    selected = F.transform(
        F.array(_split_lines("text")),
        lambda lines: F.transform("line_nos", lambda i: F.get(lines, i)),
    )
    lines = F.inline(F.arrays_zip("line_nos", selected[0])).alias("line_no", "line")
    return _with_line_key(candidate_texts.select(*_ROW_KEY, lines), min_length)


def _split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(text_column, F.lit("")), "\n")


def _with_line_key(lines: DataFrame, min_length: int) -> DataFrame:
    """Keep lines whose trimmed length is at least `min_length`, replacing `line` with its normalized `key`."""
    line = F.col("line")
    is_ascii = F.length(line) == F.octet_length(line)
    key = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    stripped = lines.withColumn("line", F.btrim(line, F.lit(WHITE_SPACE.decode())))
    return stripped.filter(F.length(line) >= min_length).select(
        *_ROW_KEY, "line_no", key.alias("key")
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    """Collect the line numbers for each row key into a sorted array, whose size is bounded by the text's length."""
    return lines.groupBy(_ROW_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )
