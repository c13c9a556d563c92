"""Similarity join that finds all pairs of names within edit distance two, without a cross join.

Each name is expanded into signatures such that any two similar names share at least one. An equi-join on the signatures
yields candidate pairs, which are then verified on the full names. There are no false negatives.

A name is split into three segments, at least one of which is unchanged by two edits (Li et al., "Pass-Join", 2011). If
many names share a segment, such as a common prefix, their remainders must be similar too, so that skewed block is
recursively subdivided on the remainders. Strings too short to segment use all deletions of up to two characters.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.functions.text import constant
from catalogflow.operators.balance import skew_join, lookup_join, spread
from catalogflow.workspace import materialize

MAX_EDITS = 2
# Strings longer than this are split into segments.
LONG_NAME_LENGTH = 8
# A segment that would produce more candidate pairs than this forms a skewed block, which is subdivided.
CROWD_PAIRS = 10_000

_NUM_SEGMENTS = MAX_EDITS + 1
_EDIT_OFFSETS = range(-MAX_EDITS, MAX_EDITS + 1)
# At least one unchanged segment has no more edits than segments on either side of it, which bounds its shift.
_SEGMENT_ALIGNMENTS = [
    {"part": segment, "growth": length_diff, "shift": shift}
    for segment, length_diff, shift in product(
        range(_NUM_SEGMENTS), _EDIT_OFFSETS, _EDIT_OFFSETS
    )
    if abs(shift) <= segment and abs(length_diff - shift) <= MAX_EDITS - segment
]


def find_similar_pairs(
    old_names: DataFrame, new_names: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return similar (old_name, new_name) pairs per `group_cols` group, with their case-insensitive edit distance."""
    names = old_names.selectExpr(*group_cols, "old_name AS _name", "false AS _is_new")
    names = names.union(new_names.selectExpr(*group_cols, "new_name", "true"))
    texts = names.withColumns(
        {"_text": F.lower("_name"), "_crowd": F.xxhash64(F.lit(0), *group_cols)}
    )
    id_cols = [*group_cols, "_name", "_is_new"]
    final_blocks = []
    while True:
        signatures = spread(materialize(texts)).select(
            *id_cols, "_text", F.inline(_signatures())
        )
        signatures = signatures.withColumn(
            "_rest", F.overlay("_text", F.lit(""), "_start", "_length")
        )
        shared = materialize(_shared_signatures(signatures))
        matched = materialize(
            lookup_join(
                signatures.select(*id_cols, "_signature", "_rest"),
                shared,
                ["_signature"],
                "inner",
            )
        )
        final_blocks.append(matched.filter("NOT _crowded"))
        if shared.filter("_crowded").isEmpty():
            break
        texts = (
            _strip_common_affixes(matched.filter("_crowded"))
            .select(*id_cols, "_text", "_crowd")
            .distinct()
        )

    candidates = reduce(DataFrame.union, final_blocks)
    old_side = candidates.filter("NOT _is_new").selectExpr(
        *group_cols, "_name AS old_name", "_signature"
    )
    new_side = candidates.filter("_is_new").selectExpr(
        *group_cols, "_name AS new_name", "_signature"
    )
    return (
        skew_join(old_side, new_side, ["_signature", *group_cols], "inner")
        .drop("_signature")
        .withColumn(
            "distance",
            F.levenshtein(F.lower("old_name"), F.lower("new_name"), MAX_EDITS),
        )
        .filter("distance >= 0")
        .distinct()
    )


def _shared_signatures(signatures: DataFrame) -> DataFrame:
    """Return the signatures present on both sides, flagging segment signatures that produce too many pairs."""
    counts = signatures.groupBy("_signature").agg(
        (F.count_if("_is_new").cast("double") * F.count_if(~F.col("_is_new"))).alias(
            "pairs"
        ),
        F.bool_and(F.col("_length") > 0).alias("is_part"),
    )
    return counts.filter("pairs > 0").select(
        "_signature",
        (F.col("is_part") & (F.col("pairs") > CROWD_PAIRS)).alias("_crowded"),
    )


def _strip_common_affixes(skewed_blocks: DataFrame) -> DataFrame:
    """Set `_text` to each remainder without its block's common prefix and suffix. Edit distances are unaffected."""

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (
            F.regexp_extract_all(agg(text), F.lit("(?s).|\\z"), 0)
            for agg in (F.min, F.max)
        )
        mismatches = F.zip_with(
            min_chars, max_chars, lambda left, right: (left == "") | (left != right)
        )
        return (F.array_position(mismatches, True) - 1).cast("int")

    remainder = F.col("_rest")
    prefix_len = common_prefix_length(remainder)
    suffix_len = F.least(
        common_prefix_length(F.reverse(remainder)),
        F.min(F.length(remainder)) - prefix_len,
    )
    affixes = materialize(
        skewed_blocks.groupBy("_signature").agg(
            prefix_len.alias("_head"), suffix_len.alias("_tail")
        )
    )
    stripped = F.substring(
        remainder,
        F.col("_head") + 1,
        F.length(remainder) - F.col("_head") - F.col("_tail"),
    )
    return lookup_join(skewed_blocks, affixes, ["_signature"], "inner").withColumns(
        {"_text": stripped, "_crowd": F.col("_signature")}
    )


def _signatures() -> Column:
    """Build each _signature of `_text` in its block (`_crowd`), with the _start and _length of its segment, if any."""
    text, is_new = F.col("_text"), F.col("_is_new")

    def make_signature(start: Column, length: Column, *hash_inputs: Column) -> Column:
        return F.struct(
            F.xxhash64("_crowd", *hash_inputs).alias("_signature"),
            start.alias("_start"),
            length.alias("_length"),
        )

    def is_applicable(align: Column) -> Column:
        return (F.length(text) - align["growth"] > LONG_NAME_LENGTH) & (
            is_new | ((align["growth"] == 0) & (align["shift"] == 0))
        )

    def hash_segment(align: Column) -> Column:
        old_length = F.length(text) - align["growth"]
        begin, end = (
            (old_length * i / _NUM_SEGMENTS).cast("int")
            for i in (align["part"], align["part"] + 1)
        )
        start = begin + align["shift"] + 1
        return make_signature(
            start,
            end - begin,
            old_length,
            align["part"],
            F.substring(text, start, end - begin),
        )

    alignments = F.filter(
        constant(
            _SEGMENT_ALIGNMENTS, "array<struct<part: int, growth: int, shift: int>>"
        ),
        is_applicable,
    )
    needs_variants = F.length(text) <= LONG_NAME_LENGTH + F.when(
        is_new, MAX_EDITS
    ).otherwise(0)
    variants = F.when(needs_variants, _deletion_variants(text)).otherwise(F.array())
    return F.concat(
        F.transform(alignments, hash_segment),
        F.transform(variants, lambda x: make_signature(F.lit(1), F.lit(0), x)),
    )


def _transform_range(
    first: Column | int, last: Column | int, func: Callable[[Column], Column]
) -> Column:
    return F.transform(F.sequence(F.lit(first), F.lit(last)), func)


def _single_deletions(text: Column, start: Column | int) -> Column:
    """Return each single-character deletion from `start` onward, then the unchanged text (a deletion past the end)."""
    end = F.length(text) + 1
    return _transform_range(
        F.least(F.lit(start), end),
        end,
        lambda position: F.overlay(text, F.lit(""), position, 1),
    )


def _deletion_variants(text: Column) -> Column:
    variants = F.transform(
        _single_deletions(text, 1),
        lambda variant, index: _single_deletions(variant, index + 1),
    )
    return F.array_distinct(F.flatten(variants))
