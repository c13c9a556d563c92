"""Non-equi joins between many long strings and many short ones, without a cross join.

Both sides generate blocking keys, and only pairs that share a key are compared. Keys and candidates are shuffled as
64-bit hashes and each long string is shuffled only once, so shuffle size is linear rather than quadratic in string
length. A hash collision only adds a candidate pair.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.functions.text import constant
from catalogflow.operators.balance import KeyCounts, skew_join, lookup_join
from catalogflow.workspace import materialize, materialize_result

# Each substring is indexed by a q-gram of the largest of these widths that fits its length.
GRAM_WIDTHS = (0, 1, 2, 4, 8)


def substring_join(
    texts: DataFrame,
    text: Column,
    parts: DataFrame,
    part: Column,
    *,
    at_start: bool = False,
) -> DataFrame:
    """Join rows where `text` contains `part`, or starts with it if `at_start` is set.

    Each matching pair is returned once, with the columns of both sides. A text can contain a substring only if it
    contains all of its q-grams, so each substring is indexed by the q-gram that occurs in the fewest texts. For prefix
    matching, each text is truncated to the distinct prefix lengths, of which there are few.
    """
    find_pairs = _candidates_by_prefix if at_start else _candidates_by_rarest_gram
    pairs = materialize_result(
        texts.sparkSession,
        lambda: find_pairs(
            _non_null_values(texts, text), _non_null_values(parts, part)
        ),
    )
    return _join_source_rows(pairs, texts, text, parts, part).filter(
        (F.startswith if at_start else F.contains)(text, part)
    )


def array_overlap_join(
    texts: DataFrame,
    text: Column,
    parts: DataFrame,
    part: Column,
    keys_fn: Callable[[Column], Column],
) -> DataFrame:
    """Join rows where the arrays keys_fn(text) and keys_fn(part) overlap.

    Each matching pair is returned once, with the columns of both sides. Keys skewed on both sides are joined in tiles.
    """

    def find_pairs() -> DataFrame:
        sides = (
            _explode_hashed_keys(_non_null_values(*side), keys_fn(F.col("value")))
            for side in ((texts, text), (parts, part))
        )
        return _sharing_a_key(*map(materialize, sides))

    pairs = materialize_result(texts.sparkSession, find_pairs)
    return _join_source_rows(pairs, texts, text, parts, part).filter(
        F.arrays_overlap(keys_fn(text), keys_fn(part))
    )


def _candidates_by_rarest_gram(texts: DataFrame, parts: DataFrame) -> DataFrame:
    def qgrams(width: int) -> Column:
        return (
            F.regexp_extract_all("value", F.lit(f"(?s)(?=(.{{{width}}}))."), 1)
            if width
            else F.array(F.lit(""))
        )

    gram_width = F.array_max(
        F.filter(F.lit(list(GRAM_WIDTHS)), lambda width: width <= F.length("value"))
    )
    widths = parts.agg(F.collect_set(gram_width)).first()[0] or [0]
    text_grams = materialize(
        _explode_hashed_keys(texts, F.concat(*map(qgrams, widths)))
    )
    part_grams = _explode_hashed_keys(
        parts,
        F.coalesce(*(F.when(gram_width == width, qgrams(width)) for width in widths)),
    )
    with_counts = lookup_join(
        part_grams, materialize(text_grams.groupBy("key").count()), ["key"]
    )
    rarest_grams = with_counts.groupBy("id").agg(
        F.min_by("key", F.zeroifnull("count")).alias("key")
    )
    return _sharing_a_key(text_grams, materialize(rarest_grams))


def _candidates_by_prefix(texts: DataFrame, parts: DataFrame) -> DataFrame:
    # Safe to collect: n distinct lengths require about n^2/2 characters of input.
    lengths = constant(
        parts.agg(F.collect_set(F.length("value"))).first()[0], "array<int>"
    )
    prefix_lengths = F.filter(lengths, lambda length: length <= F.length("value"))
    prefixes = _explode_hashed_keys(
        texts, F.transform(prefix_lengths, lambda length: F.left("value", length))
    )
    return _sharing_a_key(
        prefixes, materialize(_explode_hashed_keys(parts, F.array("value")))
    )


def _non_null_values(rows: DataFrame, value: Column) -> DataFrame:
    return rows.select(value.alias("value")).dropna()


def _explode_hashed_keys(values: DataFrame, keys: Column) -> DataFrame:
    with_keys = values.select(F.xxhash64("value").alias("id"), keys.alias("keys"))
    return with_keys.select(
        "id", F.explode(F.array_distinct("keys")).alias("key")
    ).withColumn("key", F.xxhash64("key"))


def _sharing_a_key(texts: DataFrame, parts: DataFrame) -> DataFrame:
    pairs = skew_join(
        texts.toDF("_text_id", "key"), parts.toDF("_part_id", "key"), ["key"], "inner"
    )
    return pairs.drop("key").distinct()


def _join_source_rows(
    pairs: DataFrame, texts: DataFrame, text: Column, parts: DataFrame, part: Column
) -> DataFrame:
    joined = pairs
    for rows, value, join_key in ((parts, part, "_part_id"), (texts, text, "_text_id")):
        with_id = rows.withColumn(join_key, F.xxhash64(value))
        joined = skew_join(
            joined, with_id, [join_key], "inner", left_keys=KeyCounts(pairs, [join_key])
        )
    return joined.select(*texts.columns, *parts.columns)
