"""Split CSV files of any size into records, using multiple tasks per file.

Quoted fields can contain line breaks, so a task starting mid-file cannot know whether it is inside quotes, and Spark's
built-in reader uses a single task per multiline file. This module instead reads each file as plain text, in splits.
Each line preserves the quote state, toggles it, or resets it to a fixed value. These transitions are composed for both
possible start states: first within a 64-bit word (one bit per line), then within a block of words. One summary row per
block is enough to resolve the actual start state.

Only the bitmasks are sorted. Lines are then joined to their words, which shuffles no text as long as the words can be
broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from catalogflow.functions.csv_text import ends_in_quotes
from catalogflow.operators.balance import with_hash_join_hint, lookup_join
from catalogflow.workspace import materialize

WORD_LINES = 64
# Words per block. Splits are divided into blocks so that the shuffle is balanced across tasks.
BLOCK_WORDS = 1024

_WORD_KEYS = ["split_id", "word"]
_BLOCK_KEYS = ["file", "split", "block"]
# Several columns have one variant per start state: outside quotes and inside quotes.
_START_QUOTE_STATES = {"outside": False, "inside": True}


def split_records(
    spark: SparkSession, paths: Sequence[str], separator: str
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and data records of all files under `paths`, as `file`, `record_no`, `text` and `unclosed`.

    The header is record 0. Empty lines are not records, and both LF and CRLF endings are accepted. If a quote is still
    open at the end of a file, that record's lines are returned individually and flagged as `unclosed`.
    """
    lines = materialize(_read_lines(spark, paths, separator))
    unresolved_words = materialize(_words(lines))
    words = materialize(
        _resolve_word_states(
            unresolved_words, materialize(_summarize_blocks(unresolved_words))
        )
    )
    header_words = materialize(words.filter("begun_before <= 1"))
    last_header_split = header_words.agg(F.zeroifnull(F.max("split"))).first()[0]
    headers = _assemble_records(
        lines.filter(F.col("split") <= last_header_split), header_words
    ).filter("record_no = 0")
    return headers, _assemble_records(lines, words).filter("record_no > 0")


def _read_lines(spark: SparkSession, paths: Sequence[str], separator: str) -> DataFrame:
    """Read each line with its word index, bit position and quote state transition."""
    text, file, split = map(
        F.col, ("value", "_metadata.file_path", "_metadata.file_block_start")
    )
    ends_quoted = {
        state: ends_in_quotes(text, separator, starts_in_quotes=in_quotes)
        for state, in_quotes in _START_QUOTE_STATES.items()
    }
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        file.alias("file"),
        split.alias("split"),
        F.xxhash64(file, split).alias("split_id"),
        F.monotonically_increasing_id().alias("place"),
        text.alias("text"),
        (~text.isin("", "\r")).alias("has_content"),
        *(
            ends_quoted[state].alias(f"ends_quoted_{state}")
            for state in _START_QUOTE_STATES
        ),
    )
    return lines.selectExpr(
        "* EXCEPT (place)",
        f"place DIV {WORD_LINES} AS word",
        f"int(place % {WORD_LINES}) AS bit",
    )


def _words(lines: DataFrame) -> DataFrame:
    """Aggregate lines into 64-bit words.

    For both start states, compute which lines start in quotes, whether the word itself does, and how many records
    start earlier in its block.
    """

    def build_bitmask(condition: str) -> Column:
        return F.bit_or(F.expr(f"shiftleft(bigint({condition}), bit)"))

    words = lines.groupBy("file", "split", *_WORD_KEYS).agg(
        build_bitmask("has_content").alias("with_content"),
        build_bitmask("ends_quoted_outside").alias("opening"),
        F.bitwise_not(build_bitmask("ends_quoted_outside = ends_quoted_inside")).alias(
            "passing"
        ),
    )
    # Prefix scan: a line maps state s to opening ^ (passing & s). Each step doubles the lines covered by each bit pair.
    for stride in (1, 2, 4, 8, 16, 32):
        opening = F.expr(f"opening ^ (passing & shiftleft(opening, {stride}))")
        passing = F.expr(f"passing & ~shiftleft(~passing, {stride})")
        words = words.withColumns({"opening": opening, "passing": passing})
    for state, end_mask in {
        "outside": "opening",
        "inside": "(opening ^ passing)",
    }.items():
        words = words.selectExpr(
            "*",
            f"{end_mask} < 0 AS ends_quoted_{state}",
            f"shiftleft({end_mask}, 1) | {_START_QUOTE_STATES[state]:d} AS quoted_lines_{state}",
        ).withColumn(
            f"begun_{state}", F.expr(f"bit_count(with_content & ~quoted_lines_{state})")
        )
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("word")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    record_offsets = {
        f"before_{state}": F.zeroifnull(
            _count_record_starts(state).over(preceding_window)
        )
        for state in _START_QUOTE_STATES
    }
    words = words.withColumn("block", F.expr(f"word DIV {BLOCK_WORDS}"))
    return _with_quote_states(words, block_window).withColumns(record_offsets)


def _summarize_blocks(words: DataFrame) -> DataFrame:
    """Compute each block's initial quote state, its record offset and its file's unclosed record number, if any."""
    summaries = words.groupBy(_BLOCK_KEYS).agg(
        *(
            F.max_by(
                _column_for_quote_state("ends_quoted", f"quoted_{state}"), "word"
            ).alias(f"ends_quoted_{state}")
            for state in _START_QUOTE_STATES
        ),
        *(
            _count_record_starts(state).alias(f"begun_{state}")
            for state in _START_QUOTE_STATES
        ),
    )
    file_window = Window.partitionBy("file").orderBy("split", "block")
    preceding_window, full_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    record_count, ends_quoted = (
        _column_for_quote_state(name, "quoted_outside")
        for name in ("begun", "ends_quoted")
    )
    return _with_quote_states(summaries, file_window).select(
        *_BLOCK_KEYS,
        F.col("quoted_outside").alias("block_quoted"),
        F.zeroifnull(F.sum(record_count).over(preceding_window)).alias("begun_before"),
        F.when(
            F.last(ends_quoted).over(full_window),
            F.sum(record_count).over(full_window) - 1,
        ).alias("unclosed_no"),
    )


def _resolve_word_states(words: DataFrame, blocks: DataFrame) -> DataFrame:
    """Resolve each word's quoted-line bitmask, record-start bitmask and record offset from its actual start state."""
    joined_df = lookup_join(words, blocks, _BLOCK_KEYS, "inner").withColumn(
        "word_quoted", _column_for_quote_state("quoted", "block_quoted")
    )
    return joined_df.withColumn(
        "quoted_lines", _column_for_quote_state("quoted_lines", "word_quoted")
    ).select(
        *_WORD_KEYS,
        "split",
        "quoted_lines",
        F.expr("with_content & ~quoted_lines").alias("beginning_lines"),
        (
            F.col("begun_before") + _column_for_quote_state("before", "block_quoted")
        ).alias("begun_before"),
        "unclosed_no",
    )


def _assemble_records(lines: DataFrame, words: DataFrame) -> DataFrame:
    # A word has at most 64 lines, so the join needs no skew handling. Dropping `split` lets the single-line and
    # multiline branches use the same columns and share one shuffle.
    numbered_df = (
        lines.drop("split")
        .join(with_hash_join_hint(words), _WORD_KEYS)
        .withColumns(
            {
                "quoted": F.bit_get("quoted_lines", "bit") == 1,
                "record_no": F.expr(
                    "begun_before + bit_count(shiftleft(beginning_lines, 63 - bit)) - 1"
                ),
            }
        )
    )
    numbered_df = numbered_df.filter("quoted OR has_content")
    numbered_df = numbered_df.withColumn(
        "unclosed", F.col("record_no").eqNullSafe(F.col("unclosed_no"))
    )
    record_keys = ["file", "record_no", "unclosed"]
    is_fragment = F.col("quoted") | F.col("ends_quoted_outside")
    is_fragment &= ~F.col("unclosed")
    fragments = F.sort_array(F.collect_list(F.struct("split", "word", "bit", "text")))
    multiline_df = (
        numbered_df.filter(is_fragment)
        .groupBy(record_keys)
        .agg(F.array_join(fragments["text"], "\n").alias("text"))
    )
    text = F.col("text")
    without_trailing_cr = F.when(
        text.endswith("\r"),
        F.substring(text.cast("binary"), 1, F.octet_length(text) - 1),
    )
    records_df = (
        numbered_df.filter(~is_fragment)
        .select(*record_keys, "text")
        .union(multiline_df)
    )
    return records_df.withColumn(
        "text", F.coalesce(without_trailing_cr.cast("string"), text)
    )


def _with_quote_states(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Add columns indicating whether each step (a word or block) starts in quotes, for both window start states.

    The state is the value of the last reset, or the window's start state if there is none, with later toggles applied.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("ends_quoted_outside")
    from_inside = F.col("ends_quoted_inside")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    )
    state_cols = {
        f"quoted_{state}": F.coalesce("settled", F.lit(in_quotes)) != flipped
        for state, in_quotes in _START_QUOTE_STATES.items()
    }
    return (
        steps.withColumn(
            "flipped",
            F.count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1,
        )
        .withColumn("settled", last_reset.over(preceding_window))
        .withColumns(state_cols)
        .drop("flipped", "settled")
    )


def _count_record_starts(state: str) -> Column:
    """Count the records that start in a group of words, given their block's start state."""
    return F.sum(_column_for_quote_state("begun", f"quoted_{state}"))


def _column_for_quote_state(name: str, starts_in_quotes: str) -> Column:
    """Select the `_inside` or `_outside` variant of a column based on the `starts_in_quotes` column."""
    return F.when(F.col(starts_in_quotes), F.col(f"{name}_inside")).otherwise(
        F.col(f"{name}_outside")
    )
