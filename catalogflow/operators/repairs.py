"""Suggest repairs for CSV records that have more fields than their header.

Either a cell contains unquoted commas, or there is trailing data after the last column. Each candidate repair is scored
by how closely its cells resemble those of well-formed records in the same columns. Cells are compared by the bigrams
of their character shape, such as 'Aa, Aa.' for 'Acme, Inc.', so the model generalizes to unseen values.

Cells left of the split cell keep their position, and cells right of it are shifted by the number of surplus fields.
Three candidate cells per column and two cumulative sums are therefore enough to score every repair of a record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.csv_text import format_csv_record
from catalogflow.operators.balance import lookup_join
from catalogflow.workspace import materialize

# Each run of a character class collapses to one shape symbol. ASCII punctuation is left as is.
SHAPE_REPLACEMENTS = {
    r"\p{Lu}+": "A",
    r"[\p{L}\p{M}&&[^A]]+": "a",
    r"\p{N}+": "9",
    r"(?U)\s+": " ",
    r"[^ -~]+": "?",
}
# Additive smoothing: the pseudocount per bigram, and the approximate bigram vocabulary size.
SMOOTHING = 0.01
N_BIGRAMS = 1400
# Costs are integer multiples of this many nats, so sums do not depend on aggregation order.
COST_UNIT = 1e-6

_MONTH_SUFFIX_PATTERN = r"_[A-Z][a-z]{2}-[0-9]{4}\z"
_ALIGNMENTS = ("unmoved", "joined", "moved")


def propose_repairs(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most likely repair for each record with more `fields` than `headings`. `keys` identify a record.

    The result has the keys, the `heading` of the split cell, the merged `cell`, the `repaired` record as a CSV line,
    and `confidence`, the repair's likelihood normalized over all candidates. A null heading means the cell is trailing
    data after the last column, which is dropped from the repaired record. Ties go to the leftmost position.

    All surplus commas are assumed to be in one cell, so a record with two split cells is repaired incorrectly. Column
    statistics come from all records with the correct field count, pooled across files by heading without its month
    suffix. Null fields are treated as empty. Other columns are ignored. The result is empty if no record is too long.
    """
    df = records.select(F.struct(*keys).alias("record"), "headings", "fields")
    df = df.withColumn("surplus", F.array_size("fields") - F.array_size("headings"))
    malformed = materialize(df.filter("surplus > 0"))
    cells = materialize(_candidate_cells(malformed))
    costs = _shape_costs(
        cells.select("column", "shape").distinct(),
        _count_bigrams(df.filter("surplus = 0")),
    )
    best = _best_merge_positions(
        lookup_join(cells, materialize(costs), ["column", "shape"], match_nulls=True)
    )

    position = F.col("place")
    num_columns = F.size("headings")
    trailing_fields = F.slice("fields", position + F.col("surplus") + 2, num_columns)
    repaired_fields = F.concat(
        F.slice("fields", 1, position),
        F.array(_merge_fields(position)),
        trailing_fields,
    )
    return malformed.join(best, "record").select(
        "record.*",
        F.get("headings", position).alias("heading"),
        _merge_fields(position).alias("cell"),
        format_csv_record(F.slice(repaired_fields, 1, num_columns)).alias("repaired"),
        "confidence",
    )


def _candidate_cells(malformed: DataFrame) -> DataFrame:
    """Return the shapes of the three candidate cells per position. Past the last column, only the overflow applies."""

    def candidates_at(position: Column) -> Column:
        cells = (
            F.get("fields", position),
            _merge_fields(position),
            F.get("fields", position + F.col("surplus")),
        )
        aliased = (cell.alias(name) for name, cell in zip(_ALIGNMENTS, cells))
        return F.struct(
            position.alias("place"),
            F.get("headings", position).alias("heading"),
            *aliased
        )

    positions = malformed.select(
        "record",
        F.inline(F.transform(F.sequence(F.lit(0), F.size("headings")), candidates_at)),
    )
    cells = positions.unpivot(
        ["record", "place", "heading"], list(_ALIGNMENTS), "reading", "cell"
    )
    return cells.filter("heading IS NOT NULL OR reading = 'joined'").select(
        "record", "place", "reading", *_column_and_shape()
    )


def _count_bigrams(valid_records: DataFrame) -> DataFrame:
    """Count shape bigrams per column. The null column aggregates all columns and is used to score overflow cells."""
    cells = valid_records.select(
        F.inline(F.arrays_zip("headings", "fields")).alias("heading", "cell")
    )
    bigrams = (
        cells.groupBy(*_column_and_shape())
        .count()
        .select("column", "count", _explode_bigrams())
    )
    grouped = bigrams.groupingSets([["column", "pair"], ["pair"]], "column", "pair")
    return materialize(grouped.agg(F.sum("count").alias("seen")))


def _shape_costs(shapes: DataFrame, bigram_counts: DataFrame) -> DataFrame:
    """Compute the negative log-likelihood of each shape in its column.

    All candidate repairs of a record have the same number of bigrams, so their costs are comparable.
    """
    totals = materialize(
        bigram_counts.groupBy("column").agg(F.sum("seen").alias("total"))
    )
    bigrams = lookup_join(shapes, totals, ["column"], match_nulls=True).select(
        "*", _explode_bigrams()
    )
    with_counts = lookup_join(
        bigrams, bigram_counts, ["column", "pair"], match_nulls=True
    )
    prob = (F.zeroifnull("seen") + SMOOTHING) / (
        F.zeroifnull("total") + SMOOTHING * N_BIGRAMS
    )
    return with_counts.groupBy("column", "shape").agg(
        F.sum(F.round(-F.log(prob) / COST_UNIT).cast("long")).alias("cost")
    )


def _best_merge_positions(cells: DataFrame) -> DataFrame:
    """Find the lowest-cost merge position per record. Each window partition holds one row per column of a record."""
    alignment_costs = (
        F.sum(F.when(F.col("reading") == name, F.col("cost"))).alias(name)
        for name in _ALIGNMENTS
    )
    window = Window.partitionBy("record").orderBy("place")
    running, unbounded = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    unmoved = F.zeroifnull("unmoved")
    moved = F.zeroifnull("moved")
    cost = (
        F.sum(unmoved - moved).over(running)
        - unmoved
        + F.col("joined")
        + F.sum(moved).over(unbounded)
    )
    candidates = (
        cells.groupBy("record", "place")
        .agg(*alignment_costs)
        .select("record", "place", cost.alias("cost"))
    )
    scored = candidates.withColumn(
        "likelihood", F.exp((F.min("cost").over(unbounded) - F.col("cost")) * COST_UNIT)
    )
    return scored.groupBy("record").agg(
        F.min_by("place", F.struct("cost", "place")).alias("place"),
        F.round(1 / F.sum("likelihood"), 6).alias("confidence"),
    )


def _merge_fields(position: Column) -> Column:
    return F.array_join(F.slice("fields", position + 1, F.col("surplus") + 1), ",", "")


def _column_and_shape() -> list[Column]:
    """Return expressions for `column` (the heading without its month suffix) and the cell's `shape`."""
    shape = F.coalesce("cell", F.lit(""))
    for pattern, symbol in SHAPE_REPLACEMENTS.items():
        shape = F.regexp_replace(shape, pattern, symbol)
    return [
        F.regexp_replace("heading", _MONTH_SUFFIX_PATTERN, "").alias("column"),
        shape.alias("shape"),
    ]


def _explode_bigrams() -> Column:
    """Explode a shape into one row per bigram, using newlines as start and end markers."""
    padded = F.concat(F.lit("\n"), "shape", F.lit("\n"))
    return F.explode(F.regexp_extract_all(padded, F.lit("(?s)(?=(..))"))).alias("pair")
