"""Ordered calculations over groups of any size.

A window sorts each group in a single task, which fails under heavy skew, such as a group holding a third of the table.
Here rows are first range-partitioned by (group, order) into equal slices, so a large group spans many slices. Windows
run within each slice, and the value carried over from a group's earlier slices comes from one summary row per slice.

`order` must be unique within a group, and group columns must not be null. Spark makes an extra pass over the input to
find the range bounds, so inputs that are expensive to compute should be materialized first.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from catalogflow.columns import MONTH
from catalogflow.functions.months import month_to_index
from catalogflow.functions.text import constant
from catalogflow.workspace import materialize

Order = Sequence[Column | str]


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Order, alias: str
) -> DataFrame:
    """Number the rows of each group, or of the whole table if `group` is empty, from 1 without gaps."""
    if group:
        return with_preceding_sum(rows, group, order, F.lit(1), alias).withColumn(
            alias, F.col(alias) + 1
        )
    sliced = _slice(rows, order)
    sizes = dict(
        sliced.groupBy("_slice").count().collect()
    )  # At most one row per shuffle partition.
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))), initial=0
    )
    local_row_number = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    offset = F.get(constant(list(offsets), "array<bigint>"), "_slice")
    return sliced.withColumn(alias, offset + local_row_number).drop("_slice")


def fill_ids(rows: DataFrame, id_column: str, order: Order) -> DataFrame:
    """Fill null ids sequentially by `order`, starting after the current maximum id."""
    max_id, n_missing = rows.agg(
        F.zeroifnull(F.max(id_column)), F.count_if(F.isnull(id_column))
    ).first()
    if not n_missing:
        return rows
    numbered = number_rows(
        rows.filter(F.isnull(id_column)).drop(id_column), [], order, id_column
    )
    return rows.dropna(subset=id_column).unionByName(
        numbered.withColumn(id_column, F.col(id_column) + max_id)
    )


def with_preceding_sum(
    rows: DataFrame, group: Sequence[str], order: Order, value: Column, alias: str
) -> DataFrame:
    """Add the running sum of `value` over the group's preceding rows, or 0 for the first row."""

    def add(local_sum: Column, carried_sum: Column) -> Column:
        return F.zeroifnull(local_sum) + F.zeroifnull(carried_sum)

    return _scan(
        rows, group, order, value, alias, fold=F.sum, summary=F.sum(value), combine=add
    )


def with_preceding_min(
    rows: DataFrame, group: Sequence[str], order: Order, value: Column, alias: str
) -> DataFrame:
    """Add the running minimum of `value` over the group's preceding rows, or null for the first row."""
    return _scan(
        rows,
        group,
        order,
        value,
        alias,
        fold=F.min,
        summary=F.min(value),
        combine=F.least,
    )


def with_previous_row(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    alias: str,
) -> DataFrame:
    """Add a struct of `columns` from the group's previous row in ascending `order`, or null for the first row."""
    value = F.struct(*columns)
    last_in_slice = F.max_by(value, F.struct(*order))
    return _scan(
        rows,
        group,
        order,
        value,
        alias,
        fold=F.last,
        summary=last_in_slice,
        combine=F.coalesce,
    )


def previous_month_value(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the key's `value` for the previous calendar month, or null if it has no row for that month.

    Expects one row per key and month, so window size is bounded by the number of months.
    """
    window = month_window(keys)
    return F.when(
        month_to_index(F.lag(MONTH).over(window)) == month_to_index(MONTH) - 1,
        F.lag(value).over(window),
    )


def next_month_value(value: Column | str, keys: Sequence[str]) -> Column:
    """Like `previous_month_value`, but for the next calendar month."""
    window = month_window(keys)
    return F.when(
        month_to_index(F.lead(MONTH).over(window)) == month_to_index(MONTH) + 1,
        F.lead(value).over(window),
    )


def month_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by month, for tables with one row per key and month."""
    return Window.partitionBy(*keys).orderBy(MONTH)


def _slice(rows: DataFrame, order: Order) -> DataFrame:
    # Range bounds are nondeterministic across evaluations, so materialize the slices before reading them twice.
    return materialize(
        rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    value: Column,
    alias: str,
    *,
    fold: Callable[[Column], Column],
    summary: Column,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced = _slice(rows, [*group, *order])
    preceding_rows = (
        Window.partitionBy("_slice", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_slices = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a slice's first group can start in an earlier slice, so this has at most one row per slice.
    carried = (
        sliced.groupBy("_slice", *group)
        .agg(summary.alias("_summary"))
        .select(
            "_slice",
            *group,
            fold(F.col("_summary")).over(preceding_slices).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        sliced.withColumn("_inside", fold(value).over(preceding_rows))
        .join(F.broadcast(carried), ["_slice", *group], "left")
        .select(
            *rows.columns, combine(F.col("_inside"), F.col("_carried")).alias(alias)
        )
    )
