"""Deduplicate by key. Uses aggregates instead of windows so hot keys are partially aggregated before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from catalogflow.columns import column, order_keys_month_last
from catalogflow.functions.text import has_text, name_key


class DuplicateKeyError(ValueError):
    """Raised when a key that was declared unique occurs more than once."""


def normalize_name_key(rows: DataFrame, name_column: str = "dbms") -> DataFrame:
    """Drop rows with a null or blank name and replace `name_column` with its normalized key."""
    # Making the key non-nullable avoids recomputing it for the null checks that Spark adds before joins.
    return rows.filter(has_text(name_column)).withColumn(
        name_column, F.coalesce(name_key(name_column), F.lit(""))
    )


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    **totals: Column,
) -> DataFrame:
    """Return `columns` of each key's last row by `order`, nulls included, plus `totals` aggregated over all its rows.

    Rows that tie on `order` must be exact duplicates.
    """
    return _select_row_per_key(F.max_by, rows, keys, order, columns, totals)


def earliest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    **totals: Column,
) -> DataFrame:
    """Like `latest_per_key`, but select the first row by `order`."""
    return _select_row_per_key(F.min_by, rows, keys, order, columns, totals)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    columns = [name for name in columns if name not in keys]
    sort_key = column(order[0]) if len(order) == 1 else F.struct(*map(column, order))
    grouped = rows.groupBy(*map(column, order_keys_month_last(keys)))
    named_totals = [total.alias(name) for name, total in totals.items()]
    if len(order) == 1 and all(
        isinstance(rows.schema[name].dataType, NumericType) for name in columns
    ):
        # Numeric columns allow a hash aggregate; wrapping them in a struct would force a sort aggregate.
        aggregated = grouped.agg(
            *(agg_func(column(name), sort_key).alias(name) for name in columns),
            *named_totals,
        )
        return aggregated.select(*map(column, [*keys, *columns]), *totals)
    aggregated = grouped.agg(
        agg_func(F.struct(*map(column, columns)), sort_key).alias("_picked"),
        *named_totals,
    )
    return aggregated.select(*map(column, keys), "_picked.*", *totals)


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise DuplicateKeyError if any key is duplicated, reporting the most frequent one."""
    counts = rows.groupBy(*map(column, keys)).agg(F.count("*").alias("_times"))
    top_duplicate = counts.filter("_times > 1").orderBy(F.desc("_times")).first()
    if top_duplicate:
        *values, count = top_duplicate
        raise DuplicateKeyError(f"key {dict(zip(keys, values))} occurs {count} times")
