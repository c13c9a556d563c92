"""Join two tables on differently named keys, keeping only the selected columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from catalogflow.columns import column
from catalogflow.operators.balance import KeyCounts, skew_join

log = logging.getLogger(__name__)


def existing_columns(
    df: DataFrame, requested: Sequence[str] | None, table_label: str
) -> list[str]:
    """Return the requested columns that exist, or all columns if None. Log a warning for each missing column."""
    if requested is None:
        return df.columns
    for name in requested:
        if name not in df.columns:
            log.warning(
                "the %s has no column %r; going on without it", table_label, name
            )
    return [name for name in dict.fromkeys(requested) if name in df.columns]


def join_columns(
    left: DataFrame,
    right: DataFrame,
    key_pair: tuple[str, str],
    *,
    left_columns: Sequence[str] | None = None,
    right_columns: Sequence[str] | None = None,
    key_alias: str | None = None,
    within: Sequence[str] = (),
    match_nulls: bool = True,
    how: str = "left",
    left_keys: KeyCounts | None = None,
) -> DataFrame:
    """Join the selected columns. The join key comes first, named `key_alias` or else after the left key.

    Join keys are always included. `within` lists additional join columns, such as the month. Duplicate keys on the
    right duplicate the matching left rows.
    """
    left_key, right_key = key_pair
    join_key = key_alias or left_key
    left_names = [
        name
        for name in existing_columns(left, left_columns, "left table")
        if name != left_key
    ]
    left_names += [name for name in within if name not in left_names]
    right_names = [
        name
        for name in existing_columns(right, right_columns, "right table")
        if name not in (right_key, *within)
    ]
    names = [name.lower() for name in (join_key, *left_names, *right_names)]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"the result would have two columns named {', '.join(duplicates)}; choose one or rename it"
        )
    return skew_join(
        left.select(column(left_key).alias(join_key), *map(column, left_names)),
        right.select(
            column(right_key).alias(join_key), *map(column, [*within, *right_names])
        ),
        [join_key, *within],
        how,
        match_nulls=match_nulls,
        left_keys=left_keys,
    )
