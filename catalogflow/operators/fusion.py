"""Merge two versions of a table cell by cell, preserving both values and marking a conflict where they differ."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from catalogflow.columns import column
from catalogflow.functions.conflicts import DEFAULT_CONFLICT_MARKER, merge_cells
from catalogflow.functions.numbers import to_plain_text
from catalogflow.operators.balance import KeyCounts
from catalogflow.operators.joins import join_columns
from catalogflow.operators.keyed import latest_per_key, require_unique


@dataclass(frozen=True)
class JoinedVersions:
    """New rows joined to their matching old rows, as returned by `join_versions`.

    `columns` lists the join key, the new table's columns and then those only in the old table. `shared` maps each
    column present in both tables to its new and old values as strings.
    """

    rows: DataFrame
    columns: list[str]
    shared: dict[str, tuple[Column, Column]]

    def fuse(
        self,
        marker: str = DEFAULT_CONFLICT_MARKER,
        columns: Sequence[str] | None = None,
        **extra: Column,
    ) -> DataFrame:
        """Select `columns` (default: all), merging shared ones as strings. The others keep their value and type."""
        columns = self.columns if columns is None else columns
        if unknown := [name for name in columns if name not in self.columns]:
            raise ValueError(f"neither table has the column {', '.join(unknown)}")
        merged = {
            name: merge_cells(new, old, marker)
            for name, (new, old) in self.shared.items()
            if name in columns
        }
        metadata = {field.name: field.metadata for field in self.rows.schema}
        output_cols = [
            (
                merged[name].alias(name, metadata=metadata[name])
                if name in merged
                else column(name)
            )
            for name in columns
        ]
        return self.rows.select(
            *output_cols, *(value.alias(name) for name, value in extra.items())
        )

    def conflict_count(self) -> Column:
        """Count, per row, the shared columns whose new and old values are non-null and differ."""
        return _count_true([new != old for new, old in self.shared.values()])

    def filled_count(self) -> Column:
        """Count, per row, the shared columns that are non-null on the old side only."""
        return _count_true(
            [new.isNull() & old.isNotNull() for new, old in self.shared.values()]
        )

    def summary(self) -> DataFrame:
        """Count the matching, conflicting, new-only, old-only and both-null values per shared column in one pass."""
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(new == old).alias("agreeing"),
                F.count_if(new != old).alias("conflicting"),
                F.count(new).alias("new_cells"),
                F.count(old).alias("old_cells"),
            )
            for name, (new, old) in self.shared.items()
        ]
        counts = self.rows.agg(
            F.count("*").alias("pairs"), F.array(*column_stats).alias("columns")
        )
        return counts.select("pairs", F.inline("columns")).selectExpr(
            "column_name",
            "agreeing",
            "conflicting",
            "new_cells - agreeing - conflicting AS new_only",
            "old_cells - agreeing - conflicting AS old_only",
            "pairs - new_cells - old_cells + agreeing + conflicting AS both_null",
        )


def join_versions(
    new: DataFrame,
    old: DataFrame,
    key_pair: tuple[str, str],
    *,
    key_alias: str | None = None,
    within: Sequence[str] = (),
    match_nulls: bool = True,
    how: str = "left",
    on_duplicates: str = "multiply",
    old_order: Sequence[str] = (),
    new_keys: KeyCounts | None = None,
) -> JoinedVersions:
    """Join each new row to every old row with the same key, using a single join for all columns.

    Unmatched old rows are dropped; unmatched new rows are kept unless `how` is 'inner'. `on_duplicates` controls how
    duplicate keys in the old table are handled: 'multiply' fans out the new row, 'keep_last' deduplicates to the
    latest row by `old_order`, and 'error' raises.
    """
    new_key, old_key = key_pair
    if on_duplicates == "keep_last" and old_order:
        old = latest_per_key(old, [old_key, *within], old_order, old.columns)
    elif on_duplicates == "error":
        require_unique(old, [old_key, *within])
    elif on_duplicates != "multiply":
        raise ValueError(
            "on_duplicates must be 'multiply', 'error', or 'keep_last' together with old_order"
        )
    shared_cols = [
        name
        for name in new.columns
        if name in old.columns and name not in (new_key, old_key, *within)
    ]
    old_aliases = {name: f"_old_{i}" for i, name in enumerate(shared_cols)}
    joined = join_columns(
        new,
        old.withColumnsRenamed(old_aliases),
        key_pair,
        key_alias=key_alias,
        within=within,
        match_nulls=match_nulls,
        how=how,
        left_keys=new_keys,
    )
    return JoinedVersions(
        joined,
        [name for name in joined.columns if name not in old_aliases.values()],
        {
            name: _cast_pair_to_string(joined, name, old_alias)
            for name, old_alias in old_aliases.items()
        },
    )


def _cast_pair_to_string(
    df: DataFrame, new_name: str, old_name: str
) -> tuple[Column, Column]:
    new, old = column(new_name), column(old_name)
    new_type = df.schema[new_name].dataType
    old_type = df.schema[old_name].dataType
    new_text = to_plain_text(new, new_type)
    old_text = to_plain_text(old, old_type)
    if isinstance(new_type, NumericType) and isinstance(old_type, NumericType):
        # Equal numbers such as 1 and 1.0 differ as strings but are not a conflict.
        old_text = F.when(new == old, new_text).otherwise(old_text)
    return new_text, old_text


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )
