"""List and resolve the conflicts left by merging table versions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.columns import column
from catalogflow.functions.conflicts import split_conflict_values
from catalogflow.functions.text import empty_to_null

# Maps each policy to an `element_at` index: the first or last of a cell's conflicting values.
POLICIES = {"newest": 1, "oldest": -1}


def _string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def list_conflicts(df: DataFrame, id_cols: Sequence[str], marker: str) -> DataFrame:
    """Return one row per cell containing `marker`: `id_cols`, column_name, and the conflicting `candidates`."""
    string_cols = [column(name) for name in _string_columns(df)]
    return (
        df.filter(F.concat_ws("", *string_cols).contains(marker))
        .unpivot(list(id_cols), string_cols, "column_name", "cell")
        .filter(F.col("cell").contains(marker))
        .select(
            *id_cols,
            "column_name",
            split_conflict_values("cell", marker).alias("candidates"),
        )
    )


def resolve_conflicts(
    df: DataFrame, marker: str, policy: Mapping[str, str], default: str = "newest"
) -> DataFrame:
    """Resolve each cell containing `marker` to its 'newest' or 'oldest' value, and count them in resolved_cells."""
    names = _string_columns(df)
    if unknown := sorted({*policy.values(), default} - POLICIES.keys()):
        raise ValueError(
            f"unknown conflict policy {', '.join(unknown)}; choose from {', '.join(POLICIES)}"
        )
    if unknown := sorted(policy.keys() - set(names)):
        raise ValueError(
            f"there is a policy for {', '.join(unknown)}, but no such text column"
        )
    has_conflict = {name: column(name).contains(marker) for name in names}
    resolved = {}
    for name in names:
        value = F.element_at(
            split_conflict_values(column(name), marker),
            POLICIES[policy.get(name, default)],
        )
        resolved[name] = F.when(has_conflict[name], empty_to_null(value)).otherwise(
            column(name)
        )
    resolved_count = sum(
        (F.when(condition, 1).otherwise(0) for condition in has_conflict.values()),
        F.lit(0),
    )
    return df.withColumns({**resolved, "resolved_cells": resolved_count})
