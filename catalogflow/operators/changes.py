"""Change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.columns import column
from catalogflow.functions.numbers import to_plain_text


def align_schemas(versions: Sequence[DataFrame]) -> list[DataFrame]:
    """Align all versions to a merged schema. Missing columns become null, and conflicting types become string."""
    types: dict[str, str] = {}
    for name, data_type in (field for version in versions for field in version.dtypes):
        types[name] = data_type if types.get(name, data_type) == data_type else "string"

    def align(df: DataFrame) -> DataFrame:
        mismatched = (name for name, data_type in df.dtypes if data_type != types[name])
        string_cols = {
            name: to_plain_text(column(name), df.schema[name].dataType)
            for name in mismatched
        }
        null_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in types.items()
            if name not in df.columns
        }
        return df.withColumns(string_cols | null_cols).select(*map(column, types))

    return list(map(align, versions))


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key that was 'added', 'removed' or 'changed' (change_kind), with its changed_columns.

    Both versions must have the same columns and one row per key. Key and value comparisons are null-safe. The output
    holds the new values, or the old values for a removed row.
    """
    value_cols = [name for name in new.columns if name not in keys]
    key = F.struct(*map(column, keys))
    # With a hash as the leading join key, the join sorts integers instead of comparing full keys.
    before, after = (
        df.select(
            F.xxhash64(key).alias("hash"),
            key.alias("key"),
            F.struct(*map(column, value_cols)).alias(side),
        )
        for df, side in ((old, "old"), (new, "new"))
    )
    old_row, new_row = F.col("old"), F.col("new")
    change_kind = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .when(old_row != new_row, "changed")
    )
    changed_cols = F.array_compact(
        F.array(
            *(
                F.when(~old_row[name].eqNullSafe(new_row[name]), name)
                for name in value_cols
            )
        )
    )
    changes = before.join(after, ["hash", "key"], "full").select(
        "key.*",
        change_kind.alias("change_kind"),
        F.when(old_row.isNull() | new_row.isNull(), F.array())
        .otherwise(changed_cols)
        .alias("changed_columns"),
        F.coalesce(new_row, old_row).alias("_cells"),
    )
    return changes.dropna(subset="change_kind").select("*", "_cells.*").drop("_cells")
