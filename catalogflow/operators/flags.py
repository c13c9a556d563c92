"""Model flags: one indicator per taxonomy label, nearly all of which are 0.

During merges the flags are stored in a single map column, `sparse_flags`, which holds only values other than '0': '1',
a conflict, or null for a blank. Row size is therefore independent of the number of labels. The flags are expanded to
one column per label only for human-readable output.
"""

import logging
from collections import defaultdict
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.columns import FLAG_PREFIX, column, make_names_unique
from catalogflow.functions.conflicts import merge_cells
from catalogflow.functions.text import constant
from catalogflow.operators.balance import skew_join, lookup_join
from catalogflow.operators.small import column_limit
from catalogflow.operators.taxonomy import Category, Taxonomy, flag_column
from catalogflow.workspace import materialize

log = logging.getLogger(__name__)

SPARSE_FLAGS = "sparse_flags"
SPARSE_TYPE = "map<string, string>"


def alias_flag_column(col: Column, name: str, label: str | None) -> Column:
    """Alias a column and store its label in the metadata, since a column name cannot preserve every spelling."""
    return (
        col.alias(name) if label is None else col.alias(name, metadata={"label": label})
    )


def flag_labels(df: DataFrame) -> dict[str, str]:
    """Map the name of each column tagged by `alias_flag_column` to its label."""
    return {
        field.name: field.metadata["label"]
        for field in df.schema
        if "label" in field.metadata
    }


def with_flagged_labels(df: DataFrame) -> DataFrame:
    """Replace newly computed sparse flags with `flagged`, the labels set to 1, in taxonomy order."""
    labels = (
        F.map_keys(SPARSE_FLAGS)
        if SPARSE_FLAGS in df.columns
        else F.array().cast("array<string>")
    )
    return df.withColumn("flagged", labels).drop(SPARSE_FLAGS)


class Flags:
    """Flag operations for a taxonomy. A small one is inlined as literals and a large one joined, with equal results."""

    def __init__(self, taxonomy: DataFrame):
        self.taxonomy = taxonomy

    def named(self, names: Collection[str]) -> dict[str, Category]:
        """Map each of `names` that is a label or a flag column name to its category."""
        candidates = self._around(names)
        categories = candidates.flag_columns | {
            category.label: category for category in candidates.categories
        }
        return {name: categories[name] for name in names if name in categories}

    def mark(self, df: DataFrame, models: Column) -> DataFrame:
        """Add sparse flags, setting a label to 1 if its category name exactly matches an element of `models`."""
        flagged = self._look_up(df, models, "name", "_flagged")
        flag_map = F.map_from_entries(
            F.transform("_flagged", lambda label: F.struct(label, F.lit("1")))
        )
        return flagged.withColumn(SPARSE_FLAGS, flag_map).drop("_flagged")

    def gather(
        self, df: DataFrame, keep: Collection[str] = ()
    ) -> tuple[DataFrame, "Flags"]:
        """Collapse this taxonomy's flag columns into the sparse map. Also return `Flags` for the labels found.

        Columns in `keep` are not dropped. Labels that differ only in spelling share a column unless each has its own.
        """
        label_by_col = flag_labels(df)
        col_by_label = {label: name for name, label in label_by_col.items()}
        sources = {}
        untagged_cols = set(df.columns) - set(label_by_col)
        for name, category in self._around(
            [*df.columns, *col_by_label]
        ).flag_columns.items():
            name_matches = (
                col
                for col in (name, flag_column(category.label))
                if col in untagged_cols
            )
            if source := col_by_label.get(category.label) or next(name_matches, None):
                sources[category] = source
        labels = constant([category.label for category in sources], "array<string>")
        flag_map = F.map_from_arrays(
            labels, F.array(*(column(name).cast("string") for name in sources.values()))
        )
        sparse = F.map_filter(
            flag_map.cast(SPARSE_TYPE), lambda _, value: ~value.eqNullSafe("0")
        )
        sparse_df = df.withColumn(SPARSE_FLAGS, sparse).drop(
            *set(sources.values()) - set(keep)
        )
        return sparse_df, Flags(Taxonomy(tuple(sources)).to_frame(df.sparkSession))

    def restrict(self, df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
        """Filter another taxonomy's sparse flags to these labels, and drop their stale flag columns not in `keep`."""
        stale_cols = {
            name for name in self._around(df.columns).flag_columns if name not in keep
        }
        with_known_labels = self._look_up(
            df.drop(*stale_cols), F.map_keys(SPARSE_FLAGS), "label", "_known"
        )
        known_flags = F.map_filter(
            SPARSE_FLAGS, lambda label, _: F.array_contains("_known", label)
        )
        return with_known_labels.withColumn(SPARSE_FLAGS, known_flags).drop("_known")

    def fuse_into(self, df: DataFrame, old_col: str, marker: str) -> DataFrame:
        """Merge the sparse column `old_col`, which holds this taxonomy's flags or is null, into `sparse_flags`.

        A label missing from `old_col` is treated as '0' if it is in this taxonomy, and as having no value otherwise.
        """
        with_known_labels = self._look_up(
            df, F.map_keys(SPARSE_FLAGS), "label", "_known"
        )

        def merge_flag(label: Column, new_value: Column, old_value: Column) -> Column:
            was_zero = ~F.map_contains_key(old_col, label) & F.array_contains(
                "_known", label
            )
            return merge_cells(
                F.coalesce(new_value, F.lit("0")),
                F.when(was_zero, "0").otherwise(old_value),
                marker,
            )

        merged = F.map_filter(
            F.map_zip_with(SPARSE_FLAGS, old_col, merge_flag),
            lambda _, value: value != "0",
        )
        return with_known_labels.withColumn(
            SPARSE_FLAGS, F.coalesce(merged, SPARSE_FLAGS)
        ).drop(old_col, "_known")

    def widen(
        self, df: DataFrame, data_type: str = "string", *, keep_sparse: bool = False
    ) -> DataFrame:
        """Add a column for each label that lacks one, replacing the sparse column or, with `keep_sparse`, following it.

        If the number of labels exceeds Spark's pivot column limit, log a warning and return the input unchanged.
        """
        if SPARSE_FLAGS not in df.columns:
            return df
        limit = column_limit(df.sparkSession)
        taxonomy = self._short or Taxonomy.if_short(self.taxonomy, limit)
        if taxonomy is None or len(taxonomy.categories) > limit:
            log.warning(
                "more than %d labels cannot have a column each; their flags are in %s",
                limit,
                SPARSE_FLAGS,
            )
            return df
        existing = set(flag_labels(df).values())
        labels = {
            name: entry.label
            for name, entry in taxonomy.flag_columns.items()
            if entry.label not in existing
        }
        flag_cols = [
            alias_flag_column(F.expr(f"CAST(_cells[{i}] AS {data_type})"), name, label)
            for i, (name, label) in enumerate(
                zip(make_names_unique(labels, taken=df.columns), labels.values())
            )
        ]
        sparse_index = df.columns.index(SPARSE_FLAGS)
        input_cols = list(map(column, df.columns))
        dense_df = df.withColumn(
            "_cells",
            _sparse_flag_values(constant(list(labels.values()), "array<string>")),
        )
        return dense_df.select(
            *input_cols[: sparse_index + keep_sparse],
            *flag_cols,
            *input_cols[sparse_index + 1 :],
        )

    def as_list(self, df: DataFrame) -> DataFrame:
        """Replace the sparse column with `flags`, a dense array of every label's value in taxonomy order."""
        if SPARSE_FLAGS not in df.columns:
            return df.withColumn("flags", F.array().cast("array<string>"))
        if self._short:
            labels = constant(self._short.labels, "array<string>")
        else:
            # Aggregating into a single row is safe: it is no larger than each output row.
            entries = F.sort_array(
                F.collect_list(F.struct("line_no", "category_label"))
            )
            labels = self.taxonomy.agg(entries["category_label"]).scalar()
        dense_df = df.withColumn("_labels", labels).withColumn(
            "flags", _sparse_flag_values(F.col("_labels"))
        )
        return dense_df.drop("_labels", SPARSE_FLAGS)

    @cached_property
    def _short(self) -> Taxonomy | None:
        return Taxonomy.if_short(self.taxonomy)

    def _around(self, names: Collection[str]) -> Taxonomy:
        """Return a taxonomy with at least the categories whose label or base flag column name is in `names`."""
        label = F.col("category_label")
        names = list(names)
        flag_name = F.concat(
            F.lit(FLAG_PREFIX), F.translate(F.lower(label), " -", "__")
        )
        return self._short or Taxonomy.from_frame(
            self.taxonomy.filter(label.isin(names) | flag_name.isin(names))
        )

    def _look_up(self, df: DataFrame, items: Column, by: str, alias: str) -> DataFrame:
        """Add column `alias` with the ordered labels of the categories whose 'label' or 'name' (`by`) is in `items`."""
        if self._short:
            entries = defaultdict(list)
            for line_no, category in enumerate(self._short.categories):
                entries[getattr(category, by)].append(
                    {"line_no": line_no, "label": category.label}
                )
            entries.pop(None, None)
            lookup_map = constant(
                entries, "map<string, array<struct<line_no: int, label: string>>>"
            )
            matches = F.flatten(
                F.array_compact(
                    F.transform(F.array_distinct(items), lambda item: lookup_map[item])
                )
            )
            return df.withColumn(
                alias, F.coalesce(F.sort_array(matches)["label"], F.array())
            )
        keyed = materialize(df.withColumn("_items", F.to_json(F.array_distinct(items))))
        exploded = (
            keyed.select("_items")
            .distinct()
            .withColumn("item", F.explode(F.from_json("_items", "array<string>")))
        )
        entries = self.taxonomy.selectExpr(
            f"category_{by} AS item", "struct(line_no, category_label AS label) AS line"
        )
        grouped = skew_join(exploded, entries, ["item"], "inner").groupBy("_items")
        labels = materialize(
            grouped.agg(F.sort_array(F.collect_list("line"))["label"].alias(alias))
        )
        return (
            lookup_join(keyed, labels, ["_items"])
            .withColumn(alias, F.coalesce(alias, F.array()))
            .drop("_items")
        )


def _sparse_flag_values(labels: Column) -> Column:
    sparse = F.col(SPARSE_FLAGS)
    return F.transform(
        labels,
        lambda label: F.when(
            F.map_contains_key(sparse, label), sparse[label]
        ).otherwise("0"),
    )
