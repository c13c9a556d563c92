"""Map short model labels ('Mesh') to their full names ('Mesh DBMS'), and learn this taxonomy from rankings.

A taxonomy is a table of category_label, category_name, origin and line_no. Labels are scraped text, so their
cardinality is unbounded. Small label sets, the usual case, are handled on the driver and inlined into plans as
literals. Larger sets fall back to joins that give the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import FLAG_PREFIX, snake_case, make_names_unique
from catalogflow.functions.text import constant, list_items
from catalogflow.operators.balance import anti_join
from catalogflow.operators.keyed import earliest_per_key
from catalogflow.operators.ordering import number_rows
from catalogflow.operators.small import (
    collect_if_small,
    collect_bounded,
    column_limit,
    create_local_df,
)
from catalogflow.operators.substrings import substring_join, array_overlap_join
from catalogflow.workspace import materialize

# The site lists this among a system's labels, but it is not an actual model.
FILLER_LABEL = "Multi-model"

# Up to this many labels, a linear scan per row is cheaper than a join.
FEW_LABELS = 100

_LINE_COLUMNS = ("line_no", "category_label", "category_name")


class Category(NamedTuple):
    """A taxonomy entry. `origin` is 'stored' or the outcome of the last update (see `Taxonomy.updated`)."""

    label: str
    name: str | None
    origin: str = "stored"


def flag_column(label: str) -> str:
    """Return the name of the catalogue column that holds a label's 0/1 flag."""
    return FLAG_PREFIX + snake_case(label)


@dataclass(frozen=True)
class Taxonomy:
    """An in-memory taxonomy in published order. Labels are unique; names may be duplicated or missing."""

    categories: tuple[Category, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Taxonomy":
        """Collect a taxonomy whose labels will become columns, raising an error if it exceeds the column limit."""
        return cls._from_rows(
            collect_bounded(
                df.select(*_LINE_COLUMNS), column_limit(df.sparkSession), "labels"
            )
        )

    @classmethod
    def if_short(
        cls, df: DataFrame, max_labels: int | None = None
    ) -> "Taxonomy | None":
        """Collect a taxonomy, or return None if it has more than `max_labels` labels (default `FEW_LABELS`)."""
        rows = collect_if_small(df.select(*_LINE_COLUMNS), max_labels or FEW_LABELS)
        return None if rows is None else cls._from_rows(rows)

    @classmethod
    def _from_rows(cls, rows: list[Row]) -> "Taxonomy":
        return cls(
            tuple(Category(label, name or None) for _, label, name in sorted(rows))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the taxonomy to a DataFrame with the storage schema."""
        rows = [
            (*category, line_no)
            for line_no, category in enumerate(self.categories, start=1)
        ]
        return create_local_df(
            spark,
            rows,
            "category_label string, category_name string, origin string, line_no bigint",
        )

    @property
    def labels(self) -> list[str]:
        """The labels in order."""
        return [category.label for category in self.categories]

    @property
    def flag_columns(self) -> dict[str, Category]:
        """Categories keyed by flag column name. Colliding column names are numbered to make them unique."""
        return dict(
            zip(make_names_unique(map(flag_column, self.labels)), self.categories)
        )

    @property
    def label_of(self) -> dict[str, str]:
        """Name-to-label lookup. A shared name maps to its last label; labels that are not names map to themselves."""
        by_name = {name: label for label, name, _ in self.categories if name}
        return {label: label for label in self.labels} | by_name

    def updated(
        self, matches: Mapping[str, str | None], *, keep_unused: bool = True
    ) -> "Taxonomy":
        """Return an updated taxonomy, given a mapping from the labels now in use to their matched names.

        Those labels come first, sorted, with origin 'matched', 'default' (previous name retained) or 'unnamed'.
        With `keep_unused`, unused categories follow ('kept'), unless their name is now assigned to another label.
        """
        old_names = {label: name for label, name, _ in self.categories}
        categories = []
        for label, match in sorted(matches.items()):
            name = match or old_names.get(label)
            categories.append(
                Category(
                    label,
                    name,
                    "matched" if match else "default" if name else "unnamed",
                )
            )
        assigned_names = {category.name for category in categories}
        for label, name, _ in self.categories if keep_unused else ():
            if label not in matches and (name is None or name not in assigned_names):
                categories.append(Category(label, name, "kept"))
                assigned_names.add(name)
        return Taxonomy(tuple(categories))


def _identity(text: Column) -> Column:
    return text


def _constant_blocking_key(_: Column) -> Column:
    return F.array(F.lit(0))


@dataclass(frozen=True)
class Matcher:
    """A rule that matches a label to the greatest name satisfying `fits(name, label)` after both are converted.

    The result is the converted name. If nothing matches, `default` selects the fallback: 'null', 'blank', the 'label'
    itself, or the 'constant' in `default_name`.

    `blocks` returns an array of blocking keys for a converted string, such as its words. A name and a label can match
    only if they share a key. Spark's built-in startswith, contains and endswith need no blocking keys. Any other `fits`
    should provide them, or every name is compared with every label.
    """

    fits: Callable[[Column, Column], Column] = F.startswith
    convert_label: Callable[[Column], Column] = _identity
    convert_name: Callable[[Column], Column] = _identity
    default: str = "null"
    default_name: str | None = None
    blocks: Callable[[Column], Column] = _constant_blocking_key

    def __post_init__(self):
        if self.default not in ("null", "blank", "label", "constant"):
            raise ValueError(
                f"unknown default mode {self.default!r}; choose null, blank, label or constant"
            )
        if (self.default == "constant") != (self.default_name is not None):
            raise ValueError("the default mode 'constant' and default_name go together")

    def best_name(self, name: Column, label: Column) -> Column:
        """Return an aggregate expression that selects a label's name from its candidates."""
        fallback = {"label": label, "blank": F.lit("")}.get(
            self.default, F.lit(self.default_name)
        )
        return F.coalesce(
            self.convert_name(F.max(F.when(self.accepts(name, label), name))), fallback
        )

    def accepts(self, name: Column, label: Column) -> Column:
        """Return whether the name is a candidate for the label."""
        name = self.convert_name(name)
        label = self.convert_label(label)
        return F.arrays_overlap(self.blocks(name), self.blocks(label)) & self.fits(
            name, label
        )

    def candidates(self, names: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the (name, category_label) pairs that this matcher accepts."""
        name = F.col("name")
        label = F.col("category_label")
        join_args = names, self.convert_name(name), labels, self.convert_label(label)
        if self.fits in (F.startswith, F.contains, F.endswith):
            pairs = substring_join(*join_args, at_start=self.fits is F.startswith)
        else:
            pairs = array_overlap_join(*join_args, self.blocks)
        return pairs.filter(self.accepts(name, label))


def _items(
    df: DataFrame,
    column: str,
    alias: str,
    by: Sequence[str] = (),
    ignoring: Sequence[str] = (),
) -> DataFrame:
    """Explode a delimited list column. Values repeat heavily, so they are deduplicated before splitting."""
    deduplicated = df.select(*by, column).distinct()
    return deduplicated.select(
        *by, F.explode(list_items(column, ignoring=ignoring)).alias(alias)
    )


def match_labels(
    rankings: DataFrame,
    matchers: Mapping[str, Matcher],
    *,
    by: Sequence[str] = (),
    ignored: Sequence[str] = (FILLER_LABEL,),
) -> DataFrame:
    """Return one row per `by` group and label in database_model, with a matched-name column for each matcher.

    Candidate names are the items of multi_model_info in the same group.
    """
    name = F.col("name")
    label = F.col("category_label")
    used_labels = _items(rankings, "database_model", "category_label", by, ignored)
    labels, names = (
        used_labels.select(label).distinct(),
        _items(rankings, "multi_model_info", "name", by).distinct(),
    )
    if (label_rows := collect_if_small(labels, FEW_LABELS)) is None:
        labels, names = materialize(labels), materialize(names)
        rules = dict.fromkeys(
            replace(matcher, default="null", default_name=None)
            for matcher in matchers.values()
        )
        candidates = reduce(
            DataFrame.unionByName, (rule.candidates(names, labels) for rule in rules)
        )
    else:
        labels = create_local_df(rankings.sparkSession, label_rows, labels.schema)
        matching_labels = F.filter(
            constant([row.category_label for row in label_rows], "array<string>"),
            lambda candidate: reduce(
                or_, (matcher.accepts(name, candidate) for matcher in matchers.values())
            ),
        )
        candidates = names.withColumn("category_label", F.explode(matching_labels))
    # A row with a null name marks a label as used in its group, so a single aggregation replaces an outer join.
    return (
        (used_labels if by else labels)
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(*by, label)
        .agg(
            F.bool_or(name.isNull()).alias("_used"),
            *(
                matcher.best_name(name, label).alias(alias)
                for alias, matcher in matchers.items()
            ),
        )
        .filter("_used")
        .drop("_used")
    )


def learn_taxonomy(
    rankings: DataFrame, stored: DataFrame, *, keep_unused: bool = True
) -> DataFrame:
    """Update the stored taxonomy with the labels and names that the rankings use."""
    return update_taxonomy(
        stored,
        match_labels(rankings, {"category_name": Matcher()}),
        keep_unused=keep_unused,
    )


def update_taxonomy(
    stored: DataFrame, matches: DataFrame, *, keep_unused: bool = True
) -> DataFrame:
    """Apply `Taxonomy.updated` logic to DataFrames of any size. `matches` has category_label and category_name."""
    if (taxonomy := Taxonomy.if_short(stored)) and (
        match_rows := collect_if_small(matches, FEW_LABELS)
    ) is not None:
        return taxonomy.updated(dict(match_rows), keep_unused=keep_unused).to_frame(
            stored.sparkSession
        )
    previous = stored.selectExpr(
        "category_label", "nullif(category_name, '') AS old_name", "line_no AS old_no"
    )
    matches = matches.selectExpr(
        "category_label", "category_name AS match", "true AS used"
    )
    origin = (
        F.when(F.isnull("used"), "kept")
        .when(F.isnotnull("match"), "matched")
        .when(F.isnotnull("old_name"), "default")
        .otherwise("unnamed")
    )
    merged = materialize(
        matches.join(
            previous, "category_label", "full" if keep_unused else "left"
        ).select(
            "category_label",
            F.coalesce("match", "old_name").alias("category_name"),
            origin.alias("origin"),
            F.when(F.isnull("used"), F.col("old_no")).alias("kept_no"),
        )
    )
    in_use = merged.filter("origin != 'kept'")
    unused = merged.filter("origin = 'kept'")
    non_conflicting = anti_join(
        unused.dropna(subset="category_name"), in_use, ["category_name"]
    )
    first_per_name = earliest_per_key(
        non_conflicting, ["category_name"], ["kept_no"], merged.columns
    )
    retained = in_use.union(unused.filter("category_name IS NULL")).unionByName(
        first_per_name
    )
    return materialize(
        number_rows(retained, [], ["kept_no", "category_label"], "line_no").drop(
            "kept_no"
        )
    )
