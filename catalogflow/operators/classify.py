"""Classify ranking rows against a taxonomy.

A small taxonomy is inlined into the plan as literals, avoiding joins, shuffles and skew. With a larger one, each
distinct pair of model column values is classified using joins and then joined back to the rows. The result is the same.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.columns import column
from catalogflow.functions.text import constant, join_list_items, list_items
from catalogflow.operators.balance import skew_join, lookup_join
from catalogflow.operators.substrings import substring_join
from catalogflow.operators.taxonomy import FILLER_LABEL, Category, Taxonomy
from catalogflow.workspace import materialize

_MODEL_COLUMNS_BY_ALIAS = {"_labels": "database_model", "_names": "multi_model_info"}


def classify(rankings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build each row's full list of models and determine its main category.

    model_labels holds the labels in database_model except FILLER_LABEL, and label_names holds their full names.
    `models` lists those names followed by any other items in multi_model_info, and also overwrites that column.

    The first model determines category_label if it exactly matches a category 'name' or 'label' (matched_by). Otherwise
    the list is treated as free text, and the last item containing a category's name or label is used ('substring'),
    skipping items that also contain FILLER_LABEL. If nothing matches, matched_by is 'none'.
    """
    small_taxonomy = Taxonomy.if_short(taxonomy)
    classified = (
        _classify_with_literals(rankings, small_taxonomy)
        if small_taxonomy
        else _classify_with_joins(rankings, taxonomy)
    )
    return (
        classified.withColumn("multi_model_info", join_list_items("models"))
        .select("*", "_main.*")
        .drop("_main")
    )


def explode_supported_labels(classified: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Explode each classified row into one row per `label` whose `model_flag` is 1."""
    exploded = classified.withColumn("_name", F.explode(F.array_distinct("models")))
    categories = taxonomy.selectExpr(
        "category_name AS _name", "category_label AS label"
    )
    return skew_join(exploded, categories, ["_name"], "inner").drop("_name")


def model_flag(models: Column, category: Category) -> Column:
    """Return 1 if the category's name exactly matches an element of `models`, else 0."""
    return (
        F.array_contains(models, category.name).cast("int")
        if category.name
        else F.lit(0)
    )


def filter_labels(taxonomy: Taxonomy, predicate: Callable[[Column], Column]) -> Column:
    """Return the labels whose flag column satisfies `predicate`, in taxonomy order."""
    labels = (
        F.when(predicate(column(name)), category.label)
        for name, category in taxonomy.flag_columns.items()
    )
    return F.array_compact(F.array(*labels).cast("array<string>"))


def _complete_model_names(names_col: str) -> Column:
    return F.concat(
        "label_names",
        F.filter(
            list_items(names_col), lambda item: ~F.array_contains("label_names", item)
        ),
    )


def _substring_match_result(label: Column) -> Column:
    return F.struct(
        label.alias("category_label"),
        F.when(label.isNull(), "none").otherwise("substring").alias("matched_by"),
    )


def _classify_with_literals(rankings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    names = {label: name for label, name, _ in taxonomy.categories}
    exact_matches = {
        text: {
            "category_label": label,
            "matched_by": "name" if text in names.values() else "label",
        }
        for text, label in taxonomy.label_of.items()
    }
    name_by_label = constant(names, "map<string, string>")
    exact_match_map = constant(
        exact_matches, "map<string, struct<category_label: string, matched_by: string>>"
    )
    entries = [{"label": label, "name": name} for label, name in names.items()]
    categories = constant(entries, "array<struct<label: string, name: string>>")

    def keep_last_match(acc: Column, item: Column) -> Column:
        matches = F.filter(
            categories,
            lambda entry: item.contains(entry["label"]) | item.contains(entry["name"]),
        )
        return F.coalesce(
            F.when(~item.contains(FILLER_LABEL), F.get(matches, 0)["label"]), acc
        )

    substring_match = F.aggregate(
        "models", F.lit(None).cast("string"), keep_last_match, _substring_match_result
    )
    return (
        rankings.withColumn(
            "model_labels", list_items("database_model", ignoring=[FILLER_LABEL])
        )
        .withColumn(
            "label_names",
            F.array_compact(
                F.transform("model_labels", lambda label: name_by_label[label])
            ),
        )
        .withColumn("models", _complete_model_names("multi_model_info"))
        .withColumn(
            "_main", F.coalesce(exact_match_map[F.get("models", 0)], substring_match)
        )
    )


def _classify_with_joins(rankings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    keys = list(_MODEL_COLUMNS_BY_ALIAS)
    keyed = rankings.withColumns(
        {
            key: F.coalesce(name, F.lit(""))
            for key, name in _MODEL_COLUMNS_BY_ALIAS.items()
        }
    )
    pairs = materialize(keyed.select(keys).distinct())
    pairs = pairs.withColumn(
        "model_labels", list_items("_labels", ignoring=[FILLER_LABEL])
    )
    labels = pairs.select(
        *keys, F.posexplode("model_labels").alias("place", "category_label")
    )
    grouped = lookup_join(
        labels, taxonomy.filter("category_name != ''"), ["category_label"], "inner"
    ).groupBy(keys)
    names = grouped.agg(
        F.sort_array(F.collect_list(F.struct("place", "category_name"))).alias("named")
    )
    pairs = pairs.join(names, keys, "left").withColumn(
        "label_names", F.coalesce("named.category_name", F.array())
    )
    pairs = materialize(
        pairs.drop("named").withColumn("models", _complete_model_names("_names"))
    )

    items = pairs.select(*keys, F.posexplode("models").alias("place", "item"))
    matches = (
        lookup_join(items, _match_categories(items, taxonomy), ["item"], "inner")
        .groupBy(keys)
        .agg(
            F.max(F.when(F.col("place") == 0, F.col("exact"))).alias("exact"),
            F.max_by(
                "mentioned", F.when(F.isnotnull("mentioned"), F.col("place"))
            ).alias("mentioned"),
        )
    )
    pairs = pairs.join(matches, keys, "left").withColumn(
        "_main", F.coalesce("exact", _substring_match_result(F.col("mentioned")))
    )
    return lookup_join(
        keyed, materialize(pairs.drop("exact", "mentioned")), keys, "inner"
    ).drop(*keys)


def _match_categories(items: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the exact match (`exact`) and first substring match (`mentioned`) per item containing a label or name."""
    categories = taxonomy.selectExpr(
        "line_no", "category_label", "category_label AS label", "category_name AS name"
    )
    terms = categories.unpivot(
        ["line_no", "category_label"], ["label", "name"], "matched_by", "text"
    ).filter("text != ''")
    distinct_terms = terms.groupBy("text").agg(
        F.max_by(
            F.struct("category_label", "matched_by"),
            F.expr("(matched_by = 'name', line_no)"),
        ).alias("exact"),
        F.min(F.struct("line_no", "category_label")).alias("first"),
    )
    item, text = F.col("item"), F.col("text")
    matches = substring_join(
        materialize(items.select(item).distinct()),
        item,
        materialize(distinct_terms),
        text,
    )
    return materialize(
        matches.groupBy(item).agg(
            F.max(F.when(item == text, F.col("exact"))).alias("exact"),
            F.when(
                ~item.contains(FILLER_LABEL), F.min("first")["category_label"]
            ).alias("mentioned"),
        )
    )
