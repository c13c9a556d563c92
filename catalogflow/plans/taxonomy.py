"""Jobs that maintain the taxonomy of database models and use it to classify ranking rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH
from catalogflow.functions.months import index_to_month, month_to_index
from catalogflow.functions.text import (
    constant,
    join_list_items,
    list_items,
    list_items_with_blanks,
)
from catalogflow.operators.balance import spread, anti_join
from catalogflow.operators.classify import classify
from catalogflow.operators.flags import SPARSE_FLAGS, Flags, with_flagged_labels
from catalogflow.operators.small import localize_if_small, distinct_months
from catalogflow.operators.substrings import substring_join
from catalogflow.operators.taxonomy import (
    FEW_LABELS,
    FILLER_LABEL,
    Matcher,
    Taxonomy,
    learn_taxonomy,
    match_labels,
    update_taxonomy,
)
from catalogflow.sources.inputs import read_table
from catalogflow.sources.tables import MonthlyTable, write_table
from catalogflow.sources.taxonomies import (
    current_taxonomy,
    published_taxonomy,
    starter_taxonomy,
    stored_taxonomy,
)
from catalogflow.workspace import materialize, output_folder

MODEL_COLUMNS = ("database_model", "multi_model_info")

# Default label mapping strategies compared by label_mapping_options.
MAPPING_OPTIONS = {
    "name_or_label": Matcher(default="label"),
    "name_or_constant": Matcher(default="constant", default_name="unmapped"),
    "name_or_blank": Matcher(default="blank"),
    "custom_name": Matcher(
        fits=F.contains, convert_label=F.lower, convert_name=F.lower
    ),
}


def _with_label_no(taxonomy: DataFrame, *columns: str) -> DataFrame:
    return taxonomy.select(*columns, F.col("line_no").cast("int").alias("label_no"))


def model_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every label and model name in the rankings, with its frequency and the first and last month it appears."""
    value_counts = (
        read_table(spark, data_dir, "ranking_rows")
        .unpivot(MONTH, list(MODEL_COLUMNS), "source_column", "cell")
        .groupBy("source_column", "cell")
        .agg(
            F.count("*").alias("rows"),
            F.min(month_to_index(MONTH)).alias("first"),
            F.max(month_to_index(MONTH)).alias("last"),
        )
        .withColumn("items", list_items_with_blanks("cell"))
    )
    is_first_occurrence = F.array_position("items", F.col("item")) == F.col("index") + 1
    return (
        value_counts.select("*", F.posexplode("items").alias("index", "item"))
        .groupBy("source_column", "item")
        .agg(
            F.sum("rows").alias("occurrences"),
            F.sum(F.when(is_first_occurrence, F.col("rows"))).alias("row_count"),
            index_to_month(F.min("first")).alias("first_month"),
            index_to_month(F.max("last")).alias("last_month"),
        )
    )


def taxonomy_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keep_unused: bool = True,
) -> DataFrame:
    """Map each label in the rankings to its full name, keep unused stored entries, and publish the result.

    The result is written to `taxonomy_update`, then published as the next version of the working copy `taxonomy`,
    which is seeded from the stored taxonomy. If publishing fails, the previous version remains current.
    """
    out_dir = output_folder(spark, out_dir)
    stored = stored_taxonomy(spark, data_dir, out_dir)
    working_copy = published_taxonomy(spark, out_dir)
    if not working_copy.versions():
        working_copy.publish(stored)
    updated = learn_taxonomy(
        read_table(spark, data_dir, "ranking_rows"), stored, keep_unused=keep_unused
    )
    written = write_table(updated, f"{out_dir}/taxonomy_update")
    return _with_label_no(
        working_copy.publish(written), "category_label", "category_name"
    )


def taxonomy_bootstrap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish a taxonomy in `out_dir` from the starter list, or from the published taxonomy if one exists.

    `origin` is 'matched' for a name found in the rankings, 'default' for a fallback to the stored name, 'unnamed' for
    a label without a name, or 'kept' for an unused entry that was retained.
    """
    published = published_taxonomy(spark, output_folder(spark, out_dir))
    base_taxonomy = (
        published.read() if published.versions() else starter_taxonomy(spark, data_dir)
    )
    taxonomy = learn_taxonomy(
        read_table(spark, data_dir, "ranking_rows"), base_taxonomy
    )
    return _with_label_no(
        published.publish(taxonomy), "category_label", "category_name", "origin"
    )


def taxonomy_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly taxonomy snapshots by applying each month's updates to the previous snapshot.

    A month's matches do not depend on earlier months, so all matches are computed in one pass over the rankings.
    """
    rankings = read_table(spark, data_dir, "ranking_rows")
    months = distinct_months(rankings)
    taxonomy = stored_taxonomy(spark, data_dir)
    matches = materialize(
        match_labels(rankings, {"category_name": Matcher()}, by=[MONTH])
    )
    matches = localize_if_small(matches, len(months) * FEW_LABELS)

    def build_snapshot(month: str, df: DataFrame) -> DataFrame:
        return _with_label_no(
            df.withColumn(MONTH, F.lit(month)), MONTH, "category_label", "category_name"
        )

    snapshots = [build_snapshot("", taxonomy.limit(0))]
    for month in months:
        taxonomy = update_taxonomy(
            taxonomy, matches.filter(F.col(MONTH) == month).drop(MONTH)
        )
        snapshots.append(build_snapshot(month, taxonomy))
    history = MonthlyTable(spark, f"{output_folder(spark, out_dir)}/taxonomy_history")
    return history.replace(
        reduce(DataFrame.union, snapshots).hint("rebalance", MONTH), months
    )


def label_mapping_options(
    spark: SparkSession,
    data_dir: str,
    *,
    matchers: Mapping[str, Matcher] = MAPPING_OPTIONS,
    ignored: Sequence[str] = (FILLER_LABEL,),
) -> DataFrame:
    """Compare strategies for mapping ranking labels to names, with one output column per matcher."""
    return match_labels(
        read_table(spark, data_dir, "ranking_rows"), matchers, ignored=ignored
    )


def _classified_rankings(
    spark: SparkSession, data_dir: str, taxonomy: DataFrame
) -> DataFrame:
    return classify(
        spread(
            read_table(spark, data_dir, "ranking_rows").select("row_id", *MODEL_COLUMNS)
        ),
        taxonomy,
    )


def model_list_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each ranking row's list of model names with the full names of its labels."""
    return _classified_rankings(
        spark, data_dir, current_taxonomy(spark, data_dir)
    ).select(
        "row_id",
        join_list_items("model_labels").alias("model_labels"),
        join_list_items("label_names").alias("label_names"),
        "multi_model_info",
    )


def primary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a primary category to each ranking row, including rows that have only 'Multi-model' or free text."""
    classified = _classified_rankings(
        spark, data_dir, current_taxonomy(spark, data_dir)
    )
    return classified.select("row_id", "category_label", "matched_by")


def model_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag which models each ranking row supports.

    Writes `model_flags` with the flags in sparse form and as a 0/1 column for every label of the current taxonomy,
    and returns the flagged labels as an array column.
    """
    flags = Flags(current_taxonomy(spark, data_dir))
    models = _classified_rankings(spark, data_dir, flags.taxonomy).select(
        "row_id", "models"
    )
    wide_df = flags.widen(
        flags.mark(models, F.col("models")).drop("models"), "int", keep_sparse=True
    )
    stored = write_table(wide_df, f"{output_folder(spark, out_dir)}/model_flags")
    return with_flagged_labels(stored.select("row_id", SPARSE_FLAGS))


def unmapped_model_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List model values missing from the stored taxonomy, and the labels they contain, so curators can extend it."""
    stored = stored_taxonomy(spark, data_dir)
    usages = (
        read_table(spark, data_dir, "ranking_rows")
        .groupBy("dbms", *MODEL_COLUMNS)
        .agg(F.min(month_to_index(MONTH)).alias("first"))
        .withColumn(
            "item",
            F.explode(
                list_items(F.concat_ws(",", *MODEL_COLUMNS), ignoring=[FILLER_LABEL])
            ),
        )
    )
    known_items = stored.select(
        F.explode(F.array("category_label", "category_name")).alias("item")
    )
    unmapped = (
        anti_join(usages, known_items, ["item"])
        .groupBy("item")
        .agg(
            F.count_distinct("dbms").alias("system_count"),
            index_to_month(F.min("first")).alias("first_month"),
        )
    )
    if local_taxonomy := Taxonomy.if_short(stored):
        labels = constant(local_taxonomy.labels, "array<string>")
        mentioned_labels = F.filter(
            labels, lambda label: F.lower("item").contains(F.lower(label))
        )
        return unmapped.withColumn("mentioned_labels", mentioned_labels)
    unmapped = materialize(unmapped)
    matches = substring_join(
        unmapped.select("item"), F.lower("item"), stored, F.lower("category_label")
    )
    matches_by_item = matches.groupBy("item").agg(
        F.collect_list(F.struct("line_no", "category_label")).alias("lines")
    )
    labels = F.coalesce(F.sort_array("lines")["category_label"], F.array())
    return (
        unmapped.join(matches_by_item, "item", "left")
        .withColumn("mentioned_labels", labels)
        .drop("lines")
    )
