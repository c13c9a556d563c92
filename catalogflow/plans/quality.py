"""Data quality jobs that check stored rankings, info records and manual labels for inconsistencies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import ATTRIBUTE_COLUMNS, FLAG_PREFIX, MONTH
from catalogflow.functions.codes import repo_link_halves
from catalogflow.functions.text import has_text, list_items, trim
from catalogflow.operators.keyed import normalize_name_key
from catalogflow.operators.ordering import previous_month_value, with_preceding_min
from catalogflow.operators.recalc import cast_integers
from catalogflow.operators.systems import ranked_systems
from catalogflow.sources.inputs import read_table

# Scores are published with two decimals, so any difference below this is floating-point noise.
SCORE_TOLERANCE = 0.005

# Maps each table that contains system names to its (name column, id column).
_NAME_AND_ID_COLUMNS = {
    "ranking_rows": ("dbms", "row_id"),
    "info_records": ("system_name", "record_id"),
    "labelled_catalogue": ("dbms", "entry_id"),
}


def labelled_integer_cast(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = (
        "overall_rank",
        "initial_release_recalc",
        "current_release_recalc",
    ),
    strict: bool = False,
) -> DataFrame:
    """Cast manually entered ranks and years to integers, flagging lossy casts instead of truncating.

    With `strict`, the first invalid value fails the job with an error that names the value and its column.
    """
    catalogue = read_table(spark, data_dir, "labelled_catalogue")
    return cast_integers(catalogue.select("entry_id", *columns), columns, strict=strict)


def legacy_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually maintained model flags in the legacy catalogue that do not match the row's category list."""
    legacy = read_table(spark, data_dir, "legacy_catalogue")
    flag_columns = [name for name in legacy.columns if name.startswith(FLAG_PREFIX)]
    category_flags = F.transform(
        list_items(F.lower("category")),
        lambda item: F.concat(F.lit(FLAG_PREFIX), F.translate(item, " -", "__")),
    )
    id_columns = ["legacy_id", "system_name", "named"]
    long_df = legacy.withColumn("named", category_flags).unpivot(
        id_columns, flag_columns, "flag_column", "stored_flag"
    )
    expected = (
        F.array_contains("named", F.col("flag_column"))
        .cast("int")
        .alias("expected_flag")
    )
    comparison = long_df.select(
        "legacy_id", "flag_column", "system_name", "stored_flag", expected
    )
    return comparison.filter(~F.equal_null("stored_flag", "expected_flag"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate name keys per table and month, which would cause join fan-out or override labels in a merge."""
    name_dfs = [
        read_table(spark, data_dir, table).select(
            F.lit(table).alias("source_table"),
            MONTH,
            F.col(name_col).alias("name_key"),
            F.col(id_col).alias("id"),
        )
        for table, (name_col, id_col) in _NAME_AND_ID_COLUMNS.items()
    ]
    keys = ["source_table", MONTH, "name_key"]
    variants = (
        reduce(DataFrame.union, name_dfs)
        .groupBy(*keys)
        .agg(F.count("*").alias("rows"), F.max("id").alias("id"))
    )
    return (
        normalize_name_key(variants, "name_key")
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("spellings"),
            F.max("id").alias("winning_id"),
        )
        .filter("row_count > 1")
    )


def rank_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows for which a lower-scoring system in the same ranking has an equal or better rank."""
    rankings = read_table(spark, data_dir, "ranking_rows")
    scores = rankings.select(
        "row_id", MONTH, "ranking_id", "score", "overall_rank"
    ).dropna()
    # Break score ties by worst rank first, so a preceding row with the same score can be the running minimum only
    # if no lower-scoring row ranks at least as well as the current row.
    order_by = ["score", F.desc("overall_rank"), "row_id"]
    running_min = with_preceding_min(
        scores,
        [MONTH, "ranking_id"],
        order_by,
        F.struct("overall_rank", "score"),
        "best",
    )
    violations = running_min.filter(
        "best.score < score AND best.overall_rank <= overall_rank"
    )
    return violations.select(
        *scores.columns, F.col("best.overall_rank").alias("best_rank_below")
    )


def printed_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ranking's reported previous rank and score change against the previous month's snapshot."""
    reported_columns = [
        "row_id",
        "overall_rank",
        "score",
        "rank_last_month",
        "score_change_month",
    ]
    rankings = ranked_systems(
        read_table(spark, data_dir, "ranking_rows"), reported_columns, per_list=True
    )
    previous = previous_month_value(
        F.struct("row_id", "overall_rank", "score"), ["dbms", "ranking_id"]
    )
    score_discrepancy = F.abs(
        F.col("score") - F.col("stored.score") - F.col("score_change_month")
    )
    comparison = rankings.withColumn("stored", previous).select(
        "row_id",
        F.col("stored.row_id").alias("previous_row_id"),
        F.col("stored.overall_rank").alias("stored_rank"),
        F.col("stored.score").alias("stored_score"),
        (F.col("rank_last_month") != F.col("stored.overall_rank")).alias(
            "rank_differs"
        ),
        (score_discrepancy > SCORE_TOLERANCE).alias("score_differs"),
    )
    return comparison.filter("rank_differs OR score_differs").fillna(False)


def repo_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manually entered repository links against has_github_repo, org_name and repo_name."""
    catalogue = read_table(spark, data_dir, "labelled_catalogue")
    parts = F.col("halves")
    has_repo = F.col("has_github_repo")
    is_missing = F.coalesce(trim("github_repo_link"), F.lit("")).isin("", "-")
    problem = (
        F.when(is_missing, F.when(has_repo == "Y", "missing_link"))
        .when(parts.isNull(), "malformed_link")
        .when(has_repo == "N", "unexpected_link")
        .when(parts != F.array("org_name", "repo_name"), "names_differ")
    )
    return (
        catalogue.withColumn("halves", repo_link_halves("github_repo_link"))
        .select(
            "entry_id",
            problem.alias("problem"),
            parts[0].alias("link_org"),
            parts[1].alias("link_repo"),
        )
        .dropna(subset="problem")
    )


def attribute_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly fill rate of each info attribute to detect extraction failures."""
    long_df = read_table(spark, data_dir, "info_records").unpivot(
        MONTH, list(ATTRIBUTE_COLUMNS), "column_name", "cell"
    )
    counts = long_df.groupBy(MONTH, "column_name").agg(
        F.count("*").alias("record_count"),
        F.count_if(has_text("cell")).alias("filled_count"),
        F.max(F.length("cell")).alias("max_length"),
    )
    fill_rate = F.col("filled_count") / F.col("record_count")
    return counts.select(
        MONTH,
        "column_name",
        "record_count",
        "filled_count",
        fill_rate.alias("fill_rate"),
        previous_month_value(fill_rate, ["column_name"]).alias("previous_fill_rate"),
        "max_length",
    )
