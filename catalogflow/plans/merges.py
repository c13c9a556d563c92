"""Configurable jobs that join, merge or fuse any two input tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from catalogflow.columns import MONTH
from catalogflow.functions.conflicts import DEFAULT_CONFLICT_MARKER
from catalogflow.functions.months import shift_month
from catalogflow.operators.fusion import join_versions
from catalogflow.operators.joins import join_columns
from catalogflow.operators.merge import merge_tables
from catalogflow.operators.rules import Rule
from catalogflow.operators.small import distinct_months
from catalogflow.sources.inputs import read_table
from catalogflow.sources.tables import MonthlyTable, write_table
from catalogflow.workspace import output_folder

# Covers every type of build and update rule, including legacy rule names and a missing column.
EXAMPLE_RULES = {
    "built_month": "build__basedon(snapshot_month)",
    "system_name": "update__change_colname_as(dbms)__use_new(dbms)",
    "row_id": "update__use_new__primary_key",
    "points": "update__use_new_only_val(score)",
    "page_link": "update__use_new_col(dbms_insitelink)",
    "overall_rank": "update__reuse_old_if_cooccurrence_on(dbms)__dtype(Int64)",
    "is_open_source": "update__change_colname_as(has_repo)__reuse_old_if_cooccurrence_on(dbms)",
    "mascot": "update__use_new_col",
}

_COMPARED_LABEL_COLUMNS = (
    "entry_id",
    "legacy_id",
    "category_label",
    "has_company",
    "github_repo_link",
    "org_name",
    "repo_name",
    "is_open_source",
)


def join_chosen_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: tuple[str, str] = ("ranking_rows", "legacy_catalogue"),
    key_pair: tuple[str, str] = ("dbms", "system_name"),
    key_alias: str | None = "system_key",
    left_columns: Sequence[str] | None = ("row_id", MONTH, "score"),
    right_columns: Sequence[str] | None = (
        "legacy_id",
        "mascot",
        "logo",
        "category",
        "is_open_source",
    ),
) -> DataFrame:
    """Left-join two tables on differently named keys using null-safe equality, and select the requested columns.

    Missing columns are reported and skipped, so the same configuration tolerates schema drift.
    """
    left_df, right_df = (read_table(spark, data_dir, table) for table in tables)
    return join_columns(
        left_df,
        right_df,
        key_pair,
        left_columns=left_columns,
        right_columns=right_columns,
        key_alias=key_alias,
    )


def merge_by_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    new_table: str = "ranking_rows",
    old_table: str = "legacy_catalogue",
    old_order: str = "legacy_id",
    rules: Mapping[str, Rule | str] = EXAMPLE_RULES,
) -> DataFrame:
    """Merge a new and an old table using per-column rules: build, use new, rename, reuse old, cast or declare a key."""
    new_df, old_df = (
        read_table(spark, data_dir, table) for table in (new_table, old_table)
    )
    return merge_tables(new_df, old_df, rules, old_order=old_order)


def fuse_info_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mark: str = DEFAULT_CONFLICT_MARKER,
) -> DataFrame:
    """Fuse each month's info records with the previous month's, filling nulls and marking changed values as conflicts.

    Writes all attributes to `info_fused` and returns the main ones with counts of conflicting and filled values.
    """
    new_df = read_table(spark, data_dir, "info_records").drop("crawled_at")
    old_df = new_df.withColumnRenamed("record_id", "old_record_id").withColumn(
        MONTH, shift_month(MONTH, 1)
    )
    pairs = join_versions(
        new_df,
        old_df,
        ("system_name", "system_name"),
        within=[MONTH],
        match_nulls=False,
    )
    fused = pairs.fuse(
        mark, conflict_count=pairs.conflict_count(), filled_count=pairs.filled_count()
    )
    result = MonthlyTable(spark, f"{output_folder(spark, out_dir)}/info_fused").replace(
        fused, distinct_months(new_df)
    )
    return result.select(
        "record_id",
        "old_record_id",
        MONTH,
        "system_name",
        "description",
        "developer",
        "current_release",
        "license",
        "cloud_based_only",
        "supported_programming_languages",
        "conflict_count",
        "filled_count",
    )


def fuse_two_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: tuple[str, str] = ("labelled_catalogue", "legacy_catalogue"),
    key_pair: tuple[str, str] = ("dbms", "system_name"),
    output_key: str = "system_key",
    columns: Sequence[str] | None = _COMPARED_LABEL_COLUMNS,
    mark: str = DEFAULT_CONFLICT_MARKER,
) -> DataFrame:
    """Fuse two labelled tables with different join keys and schemas, and write the result to `fused`.

    The output has the key followed by `columns`, or by all other columns if `columns` is None.
    """
    left_df, right_df = (read_table(spark, data_dir, table) for table in tables)
    pairs = join_versions(left_df, right_df, key_pair, key_alias=output_key)
    fused = pairs.fuse(mark, None if columns is None else [output_key, *columns])
    return write_table(fused, f"{output_folder(spark, out_dir)}/fused")
