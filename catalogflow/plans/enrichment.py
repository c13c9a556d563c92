"""Jobs that enrich rankings with info records and derive clean columns from their raw text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH, PROFILE_COLUMNS
from catalogflow.functions.months import month_to_index
from catalogflow.functions.text import constant, list_items, name_key
from catalogflow.operators.balance import lookup_join
from catalogflow.operators.catalogue import enrich
from catalogflow.operators.keyed import normalize_name_key
from catalogflow.operators.ordering import month_window
from catalogflow.operators.recalc import (
    RECALCULATED_COLUMNS,
    RecalcRule,
    recalc_name,
    recalculate,
)
from catalogflow.operators.small import distinct_months
from catalogflow.operators.systems import system_info
from catalogflow.session import concurrently
from catalogflow.sources.inputs import read_table
from catalogflow.sources.tables import MonthlyTable
from catalogflow.workspace import materialize, output_folder

_RANKING_COLUMNS = (
    "database_model",
    "multi_model_info",
    "dbms_insitelink",
    "overall_rank",
    "score",
)


def _store_enriched(
    table: MonthlyTable,
    data_dir: str,
    month: str | None,
    info_columns: Sequence[str],
    recalc_columns: Sequence[str] = (),
    rules: Mapping[str, RecalcRule] | None = None,
) -> DataFrame:
    rankings, info = (
        read_table(table.spark, data_dir, name, month)
        for name in ("ranking_rows", "info_records")
    )
    months, info_months = concurrently(
        table.spark, lambda: distinct_months(rankings), lambda: distinct_months(info)
    )
    return table.replace(
        enrich(rankings, info, info_columns, recalc_columns, rules, info_months), months
    )


def ranking_info_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str | None = None,
    info_columns: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Left join the selected info attributes to the ranking rows on month and exact name.

    Writes `joined` with all ranking columns, name first. Overwrites all months, or only `month` if given.
    """
    joined = _store_enriched(
        MonthlyTable(spark, f"{output_folder(spark, out_dir)}/joined"),
        data_dir,
        month,
        info_columns,
    )
    available_columns = [name for name in info_columns if name in joined.columns]
    return joined.select(
        "dbms",
        "row_id",
        "record_id",
        MONTH,
        "ranking_id",
        *_RANKING_COLUMNS,
        *available_columns,
    )


def enrich_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str | None = None,
    columns: Sequence[str] = RECALCULATED_COLUMNS,
    rules: Mapping[str, RecalcRule] | None = None,
) -> DataFrame:
    """Join rankings with info, and recalculate release years and Y/N codes from the raw text.

    Writes `enriched` with both raw and recalculated columns. Overwrites all months, or only `month` if given.
    """
    table = MonthlyTable(spark, f"{output_folder(spark, out_dir)}/enriched")
    enriched = _store_enriched(table, data_dir, month, PROFILE_COLUMNS, columns, rules)
    recalculated_columns = [
        name for name in enriched.columns if name in map(recalc_name, columns)
    ]
    base_columns = [
        "row_id",
        "record_id",
        MONTH,
        "dbms",
        *_RANKING_COLUMNS,
        "developer",
        "license_info",
    ]
    return enriched.select(*base_columns, *recalculated_columns)


def mentions_open_source(license_text: Column) -> Column:
    """Return a lenient licence code: 'Y' if the text mentions open source anywhere, 'N' if not, null for null input."""
    is_mentioned = F.lower(license_text).contains("open source")
    return F.when(is_mentioned, "Y").when(~is_mentioned, "N")


def distinct_item_count(cell: Column) -> Column:
    """Return the number of distinct items in a list cell, or null for null input."""
    return F.when(cell.isNotNull(), F.size(F.array_distinct(list_items(cell))))


def recalc_user_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = (
        "developer",
        "license",
        "supported_programming_languages",
        "mascot",
    ),
    rules: Mapping[str, RecalcRule] | None = None,
) -> DataFrame:
    """Recalculate info columns with custom rules that extend or override the built-in ones.

    Rules are keyed by output column. The defaults apply the lenient licence check and count programming languages.
    """
    if rules is None:
        rules = {
            "license_recalc": mentions_open_source,
            "supported_programming_languages_recalc": distinct_item_count,
        }
    records = read_table(spark, data_dir, "info_records")
    return recalculate(records, columns, rules).drop(
        *(name for name in records.columns if name != "record_id")
    )


def ranking_info_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ranking row to the latest info record as of its month, filling gaps left by failed fetches.

    Each record is exploded over the ranking months in which it is current, turning the as-of join into an equi-join.
    """
    info_columns = ["developer", "license", "current_release"]
    rankings = read_table(spark, data_dir, "ranking_rows")
    info = normalize_name_key(
        read_table(spark, data_dir, "info_records"), "system_name"
    )
    records = (
        system_info(info, ["record_id", *info_columns])
        .withColumn("replaced_in", F.lead(MONTH).over(month_window(["system_name"])))
        .withColumnRenamed(MONTH, "info_month")
    )
    valid_months = F.filter(
        constant(distinct_months(rankings), "array<string>"),
        lambda month: (month >= F.col("info_month"))
        & (F.isnull("replaced_in") | (month < F.col("replaced_in"))),
    )
    rows = rankings.select("row_id", MONTH, name_key("dbms").alias("system_name"))
    # Materialize the exploded records so the join uses their actual size rather than the pre-explode estimate.
    joined = lookup_join(
        rows,
        materialize(records.withColumn(MONTH, F.explode(valid_months))),
        [MONTH, "system_name"],
    )
    age_months = month_to_index(MONTH) - month_to_index("info_month")
    return joined.select(
        "row_id",
        MONTH,
        "record_id",
        "info_month",
        age_months.alias("age_months"),
        *info_columns,
    )
