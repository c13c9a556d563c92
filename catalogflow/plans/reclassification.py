"""Apply the curators' taxonomy edits to the full ranking history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH
from catalogflow.operators.classify import classify
from catalogflow.operators.flags import SPARSE_FLAGS, Flags, flag_labels
from catalogflow.operators.small import localize_if_small, distinct_months
from catalogflow.operators.taxonomy import (
    FEW_LABELS,
    Matcher,
    match_labels,
    update_taxonomy,
)
from catalogflow.plans.taxonomy import MODEL_COLUMNS
from catalogflow.session import concurrently
from catalogflow.sources.catalogue_files import write_catalogue
from catalogflow.sources.imports import taxonomy_from_csv
from catalogflow.sources.inputs import read_table
from catalogflow.sources.tables import MonthlyTable
from catalogflow.sources.taxonomies import stored_taxonomy, write_taxonomy_csv
from catalogflow.workspace import materialize, output_folder, scratch_folder


def reclassify_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    taxonomy_csv: str | None = None,
) -> DataFrame:
    """Reclassify all rankings with an edited taxonomy and return the rows whose category, models or flags change.

    As in a monthly run, the stored taxonomy and the one in `taxonomy_csv` are both updated from each month's rankings,
    so names in those rankings take precedence over edited ones. All rows are written to `reclassified`, and to
    `reclassified_csv` with a 0/1 column named after each label. The latest month's taxonomy is exported to the
    `taxonomy_csv` output for the next edit; run without an input file to create the initial export. Invalid CSV rows
    go to `taxonomy_quarantine`.
    """
    out_dir = output_folder(spark, out_dir)
    history = read_table(spark, data_dir, "ranking_rows").select(
        "row_id", MONTH, "dbms", *MODEL_COLUMNS
    )
    months = distinct_months(history)
    stored = stored_taxonomy(spark, data_dir)
    rankings, matches, edited = concurrently(
        spark,
        # Partition by month so the full history is scanned once instead of once per month.
        lambda: MonthlyTable(spark, scratch_folder(spark)).replace(history, months),
        lambda: materialize(
            match_labels(history, {"category_name": Matcher()}, by=[MONTH])
        ),
        lambda: (
            taxonomy_from_csv(
                spark, taxonomy_csv, quarantine_path=f"{out_dir}/taxonomy_quarantine"
            )
            if taxonomy_csv
            else stored
        ),
    )
    matches = localize_if_small(matches, len(months) * FEW_LABELS)
    baselines = [
        localize_if_small(taxonomy, FEW_LABELS) for taxonomy in (stored, edited)
    ]
    table = MonthlyTable(spark, f"{out_dir}/reclassified")

    def reclassify_month(month: str) -> DataFrame:
        in_month = F.col(MONTH) == month
        old, new = (
            Flags(update_taxonomy(baseline, matches.filter(in_month).drop(MONTH)))
            for baseline in baselines
        )
        reclassified = table.replace(
            _classify_with_both_taxonomies(rankings.filter(in_month), old, new), [month]
        )
        export_columns = [
            "row_id",
            "dbms",
            "new_label AS category_label",
            "new_models AS multi_model_info",
        ]
        wide_df = new.widen(
            reclassified.selectExpr(*export_columns, f"new_flags AS {SPARSE_FLAGS}")
        )
        path = f"{out_dir}/reclassified_csv/{MONTH}={month}"
        write_catalogue(
            wide_df, path, month, order=["row_id"], labels=flag_labels(wide_df)
        )
        return new.taxonomy

    taxonomies = [
        edited,
        *concurrently(spark, *(partial(reclassify_month, month) for month in months)),
    ]
    write_taxonomy_csv(taxonomies[-1], f"{out_dir}/taxonomy_csv")
    return _filter_changed_rows(
        table.read(months)
        if months
        else _classify_with_both_taxonomies(rankings, *map(Flags, baselines))
    )


def _classify_with_both_taxonomies(
    rankings: DataFrame, old: Flags, new: Flags
) -> DataFrame:
    """Add each row's label, models and sparse flags under both taxonomies."""
    df = rankings
    for prefix, flags in (("old", old), ("new", new)):
        # classify() fills in multi_model_info, but both passes must start from the original value.
        classified = classify(df.withColumn("_stored", F.struct("*")), flags.taxonomy)
        aliases = {
            "category_label": "label",
            "multi_model_info": "models",
            SPARSE_FLAGS: "flags",
        }
        flagged = flags.mark(classified, F.col("models"))
        df = flagged.select(
            "_stored.*",
            *(
                F.col(name).alias(f"{prefix}_{alias}")
                for name, alias in aliases.items()
            ),
        )
    return df


def _filter_changed_rows(df: DataFrame) -> DataFrame:
    old_flags = F.map_keys("old_flags")
    new_flags = F.map_keys("new_flags")
    comparison = df.select(
        *(
            "row_id",
            MONTH,
            "dbms",
            "old_label",
            "new_label",
            "old_models",
            "new_models",
        ),
        F.sort_array(F.array_except(new_flags, old_flags)).alias("flags_gained"),
        F.sort_array(F.array_except(old_flags, new_flags)).alias("flags_lost"),
    )
    flags_unchanged = F.size(F.concat("flags_gained", "flags_lost")) == 0
    return comparison.filter(
        ~(
            F.expr("old_label <=> new_label AND old_models <=> new_models")
            & flags_unchanged
        )
    )
