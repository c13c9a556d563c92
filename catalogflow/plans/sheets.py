"""Jobs that import and export curator CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import EDITABLE_COLUMNS, FLAG_PREFIX, MONTH
from catalogflow.operators import sheets
from catalogflow.operators.catalogue import as_old_catalogue
from catalogflow.operators.classify import filter_labels
from catalogflow.operators.flags import Flags
from catalogflow.operators.keyed import normalize_name_key, latest_per_key
from catalogflow.operators.ordering import number_rows
from catalogflow.operators.repairs import propose_repairs
from catalogflow.operators.small import distinct_months, max_month
from catalogflow.plans.month import edited_catalogues
from catalogflow.session import concurrently
from catalogflow.sources.catalogue_files import read_catalogue, write_catalogue
from catalogflow.sources.imports import legacy_from_csv
from catalogflow.sources.inputs import read_table, table_path
from catalogflow.sources.manifests import UNPARTITIONED
from catalogflow.sources.quarantine import quarantine
from catalogflow.sources.tables import MonthlyTable, write_table
from catalogflow.sources.taxonomies import stored_taxonomy
from catalogflow.workspace import materialize, output_folder


def sheet_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each curator file before merging, counting ragged records and blank or duplicate names."""
    return sheets.check_sheets(
        sheets.sheet_records(read_table(spark, data_dir, "label_sheets"))
    )


def sheet_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load hand-edited curator CSV files with varying schemas into `sheet_records`, preserving the raw values.

    Sheets missing the key column and records with too many fields are written to `sheet_quarantine`.
    """
    out_dir = output_folder(spark, out_dir)
    records = materialize(
        sheets.sheet_records(read_table(spark, data_dir, "label_sheets"))
    )
    loaded, _ = concurrently(
        spark,
        lambda: write_table(sheets.loadable(records), f"{out_dir}/sheet_records"),
        lambda: quarantine(
            sheets.sheet_rejects(records), f"{out_dir}/sheet_quarantine"
        ),
    )
    return loaded.select(
        "sheet_id",
        "record_no",
        "dbms",
        *EDITABLE_COLUMNS,
        "score_month",
        "score",
        "overall_rank",
    )


def sheet_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a corrected line for each record that sheet_load quarantines for having too many fields.

    Each proposal identifies the unquoted field (none if the extra fields follow the last column) and reports its
    confidence. Repairs are not applied automatically: a curator must copy the line into the file.
    """
    records = materialize(
        sheets.parse_sheet_records(read_table(spark, data_dir, "label_sheets"))
    )
    return propose_repairs(records, ["sheet_id", "file_name", "record_no"])


def sheet_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert systems from curator files into the latest labelled table, in the order the files were saved.

    The target is the latest month of labelled_catalogue, or a later month published under `out_dir`. The result is a
    new version of `labelled_edited`, which is the input to the next month's run. Older versions are left unchanged.
    Invalid sheets, records with too many fields and records without a name are written to `edit_quarantine`.
    """
    out_dir = output_folder(spark, out_dir)
    labelled = read_table(spark, data_dir, "labelled_catalogue")
    published = MonthlyTable(spark, f"{out_dir}/labelled")
    month = max_month(labelled)
    if (published_month := max(published.months(), default="")) > (month or ""):
        month = published_month
        labelled = as_old_catalogue(published.read([published_month]))
    return store_edited_catalogue(labelled, month, data_dir, out_dir).select(
        "dbms", *EDITABLE_COLUMNS, "outcome"
    )


def store_edited_catalogue(
    labelled: DataFrame, month: str | None, data_dir: str, out_dir: str
) -> DataFrame:
    """Apply all sheets to one catalogue month and publish it. Inserted systems get the next entry IDs in name order."""
    spark = labelled.sparkSession
    records = materialize(
        sheets.sheet_records(read_table(spark, data_dir, "label_sheets"))
    )
    max_id = labelled.agg(F.zeroifnull(F.max("entry_id"))).first()[0]
    edited = sheets.apply_edits(
        labelled.filter(F.col(MONTH) == month), sheets.loadable(records)
    )
    edited = materialize(edited.withColumn(MONTH, F.lit(month).cast("string")))
    inserted = number_rows(
        edited.filter("entry_id IS NULL").drop("entry_id"), [], ["dbms"], "entry_id"
    )
    upserted = edited.dropna(subset="entry_id").unionByName(
        inserted.withColumn("entry_id", F.col("entry_id") + max_id)
    )
    published, _ = concurrently(
        spark,
        lambda: edited_catalogues(spark, out_dir).publish(
            upserted, month or UNPARTITIONED
        ),
        lambda: quarantine(
            sheets.sheet_rejects(records, require_name=True),
            f"{out_dir}/edit_quarantine",
        ),
    )
    return published


def sheet_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting labels across curator files, which an upsert would resolve by last write wins.

    Each sheet's last value per system and column counts as one vote. Both the latest value and the majority value are
    reported. Ties for the majority are broken by the most recent vote.
    """
    records = normalize_name_key(
        sheets.loadable(
            sheets.sheet_records(read_table(spark, data_dir, "label_sheets"))
        )
    )
    keys = ["dbms", "column_name"]
    order_cols = ["saved_at", "sheet_id"]
    unpivoted = records.unpivot(
        ["dbms", *sheets.EDIT_ORDER], list(EDITABLE_COLUMNS), "column_name", "value"
    )
    votes = latest_per_key(
        unpivoted.dropna(subset="value"), [*keys, *order_cols], ["record_no"], ["value"]
    )
    counts = votes.groupBy(*keys, "value").agg(
        F.count("*").alias("votes"), F.max(F.struct(*order_cols)).alias("last")
    )
    return (
        counts.groupBy(keys)
        .agg(
            F.sum("votes").alias("vote_count"),
            F.count("*").alias("value_count"),
            F.max_by("value", F.struct("votes", "last")).alias("majority_value"),
            F.max("votes").alias("majority_votes"),
            F.max_by("value", "last").alias("latest_value"),
            F.max("last")["sheet_id"].alias("latest_sheet_id"),
        )
        .filter("value_count > 1")
    )


def import_legacy_csv(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Import the curators' legacy CSV table as legacy_catalogue.parquet in `out_dir`, ready for migration.

    Records with too many fields and invalid numeric or flag values are listed in `legacy_quarantine`. The returned
    DataFrame replaces the flag columns with two label arrays: `flagged` (flag is 1) and `unset_flags` (flag is null).
    """
    out_dir = output_folder(spark, out_dir)
    legacy, flags = legacy_from_csv(spark, path, f"{out_dir}/legacy_quarantine")
    stored = write_table(legacy, table_path(out_dir, "legacy_catalogue"))
    arrays = {
        "flagged": filter_labels(flags, lambda flag: flag == 1),
        "unset_flags": filter_labels(flags, F.isnull),
    }
    return stored.withColumns(arrays).drop(*flags.flag_columns)


def catalogue_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str | None = None,
    label_headings: bool = False,
) -> DataFrame:
    """Export every snapshot of the labelled table, or only `month`, as curator CSV files with month-stamped headers.

    Each snapshot is written to `catalogue_csv/<month>` with all columns, sorted by entry_id. With `label_headings`,
    flag columns in the stored taxonomy use their labels as headers. The returned DataFrame is read back from the
    exported files to show that the round trip is lossless.
    """
    out_dir = output_folder(spark, out_dir)
    labelled = read_table(spark, data_dir, "labelled_catalogue", month)
    flag_cols = [name for name in labelled.columns if name.startswith(FLAG_PREFIX)]
    categories = (
        Flags(stored_taxonomy(spark, data_dir, out_dir)).named(flag_cols)
        if label_headings
        else {}
    )
    labels = {name: category.label for name, category in categories.items()}

    def export_month(snapshot_month: str) -> DataFrame:
        snapshot = labelled.filter(F.col(MONTH) == snapshot_month)
        path = f"{out_dir}/catalogue_csv/{snapshot_month}"
        return read_catalogue(
            spark,
            write_catalogue(
                snapshot, path, snapshot_month, order=["entry_id"], labels=labels
            ),
        )

    exports = concurrently(
        spark, *(partial(export_month, m) for m in distinct_months(labelled))
    )
    empty_df = labelled.limit(0).withColumns(
        dict.fromkeys(["score_heading", "rank_heading"], F.lit(""))
    )
    return reduce(DataFrame.unionByName, exports or [empty_df]).select(
        F.col("entry_id").cast("bigint"),
        MONTH,
        "score_heading",
        "rank_heading",
        "dbms",
        "category_label",
        "multi_model_info",
        "has_company",
        "github_repo_link",
        "developer",
        "score",
        "overall_rank",
        "initial_release_recalc",
    )
