"""Jobs that carry data between runs: curation round trips, multi-month backfills and incremental history loads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH, PROFILE_COLUMNS
from catalogflow.functions.html_tables import Selector
from catalogflow.functions.months import add_months, month_before
from catalogflow.operators import sheets
from catalogflow.operators.balance import lookup_join, one_to_one_join, anti_join
from catalogflow.operators.info_pages import INFO_TABLE_CLASS
from catalogflow.operators.ordering import number_rows
from catalogflow.operators.ranking_pages import RANKING_TABLE_CLASS
from catalogflow.operators.recalc import RECALCULATED_COLUMNS, RecalcRule
from catalogflow.operators.small import distinct_months
from catalogflow.plans.defaults import RUN_MONTH
from catalogflow.plans.ingest import store_info, store_rankings
from catalogflow.plans.monthly import monthly_run
from catalogflow.plans.refresh import refresh_catalogue
from catalogflow.plans.sheets import store_edited_catalogue
from catalogflow.session import concurrently
from catalogflow.sources.catalogue_files import write_catalogue
from catalogflow.sources.imports import catalogue_from_csv, sheets_from_files
from catalogflow.sources.inputs import DELIVERED, read_table, table_path
from catalogflow.sources.manifests import Output, Part
from catalogflow.workspace import materialize, output_folder


def monthly_run_chain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: str = RUN_MONTH,
    later_months: int = 2,
    ranking_selector: Selector = RANKING_TABLE_CLASS,
    info_selector: Selector = INFO_TABLE_CLASS,
    info_columns: Sequence[str] = PROFILE_COLUMNS,
    recalc_columns: Sequence[str] = RECALCULATED_COLUMNS,
    recalc_rules: Mapping[str, RecalcRule] | None = None,
    add_flags: bool = True,
) -> DataFrame:
    """Backfill several months in one output directory, with each run reading the previous run's published output.

    Refreshes `first_month` from the stored rankings, then builds and returns the `later_months` from their pages.
    No manual edits are applied between runs, so conflict markers accumulate and a system that is absent for a month
    loses its labels. has_old indicates whether a row matched a system in the previous month.
    """
    if later_months < 1:
        raise ValueError("a chain needs at least one later month")
    out_dir = output_folder(spark, out_dir)
    common_kwargs = dict(
        info_columns=info_columns,
        recalc_columns=recalc_columns,
        recalc_rules=recalc_rules,
        add_flags=add_flags,
    )
    run_kwargs = dict(
        ranking_selector=ranking_selector,
        info_selector=info_selector,
        old_sources=["published"],
    )
    refresh_catalogue(spark, data_dir, out_dir, month=first_month, **common_kwargs)
    result = None
    for month in (
        add_months(first_month, offset + 1) for offset in range(later_months)
    ):
        catalogue = monthly_run(
            spark,
            data_dir,
            out_dir,
            month=month,
            interval=1,
            **run_kwargs,
            **common_kwargs,
        )
        leading_columns = [
            F.lit(month).alias(MONTH),
            "url",
            "row_no",
            F.isnotnull("entry_id").alias("has_old"),
        ]
        catalogue = catalogue.select(
            *leading_columns, *catalogue.drop("url", "row_no", "entry_id").columns
        )
        result = catalogue if result is None else result.unionByName(catalogue)
    return result


def curation_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = RUN_MONTH,
) -> DataFrame:
    """Export the previous month's catalogue, re-import it with the curators' sheets, and refresh from the result.

    The files are written to `catalogue_csv/<previous month>` and must pass sheet validation on import. The edited
    table is stored as a new version of `labelled_edited`, which the refresh reads. edit_outcome is the result of
    applying the sheets to a row's system, and is null if the system is in neither the sheets nor the old table.
    """
    out_dir = output_folder(spark, out_dir)
    previous_month = month_before(month)
    labelled = read_table(spark, data_dir, "labelled_catalogue", previous_month)
    csv_dir = write_catalogue(
        labelled,
        f"{out_dir}/catalogue_csv/{previous_month}",
        previous_month,
        order=["entry_id"],
    )
    if rejected := sheets.sheet_rejects(
        sheets.sheet_records(sheets_from_files(spark, csv_dir))
    ).first():
        raise ValueError(
            f"{rejected.file_name} in {csv_dir} cannot be taken back: {rejected.reason}"
        )
    edited = store_edited_catalogue(
        catalogue_from_csv(spark, csv_dir, previous_month),
        previous_month,
        data_dir,
        out_dir,
    )

    refreshed = refresh_catalogue(spark, data_dir, out_dir, month=month)
    with_outcome = lookup_join(
        refreshed,
        edited.selectExpr("entry_id", "outcome AS edit_outcome"),
        ["entry_id"],
    )
    return with_outcome.select(
        ["edit_outcome" if name == "entry_id" else name for name in refreshed.columns]
    )


def history_extension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the fetched pages into the ranking and info history tables, making those months available to other jobs.

    Writes ranking_rows.parquet and info_records.parquet to `out_dir` in the layout of the input tables. If they already
    exist, or `out_dir` is `data_dir`, only the missing ranking lists and records are appended, with ids continuing from
    the current maximum. Each table is updated atomically. Returns all ranking rows with their origin ('stored' or
    'ingested') and their system's latest record_id.
    """
    out_dir = output_folder(spark, out_dir)
    stored = read_table(spark, data_dir, "ranking_rows")
    max_stored_id = stored.agg(F.zeroifnull(F.max("row_id"))).first()[0]

    def append_rankings() -> DataFrame:
        pages = read_table(spark, data_dir, "ranking_pages")
        rows = store_rankings(
            pages, out_dir, distinct_months(pages), RANKING_TABLE_CLASS
        )
        return _append_history(
            rows,
            "ranking_rows",
            data_dir,
            out_dir,
            unit="ranking_id",
            order=["url", "row_no"],
        )

    def append_info() -> DataFrame:
        pages = read_table(spark, data_dir, "info_pages")
        records = store_info(pages, out_dir, distinct_months(pages), INFO_TABLE_CLASS)
        rows = records.withColumnRenamed("fetched_at", "crawled_at")
        return _append_history(
            rows,
            "info_records",
            data_dir,
            out_dir,
            unit="system_name",
            order=["fetch_id"],
        )

    rankings, info = concurrently(spark, append_rankings, append_info)
    latest_ids = info.groupBy(MONTH, F.col("system_name").alias("dbms")).agg(
        F.max("record_id").alias("record_id")
    )
    origin = (
        F.when(F.col("row_id") <= max_stored_id, "stored")
        .otherwise("ingested")
        .alias("origin")
    )
    return lookup_join(
        rankings.select("row_id", origin, *stored.columns[1:]),
        latest_ids,
        [MONTH, "dbms"],
    )


def _append_history(
    ingested: DataFrame,
    table_name: str,
    data_dir: str,
    out_dir: str,
    unit: str,
    order: list[str],
) -> DataFrame:
    """Append the rows whose (month, `unit`) key is not yet in the history table, assigning sequential ids.

    The table's first column is its id. A concurrent writer may commit the same ids first, in which case the append
    is retried against the new version.
    """
    spark = ingested.sparkSession
    output = Output(spark, table_path(out_dir, table_name))
    join_keys = [MONTH, unit, *order]
    while True:
        version = max(output.versions(), default=0)
        in_place = version > 0 or out_dir == data_dir.rstrip("/")
        history = read_table(spark, out_dir if in_place else data_dir, table_name)
        new_keys = materialize(
            anti_join(ingested.select(join_keys), history, [MONTH, unit])
        )
        if in_place and new_keys.isEmpty():
            return history
        id_column = history.columns[0]
        max_id = history.agg(F.zeroifnull(F.max(id_column))).first()[0]
        new_rows = one_to_one_join(
            ingested, number_rows(new_keys, [], [MONTH, *order], id_column), join_keys
        )
        new_rows = new_rows.withColumn(id_column, F.col(id_column) + max_id).select(
            history.columns
        )
        part_dir = output.write(
            (new_rows if in_place else history.union(new_rows))
            .write.partitionBy(MONTH)
            .parquet
        )
        existing_parts = (
            output.manifest(version).parts
            if version
            else [DELIVERED] if in_place else []
        )
        if output.claim(version + 1, [*existing_parts, Part("added", part_dir)]):
            return read_table(spark, out_dir, table_name)
        output.discard_own([part_dir])
