"""Jobs that refresh the curated catalogue for a new month."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import LEGACY_NAMES, MONTH, PROFILE_COLUMNS
from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER, merge_three_ways
from catalogflow.functions.months import add_months, shift_month
from catalogflow.functions.text import has_text, name_key
from catalogflow.operators import catalogue
from catalogflow.operators.balance import KeyCounts
from catalogflow.operators.flags import SPARSE_FLAGS, Flags, with_flagged_labels
from catalogflow.operators.keyed import normalize_name_key, latest_per_key
from catalogflow.operators.ordering import previous_month_value
from catalogflow.operators.recalc import RECALCULATED_COLUMNS, RecalcRule, recalculate
from catalogflow.operators.small import distinct_months, min_month
from catalogflow.operators.systems import system_info, labelled_systems
from catalogflow.plans.defaults import RUN_MONTH
from catalogflow.plans.month import Refresh, Rules
from catalogflow.session import concurrently
from catalogflow.sources.imports import legacy_from_csv
from catalogflow.sources.inputs import read_table
from catalogflow.sources.tables import MonthlyTable
from catalogflow.workspace import output_folder

# Catalogue columns that are sourced from the site and that curators may correct.
SITE_COLUMNS = (
    "dbms_insitelink",
    "developer",
    "initial_release_recalc",
    "current_release_recalc",
    "open_source_license",
    "license_info",
    "cloud_based_only_recalc",
)


def _merge_stored_snapshot(
    run: Refresh,
    rules: Rules,
    info_columns: Sequence[str] = PROFILE_COLUMNS,
    recalc_columns: Sequence[str] = RECALCULATED_COLUMNS,
    recalc_rules: Mapping[str, RecalcRule] | None = None,
) -> tuple[DataFrame, DataFrame, KeyCounts]:
    """Return the merged rows, the month's taxonomy and the counts of its skewed name keys."""
    rankings = run.read_input("ranking_rows")
    taxonomy, snapshot, _ = concurrently(
        run.spark,
        lambda: run.learn_taxonomy(rankings),
        lambda: catalogue.enrich(
            rankings,
            run.read_input("info_records"),
            info_columns,
            recalc_columns,
            recalc_rules,
        ),
        lambda: run.old_catalogue.read(),
    )
    key_counts = catalogue.name_counts(rankings)
    return run.merge(snapshot, taxonomy, rules, key_counts), taxonomy, key_counts


def automerge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = RUN_MONTH,
    interval: int = 1,
    edited_csv: str | None = None,
    first_run: bool = False,
    rules: Rules = catalogue.MONTHLY_RULES,
    add_flags: bool = True,
) -> DataFrame:
    """Merge a month's snapshot into the last labelled table: update site values, keep manual labels, derive categories.

    Writes `automerged`, with one 0/1 column per label and month-stamped score and rank, and `taxonomy_updated`.
    Systems that are no longer ranked are dropped. See `Refresh` for how the last labelled table is located.
    """
    run = Refresh(
        spark,
        data_dir,
        output_folder(spark, out_dir),
        month,
        interval,
        edited_csv,
        first_run,
        add_flags,
    )
    merged, taxonomy, _ = _merge_stored_snapshot(run, rules)
    return with_flagged_labels(run.store_merged(merged, taxonomy))


def refresh_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = RUN_MONTH,
    interval: int = 1,
    edited_csv: str | None = None,
    first_run: bool = False,
    rules: Rules = catalogue.MONTHLY_RULES,
    info_columns: Sequence[str] = PROFILE_COLUMNS,
    recalc_columns: Sequence[str] = RECALCULATED_COLUMNS,
    recalc_rules: Mapping[str, RecalcRule] | None = None,
    add_flags: bool = True,
    label_headings: bool = False,
    taxonomy_csv: str | None = None,
    taxonomy_as_csv: bool = False,
) -> DataFrame:
    """Build a month's catalogue for review: automerge, fuse with the latest manual edits, and mark conflicts inline.

    Automerge alone would overwrite manual corrections; fusion keeps both values for a curator to resolve.
    The updated taxonomy is published only after the table is written as CSV. A rerun overwrites the month. The next
    month's run reads the table from the same `out_dir` unless it is given an edited version; see `Refresh`.
    """
    out_dir = output_folder(spark, out_dir)
    file_options = dict(
        taxonomy_csv=taxonomy_csv,
        label_headings=label_headings,
        taxonomy_as_csv=taxonomy_as_csv,
    )
    run = Refresh(
        spark,
        data_dir,
        out_dir,
        month,
        interval,
        edited_csv,
        first_run,
        add_flags,
        **file_options,
    )
    merged, taxonomy, key_counts = _merge_stored_snapshot(
        run, rules, info_columns, recalc_columns, recalc_rules
    )
    labelled = run.store_labelled(
        run.store_merged(merged, taxonomy), taxonomy, key_counts
    )
    run.publish(taxonomy)
    return catalogue.with_flag_list(labelled, merged.columns, Flags(taxonomy))


def refresh_conflict_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = RUN_MONTH,
    interval: int = 1,
    edited_csv: str | None = None,
    first_run: bool = False,
    rules: Rules = catalogue.MONTHLY_RULES,
) -> DataFrame:
    """Count matching, conflicting and one-sided values per column to estimate the review effort before a refresh.

    Does not write a catalogue; `out_dir` is used to locate the output of earlier runs.
    """
    out_dir = output_folder(spark, out_dir)
    run = Refresh(
        spark,
        data_dir,
        out_dir,
        month,
        interval,
        edited_csv,
        first_run,
        add_flags=False,
    )
    merged, taxonomy, key_counts = _merge_stored_snapshot(run, rules)
    return catalogue.pair_with_labelled(
        merged, run.old_catalogue.read(), "inner", key_counts
    ).summary()


def refresh_flag_conflicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = RUN_MONTH,
    interval: int = 1,
    edited_csv: str | None = None,
    first_run: bool = False,
) -> DataFrame:
    """Preview the model flag conflicts a refresh would produce: one row per system, label and new/old value pair.

    These sparse conflicts are hard to spot in the wide table. row_count is the number of rows in the refreshed table
    that would contain the conflict. Like refresh_conflict_summary, this does not write a catalogue.
    """
    run = Refresh(
        spark,
        data_dir,
        output_folder(spark, out_dir),
        month,
        interval,
        edited_csv,
        first_run,
    )
    merged, taxonomy, key_counts = _merge_stored_snapshot(run, catalogue.MONTHLY_RULES)
    flags = run.fuse(merged, taxonomy, key_counts).select(
        "dbms", F.explode(SPARSE_FLAGS).alias("category_label", "cell")
    )
    # The new flag is a single digit; everything after the marker is the old value, including earlier conflicts.
    value_pair = F.left("cell", F.lit(1)).cast("int"), F.substr(
        "cell", F.lit(len(CATALOGUE_CONFLICT_MARKER) + 2)
    )
    conflicts = (
        flags.filter("cell != '1'")
        .withColumns(dict(zip(["new_flag", "old_cell"], value_pair)))
        .drop("cell")
    )
    return conflicts.groupBy(conflicts.columns).agg(F.count("*").alias("row_count"))


def three_way_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way merge each snapshot with the previous month's labelled table, marking only true conflicts.

    Unlike fusion, which marks every difference, this uses the previous snapshot as the merge base: site-only changes
    are applied and curator-only changes are kept. Three arrays list the updated, kept and conflicting columns.
    """
    labelled = read_table(spark, data_dir, "labelled_catalogue")
    old_months = distinct_months(labelled)
    new_months = [add_months(month) for month in old_months]
    rankings, info = (
        read_table(spark, data_dir, table).filter(
            F.col(MONTH).isin(old_months + new_months)
        )
        for table in ("ranking_rows", "info_records")
    )
    normalized = rankings.filter(has_text("dbms")).withColumns(
        {"system_name": F.col("dbms"), "dbms": name_key("dbms")}
    )
    systems = latest_per_key(
        normalized, [MONTH, "dbms"], ["row_id"], ["system_name", "dbms_insitelink"]
    )
    profiles = recalculate(
        system_info(info, ["developer", "license_info", *RECALCULATED_COLUMNS])
    )
    edits = labelled_systems(labelled, SITE_COLUMNS)
    versions = (
        systems.join(
            profiles.withColumnRenamed("license_recalc", "open_source_license"),
            [MONTH, "system_name"],
            "left",
        )
        .select(
            MONTH,
            "dbms",
            F.struct(
                *(F.col(name).cast("string").alias(name) for name in SITE_COLUMNS)
            ).alias("new"),
        )
        .withColumn("base", previous_month_value("new", ["dbms"]))
        .filter(F.col(MONTH).isin(new_months))
        .join(
            edits.select(
                shift_month(MONTH, 1).alias(MONTH),
                "dbms",
                F.struct(*SITE_COLUMNS).alias("hand"),
            ),
            [MONTH, "dbms"],
            "left",
        )
    )
    output_columns, outcomes = {}, {}
    for name in SITE_COLUMNS:
        values = (F.col(version)[name] for version in ("new", "base", "hand"))
        output_columns[name], outcomes[name] = merge_three_ways(
            *values, CATALOGUE_CONFLICT_MARKER
        )
    for outcome in ("updated", "kept", "conflict"):
        output_columns[f"{outcome}_columns"] = F.array_compact(
            F.array(*(F.when(outcomes[name] == outcome, name) for name in SITE_COLUMNS))
        )
    return versions.withColumns(output_columns).drop("new", "base", "hand")


def legacy_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Rules = catalogue.MIGRATION_RULES,
    legacy_csv: str | None = None,
) -> DataFrame:
    """Migrate the legacy catalogue to the monthly schema by merging it with the earliest month's rankings.

    Reads legacy_catalogue, or the file or directory `legacy_csv` if given. Writes that month of `automerged` and
    `taxonomy_updated`, and publishes the taxonomy.
    """
    month = min_month(read_table(spark, data_dir, "ranking_rows")) or RUN_MONTH
    run = Refresh(spark, data_dir, output_folder(spark, out_dir), month)
    if legacy_csv:
        legacy, _ = legacy_from_csv(spark, legacy_csv, run.quarantine_of("legacy_csv"))
    else:
        legacy = read_table(spark, data_dir, "legacy_catalogue")
    rankings = run.read_input("ranking_rows")
    taxonomy = run.learn_taxonomy(rankings)
    key_counts = catalogue.name_counts(rankings)
    merged = catalogue.merge_snapshot(
        rankings, legacy, taxonomy, rules, names=key_counts, old_order="legacy_id"
    )
    migrated = run.store_merged(merged, taxonomy)
    run.publish(taxonomy)
    return with_flagged_labels(migrated)


def catalogue_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    months_per_pass: int = 1,
) -> DataFrame:
    """Replay the monthly merge and fusion over the full ranking history, starting from the legacy catalogue.

    Conflicts are not resolved between months, so the output shows where conflict markers accumulate and where a missed
    month permanently loses labels. Each month is written to `backfill`; a rerun with the same `out_dir` resumes after
    the last completed month. A larger `months_per_pass` needs fewer Spark jobs, but an interruption can lose up to
    that many months of work.
    """
    table = MonthlyTable(spark, f"{output_folder(spark, out_dir)}/backfill")
    rankings = read_table(spark, data_dir, "ranking_rows")
    months = distinct_months(rankings)
    completed_months = set(table.months())
    resume_index = next(
        (i for i, month in enumerate(months) if month not in completed_months),
        len(months),
    )
    if resume_index:
        state = table.read([months[resume_index - 1]])
    else:
        legacy = normalize_name_key(
            read_table(spark, data_dir, "legacy_catalogue").withColumnsRenamed(
                LEGACY_NAMES
            )
        )
        state = latest_per_key(
            legacy, ["dbms"], ["legacy_id"], catalogue.REPLAYED_LABELS
        )
    if not months:
        return catalogue.replay_months(rankings, state, months)
    for batch in batched(months[resume_index:], months_per_pass):
        state = table.replace(
            catalogue.replay_months(rankings, state, batch), batch
        ).filter(F.col(MONTH) == batch[-1])
    return table.read(months).select(
        MONTH, "dbms", "score", "dbms_insitelink", *catalogue.REPLAYED_LABELS
    )
