"""Jobs that build curator worklists and preserve existing manual labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import EDITABLE_COLUMNS, LEGACY_NAMES, MANUAL_COLUMNS, MONTH
from catalogflow.functions.codes import repo_link_halves, says_yes
from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER
from catalogflow.functions.months import add_months, month_before, shift_month
from catalogflow.operators.balance import KeyCounts, lookup_join, anti_join
from catalogflow.operators.classify import classify
from catalogflow.operators.conflicts import list_conflicts, resolve_conflicts
from catalogflow.operators.keyed import normalize_name_key, latest_per_key
from catalogflow.operators.ordering import previous_month_value, number_rows
from catalogflow.operators.small import filter_latest_month, distinct_months
from catalogflow.operators.substrings import substring_join
from catalogflow.operators.systems import (
    current_labels,
    labelled_systems,
    ranked_systems,
)
from catalogflow.plans.defaults import RUN_MONTH
from catalogflow.plans.history import system_identities
from catalogflow.plans.taxonomy import MODEL_COLUMNS
from catalogflow.sources.inputs import read_table
from catalogflow.sources.tables import MonthlyTable, write_table
from catalogflow.sources.taxonomies import current_taxonomy
from catalogflow.workspace import materialize, output_folder

# Curators deliberately override these two columns, so keep their values. Other columns use the latest snapshot.
CURATED_FIRST_POLICY = {"category_label": "oldest", "developer": "oldest"}


def conflict_worklist(
    spark: SparkSession, data_dir: str, *, mark: str = CATALOGUE_CONFLICT_MARKER
) -> DataFrame:
    """List every unresolved conflict in the labelled tables with its candidate values, newest first."""
    conflicts = list_conflicts(
        read_table(spark, data_dir, "labelled_catalogue"),
        ["entry_id", MONTH, "dbms"],
        mark,
    )
    distinct_candidates = F.size(F.array_distinct("candidates")).alias(
        "distinct_candidates"
    )
    return conflicts.select(
        "entry_id", "column_name", MONTH, "dbms", "candidates", distinct_candidates
    )


def conflict_resolution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    policy: Mapping[str, str] = CURATED_FIRST_POLICY,
    default: str = "newest",
    mark: str = CATALOGUE_CONFLICT_MARKER,
) -> DataFrame:
    """Resolve conflicts in bulk, keeping the 'newest' or 'oldest' value according to each column's policy.

    Writes all columns to `labelled_resolved` and returns the columns where conflicts are most common.
    """
    labelled = read_table(spark, data_dir, "labelled_catalogue")
    table = MonthlyTable(spark, f"{output_folder(spark, out_dir)}/labelled_resolved")
    return table.replace(
        resolve_conflicts(labelled, mark, policy, default), distinct_months(labelled)
    ).select(
        "entry_id",
        "dbms",
        "category_label",
        "developer",
        "current_release_recalc",
        "open_source_license",
        "license_info",
        "resolved_cells",
    )


def labelled_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit which labels were 'set', 'cleared' or 'changed' between consecutive monthly catalogue versions."""
    versions = labelled_systems(
        read_table(spark, data_dir, "labelled_catalogue"), EDITABLE_COLUMNS
    )
    with_previous = versions.withColumn(
        "previous", previous_month_value(F.struct(*EDITABLE_COLUMNS), ["dbms"])
    )
    diff_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("previous")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in EDITABLE_COLUMNS
    ]
    edit_kind = (
        F.when(F.isnull("old_value"), "set")
        .when(F.isnull("new_value"), "cleared")
        .otherwise("changed")
    )
    return (
        with_previous.filter(F.col("previous") != F.struct(*EDITABLE_COLUMNS))
        .select(MONTH, "dbms", F.inline(F.array(*diff_structs)))
        .filter(~F.equal_null("old_value", "new_value"))
        .withColumn("edit_kind", edit_kind)
    )


def lost_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report manually labelled systems that a refresh drops because their name is not in the next month's rankings.

    `successor` is a name with the same page link in the next month's rankings, which most likely indicates a rename.
    """
    catalogue = read_table(spark, data_dir, "labelled_catalogue")
    next_months = [add_months(month) for month in distinct_months(catalogue)]
    rankings = read_table(spark, data_dir, "ranking_rows").filter(
        F.col(MONTH).isin(next_months)
    )
    # Shift the rankings back one month to align them with the catalogue they are merged into.
    next_rankings = rankings.withColumn(MONTH, shift_month(MONTH, -1))
    ranked = normalize_name_key(next_rankings)

    refreshed = catalogue.filter(F.col(MONTH).isin(distinct_months(next_rankings)))
    labelled = labelled_systems(refreshed, ["dbms_insitelink", *MANUAL_COLUMNS]).dropna(
        "all", subset=MANUAL_COLUMNS
    )
    unmatched = materialize(anti_join(labelled, ranked, ["dbms", MONTH]))
    successors = ranked.groupBy("dbms_insitelink", MONTH).agg(
        F.min("dbms").alias("successor")
    )
    return lookup_join(unmatched, successors, [MONTH, "dbms_insitelink"]).select(
        MONTH, "dbms", "has_github_repo", "github_repo_link", "successor"
    )


def label_recovery(
    spark: SparkSession, data_dir: str, *, month: str = RUN_MONTH
) -> DataFrame:
    """Recover manual labels for reappearing or cleared systems from the latest earlier version that has them.

    Covers systems ranked in `month` that have no has_github_repo value in the previous month's catalogue. The legacy
    catalogue is the final fallback.
    """
    previous_month = month_before(month)
    catalogue = read_table(spark, data_dir, "labelled_catalogue")
    earlier_labels = catalogue.filter(F.col(MONTH) < previous_month).select(
        "dbms", MONTH, "entry_id", *MANUAL_COLUMNS
    )
    legacy = read_table(spark, data_dir, "legacy_catalogue").withColumnsRenamed(
        LEGACY_NAMES
    )
    legacy_labels = legacy.select(
        "dbms", F.col("legacy_id").alias("entry_id"), *MANUAL_COLUMNS
    )
    # Legacy rows have no month, and null sorts before every month.
    history = earlier_labels.unionByName(legacy_labels, allowMissingColumns=True)
    source_labels = current_labels(
        history.dropna(subset="has_github_repo"), [MONTH, *MANUAL_COLUMNS]
    )

    labelled = labelled_systems(
        catalogue.filter(F.col(MONTH) == previous_month), ["has_github_repo"]
    ).dropna()
    recovered = anti_join(source_labels, labelled, ["dbms"]).join(
        _ranked_names(spark, data_dir, month), "dbms"
    )
    return recovered.select(
        "dbms",
        F.coalesce(MONTH, F.lit("legacy")).alias("recovered_from"),
        *MANUAL_COLUMNS,
    )


def label_transfer(
    spark: SparkSession, data_dir: str, *, month: str = RUN_MONTH
) -> DataFrame:
    """Suggest manual labels for renamed systems from their former names, since a merge by name would lose them.

    Covers systems ranked in `month` that never had a has_github_repo value under their current name. Uses the latest
    labels of any name in the same system_identities group.
    """
    catalogue = read_table(spark, data_dir, "labelled_catalogue").dropna(
        subset="has_github_repo"
    )
    labelled = current_labels(catalogue, [MONTH, "entry_id", *MANUAL_COLUMNS])
    names = materialize(
        system_identities(spark, data_dir)
        .select("dbms", "group_key")
        .join(labelled, "dbms", "left")
    )
    source_labels = latest_per_key(
        names.dropna(subset="entry_id").withColumnsRenamed(
            {"dbms": "former_name", MONTH: "labelled_in"}
        ),
        ["group_key"],
        ["labelled_in", "entry_id"],
        ["former_name", "labelled_in", *MANUAL_COLUMNS],
    )
    unlabelled = names.filter("entry_id IS NULL").join(
        _ranked_names(spark, data_dir, month), "dbms"
    )
    return lookup_join(
        unlabelled.select("dbms", "group_key"), source_labels, ["group_key"], "inner"
    ).drop("group_key")


def system_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer editions and hosted versions, such as 'Alpha DB Cloud', the labels of the system that they are named after.

    That is the catalogued system whose name stands in theirs as whole words: the longest of several, and of equally
    long ones the last by code point. base_count says how many there are.
    """

    def pad_with_spaces(column_name: str) -> Column:
        return F.concat(F.lit(" "), column_name, F.lit(" "))

    label_columns = ["has_company", "github_repo_link"]
    names = materialize(
        normalize_name_key(read_table(spark, data_dir, "ranking_rows"))
        .select("dbms")
        .distinct()
    )
    labelled = current_labels(
        read_table(spark, data_dir, "labelled_catalogue"), label_columns
    )
    bases = materialize(
        labelled.withColumnRenamed("dbms", "base_name").withColumn(
            "length", F.length("base_name")
        )
    )
    matches = substring_join(
        names, pad_with_spaces("dbms"), bases, pad_with_spaces("base_name")
    )
    editions = matches.filter("dbms != base_name")
    return latest_per_key(
        editions,
        ["dbms"],
        ["length", "base_name"],
        ["base_name", *label_columns],
        base_count=F.count("*"),
    )


def _ranked_names(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    return (
        normalize_name_key(read_table(spark, data_dir, "ranking_rows", month))
        .select("dbms")
        .distinct()
    )


def labelling_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the currently ranked systems flagged as 'new', 'unlabelled' or 'no_company', by descending score."""
    ranked = ranked_systems(
        filter_latest_month(read_table(spark, data_dir, "ranking_rows")), ["score"]
    )
    catalogue = normalize_name_key(
        filter_latest_month(read_table(spark, data_dir, "labelled_catalogue"))
    )
    labels = latest_per_key(
        catalogue,
        ["dbms"],
        ["entry_id"],
        ["entry_id", "has_github_repo", "has_company"],
    )
    reason = (
        F.when(F.isnull("entry_id"), "new")
        .when(F.isnull("has_github_repo"), "unlabelled")
        .when(F.isnull("has_company"), "no_company")
    )
    systems = ranked.join(labels, "dbms", "left").select(
        "dbms", reason.alias("reason"), "score"
    )
    return number_rows(
        systems.dropna(subset="reason"),
        [],
        [F.desc_nulls_last("score"), "dbms"],
        "queue_no",
    )


def top_half_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top half of systems by score in each month and category for manual labelling."""
    group_keys = [MONTH, "category_label"]
    systems = ranked_systems(
        read_table(spark, data_dir, "ranking_rows"), ["score", *MODEL_COLUMNS]
    )
    classified = classify(systems, current_taxonomy(spark, data_dir)).select(
        MONTH, "dbms", "category_label", "score"
    )
    scored = materialize(classified).dropna()
    sizes = scored.groupBy(*group_keys).agg(F.count("*").alias("category_size"))
    ranked = number_rows(scored, group_keys, [F.desc("score"), "dbms"], "place")
    with_sizes = lookup_join(
        ranked,
        materialize(sizes),
        group_keys,
        "inner",
        left_keys=KeyCounts(scored, group_keys),
    )
    return with_sizes.filter(F.col("place") <= F.ceil(F.col("category_size") / 2))


def open_source_repo_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the catalogued systems' code repositories to `repositories`, for open-source ecosystem analysis.

    Links are compared in lower case, and systems that share a repository are grouped into one row.
    """
    catalogue = read_table(spark, data_dir, "labelled_catalogue")
    systems = current_labels(
        catalogue, [MONTH, "has_github_repo", "has_company", "github_repo_link"]
    )
    repositories = (
        systems.filter(says_yes("has_github_repo"))
        .withColumn("halves", repo_link_halves(F.lower("github_repo_link")))
        .dropna(subset="halves")
        .groupBy(
            F.get("halves", 0).alias("org_name"), F.get("halves", 1).alias("repo_name")
        )
        .agg(
            F.sort_array(F.collect_list("dbms")).alias("systems"),
            F.bool_or(says_yes("has_company")).alias("with_company"),
            F.max(MONTH).alias("last_month"),
        )
    )
    org_counts = repositories.groupBy("org_name").agg(
        F.count("*").alias("org_repo_count")
    )
    return write_table(
        lookup_join(repositories, org_counts, ["org_name"]),
        f"{output_folder(spark, out_dir)}/repositories",
    )
