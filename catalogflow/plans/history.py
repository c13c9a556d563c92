"""Jobs that track systems across monthly snapshots: version history, listing periods, changes and renames."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH, snake_case
from catalogflow.functions.months import (
    index_to_month,
    month_before,
    month_to_index,
    shift_month,
    get_month_headers,
)
from catalogflow.operators.balance import lookup_join
from catalogflow.operators.components import component_roots
from catalogflow.operators.keyed import normalize_name_key, latest_per_key
from catalogflow.operators.ordering import (
    month_window,
    next_month_value,
    previous_month_value,
)
from catalogflow.operators.similar_names import find_similar_pairs
from catalogflow.operators.small import distinct_months, max_month
from catalogflow.operators.systems import system_info, ranked_systems
from catalogflow.plans.defaults import RUN_MONTH
from catalogflow.sources.inputs import read_table
from catalogflow.sources.tables import MonthlyTable, VersionedTable
from catalogflow.workspace import materialize, output_folder

_TRACKED_COLUMNS = ("developer", "license", "current_release", "cloud_based_only")


def month_stamped_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = RUN_MONTH,
    steps_back: Sequence[int] = (1, 12),
) -> DataFrame:
    """Pivot each system's score and rank for `month` and selected earlier months into month-suffixed columns.

    Writes `stamped_history` with headers such as Score_Jun-2026 and returns it with snake_case column names.
    """
    months = list(
        dict.fromkeys(month_before(month, offset) for offset in (0, *steps_back))
    )
    rankings = normalize_name_key(
        read_table(spark, data_dir, "ranking_rows").filter(F.col(MONTH).isin(months))
    )
    pivot_exprs = [
        F.max_by(name, F.when(F.col(MONTH) == pivot_month, F.col("row_id"))).alias(
            header
        )
        for pivot_month in months
        for name, header in get_month_headers(pivot_month).items()
    ]
    table = MonthlyTable(spark, f"{output_folder(spark, out_dir)}/stamped_history")
    history = table.replace(rankings.groupBy("dbms").agg(*pivot_exprs), [month])
    return history.toDF(*map(snake_case, history.columns))


def latest_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest info record per system. A late-arriving record never overrides one from a newer month."""
    records = normalize_name_key(
        read_table(spark, data_dir, "info_records"), "system_name"
    )
    columns = [
        "record_id",
        MONTH,
        "developer",
        "current_release",
        "license",
        "cloud_based_only",
    ]
    return latest_per_key(
        records,
        ["system_name"],
        [MONTH, "record_id"],
        columns,
        record_count=F.count("*"),
    )


def info_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each system's developer, licence, release and hosting.

    `info_history` is derived from the monthly facts stored in `info_facts`. With `month`, only that month's input
    records are read, and the result matches a full rebuild even if the month arrives late.
    """
    out_dir = output_folder(spark, out_dir)
    records = read_table(spark, data_dir, "info_records", month)
    facts_table = MonthlyTable(spark, f"{out_dir}/info_facts")
    input_months = distinct_months(records)
    facts = facts_table.replace(system_info(records, _TRACKED_COLUMNS), input_months)
    if facts_table.months() != input_months:
        facts = facts_table.read()

    window = month_window(["system_name"])
    state = F.struct(*_TRACKED_COLUMNS)
    version_starts = facts.withColumn(
        "starts", ~state.eqNullSafe(F.lag(state).over(window))
    ).filter("starts")
    versions = version_starts.select(
        "system_name",
        F.row_number().over(window).alias("version_no"),
        F.col(MONTH).alias("valid_from"),
        F.lead(MONTH).over(window).alias("valid_to"),
        *_TRACKED_COLUMNS,
    )
    return VersionedTable(spark, f"{out_dir}/info_history").publish(versions)


def _months_with_a_predecessor(rankings: DataFrame) -> list[str]:
    months = distinct_months(rankings)
    return [
        current
        for previous, current in pairwise(months)
        if month_before(current) == previous
    ]


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff monthly snapshots into a change feed of systems that 'entered', 'dropped' or 'changed' their models or link.

    Only consecutive months that both have rankings are compared, so a missing month does not mark all systems dropped.
    """
    rankings = read_table(spark, data_dir, "ranking_rows")
    comparable_months = _months_with_a_predecessor(rankings)
    current = F.struct("database_model", "dbms_insitelink")
    previous = F.col("before")
    in_next_month = F.col("after")
    window_exprs = {
        "before": previous_month_value(current, ["dbms"]),
        "after": next_month_value(F.lit(True), ["dbms"]),
    }

    def build_change(month: Column, old: Column, new: Column) -> Column:
        return F.struct(month.alias(MONTH), old.alias("old"), new.alias("new"))

    changes = F.array(
        F.when(
            ~current.eqNullSafe(previous), build_change(F.col(MONTH), previous, current)
        ),
        F.when(
            in_next_month.isNull(),
            build_change(shift_month(MONTH, 1), current, F.lit(None)),
        ),
    )
    change_kind = (
        F.when(F.isnull("old"), "entered")
        .when(F.isnull("new"), "dropped")
        .otherwise("changed")
    )
    return (
        ranked_systems(rankings, ["database_model", "dbms_insitelink"])
        .withColumns(window_exprs)
        .select("dbms", F.inline(changes))
        .filter(F.col(MONTH).isin(comparable_months))
        .select(
            MONTH,
            "dbms",
            change_kind.alias("change_kind"),
            F.col("old.database_model").alias("old_model"),
            F.col("new.database_model").alias("new_model"),
            F.col("old.dbms_insitelink").alias("old_link"),
            F.col("new.dbms_insitelink").alias("new_link"),
        )
    )


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's periods of consecutive ranked months (gaps and islands), with the peak score per period."""
    rankings = read_table(spark, data_dir, "ranking_rows")
    scores = (
        normalize_name_key(rankings)
        .groupBy("dbms", MONTH)
        .agg(F.max("score").alias("score"))
    )
    index = month_to_index(MONTH)
    islands = scores.withColumn(
        "spell", index - F.row_number().over(month_window(["dbms"]))
    ).groupBy("dbms", "spell")
    return (
        islands.agg(
            index_to_month(F.min(index)).alias("first_month"),
            index_to_month(F.max(index)).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.max("score").alias("peak_score"),
        )
        .withColumn("ongoing", F.col("last_month") == max_month(rankings))
        .drop("spell")
    )


def rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest renames by fuzzy-matching names that left a ranking against names that entered it in the same month.

    Returns every pair with a case-insensitive edit distance of at most two, so manual labels can be carried over.
    """
    rankings = read_table(spark, data_dir, "ranking_rows")
    comparable_months = _months_with_a_predecessor(rankings)
    keys = ["dbms", "ranking_id"]

    def build_change(kind: str, month: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), month.alias(MONTH))

    window_exprs = {
        "before": previous_month_value(F.lit(True), keys),
        "after": next_month_value(F.lit(True), keys),
    }
    changes = F.array(
        F.when(F.isnull("before"), build_change("new_name", F.col(MONTH))),
        F.when(F.isnull("after"), build_change("old_name", shift_month(MONTH, 1))),
    )
    listings = (
        normalize_name_key(rankings)
        .select(MONTH, *keys)
        .distinct()
        .withColumns(window_exprs)
    )
    diff = materialize(
        listings.select(*keys, F.inline(changes)).filter(
            F.col(MONTH).isin(comparable_months)
        )
    )
    old, new = (
        diff.filter(F.col("kind") == kind).withColumnRenamed("dbms", kind)
        for kind in ("old_name", "new_name")
    )
    return find_similar_pairs(old, new, [MONTH, "ranking_id"])


def system_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each system's historical names by finding connected components over shared page links.

    group_key is the lexicographically smallest name in a group, and current_name is the most recently ranked one.
    """
    rankings = normalize_name_key(read_table(spark, data_dir, "ranking_rows"))
    latest_row = F.max(F.struct(MONTH, "row_id"))
    name_links = materialize(
        rankings.groupBy("dbms", "dbms_insitelink").agg(latest_row.alias("seen"))
    )
    # Connect each name to the smallest name sharing its link, which needs one edge per name instead of one per pair.
    links = name_links.dropna(subset="dbms_insitelink")
    hubs = links.groupBy("dbms_insitelink").agg(F.min("dbms").alias("hub"))
    edges = lookup_join(links, hubs, ["dbms_insitelink"], "inner").selectExpr(
        "dbms AS a", "hub AS b"
    )
    roots = component_roots(edges).withColumnRenamed("node", "dbms")

    last_seen = name_links.groupBy("dbms").agg(F.max("seen").alias("seen"))
    names = materialize(
        last_seen.join(roots, "dbms", "left").select(
            "dbms", F.coalesce("root", "dbms").alias("group_key"), "seen"
        )
    )
    groups = names.groupBy("group_key").agg(
        F.count("*").alias("name_count"), F.max_by("dbms", "seen").alias("current_name")
    )
    return lookup_join(names.drop("seen"), groups, ["group_key"])
