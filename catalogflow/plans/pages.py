"""Jobs that inspect fetched pages: layout validation, cell and attribute extraction, and error reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH, NAME_ATTRIBUTE
from catalogflow.functions.fetches import FETCH_ORDER, is_challenge
from catalogflow.functions.html_tables import Selector
from catalogflow.functions.text import constant
from catalogflow.operators import info_pages, ranking_pages
from catalogflow.operators.balance import lookup_join
from catalogflow.operators.ordering import with_previous_row
from catalogflow.sources.inputs import read_pages
from catalogflow.workspace import materialize


def ranking_page_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    selector: Selector = ranking_pages.RANKING_TABLE_CLASS,
) -> DataFrame:
    """Validate the structure of each fetched ranking page to catch layout changes before they corrupt a snapshot.

    For each fetch with verdict 'ok', return the flattened header, the body row count, the ragged row count, and
    whether the body row count matches the count in the page's description.
    """
    parsed = ranking_pages.parse_ranking_pages(
        read_pages(spark, data_dir, "ranking"), selector
    )
    return parsed.select(
        "fetch_id",
        "verdict",
        "header",
        F.array_size("body").alias("body_rows"),
        F.array_size(F.filter("body", ranking_pages.is_ragged)).alias("ragged_rows"),
        "count_ok",
    ).distinct()


def ranking_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    selector: Selector = ranking_pages.RANKING_TABLE_CLASS,
) -> DataFrame:
    """Extract each cell and its flattened header from valid ranking pages, regardless of their column layout."""
    parsed = ranking_pages.parse_ranking_pages(
        read_pages(spark, data_dir, "ranking"), selector
    )
    return ranking_pages.table_cells(
        parsed.filter(F.col("verdict") == ranking_pages.OK).dropDuplicates(["fetch_id"])
    )


def ranking_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what the ranking ingest would quarantine or warn about, and whether each page has any valid fetch.

    A page with no valid fetch leaves its month incomplete and must be refetched.
    """
    parsed = materialize(
        ranking_pages.parse_ranking_pages(read_pages(spark, data_dir, "ranking"))
    )
    pages = parsed.groupBy("url", MONTH).agg(
        F.bool_or(F.col("verdict") == ranking_pages.OK).alias("has_sound_fetch")
    )
    return lookup_join(ranking_pages.page_findings(parsed), pages, ["url", MONTH])


def info_attributes(
    spark: SparkSession,
    data_dir: str,
    *,
    selector: Selector = info_pages.INFO_TABLE_CLASS,
) -> DataFrame:
    """Extract all attribute name/value pairs from parseable system pages, including the supplementary licence text."""
    parsed = info_pages.parse_info_pages(read_pages(spark, data_dir, "info"), selector)
    attribute = F.explode("attributes").alias("attribute_name", "attribute_value")
    return _fetches_with_attributes(parsed).select("fetch_id", attribute)


def _fetches_with_attributes(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.size("attributes") > 0).dropDuplicates(["fetch_id"])


def attribute_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the info table's evolving schema: known attributes, then new ones in first-seen order."""
    return info_pages.discover_attributes(
        info_pages.parse_info_pages(read_pages(spark, data_dir, "info"))
    )


def info_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each system page the ingest rejects, and whether another fetch for that system and month was accepted."""
    parsed = info_pages.parse_info_pages(read_pages(spark, data_dir, "info"))
    outcomes = materialize(parsed.drop("attributes", "fetched_at"))
    accepted = (
        outcomes.filter("reason IS NULL")
        .select(MONTH, "db_name", F.lit(True).alias("recovered"))
        .distinct()
    )
    rejects = lookup_join(
        info_pages.rejected_fetches(outcomes), accepted, [MONTH, "db_name"]
    )
    return rejects.fillna(False, "recovered")


def page_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    ignored: Sequence[str] = ("Ranking Trend Chart",),
) -> DataFrame:
    """Return the attributes that changed between consecutive parseable fetches of a system page, across months.

    Missing attributes are treated as null. The `ignored` attributes change constantly and would dominate the output.
    """
    fetches = _fetches_with_attributes(
        info_pages.parse_info_pages(read_pages(spark, data_dir, "info"))
    )
    versions = fetches.select("url", *FETCH_ORDER, "attributes")
    pairs = with_previous_row(
        versions, ["url"], FETCH_ORDER, ["fetch_id", "attributes"], "previous"
    )
    old = F.col("previous.attributes")
    new = F.col("attributes")
    attribute_names = F.array_except(
        F.concat(F.map_keys(new), F.map_keys(old)), constant(ignored, "array<string>")
    )
    changed_names = F.filter(
        attribute_names, lambda name: ~old[name].eqNullSafe(new[name])
    )
    name_col = F.col("attribute_name")
    return pairs.withColumn("attribute_name", F.explode(changed_names)).select(
        "fetch_id",
        name_col,
        "url",
        F.col("previous.fetch_id").alias("previous_fetch_id"),
        old[name_col].alias("old_value"),
        new[name_col].alias("new_value"),
    )


def broken_page_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover attributes from system pages that are truncated or have unclosed tags, to avoid refetching them.

    Reads info_pages and damaged_pages (see source_table). Partial responses after a timeout are included at any
    length; error and challenge pages are excluded. Truncated values are dropped, so every returned value is complete.
    `damage` is 'cut_off' if </html> is missing, otherwise 'unclosed' if the table or a tag in it is never closed.
    """
    info, damaged = (
        read_pages(spark, data_dir, kind).withColumn(
            "source_table", F.lit(f"{kind}_pages")
        )
        for kind in ("info", "damaged")
    )
    pages = info.union(damaged).withColumn(
        "is_whole", F.col("html").rlike("(?i)</html>")
    )
    damage_type = F.when(~F.col("is_whole"), "cut_off").when(
        F.isnotnull("damage"), "unclosed"
    )
    broken = (
        _parse_genuine_pages(pages)
        .withColumn("damage", damage_type)
        .dropna(subset="damage")
    )
    attribute = F.explode("attributes").alias("attribute_name", "attribute_value")
    return broken.dropDuplicates(["source_table", "fetch_id"]).select(
        "source_table", "fetch_id", attribute, "damage"
    )


def damaged_page_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover attributes from HTML tables corrupted by a faulty site mirror, along with the system each belongs to.

    Values are parsed as in broken_page_salvage. `damage` describes the table ('cut_off' or 'unclosed_tags'), and
    name_matches indicates whether the name on the page matches the requested system.
    """
    broken = _fetches_with_attributes(
        _parse_genuine_pages(read_pages(spark, data_dir, "damaged")).dropna(
            subset="damage"
        )
    )
    return broken.select(
        "fetch_id",
        MONTH,
        "db_name",
        "url",
        "damage",
        F.coalesce(
            F.col("attributes")[NAME_ATTRIBUTE] == F.col("db_name"), F.lit(False)
        ).alias("name_matches"),
        F.explode("attributes").alias("attribute_name", "attribute_value"),
    )


def _parse_genuine_pages(pages: DataFrame) -> DataFrame:
    content_pages = pages.filter(
        F.coalesce(F.col("http_status") == 200, F.lit(True)) & ~is_challenge()
    )
    return info_pages.read_attributes(content_pages, with_damage=True)
