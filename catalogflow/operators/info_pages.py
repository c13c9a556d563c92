"""Parse fetched system pages into attribute maps, accepted records and the wide info table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.columns import (
    KNOWN_ATTRIBUTES,
    MONTH,
    NAME_ATTRIBUTE,
    snake_case,
    make_names_unique,
)
from catalogflow.functions.fetches import FETCH_ORDER, USABLE, classify_fetch
from catalogflow.functions.html_tables import (
    ATTRIBUTE_TEXTS_SCHEMA,
    Selector,
    make_attribute_extractor,
    parse_html_tables,
)
from catalogflow.functions.text import constant
from catalogflow.operators.balance import skew_join
from catalogflow.operators.keyed import earliest_per_key, latest_per_key
from catalogflow.operators.ordering import number_rows
from catalogflow.operators.small import create_local_df
from catalogflow.workspace import materialize

INFO_TABLE_CLASS = "tools"

# Attributes (case-insensitive) whose side text is kept as '<name>_info'.
SIDE_TEXT_ATTRIBUTES = ("license",)

_RECORD_COLUMNS = (MONTH, "system_name", *FETCH_ORDER)


def filter_requested_pages(
    pages: DataFrame, requests: DataFrame | Mapping[str, str]
) -> DataFrame:
    """Return the requested pages with their expected db_name. `requests` holds (db_name, url) rows or is a dict."""
    if not isinstance(requests, DataFrame):
        requests = create_local_df(
            pages.sparkSession, requests.items(), "db_name string, url string"
        )
    return skew_join(
        pages.drop("db_name"),
        requests.select("db_name", "url").distinct(),
        ["url"],
        "inner",
    )


def read_attributes(
    pages: DataFrame,
    selector: Selector = INFO_TABLE_CLASS,
    side_text_attributes: Iterable[str] = SIDE_TEXT_ATTRIBUTES,
    *,
    with_damage: bool = False,
) -> DataFrame:
    """Replace html with an `attributes` map in page order, null without a table. Optionally populate `damage`."""
    # The site breaks long words with soft hyphens, including in attribute names.
    cleaned = pages.withColumn("html", F.replace("html", F.lit("&shy;")))
    tables = parse_html_tables(
        cleaned,
        selector,
        make_attribute_extractor(side_text_attributes, with_damage),
        ATTRIBUTE_TEXTS_SCHEMA,
    )
    return tables.select("*", "table.*").drop("table")


def parse_info_pages(
    pages: DataFrame, selector: Selector = INFO_TABLE_CLASS
) -> DataFrame:
    """Parse and validate each row, replacing html and http_status with attributes, found_name and `reason`.

    The rejection reason is null if the page shows the requested system (db_name). Otherwise it is 'unusable',
    'no_table', 'no_name' or 'name_mismatch'.
    """
    classified = pages.withColumn("usable", classify_fetch() == USABLE)
    usable_html = classified.withColumn(
        "html", F.when(F.col("usable"), F.col("html"))
    ).drop("http_status")
    found_name = F.col("found_name")
    reason = (
        F.when(~F.col("usable"), "unusable")
        .when(F.col("attributes").isNull(), "no_table")
        .when(found_name.isNull(), "no_name")
        .when(~found_name.eqNullSafe(F.col("db_name")), "name_mismatch")
    )
    return (
        read_attributes(usable_html, selector)
        .withColumn("found_name", F.col("attributes")[NAME_ATTRIBUTE])
        .withColumn("reason", reason)
        .drop("usable", "damage")
    )


def accepted_fetches(parsed: DataFrame) -> DataFrame:
    """Return the rows that passed validation as records of month, system_name, fetch columns and attributes."""
    accepted = parsed.filter(F.col("reason").isNull()).withColumnRenamed(
        "found_name", "system_name"
    )
    return accepted.select(*_RECORD_COLUMNS, "attributes")


def rejected_fetches(parsed: DataFrame) -> DataFrame:
    """Return the distinct rejected fetches with the expected name (db_name), found name and rejection reason."""
    rejected = parsed.filter(F.col("reason").isNotNull())
    return rejected.select(
        "fetch_id", MONTH, "db_name", "url", "reason", "found_name"
    ).distinct()


def one_record_per_system(records: DataFrame, *, latest: bool = False) -> DataFrame:
    """Deduplicate by month and system_name, keeping the full record of the earliest fetch, or the last if `latest`."""
    deduplicate = latest_per_key if latest else earliest_per_key
    return deduplicate(records, [MONTH, "system_name"], FETCH_ORDER, records.columns)


def attribute_columns(
    names: Sequence[str], taken: Iterable[str] = _RECORD_COLUMNS
) -> list[Column]:
    """Return one snake_case column per attribute, excluding Name because it is the key."""
    names = [name for name in dict.fromkeys(names) if name != NAME_ATTRIBUTE]
    attributes = F.col("attributes")
    return [
        attributes[name].alias(alias)
        for name, alias in zip(names, make_names_unique(map(snake_case, names), taken))
    ]


def build_info_table(
    records: DataFrame, extra_attributes: Sequence[str] = ()
) -> DataFrame:
    """Flatten records into one column for each known attribute and each of `extra_attributes`.

    Remaining attributes go in the other_attributes map. This preserves new attributes, keeps the schema stable
    across months and batches, and avoids collisions between names that differ only in case.
    """
    names = [*KNOWN_ATTRIBUTES, *extra_attributes]
    return records.select(
        *_RECORD_COLUMNS,
        *attribute_columns(
            names, taken=[*_RECORD_COLUMNS, "other_attributes", "attribute_count"]
        ),
        F.map_filter("attributes", lambda name, _: ~name.isin(names)).alias(
            "other_attributes"
        ),
        F.size("attributes").alias("attribute_count"),
    )


def discover_attributes(parsed: DataFrame) -> DataFrame:
    """Return the info table's full column list: known attributes, then the rest in first-seen order."""
    pages = parsed.select(
        *FETCH_ORDER, F.map_keys("attributes").alias("names")
    ).dropDuplicates(["fetch_id"])
    occurrences = pages.select(
        *FETCH_ORDER, F.posexplode("names").alias("position", "attribute_name")
    )
    known_attributes = create_local_df(
        parsed.sparkSession, zip(KNOWN_ATTRIBUTES), "attribute_name string"
    )
    sort_key = F.when(F.col("fetch_id").isNotNull(), F.struct(*FETCH_ORDER, "position"))
    attributes = materialize(
        occurrences.unionByName(known_attributes, allowMissingColumns=True)
        .groupBy("attribute_name")
        .agg(
            F.count("fetch_id").alias("page_count"), F.min(sort_key).alias("first_seen")
        )
        .withColumn(
            "column_no",
            F.array_position(
                constant(KNOWN_ATTRIBUTES, "array<string>"), F.col("attribute_name")
            ),
        )
        .withColumn("known", F.col("column_no") > 0)
    )
    discovered = number_rows(
        attributes.filter("NOT known").drop("column_no"),
        [],
        ["first_seen"],
        "column_no",
    )
    return (
        attributes.filter("known")
        .unionByName(
            discovered.withColumn(
                "column_no", F.col("column_no") + len(KNOWN_ATTRIBUTES)
            )
        )
        .select(
            "attribute_name",
            "known",
            F.col("column_no").cast("int"),
            "page_count",
            F.col("first_seen.fetch_id").alias("first_fetch_id"),
        )
    )


def append_records(
    existing: DataFrame, new: DataFrame, columns: str = "all"
) -> DataFrame:
    """Union two tables by column name, keeping either 'all' columns or only the 'common' ones."""
    if columns == "all":
        return existing.unionByName(new, allowMissingColumns=True)
    if columns == "common":
        return existing.drop(*set(existing.columns) - set(new.columns)).unionByName(
            new.drop(*set(new.columns) - set(existing.columns))
        )
    raise ValueError(f"columns must be 'all' or 'common', not {columns!r}")
