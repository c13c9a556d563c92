"""Import standalone files as input tables: edited catalogues, taxonomies, curator sheets and saved pages.

Invalid CSV data is excluded and written to `quarantine_path`. If no path is given, it raises an error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH
from catalogflow.operators.flags import SPARSE_FLAGS, Flags, alias_flag_column
from catalogflow.operators.keyed import latest_per_key
from catalogflow.operators.ordering import fill_ids, number_rows
from catalogflow.operators.taxonomy import Category, Taxonomy
from catalogflow.sources.catalogue_files import catalogue_fields
from catalogflow.sources.csv_tables import (
    FLAG,
    INTEGER,
    NUMBER,
    Field,
    Header,
    scan_csv,
)
from catalogflow.sources.manifests import current_folders
from catalogflow.workspace import materialize

# Maps the non-flag headings of the curators' original table to legacy_catalogue columns.
LEGACY_COLUMN_MAPPING = {
    "id": "legacy_id",
    "category": "category",
    "system": "system_name",
    "is_open_source": "is_open_source",
    "has_company": "has_company",
    "github_repo_link": "github_repo_link",
    "score": "score",
    "overall_rank": "overall_rank",
    "org_name": "org_name",
    "repo_name": "repo_name",
}
_LEGACY_FIELD_TYPES = {"legacy_id": INTEGER, "score": NUMBER, "overall_rank": INTEGER}

_LINE_ORDER = ["file", "record_no"]


def catalogue_from_csv(
    spark: SparkSession,
    path: str,
    month: str,
    flags: Flags | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load one month of labelled_catalogue from a CSV file or directory, preserving text and regenerating entry_id.

    Headings are case-insensitive. A flag column may use its bare label as the heading if that label is in `flags`.
    """
    scan = scan_csv(spark, path)
    labels = (
        flags.named({heading for header in scan.headers for heading in header.headings})
        if flags
        else {}
    )

    def resolve_fields(header: Header) -> list[Field]:
        fields = catalogue_fields(header, lambda heading: heading in labels)
        return [
            field if field.name == SPARSE_FLAGS else field._replace(kind=None)
            for field in fields
        ]

    table = scan.table(resolve_fields)
    records_df = number_rows(
        table.sound_records(quarantine_path), [], _LINE_ORDER, "entry_id"
    )
    fields = (field for field in table.fields.values() if field.name != "entry_id")
    output_cols = [
        alias_flag_column(table.value(name), name, label) for name, _, label in fields
    ]
    return records_df.select(*output_cols, "entry_id").withColumn(MONTH, F.lit(month))


def legacy_from_csv(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> tuple[DataFrame, Taxonomy]:
    """Load legacy_catalogue from a CSV file or directory and return it with the taxonomy of its flag labels.

    Every heading not in `LEGACY_COLUMN_MAPPING` is a flag label. Numbers are parsed leniently, so '7.0' is a valid
    integer. Rows without an ID are assigned the next IDs.
    """
    scan = scan_csv(spark, path)
    headings = dict.fromkeys(
        heading for header in scan.headers for heading in header.headings
    )
    taxonomy = Taxonomy(
        tuple(
            Category(heading, None)
            for heading in headings
            if heading not in LEGACY_COLUMN_MAPPING
        )
    )
    fields = {
        heading: Field(name, _LEGACY_FIELD_TYPES.get(name))
        for heading, name in LEGACY_COLUMN_MAPPING.items()
    }
    fields |= {
        category.label: Field(name, FLAG)
        for name, category in taxonomy.flag_columns.items()
    }
    table = scan.table(lambda header: list(map(fields.get, header.headings)))
    records_df = table.sound_records(quarantine_path).withColumn(
        "legacy_id", table.value("legacy_id").cast("bigint")
    )
    output_cols = [
        table.value(name).alias(name) for name in table.fields if name != "legacy_id"
    ]
    return (
        fill_ids(records_df, "legacy_id", _LINE_ORDER).select(
            "legacy_id", *output_cols
        ),
        taxonomy,
    )


def taxonomy_from_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load category_labels or starter_labels from CSV files with category_label and category_name columns.

    Rows without a label are skipped. Labels are deduplicated, keeping the first position and the latest name, so that
    curators can correct a row by appending a new one.
    """

    def resolve_fields(header: Header) -> list[Field]:
        if not {"category_label", "category_name"} <= set(header.headings):
            raise ValueError(
                f"a taxonomy needs the headings category_label and category_name, not {header.headings}"
            )
        return list(map(Field, header.headings))

    table = scan_csv(spark, path, separator).table(resolve_fields)
    category_cols = {
        name: table.text(name) for name in ("category_label", "category_name")
    }
    records_df = (
        table.sound_records(quarantine_path)
        .withColumns(category_cols)
        .dropna(subset="category_label")
    )
    first_position = F.min(F.struct(_LINE_ORDER))
    labels_df = latest_per_key(
        records_df,
        ["category_label"],
        _LINE_ORDER,
        ["category_name"],
        first=first_position,
    )
    return materialize(number_rows(labels_df, [], ["first"], "line_no").drop("first"))


def sheets_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Load label_sheets from a directory of CSV files. Re-saving a file gives it a new sheet_id."""
    return _read_whole_files(spark, path).toDF(
        "sheet_id", "file_name", "saved_at", "csv_text"
    )


def pages_from_files(spark: SparkSession, path: str, month: str) -> DataFrame:
    """Load fetch records from a directory of saved pages, each named with its percent-encoded URL plus '.html'.

    ranking_id and db_name are omitted, as only the crawler knows them; `info_pages.filter_requested_pages` adds db_name.
    """
    pages_df = _read_whole_files(spark, path).toDF(
        "fetch_id", "url", "fetched_at", "html"
    )
    url = F.url_decode(F.regexp_replace("url", r"\.html\z", ""))
    return pages_df.withColumns(
        {"url": url, MONTH: F.lit(month), "http_status": F.lit(200)}
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(current_folders(spark, path))
    return files_df.select(
        F.xxhash64("path", "modificationTime"),
        F.substring_index("path", "/", -1),
        "modificationTime",
        F.make_valid_utf8(F.col("content").cast("string")),
    )
