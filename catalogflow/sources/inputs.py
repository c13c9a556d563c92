"""Readers for the input tables. Each is a Parquet file or directory named `<table>.parquet` in the data directory.

A directory that a job has written or appended to is read through its manifest.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import ATTRIBUTE_COLUMNS, MONTH
from catalogflow.operators.balance import spread
from catalogflow.sources.fingerprints import (
    FILE_METADATA_COLUMNS,
    Source,
    fingerprint,
    rows_fingerprint,
)
from catalogflow.sources.manifests import Output, Part, month_as_text

TAXONOMY_SCHEMA = "category_label string, category_name string, line_no bigint"
_SYSTEM_PAGES_SCHEMA = (
    "fetch_id bigint, snapshot_month string, db_name string, url string, fetched_at timestamp, "
    "http_status int, html string"
)

# The two catalogues have no fixed schema, because each new label adds a flag column.
SCHEMAS = {
    "ranking_pages": (
        "fetch_id bigint, snapshot_month string, ranking_id bigint, url string, fetched_at timestamp, "
        "http_status int, html string"
    ),
    "info_pages": _SYSTEM_PAGES_SCHEMA,
    "damaged_pages": _SYSTEM_PAGES_SCHEMA,
    "ranking_rows": (
        "row_id bigint, snapshot_month string, ranking_id bigint, dbms string, database_model string, "
        "multi_model_info string, dbms_insitelink string, overall_rank bigint, rank_last_month bigint, "
        "rank_last_year bigint, score double, score_change_month double, score_change_year double, "
        "crawled_at timestamp"
    ),
    "info_records": (
        "record_id bigint, snapshot_month string, crawled_at timestamp, system_name string, "
        + ", ".join(f"{name} string" for name in ATTRIBUTE_COLUMNS)
    ),
    "labelled_catalogue": None,
    "legacy_catalogue": None,
    "label_sheets": "sheet_id bigint, file_name string, saved_at timestamp, csv_text string",
    "category_labels": TAXONOMY_SCHEMA,
    "starter_labels": TAXONOMY_SCHEMA,
}


# In the manifest of a table that was appended to, this part represents the files placed directly in its directory.
DELIVERED = Part("delivered", "")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, month: str | None = None
) -> DataFrame:
    """Read an input table, optionally filtered to one month."""
    df = reduce(DataFrame.unionByName, _scan_table(spark, data_dir, table, month))
    # Restore the schema's column order, since Spark puts the month partition column last.
    return (
        df.selectExpr(*(field.split()[0] for field in SCHEMAS[table].split(",")))
        if SCHEMAS[table]
        else df
    )


def table_source(spark: SparkSession, data_dir: str, table: str, month: str) -> Source:
    """Return a `Source` for one month of an input table, fingerprinting only the files with rows for that month."""

    def compute_fingerprint() -> str:
        metadata_dfs = (
            df.select(*FILE_METADATA_COLUMNS)
            for df in _scan_table(spark, data_dir, table, month)
        )
        return fingerprint(
            month, rows_fingerprint(reduce(DataFrame.union, metadata_dfs))
        )

    return Source(
        lambda: read_table(spark, data_dir, table, month), compute_fingerprint
    )


def read_pages(
    spark: SparkSession, data_dir: str, page_type: str, month: str | None = None
) -> DataFrame:
    """Read the fetched 'ranking', 'info' or 'damaged' pages, with enough partitions to parse them on all cores."""
    return spread(read_table(spark, data_dir, f"{page_type}_pages", month))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, with at most `files_per_batch` files per micro-batch.

    Spark infers partition columns once, when the stream starts, possibly before any file exists. The month is therefore
    read from each file, falling back to its partition directory name. Parts that jobs have committed through a manifest
    are resolved when the stream starts.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    parts = Output(spark, table_path(data_dir, table)).parts() or [DELIVERED]
    relative_paths = (f"{table}.parquet/{part.folder}".rstrip("/") for part in parts)
    stream_df = reader.parquet(f"{data_dir}/{{{','.join(relative_paths)}}}")
    partition_month = F.regexp_extract(
        "_metadata.file_path", f".*/{MONTH}=([0-9]+)/", 1
    )
    return stream_df.withColumn(MONTH, F.coalesce(MONTH, partition_month))


def _scan_table(
    spark: SparkSession, data_dir: str, table: str, month: str | None
) -> list[DataFrame]:
    output = Output(spark, table_path(data_dir, table))
    schema = SCHEMAS[table]
    parts, dfs = output.parts() or [DELIVERED], []
    if DELIVERED in parts:
        dfs.append(
            month_as_text(
                (spark.read.schema(schema) if schema else spark.read).parquet(
                    output.path
                )
            )
        )
    if committed_folders := [part.folder for part in parts if part != DELIVERED]:
        dfs.append(output.scan(committed_folders, schema))
    return [df if month is None else df.filter(F.col(MONTH) == month) for df in dfs]
