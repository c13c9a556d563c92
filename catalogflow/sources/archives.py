"""Load raw ranking and info archives (one CSV file or directory per month) into the history table schemas.

Columns are mapped by each file's own header, in any order, and missing columns are null. Rows without an ID get the
next IDs, ordered by month, file and position. Invalid records and cells are written to `quarantine_path`.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from catalogflow.columns import ATTRIBUTE_COLUMNS, KEY_HEADER, KNOWN_ATTRIBUTES, MONTH
from catalogflow.functions.months import month_before, get_month_headers
from catalogflow.functions.numbers import printed_or_typed_change
from catalogflow.operators.ordering import fill_ids
from catalogflow.sources.catalogue_files import stamped_month
from catalogflow.sources.csv_tables import (
    INTEGER,
    NUMBER,
    Field,
    Header,
    FieldType,
    scan_csv,
)
from catalogflow.sources.inputs import SCHEMAS

log = logging.getLogger(__name__)

RANKING_HEADINGS = {
    KEY_HEADER: "dbms",
    "Database Model": "database_model",
    "DBMS_insitelink": "dbms_insitelink",
    "Multi_model_info": "multi_model_info",
}
# Target columns for the Rank_ and Score_ headings, keyed by how many months their suffix precedes the snapshot month.
COLUMNS_BY_MONTH_OFFSET = {
    0: ("overall_rank", "score"),
    1: ("rank_last_month", "score_change_month"),
    12: ("rank_last_year", "score_change_year"),
}
INFO_HEADINGS = dict(zip(KNOWN_ATTRIBUTES, ["system_name", *ATTRIBUTE_COLUMNS]))

_CHANGE = FieldType(printed_or_typed_change, NUMBER.fault, f"±0|{NUMBER.plain}")


def rankings_from_csv(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    default_month: str | None = None,
) -> DataFrame:
    """Load ranking_rows from CSV.

    A file's month is the last yyyyMM in its path, falling back to the latest month in its header, then `default_month`.
    """

    def get_fields_for_month(month: str) -> dict[str, Field]:
        fields = {name: Field(name, INTEGER) for name in ("row_id", "ranking_id")}
        for month_offset, (rank_col, score_col) in COLUMNS_BY_MONTH_OFFSET.items():
            headings = get_month_headers(month_before(month, month_offset))
            fields[headings["overall_rank"]] = Field(rank_col, INTEGER)
            fields[headings["score"]] = Field(
                score_col, _CHANGE if month_offset else NUMBER
            )
        return fields | {
            heading: Field(name) for heading, name in RANKING_HEADINGS.items()
        }

    # Sites with a single ranking list omit ranking_id, so default it to 0.
    return _read_history(
        spark,
        path,
        "ranking_rows",
        get_fields_for_month,
        quarantine_path,
        default_month,
    ).fillna(0, "ranking_id")


def info_from_csv(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    default_month: str | None = None,
) -> DataFrame:
    """Load info_records from CSV. A file's month is the last yyyyMM in its path, falling back to `default_month`."""
    fields = {"record_id": Field("record_id", INTEGER)} | {
        heading: Field(name) for heading, name in INFO_HEADINGS.items()
    }
    return _read_history(
        spark, path, "info_records", lambda _: fields, quarantine_path, default_month
    )


def _read_history(
    spark: SparkSession,
    path: str,
    table_name: str,
    get_fields_for_month: Callable[[str], dict[str, Field]],
    quarantine_path: str | None,
    default_month: str | None,
) -> DataFrame:
    def resolve_month(header: Header) -> str:
        if month := header.month or stamped_month(header) or default_month:
            return month
        raise ValueError(f"a file under {path} names no month, as yyyyMM, in its path")

    def resolve_fields(header: Header) -> list[Field | None]:
        known_fields = get_fields_for_month(resolve_month(header))
        headings = [heading.strip() for heading in header.headings]
        if unknown_headings := [
            heading for heading in headings if heading not in known_fields
        ]:
            log.warning(
                "%s has no column for the headings %s of %s",
                table_name,
                unknown_headings,
                resolve_month(header),
            )
        return list(map(known_fields.get, headings))

    table = scan_csv(spark, path).table(resolve_fields)
    schema = DataType.fromDDL(SCHEMAS[table_name])
    months = list(map(resolve_month, table.headers))
    month_starts = F.array(
        *(F.to_timestamp(F.lit(f"{month} UTC"), "yyyyMM VV") for month in months)
    )
    derived_cols = {
        MONTH: table.per_header(months, "string"),
        "crawled_at": F.get(month_starts, "header_no"),
    }
    output_cols = (
        derived_cols.get(field.name, table.value(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    )
    records_df = table.sound_records(quarantine_path).select(
        *output_cols, "file", "record_no"
    )
    return fill_ids(records_df, schema.names[0], [MONTH, "file", "record_no"]).select(
        schema.names
    )
