"""Read and write spreadsheet-compatible CSV files, preserving text exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from catalogflow.columns import column, make_names_unique
from catalogflow.functions.numbers import to_plain_text
from catalogflow.sources.csv_tables import (
    DIALECT,
    INTEGER,
    NUMBER,
    Field,
    Header,
    FieldType,
    scan_csv,
)
from catalogflow.sources.manifests import replace_output

# Keep each file small enough to open in a spreadsheet.
LINES_PER_FILE = 50_000


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    headings: Mapping[str, str] | None = None,
    made_from: str | None = None,
) -> str:
    """Write `columns` (default: all) as CSV, replacing any previous export, and return the output directory.

    `headings` overrides column names in the header and may contain any text, including duplicates. Rows are
    range-partitioned, so reading the files in name order yields rows sorted by `order`.
    """
    string_cols = [
        to_plain_text(column(name), rows.schema[name].dataType).alias(
            (headings or {}).get(name, name)
        )
        for name in columns or rows.columns
    ]
    writer = (
        rows.orderBy(*order)
        .select(*string_cols)
        .write.options(**DIALECT, header=True, maxRecordsPerFile=LINES_PER_FILE)
    )
    return replace_output(rows.sparkSession, path, writer.csv, made_from)


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    types: Mapping[str, str] | None = None,
    separator: str = ",",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a CSV file, directory or export using its own headers. Columns are strings unless listed in `types`.

    Types are never inferred: '07' and '2004.0' are preserved as strings, or parse to 7 and 2004 as integers. Empty
    fields and missing columns are null. Malformed records, and cells that fail type conversion and are read as null,
    are written to `quarantine_path`. If no path is given, they raise an error.
    """
    field_types = {
        name: _field_type_for(type_name) for name, type_name in (types or {}).items()
    }

    def resolve_fields(header: Header) -> list[Field]:
        return [
            Field(name, field_types.get(name))
            for name in make_names_unique(header.headings)
        ]

    table = scan_csv(spark, path, separator).table(resolve_fields)
    output_cols = (
        table.value(name).alias(alias)
        for name, alias in zip(table.fields, make_names_unique(table.fields))
    )
    return table.sound_records(quarantine_path).select(*output_cols)


def _field_type_for(type_name: str) -> FieldType:
    data_type = DataType.fromDDL(type_name)
    for types, (convert, error_code, _) in (
        (IntegralType, INTEGER),
        (DoubleType | FloatType, NUMBER),
    ):
        if isinstance(data_type, types):
            return FieldType(lambda text: convert(text).try_cast(data_type), error_code)
    return FieldType(
        lambda text: text.try_cast(data_type), f"not_a_{data_type.typeName()}"
    )
