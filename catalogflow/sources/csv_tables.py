"""Read manually edited CSV files without misaligning columns.

Columns are mapped by each file's own header. A record that cannot be split into fields reliably is quarantined whole,
and a cell that fails type conversion is read as null. Both are reported without failing the job.
"""

import csv
import io
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.functions.csv_text import count_fields, has_unclosed_quote
from catalogflow.functions.numbers import exact_integer, finite_number, zero_or_one
from catalogflow.functions.text import constant, has_text
from catalogflow.operators.balance import lookup_join
from catalogflow.operators.small import collect_bounded, column_limit
from catalogflow.sources.csv_splits import split_records
from catalogflow.sources.fingerprints import FILE_METADATA_COLUMNS, rows_fingerprint
from catalogflow.sources.manifests import current_folders
from catalogflow.sources.quarantine import quarantine
from catalogflow.workspace import materialize, materialize_result

# Unlike Spark's defaults, quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

TOO_MANY_FIELDS = "too_many_fields"
# Spreadsheets omit trailing empty cells, so this is the only record-level error that does not exclude the record.
TOO_FEW_FIELDS = "too_few_fields"

_MONTH_IN_PATH = (
    r".*(?<![0-9A-Za-z])((?:19|20)[0-9]{2}(?:0[1-9]|1[0-2]))(?![0-9A-Za-z])"
)
# Beyond maxColumns fields, Spark's parser throws instead of marking the record as corrupt.
_MAX_EXTRA_FIELDS = 10_000


class BadRecordError(ValueError):
    """Raised when a file contains malformed data that cannot be quarantined."""


class FieldType(NamedTuple):
    """A field's type: a string converter that returns null on failure, and the error code to report in that case.

    Strings matching the `plain` regex are known to be valid, so validation skips converting them.
    """

    convert: Callable[[Column], Column]
    fault: str
    plain: str | None = None

    def fails(self, text: Column) -> Column:
        """Return whether a string is non-blank and fails conversion to this type."""
        is_invalid = self.convert(text).isNull() & has_text(text)
        return (
            is_invalid
            if self.plain is None
            else ~text.rlike(rf"\A(?:{self.plain})\z") & is_invalid
        )


INTEGER = FieldType(exact_integer, "not_an_integer", r"[0-9]{1,18}+\.?")
NUMBER = FieldType(finite_number, "not_a_number", r"[+-]?[0-9]{1,18}+(?:\.[0-9]++)?")
FLAG = FieldType(zero_or_one, "not_a_flag")


class Field(NamedTuple):
    """The target column for a heading. It is a string if `kind` is None. `label` is a flag column's label, if any."""

    name: str
    kind: FieldType | None = None
    label: str | None = None


class Header(NamedTuple):
    """The headings shared by a group of files, and the last yyyyMM in their paths, if any."""

    headings: list[str]
    month: str | None


@dataclass(frozen=True)
class CsvScan:
    """The distinct `headers` and parsed `records` of a set of CSV files.

    Each record has its `file`, a 1-based `record_no`, its file's `header_no` and its `fields`, with empty fields as
    null. Malformed records also have an error code in `fault` and their raw `text`.
    """

    headers: list[Header]
    records: DataFrame

    def table(
        self, resolve_fields: Callable[[Header], Sequence[Field | None]]
    ) -> "CsvTable":
        """Map each header's headings to fields. None skips a column; for duplicate field names, the first is used."""
        return CsvTable(
            self.headers,
            self.records,
            [list(resolve_fields(header)) for header in self.headers],
        )


@dataclass(frozen=True)
class CsvTable:
    """A `CsvScan` with its headings mapped to fields. Its methods build column expressions over `records`."""

    headers: list[Header]
    records: DataFrame
    layouts: list[list[Field | None]]

    @cached_property
    def fields(self) -> dict[str, Field]:
        """The fields of all files, keyed by name in first-seen order."""
        return {
            field.name: field for layout in self.layouts for field in layout if field
        }

    @property
    def is_sound(self) -> Column:
        """Whether a record's fields are guaranteed to align with its header."""
        return F.isnull("fault") | (F.col("fault") == TOO_FEW_FIELDS)

    def per_header(self, values: Sequence[Any], data_type: str) -> Column:
        """Look up each record's entry in `values` by its header index."""
        return F.get(
            constant(values, f"array<{data_type}>"),
            "header_no" if len(values) > 1 else 0,
        )

    def text(self, name: str) -> Column:
        """Return a field's raw string, or null if it is empty or missing from the record's file."""
        return (
            F.get("fields", self._places[name])
            if name in self.fields
            else F.lit(None).cast("string")
        )

    def value(self, name: str) -> Column:
        """Return a field converted to its type, or null if it is blank or invalid."""
        field_type = self.fields[name].kind if name in self.fields else None
        return field_type.convert(self.text(name)) if field_type else self.text(name)

    def headings_where(self, conditions: Mapping[str, Column]) -> Column:
        """Return the headings of fields whose condition is true, in the source file's column order."""
        return F.transform(
            self._places_where(conditions),
            lambda position: F.get(self._headings, position),
        )

    def bad_headings(self) -> Column:
        """Return the headings of non-blank cells that fail type conversion."""
        return self.headings_where(self._is_bad)

    def rejects(self) -> DataFrame:
        """Return file, record_no, heading, text and reason per invalid cell or malformed record (with null heading)."""
        position = F.col("place")
        error_codes = [
            [field and field.kind and field.kind.fault for field in layout]
            for layout in self.layouts
        ]
        invalid_cells_df = self.records.filter(self.is_sound).withColumn(
            "place", F.explode(self._places_where(self._is_bad))
        )
        malformed_df = self.records.dropna(subset="fault").selectExpr(
            "file", "record_no", "text", "fault AS reason"
        )
        return invalid_cells_df.select(
            "file",
            "record_no",
            F.get(self._headings, position).alias("heading"),
            F.get("fields", position).alias("text"),
            F.get(self.per_header(error_codes, "array<string>"), position).alias(
                "reason"
            ),
        ).unionByName(malformed_df, allowMissingColumns=True)

    def sound_records(self, quarantine_path: str | None) -> DataFrame:
        """Write `rejects` to `quarantine_path` and return the usable records.

        If no path is given, raise `BadRecordError` for the first record or cell that would otherwise be lost.
        """
        if quarantine_path is not None:
            quarantine(self.rejects(), quarantine_path)
        elif (
            reject := self.rejects()
            .filter(F.col("reason") != TOO_FEW_FIELDS)
            .orderBy("file", "record_no")
            .first()
        ):
            raise BadRecordError(
                f"{reject.reason} in record {reject.record_no} of {reject.file}: {reject.text[:200]!r}"
            )
        return self.records.filter(self.is_sound)

    @cached_property
    def _headings(self) -> Column:
        return self.per_header(
            [header.headings for header in self.headers], "array<string>"
        )

    @cached_property
    def _places(self) -> dict[str, Column]:
        positions_by_header = [
            {
                field.name: index
                for index, field in reversed(list(enumerate(layout)))
                if field
            }
            for layout in self.layouts
        ]
        return {
            name: self.per_header(
                [positions.get(name) for positions in positions_by_header], "int"
            )
            for name in self.fields
        }

    @cached_property
    def _is_bad(self) -> dict[str, Column]:
        return {
            name: field.kind.fails(self.text(name))
            for name, field in self.fields.items()
            if field.kind
        }

    def _places_where(self, conditions: Mapping[str, Column]) -> Column:
        positions = F.array(
            *(
                F.when(condition, self._places[name])
                for name, condition in conditions.items()
            )
        )
        return F.sort_array(F.array_compact(positions.cast("array<int>")))


def scan_csv(spark: SparkSession, path: str, separator: str = ",") -> CsvScan:
    """Scan a UTF-8 CSV file, all files under a directory, or an export. Large files are split across tasks.

    Malformed records have `fault` set to 'too_many_fields', 'too_few_fields', 'unclosed_quote' or 'not_utf8'.
    """
    headers: list[Header] = []

    def parse_records() -> DataFrame:
        headers_df, records_df = split_records(
            spark, current_folders(spark, path), separator
        )
        layout = F.concat_ws(
            ":", _extract_month("file"), F.make_valid_utf8("text")
        ).alias("layout")
        file_layouts_df = materialize(
            headers_df.select(
                "file", F.when(~F.col("unclosed"), layout).alias("layout")
            )
        )
        distinct_layouts_df = (
            file_layouts_df.groupBy("layout")
            .agg(F.min("file").alias("file"))
            .select("file", "layout")
        )
        layouts = collect_bounded(
            distinct_layouts_df, column_limit(spark), "different headers"
        )
        headers.extend(_read_header(*row, separator) for row in layouts)
        header_no = F.array_position(
            constant([row.layout for row in layouts], "array<string>"), F.col("layout")
        )
        header_lookup_df = file_layouts_df.select(
            "file", (header_no - 1).cast("int").alias("header_no")
        )
        field_counts = [len(header.headings) for header in headers]
        return _split_fields(
            lookup_join(records_df, header_lookup_df, ["file"], "inner"),
            field_counts,
            separator,
        )

    return CsvScan(headers, materialize_result(spark, parse_records))


def csv_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when any `scan_csv` input file is added, removed, modified or changes month."""
    files_df = spark.read.load(
        current_folders(spark, path), "binaryFile", recursiveFileLookup=True
    )
    return rows_fingerprint(
        files_df.select(
            *FILE_METADATA_COLUMNS, _extract_month("_metadata.file_path").alias("month")
        )
    )


def _extract_month(path_col: str) -> Column:
    return F.regexp_extract(
        F.regexp_replace(path_col, "%[0-9A-F]{2}", " "), _MONTH_IN_PATH, 1
    )


def _read_header(file: str, layout: str | None, separator: str) -> Header:
    month, _, text = (layout or "").partition(":")
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=separator))
    if len(rows) != 1:
        raise BadRecordError(
            f"the header of {file} has an unclosed quote, or its lines end in neither LF nor CRLF"
        )
    return Header(rows[0], month or None)


def _split_fields(
    records_df: DataFrame, field_counts: Sequence[int], separator: str
) -> DataFrame:
    """Split records into fields and flag malformed ones.

    Each distinct field count needs its own schema, as Spark's parser marks records with any other count as corrupt.
    """
    text = F.col("text")
    expected_count = F.get(constant(field_counts, "array<int>"), "header_no")
    has_extra_fields = count_fields(text, separator) > expected_count
    is_parsable = (F.octet_length(text) < _MAX_EXTRA_FIELDS) | ~has_extra_fields

    def parse_fields(count: int) -> Column:
        schema = ", ".join(f"field{index} string" for index in range(count + 1))
        options = {
            "sep": separator,
            "columnNameOfCorruptRecord": f"field{count}",
            "maxColumns": count + _MAX_EXTRA_FIELDS,
        }
        return F.when(
            (expected_count == count) & is_parsable,
            F.from_csv(text, schema, DIALECT | options),
        )

    parse_exprs = {
        f"as_{count}": parse_fields(count) for count in set(field_counts) or {1}
    }
    parsed = F.coalesce(
        *(F.when(F.isnotnull(name), F.array(f"{name}.*")) for name in parse_exprs)
    )
    is_corrupt = F.isnull("parsed") | F.get("parsed", expected_count).isNotNull()
    error_code = (
        F.when(~F.is_valid_utf8(text), "not_utf8")
        .when(F.col("unclosed") | has_unclosed_quote(text, separator), "unclosed_quote")
        .when(
            is_corrupt,
            F.when(has_extra_fields, TOO_MANY_FIELDS).otherwise(TOO_FEW_FIELDS),
        )
    )
    validated_df = (
        records_df.withColumns(parse_exprs)
        .withColumn("parsed", parsed)
        .withColumn("fault", error_code)
    )
    malformed_text = F.when(F.isnotnull("fault"), F.make_valid_utf8(text)).alias("text")
    fields = F.slice("parsed", 1, expected_count).alias("fields")
    return validated_df.select(
        "file", "record_no", "header_no", fields, "fault", malformed_text
    )
