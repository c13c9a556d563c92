"""Column expressions for splitting raw CSV text into records and fields, and for checking its quoting.

A field is quoted only if it starts with a quote, so the quote in `5" nail` is a literal character. All quantifiers are
possessive, so matching never backtracks or recurses on long inputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PREFIX = r'"(?:[^"]++|"")*+'
_QUOTED = f'{_QUOTED_PREFIX}"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into raw records, dropping any leading byte order mark and empty lines."""
    content = F.regexp_replace(F.coalesce(text, F.lit("")), r"\A\x{FEFF}", "")
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def csv_fields(record: Column | str) -> Column:
    """Split a record into any number of fields, unquoting them but leaving them otherwise unchanged."""
    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1),
        _unquote,
    )


def format_csv_record(fields: Column | str) -> Column:
    """Format fields as a CSV record with minimal quoting. Nulls become empty fields."""
    return F.array_join(F.transform(fields, _quote), ",", "")


def count_fields(record: Column, separator: str) -> Column:
    """Count the fields in a record, including empty ones."""
    sep_pattern = _escape_separator(separator)
    return F.regexp_count(
        F.concat(record, F.lit(separator)),
        F.lit(f"(?:{_QUOTED})?+[^{sep_pattern}]*+{sep_pattern}"),
    )


def ends_in_quotes(line: Column, separator: str, *, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field, meaning the record continues on the next line."""
    sep_pattern = _escape_separator(separator)
    open_quote_pattern = (
        rf'\A(?:(?:{_QUOTED}|(?!"))[^{sep_pattern}]*+{sep_pattern})*+{_QUOTED_PREFIX}\z'
    )
    normalized_line = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(
        line.contains('"'), normalized_line.rlike(open_quote_pattern)
    ).otherwise(starts_in_quotes)


def has_unclosed_quote(record: Column, separator: str) -> Column:
    """Return whether an unclosed quote spans a separator or line break, up to a later field's opening quote."""
    sep_pattern = _escape_separator(separator)
    field_pattern = rf'(?:{_QUOTED}(?={sep_pattern}|\z)|(?:"(?:[^"\n{sep_pattern}]++|"")*+"|(?!"))[^{sep_pattern}]*+)'
    return record.contains('"') & ~record.rlike(
        rf"\A(?:{field_pattern}{sep_pattern})*+{field_pattern}\z"
    )


def _escape_separator(separator: str) -> str:
    return rf"\x{{{ord(separator):x}}}"


def _quote(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z")
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
