"""Strict number parsing for scraped or manually entered text. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, MapType, StringType

from catalogflow.functions.text import SPACE, empty_to_null

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _extract_group(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of a full match, or null if there is no match or the group is empty."""
    return empty_to_null(F.regexp_extract(text, rf"\A{pattern}\z", 1))


def _to_finite_double(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def whole_part(text: Column | str) -> Column:
    """Extract the integer part of an unsigned decimal, e.g. 2004 from '2004.5' and 0 from '.5'."""
    return _extract_group(
        F.concat(F.lit("0"), text), r"(0(?=\.?[0-9])[0-9]*+)(?:\.[0-9]*+)?"
    ).try_cast("bigint")


def last_year(text: Column | str) -> Column:
    """The last group of four digits, groups being taken from the left: '11.4, July 2018' gives 2018."""
    return F.try_element_at(
        F.regexp_extract_all(text, F.lit("[0-9]{4}"), 0), F.lit(-1)
    ).cast("bigint")


def exact_integer(text: Column | str) -> Column:
    """Parse an integer losslessly: ' 07 ', '7.' and '7.0' return 7, but '7.5' returns null."""
    return _extract_group(
        text, rf"{SPACE}*+([+-]?[0-9]++)(?:\.0*+)?{SPACE}*+"
    ).try_cast("bigint")


def finite_number(text: Column | str) -> Column:
    """Parse a decimal number such as ' 7. ', '-.5' or '1e-2'. Return null if it overflows a double."""
    return _to_finite_double(
        _extract_group(text, f"{SPACE}*+({_NUMBER_PATTERN}){SPACE}*+")
    )


def zero_or_one(text: Column) -> Column:
    """Parse a 0/1 flag with `exact_integer`. A fast path skips the regex for the common values '0' and '1'."""
    number = exact_integer(text)
    return (
        F.when(text == "0", 0)
        .when(text == "1", 1)
        .when(number.isin(0, 1), number.cast("int"))
    )


def printed_rank(text: Column | str) -> Column:
    """Parse a rank in the site's format, e.g. '7.' or '7'."""
    return _extract_group(text, r"([0-9]++)\.?").try_cast("bigint")


def printed_score(text: Column | str) -> Column:
    """Parse a score in the site's format, e.g. '952.17' or '3'."""
    return _to_finite_double(_extract_group(text, r"([0-9]++(?:\.[0-9]++)?)"))


def printed_change(text: Column | str) -> Column:
    """Parse a score change in the site's format, e.g. '+0.36', '-0.01' or '0' with a leading plus-minus sign."""
    return _to_finite_double(
        _extract_group(text, r"(?:±(?![+-]))?([+-]?[0-9]++(?:\.[0-9]++)?)")
    )


def printed_or_typed_change(text: Column | str) -> Column:
    """Parse a score change in any format accepted by `printed_change` or `finite_number`."""
    prefix_pattern = rf"(?:±(?=[0-9]++(?:\.[0-9]++)?\z)|{SPACE}*+)"
    return _to_finite_double(
        _extract_group(text, f"{prefix_pattern}({_NUMBER_PATTERN}){SPACE}*+")
    )


def to_plain_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, avoiding Spark's scientific notation (1.0E7) where possible. Maps become JSON."""
    if isinstance(data_type, StringType):
        return value
    text = F.to_json(value) if isinstance(data_type, MapType) else value.cast("string")
    if not isinstance(data_type, DoubleType | FloatType):
        return text
    fixed_point = F.regexp_replace(
        text.try_cast("decimal(38,18)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    return F.when(text.rlike("E[0-9]"), F.coalesce(fixed_point, text)).otherwise(text)
