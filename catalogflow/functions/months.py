"""Helpers for 'yyyyMM' month strings and English month labels such as 'Jun-2026'.

The first group of functions operates on Python values such as job settings, the second on Spark columns.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Columns whose header in pages and files is this prefix followed by the month label.
MONTH_HEADER_PREFIXES = {"score": "Score_", "overall_rank": "Rank_"}


def month_to_ordinal(month: str) -> int:
    """Return the number of months since the start of year 0. Raise ValueError unless `month` is a valid 'yyyyMM'."""
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month must be written as yyyyMM, not {month!r}")
    return int(month[:4]) * 12 + int(month[4:]) - 1


def add_months(month: str, steps: int = 1) -> str:
    """Add `steps` months to a month."""
    year, index = divmod(month_to_ordinal(month) + steps, 12)
    return f"{year:04d}{index + 1:02d}"


def month_before(month: str, steps: int = 1) -> str:
    """Subtract `steps` months from a month."""
    return add_months(month, -steps)


def format_month_label(month: str) -> str:
    """Format a month as a locale-independent label, e.g. '202606' as 'Jun-2026'."""
    return f"{MONTH_NAMES[month_to_ordinal(month) % 12]}-{month[:4]}"


def get_month_headers(month: str) -> dict[str, str]:
    """Return the file headers of the score and overall_rank columns for a month."""
    return {
        name: prefix + format_month_label(month)
        for name, prefix in MONTH_HEADER_PREFIXES.items()
    }


def parse_month_header(header: str) -> tuple[str, str] | None:
    """Parse a header from `get_month_headers` into (column name, month). Return None for any other header."""
    for name, prefix in MONTH_HEADER_PREFIXES.items():
        if match := re.fullmatch(
            rf"{prefix}({'|'.join(MONTH_NAMES)})-([0-9]{{4}})", header.strip()
        ):
            return name, f"{match[2]}{MONTH_NAMES.index(match[1]) + 1:02d}"
    return None


def month_to_index(month: Column | str) -> Column:
    """Column version of `month_to_ordinal`. Consecutive months differ by one, including across year boundaries."""
    return (
        F.substring(month, 1, 4).cast("int") * 12
        + F.substring(month, 5, 2).cast("int")
        - 1
    )


def index_to_month(index: Column) -> Column:
    """Convert a month index to 'yyyyMM'. Inverse of `month_to_index`."""
    return F.lpad((F.floor(index / 12) * 100 + index % 12 + 1).cast("string"), 6, "0")


def shift_month(month: Column | str, steps: int) -> Column:
    """Add `steps` months to a month column. Negative values shift backwards."""
    return index_to_month(month_to_index(month) + steps)


def format_month(
    text: Column | str, output_format: str, *, given_as: str = "yyyyMM", steps: int = 0
) -> Column:
    """Parse a date with the Spark date pattern `given_as`, add `steps` months and format it with `output_format`."""
    return F.date_format(F.add_months(F.to_date(text, given_as), steps), output_format)


def month_stamp(month: Column | str, steps: int = 0) -> Column:
    """Format a month as an 'MMM-yyyy' label, optionally shifted by `steps` months."""
    return format_month(month, "MMM-yyyy", steps=steps)


def parse_stamp(stamp: Column) -> Column:
    """Parse a month label, e.g. 'May-2026' to '202605'. Return null unless the format matches exactly."""
    month_of_year = F.find_in_set(
        F.substring(stamp, 1, 3), F.lit(",".join(MONTH_NAMES))
    )
    is_valid = stamp.rlike(rf"\A(?:{'|'.join(MONTH_NAMES)})-[0-9]{{4}}\z")
    return F.when(
        is_valid,
        F.concat(
            F.substring(stamp, 5, 4), F.lpad(month_of_year.cast("string"), 2, "0")
        ),
    )
