"""Column expressions for whitespace normalization, name-based join keys and comma-separated lists."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def constant(value: Any, data_type: str) -> Column:
    """Build a single typed literal from a list or dict, even an empty one."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_spaces(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, including leading and trailing runs."""
    return F.regexp_replace(text, f"{SPACE}+", " ")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return F.regexp_like(text, F.lit(f"[^{SPACE}]"))


def name_key(name: Column | str) -> Column:
    """Normalize a system name into a case-sensitive join key by collapsing and trimming whitespace. Null if blank."""
    return F.when(has_text(name), F.trim(collapse_spaces(name)))


def list_items(cell: Column | str, *, ignoring: Iterable[str] = ()) -> Column:
    """Split on commas into trimmed, non-empty items, preserving order and duplicates. Null returns an empty array."""
    items = F.regexp_extract_all(
        F.coalesce(cell, F.lit("")), F.lit(f"[^,{SPACE}](?:[^,]*[^,{SPACE}])?"), 0
    )
    for ignored in ignoring:
        items = F.array_remove(items, ignored)
    return items


def list_items_with_blanks(cell: Column | str) -> Column:
    """Split like `list_items`, but preserve empty items as ''."""
    return F.coalesce(F.transform(F.split(cell, ","), trim), F.array())


def join_list_items(items: Column | str) -> Column:
    """Join items into a comma-separated string, or return null if there are none."""
    return empty_to_null(F.array_join(items, ","))
