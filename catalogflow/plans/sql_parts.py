"""DuckDB SQL fragments shared by the jobs' reference queries, written for readability rather than scalability."""

from collections.abc import Iterable

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def name_key(expr: str) -> str:
    """Return SQL that normalizes a name by collapsing and trimming whitespace. Blank names become null."""
    return f"nullif(trim(regexp_replace({expr}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' '), '')"


def items(expr: str) -> str:
    """Return SQL that splits a comma-separated string into a list of trimmed, non-empty items."""
    trimmed = f"list_transform(string_split(coalesce({expr}, ''), ','), lambda piece: {trim('piece')})"
    return f"list_filter({trimmed}, lambda piece: piece <> '')"


def month_index(month: str = "snapshot_month") -> str:
    """Return SQL that converts a YYYYMM month to a sequential month index."""
    return f"({month}::INT // 100 * 12 + {month}::INT % 100)"


def shift(month: str, offset: int) -> str:
    """Return SQL that adds `offset` months to a YYYYMM month."""
    return f"strftime(strptime({month}, '%Y%m') + INTERVAL ({offset}) MONTH, '%Y%m')"


def fused(new: str, old: str, separator: str) -> str:
    """Return SQL that concatenates two differing non-null values with `separator`, and otherwise coalesces them."""
    return f"CASE WHEN {new} <> {old} THEN {new} || '{separator}' || {old} ELSE coalesce({new}, {old}) END"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every '@', and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def with_name_key(table: str, name_col: str = "dbms") -> str:
    """Return a subquery that normalizes `name_col` and drops rows where it is null or blank."""
    return f"(SELECT * REPLACE ({name_key(name_col)} AS {name_col}) FROM {table} WHERE {name_key(name_col)} IS NOT NULL)"


def latest_per_key(table: str, keys: str, *order: str) -> str:
    """Return a subquery that deduplicates on `keys`, keeping the latest row by `order`."""
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {expand_template('@ DESC', order)})"
    return f"(SELECT * FROM {table} QUALIFY {row_number} = 1)"


def code(expr: str, yes_value: str, no_value: str) -> str:
    """Return SQL that lowercases a string, then maps `yes_value` to 'Y' and `no_value` to 'N'."""
    return f"CASE lower({expr}) WHEN '{yes_value}' THEN 'Y' WHEN '{no_value}' THEN 'N' ELSE lower({expr}) END"


RANKED = latest_per_key(with_name_key("ranking_rows"), "snapshot_month, dbms", "row_id")
RANKED_PER_LIST = latest_per_key(
    with_name_key("ranking_rows"), "snapshot_month, ranking_id, dbms", "row_id"
)
LABELLED = latest_per_key(
    with_name_key("labelled_catalogue"), "snapshot_month, dbms", "entry_id"
)
CURRENT_LABELS = latest_per_key(
    with_name_key("labelled_catalogue"), "dbms", "snapshot_month", "entry_id"
)
LEGACY = latest_per_key(
    with_name_key("legacy_catalogue", "system_name"), "system_name", "legacy_id"
)
SYSTEM_INFO = latest_per_key("info_records", "snapshot_month, system_name", "record_id")

FETCH_VERDICT = """CASE WHEN http_status IS NULL THEN 'no_response'
    WHEN http_status = 202 OR contains(lower(html), 'challenge.js') THEN 'challenge'
    WHEN http_status <> 200 THEN 'bad_status'
    WHEN html IS NULL OR length(html) <= 1000 THEN 'too_short'
    ELSE 'usable' END"""

RECALCULATED = rf"""
    CASE WHEN regexp_full_match(initial_release, '[0-9]+\.?[0-9]*|\.[0-9]+')
         THEN TRY_CAST('0' || split_part(initial_release, '.', 1) AS BIGINT) END AS initial_release_recalc,
    regexp_extract_all(current_release, '[0-9]{{4}}')[-1]::BIGINT AS current_release_recalc,
    {code("license", "open source", "commercial")} AS license_recalc,
    {code("cloud_based_only", "yes", "no")} AS cloud_based_only_recalc"""
