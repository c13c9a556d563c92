"""Derive clean columns from raw text using built-in or custom rules and lossless integer casts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from catalogflow.columns import column, snake_case
from catalogflow.functions.codes import license_code, yes_no_code
from catalogflow.functions.numbers import (
    exact_integer,
    last_year,
    to_plain_text,
    whole_part,
)
from catalogflow.functions.text import has_text
from catalogflow.operators.joins import existing_columns

# Any Column-to-Column callable, including a pandas UDF.
RecalcRule = Callable[[Column], Column]

BUILT_IN_RULES: Mapping[str, RecalcRule] = {
    "developer_recalc": lambda developer: developer.cast("string"),
    "initial_release_recalc": whole_part,
    "current_release_recalc": last_year,
    "license_recalc": license_code,
    "cloud_based_only_recalc": yes_no_code,
}
RECALCULATED_COLUMNS = (
    "initial_release",
    "current_release",
    "license",
    "cloud_based_only",
)


def recalc_name(name: str) -> str:
    """Return the recalculated column's name for a source column."""
    return snake_case(name) + "_recalc"


def recalculate(
    df: DataFrame,
    columns: Sequence[str] = RECALCULATED_COLUMNS,
    rules: Mapping[str, RecalcRule] | None = None,
) -> DataFrame:
    """Add '<column>_recalc' for each listed column using the rule of that name. Custom rules override built-in ones.

    Missing columns are logged and skipped. Raises ValueError if a column is present but has no rule.
    """
    all_rules = {**BUILT_IN_RULES, **(rules or {})}
    sources = {
        recalc_name(name): name
        for name in existing_columns(df, columns, "table to recalculate")
    }
    if missing_rules := [output for output in sources if output not in all_rules]:
        raise ValueError(f"there is no rule for {', '.join(missing_rules)}")
    return df.withColumns(
        {output: all_rules[output](column(name)) for output, name in sources.items()}
    )


def to_integer(
    value: Column, data_type: DataType, name: str, *, strict: bool
) -> Column:
    """Cast to bigint without truncating. Non-integer values become null or, if `strict`, fail the job."""
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    text = to_plain_text(value, data_type)
    if not strict:
        return exact_integer(text)
    error = F.raise_error(
        F.concat(F.lit(f"column {name} holds a value that is not an integer: "), text)
    )
    return F.coalesce(exact_integer(text), F.when(has_text(text), error))


def cast_integers(
    df: DataFrame, columns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Cast the columns to bigint and list each row's failed casts in bad_columns. Blank values are not failures."""
    converted = {
        name: to_integer(column(name), df.schema[name].dataType, name, strict=strict)
        for name in columns
    }
    failed_casts = [
        F.when(converted[name].isNull() & has_text(column(name)), name)
        for name in columns
    ]
    return df.withColumns(
        {**converted, "bad_columns": F.array_compact(F.array(*failed_casts))}
    )
