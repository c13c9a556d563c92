"""Merge a new table with an old one using per-column rules, with one join per key however many columns are reused."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from catalogflow.columns import FLAG_PREFIX, column
from catalogflow.functions.numbers import to_plain_text
from catalogflow.functions.text import list_items, trim
from catalogflow.operators.balance import KeyCounts, lookup_join
from catalogflow.operators.classify import model_flag
from catalogflow.operators.flags import Flags, alias_flag_column
from catalogflow.operators.keyed import latest_per_key, require_unique
from catalogflow.operators.recalc import to_integer
from catalogflow.operators.rules import Rule, as_rule

log = logging.getLogger(__name__)

# Type aliases that rules may use in addition to Spark's type names. Any name starting with 'int' maps to bigint.
_TYPE_NAMES = {
    "str": "string",
    "object": "string",
    "float": "double",
    "float64": "double",
    "bool": "boolean",
}


def merge_tables(
    new: DataFrame,
    old: DataFrame,
    rules: Mapping[str, Rule | str],
    *,
    old_order: str,
    carry: Sequence[str] = (),
    taxonomy: DataFrame | None = None,
    add_flags: bool = True,
    match_key: Callable[[Column], Column] = trim,
    match_nulls: bool = True,
    key_counts: Mapping[str, KeyCounts] | None = None,
) -> DataFrame:
    """Return one merged row per new row: the `carry` columns passed through unchanged, then one column per rule.

    Join keys are normalized with `match_key`, and old rows are deduplicated by key, keeping the last by `old_order`.
    With a taxonomy and `add_flags` enabled, flags for all its labels are derived from the merged multi_model_info and
    appended in sparse form (see `Flags`). A label with its own rule keeps that rule's column when the flags are
    widened. `key_counts` supplies precomputed counts per key column to avoid counting the keys of `new`.
    """
    rules = {name: as_rule(name, rule) for name, rule in rules.items()}
    merged = new.select(
        *carry,
        *(value.alias(name) for name, value in _new_values(new, old, rules).items()),
    )
    for key in dict.fromkeys(rule.reuse_on for rule in rules.values() if rule.reuse_on):
        counts = (key_counts or {}).get(key)
        merged = _fill_from_old(
            merged, old, rules, key, old_order, match_key, match_nulls, counts
        )
    merged = _convert_types(merged, rules)
    for name, rule in rules.items():
        if rule.primary_key:
            require_unique(merged, [_target_column(name, rule)])
    flags = None if taxonomy is None else Flags(taxonomy)
    merged = _with_rule_flags(merged, rules, flags)
    return (
        flags.mark(merged, list_items("multi_model_info"))
        if flags and add_flags
        else merged
    )


def _target_column(name: str, rule: Rule) -> str:
    """Return the name of the output column that the rule writes to."""
    return rule.rename or (rule.source if rule.adopt_name else name)


def _new_values(
    new: DataFrame, old: DataFrame, rules: dict[str, Rule]
) -> dict[str, Column]:
    """Map each output column to its expression on the new table. Builds run first so updates can override them."""
    old_types = dict(old.dtypes)
    values = {
        rule.rename or name: F.lit(None).cast(old_types.get(name, "string"))
        for name, rule in rules.items()
    }
    if len(values) < len(rules):
        raise ValueError("two rules give their columns the same name")
    for name, rule in rules.items():
        if rule.phase == "build":
            if rule.source not in new.columns:
                raise ValueError(
                    f"column {name!r} is to be built from {rule.source!r}, which the new table lacks"
                )
            values[_target_column(name, rule)] = column(rule.source)
    for name, rule in rules.items():
        source = rule.source or name
        if (rule.take_new or rule.reuse_on) and source in new.columns:
            values[_target_column(name, rule)] = column(source)
        elif rule.take_new:
            log.warning(
                "the new table has no column %r, so %r gets no new values", source, name
            )
    return values


def _fill_from_old(
    merged: DataFrame,
    old: DataFrame,
    rules: dict[str, Rule],
    key: str,
    old_order: str,
    match_key: Callable[[Column], Column],
    match_nulls: bool,
    counts: KeyCounts | None,
) -> DataFrame:
    if key not in merged.columns:
        raise ValueError(
            f"old values are to be reused on {key!r}, which is not a column of the result"
        )
    old_key = next((name for name, rule in rules.items() if rule.rename == key), key)
    reused = {
        name: _target_column(name, rule)
        for name, rule in rules.items()
        if rule.reuse_on == key
    }
    if missing := [name for name in (old_key, *reused) if name not in old.columns]:
        raise ValueError(
            f"cannot reuse old values: the old table has no column {', '.join(missing)}"
        )

    old_aliases = {name: f"_old_{index}" for index, name in enumerate(reused)}
    keyed_old = old.withColumn("_key", match_key(column(old_key)))
    lookup = latest_per_key(
        keyed_old, ["_key"], [old_order], list(reused)
    ).withColumnsRenamed(old_aliases)
    keyed_merged = merged.withColumn("_key", match_key(column(key)))
    joined = lookup_join(
        keyed_merged, lookup, ["_key"], match_nulls=match_nulls, left_keys=counts
    )
    filled = {
        target: _coalesce_columns(joined, target, old_aliases[name])
        for name, target in reused.items()
    }
    return joined.withColumns(filled).drop("_key", *old_aliases.values())


def _coalesce_columns(df: DataFrame, *names: str) -> Column:
    """Coalesce columns, falling back to strings for mixed types since manually entered values may not be numeric."""
    types = [df.schema[name].dataType for name in names]
    if len(set(types)) == 1 or all(
        isinstance(data_type, NumericType) for data_type in types
    ):
        return F.coalesce(*map(column, names))
    return F.coalesce(
        *(
            to_plain_text(column(name), data_type)
            for name, data_type in zip(names, types)
        )
    )


def _convert_types(merged: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    target_types = {
        _target_column(name, rule): rule.dtype.lower()
        for name, rule in rules.items()
        if rule.dtype
    }
    converted = {
        name: (
            to_integer(column(name), merged.schema[name].dataType, name, strict=True)
            if type_name.startswith("int") or type_name in ("bigint", "long")
            else column(name).cast(_TYPE_NAMES.get(type_name, type_name))
        )
        for name, type_name in target_types.items()
    }
    return merged.withColumns(converted)


def _with_rule_flags(
    merged: DataFrame, rules: dict[str, Rule], flags: Flags | None
) -> DataFrame:
    """Compute the flags requested by rules, and tag each rule's column with its taxonomy label, if any."""
    names = [
        name
        for name, rule in rules.items()
        if rule.phase == "recalc" or name.startswith(FLAG_PREFIX)
    ]
    categories = flags.named(names) if flags and names else {}
    if unknown := [
        name
        for name, rule in rules.items()
        if rule.phase == "recalc" and name not in categories
    ]:
        raise ValueError(
            f"cannot make a flag for {', '.join(unknown)}: the taxonomy has no such label"
        )
    flag_columns = {}
    for name, category in categories.items():
        rule, target = rules[name], _target_column(name, rules[name])
        flag = (
            model_flag(list_items(column(rule.source)), category)
            if rule.phase == "recalc"
            else column(target)
        )
        flag_columns[target] = alias_flag_column(flag, target, category.label)
    return (
        merged.select(
            *(flag_columns.get(name, column(name)) for name in merged.columns)
        )
        if flag_columns
        else merged
    )
