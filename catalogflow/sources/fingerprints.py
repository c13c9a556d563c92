"""Fingerprint files and settings to detect whether a stored output is up to date."""

import hashlib
import inspect
import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import astuple, is_dataclass
from functools import cache, partial
from types import CodeType, FunctionType
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metadata used to detect file changes. The directory is excluded so that data can be mounted at a different path.
FILE_METADATA_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


class Source:
    """An input to a stage. `read` returns its DataFrame and `identify` its fingerprint; both are memoized."""

    def __init__(self, read: Callable[[], DataFrame], identify: Callable[[], str]):
        self.read = cache(read)
        self.identify = cache(identify)


def fingerprint(*settings: Any) -> str:
    """Hash plain values, dataclasses, column functions and other fingerprints deterministically across processes."""
    return hashlib.sha256(json.dumps(settings, default=_plain).encode()).hexdigest()[
        :32
    ]


def rows_fingerprint(df: DataFrame) -> str:
    """Hash a DataFrame's contents regardless of row order. Row hashes are summed in Spark to avoid collecting rows."""
    hash_inputs = (
        expr for name in df.columns for expr in (F.isnull(name), F.col(name))
    )
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(38,0)"))
    ).first()
    return fingerprint(row_count, str(hash_sum))


def _plain(setting: Any) -> Any:
    if is_dataclass(setting):
        return astuple(setting)
    if callable(setting):
        return _describe_rule(setting)
    return dict(setting) if isinstance(setting, Mapping) else sorted(setting)


def _describe_rule(rule: Callable[[Column], Column]) -> list:
    """Return a rule's normalized expression and the state of its Python UDFs, which appear in it only by name."""
    # Normalize the parts that vary between runs: UDF stack trace addresses and higher-order function variable IDs.
    expression = re.sub(r"StackTraceElement;@\w+", "", str(rule(F.col("cell"))))
    variable_ids = {}
    normalized = re.sub(
        r"\b[xyz]_\d+\b",
        lambda match: f"x{variable_ids.setdefault(match[0], len(variable_ids))}",
        expression,
    )
    return [
        normalized,
        [_udf_state(udf.func, ()) for udf in _find_udfs(rule, ())] or None,
    ]


def _find_udfs(value: Any, callers: tuple) -> Iterator[Any]:
    """Yield `value` if it is a UDF, otherwise the UDFs it references directly or through helper functions."""
    if inspect.getattr_static(value, "evalType", None) is not None:
        yield value
    elif isinstance(value, partial):
        for part in (value.func, *value.args, *value.keywords.values()):
            yield from _find_udfs(part, callers)
    elif _is_own_function(value, callers):
        for dependency in _referenced_values(value):
            yield from _find_udfs(dependency, (*callers, value))


def _udf_state(value: Any, callers: tuple) -> Any:
    """Describe what a UDF's result depends on: its bytecode and referenced values, recursing into its helpers.

    Functions from other modules are identified by name only. Non-deterministic pickling at worst causes extra reruns.
    """
    if _is_own_function(value, callers):
        return [
            _describe_bytecode(value.__code__),
            _udf_state(_referenced_values(value), (*callers, value)),
        ]
    if inspect.isfunction(value) or inspect.ismodule(value):
        return [getattr(value, "__module__", None), value.__name__]
    if isinstance(value, partial):
        return _udf_state([value.func, value.args, value.keywords], callers)
    if isinstance(value, Broadcast):
        return _udf_state(value.value, callers)
    if isinstance(value, set | frozenset):
        return sorted(json.dumps(_udf_state(item, callers)) for item in value)
    if isinstance(value, list | tuple | dict):
        return [
            _udf_state(item, callers)
            for item in (value.items() if isinstance(value, dict) else value)
        ]
    return hashlib.sha256(cloudpickle.dumps(value)).hexdigest()


def _is_own_function(value: Any, callers: tuple) -> bool:
    """Return whether `value` is a function from the first caller's module that is not already in the call chain."""
    return (
        inspect.isfunction(value)
        and value not in callers
        and value.__module__ == (*callers, value)[0].__module__
    )


def _referenced_values(function: FunctionType) -> list:
    """Return the values of a function's default arguments, closure variables and referenced globals."""

    def collect_names(code: CodeType) -> set[str]:
        return set(code.co_names).union(
            *(
                collect_names(const)
                for const in code.co_consts
                if isinstance(const, CodeType)
            )
        )

    defaults = [
        *(function.__defaults__ or ()),
        *(function.__kwdefaults__ or {}).values(),
    ]
    closure_values = [cell.cell_contents for cell in function.__closure__ or ()]
    global_names = sorted(
        collect_names(function.__code__) & function.__globals__.keys()
    )
    return [
        *defaults,
        *closure_values,
        *(function.__globals__[name] for name in global_names),
    ]


def _describe_bytecode(code: CodeType) -> list:
    def describe_constant(value: Any) -> Any:
        if isinstance(value, CodeType):
            return _describe_bytecode(value)
        return sorted(map(repr, value)) if isinstance(value, frozenset) else repr(value)

    return [
        code.co_code.hex(),
        code.co_names,
        [describe_constant(value) for value in code.co_consts],
    ]
