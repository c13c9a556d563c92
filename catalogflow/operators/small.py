"""Collect values needed to build a plan, such as months and labels.

This is the only data collected to the driver, and its size is always checked.
"""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from catalogflow.columns import MONTH

# Upper bound on the number of distinct yyyyMM values.
MAX_CALENDAR_MONTHS = 10_000 * 12


class TooManyValuesError(ValueError):
    """Raised when values that each become a column or a directory exceed their cardinality limit."""


def column_limit(spark: SparkSession) -> int:
    """Return the maximum number of values that may become columns, configured through Spark's pivot limit."""
    return int(spark.conf.get("spark.sql.pivotMaxValues"))


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows in no guaranteed order. Return None, never a partial result, if they exceed `max_rows`."""
    # For file sources, sorting before the limit takes one Spark job instead of several. Local data takes none.
    rows = (
        (df.orderBy(*df.columns) if df.inputFiles() else df)
        .limit(max_rows + 1)
        .collect()
    )
    return rows if len(rows) <= max_rows else None


def localize_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a local copy of `df` that can be read without a Spark job, or `df` itself if it exceeds `max_rows`."""
    rows = collect_if_small(df, max_rows)
    return df if rows is None else create_local_df(df.sparkSession, rows, df.schema)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows sorted by the first column. Raise TooManyValuesError if there are more than `max_rows`."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise TooManyValuesError(f"found more than {max_rows} {description}")
    return sorted(rows, key=lambda row: row[0])


def distinct_months(df: DataFrame) -> list[str]:
    """Return the distinct months in ascending order."""
    return [
        row[0]
        for row in collect_bounded(
            df.select(MONTH).distinct(), MAX_CALENDAR_MONTHS, "months"
        )
    ]


def max_month(df: DataFrame) -> str | None:
    """Return the latest month, or None for an empty table. As a literal, it lets later scans prune other months."""
    return df.agg(F.max(MONTH)).first()[0]


def min_month(df: DataFrame) -> str | None:
    """Return the earliest month, or None for an empty table."""
    return df.agg(F.min(MONTH)).first()[0]


def filter_latest_month(df: DataFrame) -> DataFrame:
    """Keep only the rows of the latest month."""
    return df.where(F.col(MONTH) == max_month(df))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame that has size statistics and can be read without a Python worker."""
    struct = (
        DataType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
