"""Skew handling: salted joins for hot keys, and repartitioning of scans with too few partitions.

A small enough right side is broadcast, which makes skew harmless. Otherwise the join keys are counted first, the rows
of each hot key are split into salt buckets, and only the matching rows on the other side are replicated, once per
bucket. Adaptive query execution (AQE) is not sufficient: it splits neither a join input that an aggregate has already
partitioned, nor the right side of a left join.

The salt is a hash of the row's content, so exact duplicates, such as redelivered records, must be dropped first.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from catalogflow.columns import column, order_keys_month_last
from catalogflow.operators.small import create_local_df

# Salt buckets are sized so that this many fill one shuffle partition, subject to a minimum row count.
SALT_BUCKETS_PER_PARTITION = 4
MIN_SALT_BUCKET_ROWS = 100
# Repetitive text can be this many times larger in memory than in Parquet.
MAX_COMPRESSION_RATIO = 25

_SALT_COLUMNS = ["_left_piece", "_right_piece"]
_SALT_COUNT_COLUMNS = ["_left_pieces", "_right_pieces"]


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions. A large scan is not shuffled.

    Pages compress so well that a few megabytes on disk, which Spark reads in a single task, take seconds to process.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's broadcast threshold.

    Spark's estimate is based on compressed file sizes, so the data is measured when compression could matter.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if (
        estimated_bytes > threshold
        or estimated_bytes * MAX_COMPRESSION_RATIO <= threshold
    ):
        return estimated_bytes <= threshold
    string_cols = [
        column(field.name).cast("string")
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + 8 * len(rows.columns)
    return rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= threshold


def with_hash_join_hint(rows: DataFrame) -> DataFrame:
    """Hint a broadcast or shuffle hash join with `rows` as the build side, so that the other side is never sorted.

    The hash table cannot spill, so use this only for a side that has no hot keys and is much smaller than the other.
    """
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("shuffle_hash")


class KeyCounts:
    """Hot key statistics for a DataFrame, computed lazily and cached.

    Counts from a plain scan can be reused in any number of joins on more expensive DataFrames with the same keys.
    Inaccurate counts affect a join's load balance, never its correctness.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = keys

    @cached_property
    def pieces(self) -> dict[tuple, int]:
        """Number of salt buckets for each key larger than one bucket. There are fewer such keys than total buckets."""
        num_buckets = (
            int(self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            * SALT_BUCKETS_PER_PARTITION
        )
        counts = self._rows.groupBy(*map(column, self._keys)).agg(
            F.count("*").alias("_rows")
        )
        total = counts.agg(F.zeroifnull(F.sum("_rows")).alias("_rows"))
        # Fetch the top keys and the total in one query so that they share a shuffle.
        stats = (
            counts.orderBy(F.desc("_rows"))
            .limit(num_buckets)
            .unionByName(total, allowMissingColumns=True)
        )
        *top_keys, (*_, total_rows) = (
            row.values() for row in stats.toArrow().to_pylist()
        )
        bucket_size = max(total_rows / num_buckets, MIN_SALT_BUCKET_ROWS)
        return {
            tuple(key): math.ceil(count / bucket_size)
            for *key, count in top_keys
            if count > bucket_size
        }


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    right_is_unique: bool = False,
    left_keys: KeyCounts | None = None,
) -> DataFrame:
    """Perform a 'left' or 'inner' join on shared key columns that may be skewed on either side.

    The result has the left columns, then the right non-key columns. Pass `left_keys` to avoid counting `left`.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    if fits_broadcast(right):
        return _equi_join(left, F.broadcast(right), keys, how, match_nulls)
    hot_left = (left_keys or KeyCounts(left, keys)).pieces
    hot_right = {} if right_is_unique else KeyCounts(right, keys).pieces
    hot_right = {
        key: num_buckets
        for key, num_buckets in hot_right.items()
        if match_nulls or None not in key
    }
    if not hot_left and not hot_right:
        return _equi_join(left, right, keys, how, match_nulls)

    salt_counts = create_local_df(
        left.sparkSession,
        [
            (*key, hot_left.get(key, 1), hot_right.get(key, 1))
            for key in hot_left.keys() | hot_right.keys()
        ],
        StructType([left.schema[key] for key in keys])
        .add("_left_pieces", "integer")
        .add("_right_pieces", "integer"),
    )
    salted_left = _salt_and_replicate(
        left, keys, salt_counts, own="left", other="right"
    )
    salted_right = _salt_and_replicate(
        right, keys, salt_counts, own="right", other="left"
    ).drop(*_SALT_COUNT_COLUMNS)
    joined = _equi_join(
        salted_left,
        salted_right.withColumn("_matched", F.lit(True)),
        [*keys, *_SALT_COLUMNS],
        how,
        match_nulls,
    )
    if hot_right:
        # A left row is only replicated if its key exists on the right, so unmatched replicas must be dropped.
        joined = joined.filter(F.col("_matched") | (F.col("_right_pieces") == 1))
    return joined.drop(*_SALT_COLUMNS, *_SALT_COUNT_COLUMNS, "_matched")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    left_keys: KeyCounts | None = None,
) -> DataFrame:
    """Run `skew_join` against a lookup table with one row per key, skipping the right-side key count."""
    return skew_join(
        left,
        right,
        keys,
        how,
        match_nulls=match_nulls,
        right_is_unique=True,
        left_keys=left_keys,
    )


def one_to_one_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe inner join of two tables that have unique keys and therefore no skew."""
    return _equi_join(left, right, keys, "inner", match_nulls=True)


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `right`."""
    return lookup_join(rows, right.select(*map(column, keys)).distinct(), keys, "inner")


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `right`."""
    # Spark would push a native anti join below an aggregate in `rows`, where the keys may still be skewed.
    right_keys = (
        right.select(*map(column, keys)).distinct().withColumn("_known", F.lit(True))
    )
    return lookup_join(rows, right_keys, keys).filter("_known IS NULL").drop("_known")


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    aliases = {
        key: f"_right_key_{i}" for i, key in enumerate(order_keys_month_last(keys))
    }
    key_pairs = [(column(key), F.col(alias)) for key, alias in aliases.items()]
    condition = [
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salt_and_replicate(
    rows: DataFrame, keys: Sequence[str], salt_counts: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it for every salt bucket of the other side."""
    with_counts = _equi_join(
        rows, F.broadcast(salt_counts), keys, "left", match_nulls=True
    )
    with_counts = with_counts.withColumns(
        {name: F.coalesce(name, F.lit(1)) for name in _SALT_COUNT_COLUMNS}
    )
    num_buckets = F.col(f"_{own}_pieces")
    own_salt = F.when(num_buckets > 1, F.pmod(_row_hash(rows), num_buckets)).otherwise(
        0
    )
    other_salts = F.explode(F.sequence(F.lit(0), F.col(f"_{other}_pieces") - 1))
    return with_counts.withColumn(f"_{own}_piece", own_salt).withColumn(
        f"_{other}_piece", other_salts
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash the row's content to get a deterministic salt, so that task retries assign rows to the same buckets."""
    return F.hash(
        *(
            part
            for field in rows.schema
            for part in _hashable_parts(column(field.name), field.dataType)
        )
    )


def _hashable_parts(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield the parts of a value that contain no maps, since Spark does not hash maps."""
    if "map<" not in data_type.simpleString():
        yield value
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _hashable_parts(value[field.name], field.dataType)
