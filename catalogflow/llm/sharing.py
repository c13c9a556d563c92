"""Broadcast and join helpers for bounded-size models and size-checked lookup tables."""

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from catalogflow.operators.balance import skew_join
from catalogflow.workspace import materialize

# Broadcast threshold for a table, in numeric values (16 MB).
BROADCAST_NUMBERS = 2_000_000
# Maximum Bloom filter size in indexed 64-bit words (also 16 MB). Each key sets FILTER_BITS bits in one word.
FILTER_WORDS = 1_000_000
FILTER_BITS = 3
# Above this load factor, the filter's false positive rate would be about 50%.
MAX_KEYS_PER_WORD = 32
# Target maximum number of narrow numeric rows per shuffle partition (about 40 MB).
PARTITION_ROWS = 2_000_000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


class WorkerCachedObject[T]:
    """A bounded-size broadcast object that each Python worker unpickles once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._slot = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> T:
        """The process-local copy, unpickled on first access."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize narrow numeric rows as one file per core, avoiding a tiny file per shuffle partition."""
    return materialize(
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )


@contextmanager
def partitions_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count if it is too low for `n_rows` narrow rows."""
    original = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_CONF, max(int(original), -(-n_rows // PARTITION_ROWS))
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original)


def materialize_and_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize a narrow lookup table and join it to `rows` with `join_lookup`."""
    return join_lookup(rows, materialize_narrow(table), keys, how)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table that is cheap to count to `rows`, which may be wide and may have hot keys.

    A small numeric table is broadcast to avoid shuffling the text. Otherwise a skew join shuffles both sides and
    splits their hot keys. Both strategies return the same result.
    """
    if _is_broadcastable(table, table.count()):
        return rows.join(F.broadcast(table), list(keys), how)
    return skew_join(rows, table, keys, how)


def join_sparse_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup` on an integer key, optimized for wide rows that are mostly unmatched.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that pass it
    are shuffled. The result is the same. A left join scans `rows` a second time for the rows that do not pass.
    """
    n_keys = table.count()
    if _is_broadcastable(table, n_keys):
        return rows.join(F.broadcast(table), key, how)
    if n_keys > FILTER_WORDS * MAX_KEYS_PER_WORD:
        return skew_join(rows, table, [key], how)
    candidates, unmatched = split_by_bloom_filter(rows, table, key)
    joined = skew_join(candidates, table, [key], how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible key matches in `table` and definite non-matches."""
    key_hash = F.xxhash64(F.col(key).cast("long"))
    word_index = F.pmod(F.shiftright(key_hash, 6 * FILTER_BITS), F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(FILTER_BITS)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom = materialize_narrow(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    joined = rows.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.filter(might_match).drop(*bloom.columns), joined.filter(
        ~might_match
    ).drop(*bloom.columns)


def _is_broadcastable(table: DataFrame, n_rows: int) -> bool:
    all_numeric = all(
        isinstance(field.dataType, NumericType | BooleanType) for field in table.schema
    )
    return all_numeric and n_rows * len(table.columns) <= BROADCAST_NUMBERS
