"""Partitioning of an ordered corpus into contiguous shards, minimizing the size of the largest shard.

A distributed prefix sum gives each row a global byte offset, and shards may end only at group boundaries. A binary
search finds the minimum capacity at which greedy packing fits in the requested number of shards. The search inspects
offsets only near the split points, so it fetches a few hundred per shard and refinement level, regardless of the
number of groups. All row-level processing uses built-in Spark functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.text import constant
from catalogflow.workspace import materialize, materialize_result

# Storage overhead per document in bytes, on top of its text.
RECORD_OVERHEAD = 16
# Maximum number of subranges that a range of groups is split into per refinement.
FAN_OUT = 256


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    carry: Sequence[Column | str] = ("doc_id",),
    *,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return each row's `carry` columns with its size, zero-based shard and consecutive zero-based slot in that shard.

    Rows are ordered by `group`, then doc_id, and groups are never split, regardless of size. By default, identical
    texts form a group and groups are ordered by text hash, which randomizes the corpus order; a row's size is its
    UTF-8 byte length plus 16. Among the splits that achieve the minimum capacity, those closest to an even split are
    chosen. A shard is empty only if there are fewer groups than shards.

    Null text is treated as empty, null group keys form one group, and a size that is null or below 1 counts as 1.
    Duplicate rows and rows with a null doc_id each get their own slot. `carry` columns named size, shard or slot are
    overwritten, and columns not in `carry` are dropped. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD if size is None else size
    records = docs.select(
        F.struct((F.xxhash64(text) if group is None else group).alias("value")).alias(
            "group"
        ),
        "doc_id",
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.struct(*carry).alias("carried"),
    )
    offsets_df = materialize_result(
        docs.sparkSession, lambda: _with_byte_offsets(records)
    )
    start_rows = constant(_find_shard_start_rows(offsets_df, n_shards), "array<bigint>")
    steps = constant(
        [1 << bit for bit in reversed(range(n_shards.bit_length()))], "array<int>"
    )

    def binary_search_step(shard: Column, step: Column) -> Column:
        return F.when(
            F.get(start_rows, shard + step) <= F.col("row_no"), shard + step
        ).otherwise(shard)

    shard = F.aggregate(steps, F.lit(0), binary_search_step)
    output_row = (
        F.col("carried")
        .withField("size", F.col("size"))
        .withField("shard", F.col("shard"))
    )
    output_row = output_row.withField(
        "slot", F.col("row_no") - F.get(start_rows, "shard")
    )
    return (
        offsets_df.withColumn("shard", shard)
        .select(output_row.alias("placed"))
        .select("placed.*")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write `assign_shards` output to the new directory `path`, partitioned by shard with files in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_byte_offsets(records: DataFrame) -> DataFrame:
    """Add zero-based row numbers, group numbers and byte offsets. A large group can span many range partitions."""
    sort_cols = ["group", "doc_id", "size"]
    # Materialize a unique id so that duplicate rows can be spread across partitions deterministically.
    with_ids = materialize(records.withColumn("copy", F.monotonically_increasing_id()))
    partitioned = materialize(
        with_ids.repartitionByRange(*sort_cols, "copy").withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_stats = partitioned.groupBy("slice").agg(
        F.count("*"),
        F.sum("size"),
        F.count_distinct("group"),
        F.min("group"),
        F.max("group"),
    )
    base_offsets = {}
    row_offset = 0
    byte_offset = 0
    group_offset = 0
    prev_group = None
    for partition_id, n_rows, n_bytes, n_groups, first, last in sorted(
        partition_stats.collect()
    ):  # One row per shuffle partition.
        continues_group = first == prev_group
        base_offsets[partition_id] = {
            "rows": row_offset,
            "bytes": byte_offset,
            "groups": group_offset,
            "continues": continues_group,
        }
        row_offset = row_offset + n_rows
        byte_offset = byte_offset + n_bytes
        group_offset = group_offset + n_groups - continues_group
        prev_group = last
    by_partition = [
        base_offsets.get(partition_id)
        for partition_id in range(max(base_offsets, default=0) + 1)
    ]
    base = F.get(
        constant(
            by_partition,
            "array<struct<rows:long,bytes:long,groups:long,continues:boolean>>",
        ),
        "slice",
    )

    window = Window.partitionBy("slice").orderBy(*sort_cols, "copy")
    is_group_start = F.coalesce(
        F.lag("group").over(window) != F.col("group"), ~base["continues"]
    )
    return partitioned.withColumn("opens_group", is_group_start).select(
        "carried",
        "size",
        "opens_group",
        (base["rows"] + F.row_number().over(window) - 1).alias("row_no"),
        (base["groups"] + F.count_if("opens_group").over(window) - 1).alias("group_no"),
        (base["bytes"] + F.sum("size").over(window) - F.col("size")).alias("offset"),
    )


class _BoundaryCache:
    """Driver-side cache of the group boundaries fetched so far.

    Lookups in an unfetched range assume that a split can fall at any offset, and record the range in `guessed`. The
    resulting capacity is a lower bound, and is exact once none of its splits rely on that assumption.
    """

    def __init__(self, offsets_df: DataFrame, n_groups: int, n_bytes: int, n_rows: int):
        self._starts = offsets_df.filter("opens_group").select(
            "group_no", "offset", "row_no"
        )
        self.end = n_bytes
        self.offset_of = {0: 0, n_groups: n_bytes}
        self.row_at = {0: 0, n_bytes: n_rows}
        self.guessed: set[tuple[int, int]] = set()
        self._numbers = [0, n_groups]
        self._offsets = [0, n_bytes]

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before and at or after `offset`."""
        offset = min(max(offset, 0), self.end)
        i = bisect_right(self._offsets, offset) - 1
        if self._offsets[i] < offset:
            if self._numbers[i + 1] == self._numbers[i] + 1:
                return self._offsets[i], self._offsets[i + 1]
            self.guessed.add((self._numbers[i], self._numbers[i + 1]))
        return offset, offset

    def fetch(self, group_numbers: Iterable[int]) -> None:
        """Fetch and cache the start offset and row number of each given group."""
        group_no_col = F.explode(
            constant(sorted(group_numbers), "array<bigint>")
        ).alias("group_no")
        requested = F.broadcast(
            self._starts.sparkSession.range(1, numPartitions=1).select(group_no_col)
        )
        for group_no, offset, row_no in self._starts.join(
            requested, "group_no", "left_semi"
        ).collect():
            self.offset_of[group_no], self.row_at[offset] = offset, row_no
        self._numbers, self._offsets = sorted(self.offset_of), sorted(self.row_at)

    def refine(self) -> None:
        """Fetch finer-grained boundaries for every range in `guessed`."""
        group_numbers: set[int] = set()
        for first, last in self.guessed:
            step = 1
            while step * FAN_OUT < last - first:
                step *= FAN_OUT
            group_numbers.update(range(first + step, last, step))
        self.fetch(group_numbers)


def _find_shard_start_rows(offsets_df: DataFrame, n_shards: int) -> list[int]:
    """Return the row number at which each shard starts."""
    n_groups, n_bytes, n_rows = offsets_df.agg(
        F.max("group_no") + 1, F.sum("size"), F.count("*")
    ).first()
    if not n_rows:
        return [0]
    n_shards = min(n_shards, n_groups)
    groups = offsets_df.groupBy("group_no").agg(
        F.min("offset").alias("offset"), F.sum("size").alias("size")
    )
    # Safe to collect: fewer than n_shards groups can exceed the average shard size.
    oversized = dict(
        groups.filter(F.col("size") > n_bytes // n_shards)
        .select("offset", "size")
        .collect()
    )
    boundaries = _BoundaryCache(offsets_df, n_groups, n_bytes, n_rows)
    last_groups = range(n_groups - n_shards + 1, n_groups)
    boundaries.fetch(last_groups)
    max_offsets = [boundaries.offset_of[group_no] for group_no in last_groups]
    while True:
        capacity = bisect_left(
            range(n_bytes),
            True,
            key=lambda limit: _greedy_fits(boundaries, n_shards, limit),
        )
        boundaries.guessed.clear()
        splits = _find_balanced_splits(boundaries, capacity, max_offsets, oversized)
        if not boundaries.guessed:
            return [boundaries.row_at[offset] for offset in splits]
        boundaries.refine()


def _greedy_fits(boundaries: _BoundaryCache, n_shards: int, capacity: int) -> bool:
    """Return whether greedy packing fits all groups into `n_shards` shards of the given capacity."""
    offset = 0
    for _ in range(n_shards):
        offset = boundaries.around(offset + capacity)[0]
    return offset == boundaries.end


def _find_balanced_splits(
    boundaries: _BoundaryCache,
    capacity: int,
    max_offsets: list[int],
    oversized: dict[int, int],
) -> list[int]:
    """Return the shard start offsets, capped by `max_offsets` so that every later shard gets at least one group."""
    min_offsets = [boundaries.end]
    for _ in max_offsets:
        min_offsets.append(boundaries.around(min_offsets[-1] - capacity)[1])
    splits = [0]
    for remaining_shards, max_offset in zip(
        range(len(max_offsets), 0, -1), max_offsets
    ):
        start = splits[-1]
        remaining_oversized = [
            size for offset, size in oversized.items() if offset >= start
        ]
        target = start + (boundaries.end - start - sum(remaining_oversized)) // max(
            remaining_shards + 1 - len(remaining_oversized), 1
        )
        nearest = min(
            boundaries.around(target), key=lambda offset: abs(offset - target)
        )
        min_offset = max(min_offsets[remaining_shards], boundaries.around(start + 1)[1])
        splits.append(
            min(
                max(nearest, min_offset),
                boundaries.around(start + capacity)[0],
                max_offset,
            )
        )
    return splits
