"""Parquet tables with exactly-once micro-batch writes."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogflow import files
from catalogflow.operators.keyed import latest_per_key
from catalogflow.operators.small import collect_bounded, create_local_df
from catalogflow.sources.manifests import Manifest, Output, Part
from catalogflow.sources.tables import VersionedTable
from catalogflow.streaming.buckets import BUCKET, Buckets

# Number of folders at the same level in a bucket that triggers compaction.
MERGE_FACTOR = 4
# Number of batches to retain folders replaced by compaction, so in-flight readers can finish.
GRACE_BATCHES = 20
# Size above which a bucket is split. Matches the input size of one task.
BUCKET_BYTES = 128 << 20


def deduplicate_by_max(key: str, order: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `settle` function that keeps the row with the highest `order` value for each key."""
    return lambda rows: latest_per_key(rows, [key], [order], rows.columns)


class AppendTable:
    """An append-only table that stores each micro-batch under its batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.batches = VersionedTable(spark, f"{path}/batches")
        self._no_rows = VersionedTable(spark, f"{path}/schema")

    def create(self, schema: StructType) -> None:
        """Create an empty table so it can be read before the first batch."""
        self._no_rows.publish_once(create_local_df(self.batches.spark, [], schema), 0)

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        versions = self.batches.versions()
        return self.batches.read(versions) if versions else self._no_rows.read()


class BucketedTable:
    """A table hash-bucketed by `keys`, so each batch reads and rewrites only the affected buckets.

    A batch adds one folder to each affected bucket. Tiered compaction merges four folders at one level into one at
    the next. Each row is therefore rewritten once per level, and a bucket has at most three folders per level,
    regardless of the number of batches. Oversized buckets are split without affecting the others, so the amount of
    data a batch reads scales with its key count rather than the table size.

    Pass `settle` to enable upserts. It must reduce any mix of old and new rows to one row per key, regardless of
    input order. It is applied during compaction and when reading buckets with multiple folders (merge-on-read).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        settle: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.output = Output(spark, path)
        self.path = path
        self.keys = keys
        self.settle = settle
        self._replaced: dict[int, list[str]] = {}
        self._folders_of_write: Counter[str] = Counter()

    def create(
        self,
        schema: StructType,
        buckets: int | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        """Create an empty table if it does not exist. Defaults to one bucket per shuffle partition."""
        buckets = buckets or int(
            self.output.spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.output.claim(
            0,
            [],
            schema=schema.toNullable().jsonValue(),
            buckets=buckets,
            bucket_bytes=bucket_bytes,
        )

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the next batch idempotently and return its stored rows. Batch IDs start at 0.

        For upserts, the batch must have one row per key.
        """
        if self.output.has_version(batch_id + 1):
            # A stateful stream only commits state when the batch is computed, so evaluate it even on replay.
            rows.write.format("noop").mode("append").save()
        else:
            self._commit(rows, self.output.manifest(batch_id))
            self._tidy(batch_id - GRACE_BATCHES)
        manifest = self.output.manifest(batch_id + 1)
        return self._scan(manifest.notes["batch"], manifest)

    def read(
        self, *, before_batch: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one before a recent batch. If given, the keys in `near` prune buckets."""
        manifest = self.output.manifest(before_batch)
        parts = manifest.parts
        if near is not None and parts:
            buckets = _buckets_from_manifest(manifest)
            names_df = (
                buckets.place(near, self.keys)
                .select(F.col(BUCKET).cast("string").alias("name"))
                .distinct()
            )
            matching_buckets = {
                row.name for row in collect_bounded(names_df, buckets.count, "buckets")
            }
            parts = [part for part in parts if part.name in matching_buckets]
        n_folders = Counter(part.name for part in parts) if self.settle else Counter()
        df = self._scan(
            [part.folder for part in parts if n_folders[part.name] <= 1], manifest
        )
        folders_to_merge = [part.folder for part in parts if n_folders[part.name] > 1]
        return (
            df.unionByName(self.settle(self._scan(folders_to_merge, manifest)))
            if folders_to_merge
            else df
        )

    def _commit(self, rows: DataFrame, last: Manifest) -> None:
        buckets = _buckets_from_manifest(last)
        new_parts = self._write(rows, buckets)
        bucket_parts: dict[str, list[Part]] = defaultdict(list)
        for part in last.parts:
            bucket_parts[part.name].append(part)
        replaced_parts, target_levels, split_factors = [], {}, {}
        for new_part in new_parts:
            parts = bucket_parts[new_part.name]
            if (
                factor := _compute_split_factor(
                    parts, new_part, last.notes.get("bucket_bytes", BUCKET_BYTES)
                )
            ) > 1:
                split_factors[int(new_part.name)] = factor
                replaced_parts += [*bucket_parts.pop(new_part.name), new_part]
            elif parts_to_compact := _pop_full_levels(parts):
                target_levels[new_part.name] = parts_to_compact[-1].level + 1
                replaced_parts += [*parts_to_compact, new_part]
            else:
                parts.append(new_part)
        buckets = buckets.split(split_factors)
        folders = [part.folder for part in replaced_parts]
        if replaced_parts:
            merged_df = self._scan(folders, last)
            split_level = max(part.level for part in replaced_parts) + 1
            for part in self._write(
                self.settle(merged_df) if self.settle else merged_df, buckets
            ):
                bucket_parts[part.name].append(
                    part._replace(level=target_levels.get(part.name, split_level))
                )
        metadata = {
            **last.notes,
            "batch": [part.folder for part in new_parts],
            "splits": buckets.splits,
        }
        if self.output.claim(
            last.version + 1,
            [part for parts in bucket_parts.values() for part in parts],
            **metadata,
        ):
            self._replaced[last.version] = folders

    def _write(self, rows: DataFrame, buckets: Buckets) -> list[Part]:
        """Write and return one part per non-empty bucket. Spark rebalances skewed buckets across multiple tasks."""
        spark = self.output.spark
        df = buckets.place(rows, self.keys).hint("rebalance", BUCKET)
        write_dir = self.output.write(
            df.sortWithinPartitions(BUCKET, *self.keys)
            .write.partitionBy(BUCKET)
            .parquet
        )
        names = files.list_child_names(spark, self.output.location(write_dir))
        folders = {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{BUCKET}=")
        }
        if folders:
            self._folders_of_write[write_dir] = len(folders)
        else:
            self.output.discard_own([write_dir])
        return [
            Part(
                name,
                path,
                size=files.get_directory_size(spark, self.output.location(path)),
            )
            for name, path in folders.items()
        ]

    def _tidy(self, batch_id: int) -> None:
        """Delete files superseded by the batch if this instance wrote them. Always retain the initial manifest."""
        for folder in self._replaced.pop(batch_id, []):
            write_dir = folder.rpartition("/")[0]
            self._folders_of_write -= Counter([write_dir])
            self.output.discard_own(
                [folder if self._folders_of_write[write_dir] else write_dir]
            )
        self.output.discard_own(versions=[batch_id] if batch_id > 0 else [])

    def _scan(self, folders: Sequence[str], manifest: Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.notes["schema"])
        if not folders:
            return create_local_df(self.output.spark, [], schema)
        return self.output.scan(folders, schema).drop(BUCKET)


def _buckets_from_manifest(manifest: Manifest) -> Buckets:
    return Buckets(manifest.notes["buckets"], manifest.notes.get("splits", []))


def _compute_split_factor(
    parts: Sequence[Part], new_part: Part, bucket_bytes: int
) -> int:
    """Return the number of buckets to split a bucket into when adding `new_part`.

    Splitting cannot separate rows with the same hot key, so a bucket must first reach twice the size of its oldest
    folder, which holds the output of the last split. This limits total split rewrites to twice the data added.
    """
    total_bytes = new_part.size + sum(part.size for part in parts)
    return (
        1
        if parts and total_bytes < 2 * parts[0].size
        else math.ceil(total_bytes / bucket_bytes)
    )


def _pop_full_levels(parts: list[Part]) -> list[Part]:
    """Remove and return the bucket's parts that must be compacted with a new part, lowest level first."""
    parts_to_compact, level = [], 0
    while sum(part.level == level for part in parts) == MERGE_FACTOR - 1:
        parts_to_compact += [parts.pop() for _ in range(MERGE_FACTOR - 1)]
        level += 1
    return parts_to_compact
