"""Manifest-based atomic commits that work on any storage and with concurrent writers.

    <output>/_writes/_write=20260701T120000-5f3a09c1d2e4/part-00000.parquet
    <output>/_manifests/00000002.json

Spark writes to a new, unreferenced directory. A small versioned manifest then lists the directories that make up the
output, and the latest manifest defines its current state. Creating the manifest is the only step visible to readers,
and only one writer can create each version. Data is never moved or modified, so earlier versions stay readable.

Both directories are hidden, so a reader that ignores manifests fails instead of mixing versions.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogflow import files
from catalogflow.columns import MONTH

# Part name used when a single part holds the entire output.
UNPARTITIONED = ""

# Write directories use Hive-style partition names, so any number of them can be read in one scan.
_WRITE = "_write"


class MissingOutputError(RuntimeError):
    """Raised when a requested output does not exist or has not been committed."""


class Part(NamedTuple):
    """A data directory, relative to the output path, with a name such as its month.

    `made_from` is the fingerprint of its inputs and `size` is its size in bytes, if the writer provided them. `level`
    is its compaction level.
    """

    name: str
    folder: str
    made_from: str | None = None
    level: int = 0
    size: int = 0


class Manifest(NamedTuple):
    """One version of an output: its parts and the writer's commit metadata (`notes`)."""

    version: int
    parts: Sequence[Part]
    notes: Mapping[str, Any]


class Output:
    """Manages the write directories and manifests under one output path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._own: set[str] = set()

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.list_child_names(self.spark, f"{self.path}/_manifests")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def has_version(self, version: int) -> bool:
        """Return whether a manifest exists for `version`."""
        return files.exists(self.spark, self.location(_manifest_file(version)))

    def manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for `version`, defaulting to the latest."""
        version = max(self.versions(), default=None) if version is None else version
        if version is None or not self.has_version(version):
            raise MissingOutputError(
                f"{self.path} has no finished version{'' if version is None else f' {version}'}"
            )
        payload = json.loads(
            files.read_text(self.spark, self.location(_manifest_file(version)))
        )
        return Manifest(
            version, [Part(**part) for part in payload["parts"]], payload["notes"]
        )

    def history(self) -> Iterator[Manifest]:
        """Iterate over all manifests, latest first."""
        return map(self.manifest, reversed(self.versions()))

    def parts(self) -> Sequence[Part]:
        """Return the parts of the latest version, or an empty list if nothing has been committed."""
        return next((manifest.parts for manifest in self.history()), [])

    def newest(self, name: str, made_from: str | None = None) -> Part | None:
        """Return the latest part across all versions that matches `name` and, if given, the input fingerprint."""
        parts = (
            part
            for manifest in self.history()
            for part in manifest.parts
            if part.name == name
        )
        return next(
            (part for part in parts if made_from in (None, part.made_from)), None
        )

    def location(self, relative_path: str) -> str:
        """Return the full path of a directory or file within this output."""
        return f"{self.path}/{relative_path}".rstrip("/")

    def scan(
        self, folders: Iterable[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given Parquet directories into one DataFrame."""
        reader = (self.spark.read.schema(schema) if schema else self.spark.read).option(
            "basePath", self._writes
        )
        df = reader.parquet(*map(self.location, folders)).drop(_WRITE)
        return df if schema else month_as_text(df)

    def write(self, write_fn: Callable[[str], None]) -> str:
        """Run `write_fn` on a new, uncommitted directory and return its relative path. Delete it if the write fails."""
        folder = (
            f"_writes/{_write_folder_prefix(datetime.now(UTC))}-{uuid.uuid4().hex[:12]}"
        )
        self._own.add(folder)
        try:
            write_fn(self.location(folder))
        except Exception:
            self.discard_own([folder])
            raise
        return folder

    def claim(self, version: int, parts: Iterable[Part], **notes: Any) -> bool:
        """Try to commit `parts` as `version`. Return False if another writer or an earlier attempt took the version."""
        payload = {
            "parts": [part._asdict() for part in parts],
            "notes": notes,
            "attempt": uuid.uuid4().hex,
        }
        created = files.create_exclusively(
            self.spark, self.location(_manifest_file(version)), json.dumps(payload)
        )
        if created:
            self._own.add(_manifest_file(version))
        return created

    def commit(
        self, update_parts: Callable[[Sequence[Part]], Iterable[Part]], **notes: Any
    ) -> int:
        """Apply `update_parts` to the current parts, commit the result and return the new version number.

        Uses optimistic concurrency: on conflict, the update is retried on the other writer's version, so both are kept.
        """
        while True:
            current = next(self.history(), Manifest(0, [], {}))
            if self.claim(current.version + 1, update_parts(current.parts), **notes):
                return current.version + 1

    def abandoned_writes(self, older_than: timedelta) -> list[str]:
        """List orphaned directories that no manifest references, such as those of killed writers. Nothing is deleted.

        In-progress writes are also unreferenced, so only writes started at least `older_than` ago are included.
        """
        cutoff = _write_folder_prefix(datetime.now(UTC) - older_than)
        orphans = {
            name
            for name in files.list_child_names(self.spark, self._writes)
            if name.startswith(f"{_WRITE}=")
        }
        for manifest in self.history():
            orphans -= set(re.findall(rf"{_WRITE}=[\w-]+", json.dumps(manifest)))
        return [
            f"{self._writes}/{name}"
            for name in sorted(orphans)
            if name.partition("-")[0] <= cutoff
        ]

    def discard_own(
        self, folders: Iterable[str] = (), versions: Iterable[int] = ()
    ) -> None:
        """Delete the given directories and manifests, skipping any that this instance did not write."""
        for relative_path in [*folders, *map(_manifest_file, versions)]:
            if (
                relative_path in self._own
                or relative_path.rpartition("/")[0] in self._own
            ):
                file_system, hadoop_path = files.get_fs_and_path(
                    self.spark, self.location(relative_path)
                )
                file_system.delete(hadoop_path, True)
                self._own.discard(relative_path)

    @property
    def _writes(self) -> str:
        return self.location("_writes")


def replace_output(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    made_from: str | None = None,
) -> str:
    """Run `write_fn` on a new directory, commit it as the entire output and return its full path."""
    output = Output(spark, path)
    folder = output.write(write_fn)
    output.commit(lambda _: [Part(UNPARTITIONED, folder, made_from)])
    return output.location(folder)


def read_output(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read any job's Parquet output at `version`, defaulting to the latest."""
    output = Output(spark, path)
    return output.scan(part.folder for part in output.manifest(version).parts)


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """List an output's current data directories for users and external tools, or `path` if it has no manifests."""
    output = Output(spark, path)
    return [output.location(part.folder) for part in output.parts()] or [output.path]


def month_as_text(df: DataFrame) -> DataFrame:
    """Cast the month column back to string if Spark's partition type inference made it an integer."""
    return (
        df.withColumn(MONTH, F.col(MONTH).cast("string"))
        if dict(df.dtypes).get(MONTH) == "int"
        else df
    )


def _write_folder_prefix(timestamp: datetime) -> str:
    return f"{_WRITE}={timestamp:%Y%m%dT%H%M%S}"


def _manifest_file(version: int) -> str:
    return f"_manifests/{version:08d}.json"
