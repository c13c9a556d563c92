"""Parquet table layouts: full overwrite, partition overwrite by month, and versioned.

Every write is committed atomically through one manifest. If a job fails at any point, readers see either the complete
old table or the complete new one, and a job can safely read the table it is overwriting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from catalogflow import files
from catalogflow.columns import MONTH, column
from catalogflow.sources.manifests import (
    UNPARTITIONED,
    MissingOutputError,
    Output,
    Part,
    replace_output,
)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table and return the data read back from storage."""
    folder = replace_output(
        rows.sparkSession, path, rows.write.partitionBy(list(partition_by)).parquet
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .select(*map(column, rows.columns))
    )


class MonthlyTable(Output):
    """A table with one part per snapshot_month. Different months can safely be written concurrently."""

    def months(self) -> list[str]:
        """Return the committed months in ascending order."""
        return sorted(part.name for part in self.parts())

    def replace(
        self, rows: DataFrame, months: Sequence[str], made_from: str | None = None
    ) -> DataFrame:
        """Atomically overwrite the partitions for `months` with `rows` and return the data read back from storage.

        All rows must belong to `months`. A listed month with no rows becomes empty, so no stale data remains.
        """
        if not months:
            return rows.limit(0)

        def write_partitions(folder: str) -> None:
            if len(months) == 1:
                rows.drop(MONTH).write.parquet(f"{folder}/{MONTH}={months[0]}")
                return
            rows.write.partitionBy(MONTH).parquet(folder)
            for name in {f"{MONTH}={month}" for month in months} - set(
                files.list_child_names(self.spark, folder)
            ):
                rows.drop(MONTH).limit(0).write.parquet(f"{folder}/{name}")

        write_folder = self.write(write_partitions)
        new_parts = [
            Part(month, f"{write_folder}/{MONTH}={month}", made_from)
            for month in months
        ]
        self.commit(
            lambda parts: sorted(
                [*(part for part in parts if part.name not in months), *new_parts]
            )
        )
        return self.scan((part.folder for part in new_parts), rows.schema).to(
            rows.schema.toNullable()
        )

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read the given months, all of which must be committed. Defaults to every committed month."""
        folders = {part.name: part.folder for part in self.parts()}
        months = list(folders) if months is None else months
        missing = [month for month in months if month not in folders]
        if missing or not months:
            raise MissingOutputError(
                f"{self.path} has no finished output for {', '.join(missing) or 'any month'}"
            )
        return self.scan(folders[month] for month in months)


class VersionedTable(Output):
    """A table that stores each write as a separate numbered version."""

    def publish(
        self, rows: DataFrame, name: str = UNPARTITIONED, made_from: str | None = None
    ) -> DataFrame:
        """Write the next version and read it back. Concurrent writers each get their own complete version."""
        folder = self.write(rows.write.parquet)
        self.commit(lambda _: [Part(name, folder, made_from)])
        return self.scan([folder], rows.schema)

    def publish_once(self, rows: DataFrame, version: int) -> None:
        """Write `version` idempotently: do nothing if it is already committed."""
        if not self.has_version(version):
            folder = self.write(rows.write.parquet)
            if not self.claim(version, [Part(UNPARTITIONED, folder)]):
                self.discard_own([folder])

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the union of the given versions, defaulting to the latest version only."""
        manifests = (
            [self.manifest()] if versions is None else map(self.manifest, versions)
        )
        return self.scan(
            part.folder for manifest in manifests for part in manifest.parts
        )
