"""Input resolution and output steps for a single month's catalogue refresh."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from catalogflow import files
from catalogflow.columns import MONTH, column
from catalogflow.functions.months import month_before, get_month_headers
from catalogflow.operators import catalogue
from catalogflow.operators.balance import KeyCounts
from catalogflow.operators.flags import SPARSE_FLAGS, Flags, flag_labels
from catalogflow.operators.rules import Rule
from catalogflow.operators.small import localize_if_small, create_local_df
from catalogflow.operators.taxonomy import FEW_LABELS, learn_taxonomy
from catalogflow.sources.catalogue_files import write_catalogue
from catalogflow.sources.csv_tables import csv_fingerprint
from catalogflow.sources.fingerprints import Source, rows_fingerprint
from catalogflow.sources.imports import catalogue_from_csv, taxonomy_from_csv
from catalogflow.sources.inputs import read_table, table_path, table_source
from catalogflow.sources.manifests import (
    UNPARTITIONED,
    MissingOutputError,
    Output,
    Part,
)
from catalogflow.sources.tables import MonthlyTable, VersionedTable
from catalogflow.sources.taxonomies import (
    published_taxonomy,
    stored_taxonomy,
    write_taxonomy_csv,
)
from catalogflow.workspace import materialize

Rules = Mapping[str, Rule | str]

# Sources for the previous catalogue, in priority order: 'edited' (the latest sheet_upsert version), 'stored' (the
# curators' labelled_catalogue table) and 'published' (the previous month's output, without curator edits).
OLD_SOURCES = ("edited", "stored", "published")


def edited_catalogues(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of catalogues with curator edits applied. Each version holds one month and is named after it."""
    return VersionedTable(spark, f"{out_dir}/labelled_edited")


@dataclass
class Refresh:
    """Configuration, inputs and outputs for a single month's catalogue refresh.

    The previous catalogue is read from `edited_csv` if set, otherwise from the first of `old_sources` with data for
    `interval` months earlier. A missing catalogue would lose all manual labels, so it is an error unless `first_run`
    is set. The base taxonomy is read from `taxonomy_csv` if set, otherwise from an earlier month's published taxonomy.
    Malformed data in either file is quarantined under `file_quarantine`.

    `label_headings` uses labels as the flag column headers in the curator CSV. `taxonomy_as_csv` also exports the
    taxonomy to `taxonomy_csv` for curators to edit.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str
    month: str
    interval: int = 1
    edited_csv: str | None = None
    first_run: bool = False
    add_flags: bool = True
    old_sources: Sequence[str] = OLD_SOURCES
    taxonomy_csv: str | None = None
    label_headings: bool = False
    taxonomy_as_csv: bool = False

    def table(self, name: str) -> MonthlyTable:
        """Return the named monthly table under `out_dir`."""
        return MonthlyTable(self.spark, f"{self.out_dir}/{name}")

    def stored(self, name: str, made_from: str | None = None) -> Part | None:
        """Return this month's latest partition of an output, or None. `made_from` optionally filters by fingerprint."""
        output, part_name = (
            (self._csv_export, UNPARTITIONED)
            if name == "labelled_csv"
            else (self.table(name), self.month)
        )
        part = output.newest(part_name, made_from)
        return (
            part
            if part and files.exists(self.spark, output.location(part.folder))
            else None
        )

    def read_input(self, table: str) -> DataFrame:
        """Read this month's rows from an input table."""
        return read_table(self.spark, self.data_dir, table, self.month)

    def has_rows(self, table: str, month: str) -> bool:
        """Return whether the input table exists and has rows for `month`."""
        table_exists = files.exists(self.spark, table_path(self.data_dir, table))
        return (
            table_exists
            and not read_table(self.spark, self.data_dir, table, month).isEmpty()
        )

    def quarantine_of(self, setting: str) -> str:
        """Return the quarantine path for invalid records and values in the files configured by `setting`."""
        return f"{self.out_dir}/file_quarantine/{setting}/{MONTH}={self.month}"

    @property
    def last_month(self) -> str:
        """The snapshot month of the previous catalogue."""
        return month_before(self.month, self.interval)

    @cached_property
    def old_catalogue(self) -> Source:
        """The read-only source for the previous catalogue."""
        if self.edited_csv is not None:
            return Source(
                self._read_edited_csv,
                lambda: csv_fingerprint(self.spark, self.edited_csv),
            )
        resolvers = {
            "edited": self._last_edited,
            "stored": self._last_stored,
            "published": self._last_published,
        }
        for source_name in self.old_sources:
            if source := resolvers[source_name]():
                return source
        if self.first_run or not any(
            self.has_rows(table, self.month)
            for table in ("ranking_rows", "ranking_pages")
        ):
            columns_ddl = ", ".join(
                f"{name} string" for name in catalogue.MONTHLY_RULES
            )
            return Source(
                lambda: create_local_df(
                    self.spark, [], f"entry_id bigint, {columns_ddl}"
                ),
                lambda: "none",
            )
        raise MissingOutputError(
            f"there is no catalogue of {self.last_month} to carry labels over from; check interval and out_dir, or "
            "pass first_run=True to start without any"
        )

    @cached_property
    def old_taxonomy(self) -> Source:
        """The source for this month's base taxonomy."""
        if self.taxonomy_csv is not None:
            quarantine_path = self.quarantine_of("taxonomy_csv")
            return Source(
                lambda: taxonomy_from_csv(
                    self.spark, self.taxonomy_csv, quarantine_path=quarantine_path
                ),
                lambda: csv_fingerprint(self.spark, self.taxonomy_csv),
            )
        taxonomy = stored_taxonomy(self.spark, self.data_dir, self.out_dir, self.month)
        return Source(lambda: taxonomy, lambda: rows_fingerprint(taxonomy))

    def learn_taxonomy(self, rankings: DataFrame) -> DataFrame:
        """Return the base taxonomy updated with this month's rankings."""
        return learn_taxonomy(rankings, self.old_taxonomy.read())

    def merge(
        self,
        snapshot: DataFrame,
        taxonomy: DataFrame,
        rules: Rules,
        key_counts: KeyCounts,
    ) -> DataFrame:
        """Merge this month's snapshot with the previous catalogue."""
        old_df = self.old_catalogue.read()
        return catalogue.merge_snapshot(
            snapshot,
            old_df,
            taxonomy,
            rules,
            names=key_counts,
            add_flags=self.add_flags,
        )

    def fuse(
        self,
        merged: DataFrame,
        taxonomy: DataFrame,
        key_counts: KeyCounts | None = None,
    ) -> DataFrame:
        """Fuse the merged table with the previous catalogue."""
        taxonomy_table = self.table("taxonomy_updated")
        has_last_month = self.last_month in taxonomy_table.months()
        old_flags = Flags(
            taxonomy_table.read([self.last_month])
            if has_last_month
            else self.old_taxonomy.read()
        )
        return catalogue.fuse_with_labelled(
            merged, self.old_catalogue.read(), Flags(taxonomy), old_flags, key_counts
        )

    def store_merged(
        self, merged: DataFrame, taxonomy: DataFrame, made_from: str | None = None
    ) -> DataFrame:
        """Write `taxonomy_updated`, then `automerged` with month-suffixed headers and one appended column per label."""
        self.table("taxonomy_updated").replace(taxonomy, [self.month], made_from)
        wide_df = Flags(taxonomy).widen(
            merged.withColumnsRenamed(get_month_headers(self.month)),
            "int",
            keep_sparse=True,
        )
        return self._as_merged(
            self.table("automerged").replace(wide_df, [self.month], made_from)
        )

    def read_merged(self, part: Part) -> DataFrame:
        """Read an earlier run's `automerged` partition with the schema that `store_merged` returns."""
        return self._as_merged(self.table("automerged").scan([part.folder]).drop(MONTH))

    def read_taxonomy(self, part: Part) -> DataFrame:
        """Read the taxonomy that `store_merged` wrote in an earlier run."""
        return localize_if_small(
            self.table("taxonomy_updated").scan([part.folder]).drop(MONTH), FEW_LABELS
        )

    def store_labelled(
        self,
        merged: DataFrame,
        taxonomy: DataFrame,
        key_counts: KeyCounts | None = None,
        made_from: str | None = None,
    ) -> DataFrame:
        """Fuse with the previous catalogue, write `labelled`, then export `labelled_csv` for curators.

        The CSV rows are sorted in snapshot order.
        """
        labelled = self.table("labelled").replace(
            self.fuse(merged, taxonomy, key_counts), [self.month], made_from
        )
        wide_df = Flags(taxonomy).widen(labelled)
        order_by = catalogue.origin_columns(labelled)
        labels = flag_labels(wide_df) if self.label_headings else None
        path = self._csv_export.path
        write_catalogue(
            wide_df,
            path,
            self.month,
            order=order_by,
            hidden=order_by,
            labels=labels,
            made_from=made_from,
        )
        return labelled

    def publish(self, taxonomy: DataFrame, made_from: str | None = None) -> None:
        """Publish the taxonomy as the base for later months, unless it is already published with this fingerprint."""

        def needs_publish(latest_part: Part | None) -> bool:
            return (
                made_from is None
                or latest_part is None
                or latest_part.made_from != made_from
            )

        export = Output(self.spark, f"{self.out_dir}/taxonomy_csv")
        if self.taxonomy_as_csv and needs_publish(export.newest(UNPARTITIONED)):
            write_taxonomy_csv(taxonomy, export.path, made_from)
        taxonomy_table = published_taxonomy(self.spark, self.out_dir)
        if needs_publish(taxonomy_table.newest(self.month)):
            taxonomy_table.publish(taxonomy, self.month, made_from)

    @property
    def _csv_export(self) -> Output:
        return Output(self.spark, f"{self.out_dir}/labelled_csv/{MONTH}={self.month}")

    def _as_merged(self, df: DataFrame) -> DataFrame:
        column_names = df.columns[
            : df.columns.index(SPARSE_FLAGS) + 1 if SPARSE_FLAGS in df.columns else None
        ]
        header_to_column = {
            header: name for name, header in get_month_headers(self.month).items()
        }
        return df.select(*map(column, column_names)).withColumnsRenamed(
            header_to_column
        )

    def _read_edited_csv(self) -> DataFrame:
        flags = Flags(self.old_taxonomy.read())
        quarantine_path = self.quarantine_of("edited_csv")
        edited = catalogue_from_csv(
            self.spark, self.edited_csv, self.last_month, flags, quarantine_path
        )
        return materialize(catalogue.without_repeated_lines(edited))

    def _last_edited(self) -> Source | None:
        table = edited_catalogues(self.spark, self.out_dir)
        part = table.newest(self.last_month)
        return part and Source(
            lambda: table.scan([part.folder]).drop("outcome"), lambda: part.folder
        )

    def _last_stored(self) -> Source | None:
        source = table_source(
            self.spark, self.data_dir, "labelled_catalogue", self.last_month
        )
        table_exists = files.exists(
            self.spark, table_path(self.data_dir, "labelled_catalogue")
        )
        return source if table_exists and not source.read().isEmpty() else None

    def _last_published(self) -> Source | None:
        table = self.table("labelled")
        part = table.newest(self.last_month)
        return part and Source(
            lambda: catalogue.as_old_catalogue(table.scan([part.folder])),
            lambda: part.folder,
        )
