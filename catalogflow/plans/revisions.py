"""Revision history of a monthly catalogue. Each run that changes it publishes a revision, and all remain readable."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH
from catalogflow.functions.text import constant
from catalogflow.operators.catalogue import origin_columns, with_flag_list
from catalogflow.operators.changes import diff_rows, align_schemas
from catalogflow.operators.flags import Flags
from catalogflow.plans.defaults import NEXT_RUN_MONTH
from catalogflow.sources.manifests import MissingOutputError, Output


class Revision(NamedTuple):
    """Run metadata: the caller-supplied run ID, executed stages, output folders and merged columns."""

    run_id: str | None
    stages_run: Sequence[str]
    folders: Mapping[str, str]
    columns: Sequence[str]


class Revisions:
    """Revision log for one month under `out_dir`. Revisions are numbered from 1."""

    def __init__(self, spark: SparkSession, out_dir: str, month: str):
        self.spark = spark
        self.out_dir = out_dir
        self._log = Output(spark, f"{out_dir}/revisions/{MONTH}={month}")

    def all(self) -> dict[int, Revision]:
        """Return all revisions, keyed by revision number in ascending order."""
        return {
            version: Revision(**self._log.manifest(version).notes)
            for version in self._log.versions()
        }

    def publish(self, revision: Revision) -> None:
        """Commit a revision unless the latest one has the same folders. Concurrent runs get distinct numbers."""
        latest_manifest = next(self._log.history(), None)
        if (
            latest_manifest is None
            or latest_manifest.notes["folders"] != revision.folders
        ):
            self._log.commit(lambda _: [], **revision._asdict())

    def read(self, revision_no: int | None = None) -> DataFrame:
        """Read a revision's table as its run returned it. Defaults to the latest revision."""
        revision = Revision(**self._log.manifest(revision_no).notes)
        labelled, taxonomy = (
            Output(self.spark, f"{self.out_dir}/{name}").scan([revision.folders[name]])
            for name in ("labelled", "taxonomy_updated")
        )
        return with_flag_list(labelled, revision.columns, Flags(taxonomy))


def revision_changes(
    spark: SparkSession, path: str, *, month: str = NEXT_RUN_MONTH, since: int = 0
) -> DataFrame:
    """List the rows added, removed or changed by each revision of a month, along with the stages it ran.

    `path` is the `out_dir` of the monthly runs. Only revisions after `since` are reported. Rows are matched on their
    origin columns. Removed rows show their old values; all other rows show their new values.
    """
    revision_log = Revisions(spark, path, month)
    revisions = {
        revision_no: revision
        for revision_no, revision in revision_log.all().items()
        if revision_no >= since
    }
    if not revisions:
        raise MissingOutputError(f"{path} has no revision {since or 1} of {month}")
    tables = dict(
        zip(revisions, align_schemas(list(map(revision_log.read, revisions))))
    )

    def diff_revision(revision_no: int) -> DataFrame:
        new_df = (
            tables[revision_no].limit(0)
            if revision_no == since
            else tables[revision_no]
        )
        return diff_rows(
            tables.get(revision_no - 1, new_df.limit(0)), new_df, origin_columns(new_df)
        ).select(
            F.lit(revision_no).alias("revision_no"),
            F.lit(revisions[revision_no].run_id).cast("string").alias("run_id"),
            constant(revisions[revision_no].stages_run, "array<string>").alias(
                "stages_run"
            ),
            "*",
        )

    return reduce(DataFrame.union, map(diff_revision, revisions))
