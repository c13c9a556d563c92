"""Resume an interrupted info ingest, checkpointing after each batch."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import PROFILE_COLUMNS
from catalogflow.functions.fetches import FETCH_ORDER
from catalogflow.functions.html_tables import Selector
from catalogflow.operators import info_pages
from catalogflow.operators.balance import lookup_join, spread, semi_join, anti_join
from catalogflow.operators.keyed import earliest_per_key
from catalogflow.operators.ordering import number_rows
from catalogflow.operators.systems import system_info
from catalogflow.plans.defaults import RUN_MONTH
from catalogflow.session import concurrently
from catalogflow.sources.fingerprints import fingerprint
from catalogflow.sources.inputs import read_table
from catalogflow.sources.quarantine import quarantine
from catalogflow.sources.tables import MonthlyTable, VersionedTable
from catalogflow.workspace import materialize, output_folder

# Each batch is a Spark job and bounds the work lost on interruption. It should be large enough to saturate the cluster.
PAGES_PER_BATCH = 500_000
# Broadcast threshold for a batch's fetch ids (16 MB).
MAX_BROADCAST_IDS = 2_000_000


class ResumableInfoIngest:
    """Ingest one month's ranked systems that are missing from the `stored` checkpoint.

    Pending work is derived from system names and fetch ids rather than an offset, so resuming is safe after rejected
    pages, a batch size change or pages arriving between attempts. Batches parsed with a different selector are
    ignored.
    """

    def __init__(
        self,
        rankings: DataFrame,
        stored: DataFrame,
        pages: DataFrame,
        out_dir: str,
        month: str,
        selector: Selector = info_pages.INFO_TABLE_CLASS,
    ):
        self.spark = pages.sparkSession
        self.stored = stored
        self.pages = pages
        self.out_dir = out_dir
        self.month = month
        self.selector = selector
        self.progress = VersionedTable(self.spark, f"{out_dir}/info_progress/{month}")
        links = rankings.select(
            F.col("dbms").alias("system_name"), F.col("dbms_insitelink").alias("url")
        )
        self.missing_links = materialize(
            anti_join(links.dropna().distinct(), stored, ["system_name"])
        )

    def run(
        self, batch_size: int = PAGES_PER_BATCH, made_from: str | None = None
    ) -> DataFrame:
        """Process all pending batches, then publish."""
        for batch in self.pending_batches(batch_size):
            self.save_batch(batch)
        return self.publish(made_from)

    def pending_batches(self, batch_size: int) -> Iterator[DataFrame]:
        """Parse and yield the missing systems' unprocessed pages in batches of at most `batch_size` fetches.

        Each batch is a fetch id range, which enables file skipping in the scan. Raw pages are never shuffle-joined.
        """
        if batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        fetches = self.pages.select("fetch_id", "url").distinct()
        pending = semi_join(fetches, self.missing_links, ["url"]).drop("url")
        if batch_dirs := self._saved_folders():
            pending = anti_join(pending, self.progress.scan(batch_dirs), ["fetch_id"])
        pending = materialize(pending)
        for min_id, max_id in _id_ranges(pending, batch_size):
            pages, ids = (
                df.filter(F.col("fetch_id").between(min_id, max_id))
                for df in (self.pages, pending)
            )
            if batch_size <= MAX_BROADCAST_IDS:
                yield info_pages.parse_info_pages(
                    spread(pages).join(F.broadcast(ids), "fetch_id"), self.selector
                )
            else:
                parsed = info_pages.parse_info_pages(spread(pages), self.selector)
                yield parsed.dropDuplicates(["fetch_id"]).join(ids, "fetch_id")

    def save_batch(self, parsed: DataFrame) -> None:
        """Checkpoint a batch from `pending_batches`."""
        self.progress.publish(parsed, made_from=fingerprint(self.selector))

    def publish(self, made_from: str | None = None) -> DataFrame:
        """Write the month's `info` and `info_quarantine` from the checkpoint and all saved batches."""
        batch_dirs = self._saved_folders()
        parsed = (
            self.progress.scan(batch_dirs)
            if batch_dirs
            else info_pages.parse_info_pages(self.pages.limit(0))
        )
        earliest_fetches = earliest_per_key(
            parsed, ["found_name", "url"], FETCH_ORDER, parsed.columns
        )
        accepted = info_pages.one_record_per_system(
            info_pages.accepted_fetches(self._check_names(earliest_fetches))
        )
        records = info_pages.append_records(
            system_info(self.stored, self.stored.columns).withColumn(
                "origin", F.lit("stored")
            ),
            info_pages.build_info_table(accepted).withColumn(
                "origin", F.lit("resumed")
            ),
        )
        rejects = info_pages.rejected_fetches(
            self._check_names(parsed.drop("attributes").distinct())
        )
        table, _ = concurrently(
            self.spark,
            lambda: MonthlyTable(self.spark, f"{self.out_dir}/info").replace(
                records, [self.month], made_from
            ),
            lambda: quarantine(
                rejects, f"{self.out_dir}/info_quarantine", [self.month], made_from
            ),
        )
        return table

    def _saved_folders(self) -> list[str]:
        batches = (
            part for manifest in self.progress.history() for part in manifest.parts
        )
        return [
            part.folder
            for part in batches
            if part.made_from == fingerprint(self.selector)
        ]

    def _check_names(self, parsed: DataFrame) -> DataFrame:
        """Validate each page's name against the missing systems that link to its URL, ignoring the requested name."""
        expected = self.missing_links.selectExpr(
            "system_name AS found_name", "url", "true AS expected"
        )
        reason = F.when(F.isnull("found_name"), F.col("reason")).when(
            F.isnull("expected"), "name_mismatch"
        )
        return lookup_join(parsed, expected, ["found_name", "url"]).withColumn(
            "reason", reason
        )


def _id_ranges(fetches: DataFrame, size: int) -> Iterable[tuple[int, int]]:
    count, min_id, max_id = fetches.agg(
        F.count("*"), F.min("fetch_id"), F.max("fetch_id")
    ).first()
    if count <= size:
        return [(min_id, max_id)] if count else []
    batches = number_rows(fetches, [], ["fetch_id"], "number").groupBy(
        F.ceil(F.col("number") / size).alias("batch")
    )
    ranges = batches.agg(
        F.min("fetch_id").alias("first"), F.max("fetch_id").alias("last")
    ).drop("batch")
    return materialize(ranges).orderBy("first").toLocalIterator()


def info_ingest_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: str = RUN_MONTH,
    batch_size: int = PAGES_PER_BATCH,
    selector: Selector = info_pages.INFO_TABLE_CLASS,
) -> DataFrame:
    """Resume an interrupted info ingest, processing only the ranked systems missing from info_records.

    Existing records are unchanged (origin 'stored'). Each remaining system uses the earliest fetch of any of its
    links with a matching name (origin 'resumed'). Progress is checkpointed after each batch, rejected pages are
    quarantined, and the month is published only at the end. Rerun with the same `out_dir` to resume if interrupted.
    """
    rankings, stored, pages = (
        read_table(spark, data_dir, table, month)
        for table in ("ranking_rows", "info_records", "info_pages")
    )
    table = ResumableInfoIngest(
        rankings, stored, pages, output_folder(spark, out_dir), month, selector
    ).run(batch_size)
    return table.select("system_name", "origin", *PROFILE_COLUMNS)
