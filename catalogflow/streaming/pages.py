"""Streaming jobs for fetched pages. None uses a watermark, because fetches must be processed however late they arrive.

Each job has a `read_` function that returns its current table, even while the stream is running elsewhere. The first
run's `buckets` sets a table's initial bucket count, and buckets are split as it grows: see `BucketedTable`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH
from catalogflow.functions.fetches import USABLE, classify_fetch
from catalogflow.functions.html_tables import Selector
from catalogflow.operators import info_pages, ranking_pages
from catalogflow.operators.balance import spread
from catalogflow.plans.ingest import INFO_SUMMARY, RANKING_SUMMARY
from catalogflow.session import concurrently
from catalogflow.sources.inputs import stream_table
from catalogflow.sources.tables import VersionedTable
from catalogflow.streaming.runner import FILES_PER_BATCH, run_stream
from catalogflow.streaming.tables import BucketedTable
from catalogflow.workspace import materialize, output_folder


def _info_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    return BucketedTable(
        spark,
        f"{out_dir}/info_stream",
        [MONTH, "system_name"],
        info_pages.one_record_per_system,
    )


def read_streamed_info(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the info table maintained by stream_info_ingest, with all attributes."""
    return _info_table(spark, out_dir).read()


def stream_info_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
    buckets: int | None = None,
    selector: Selector = info_pages.INFO_TABLE_CLASS,
) -> DataFrame:
    """Ingest system pages as they arrive, keeping the earliest accepted record per system and month across restarts.

    The result matches info_ingest regardless of arrival order. Rejected pages are quarantined per micro-batch.
    """
    out_dir = output_folder(spark, out_dir)
    table = _info_table(spark, out_dir)
    quarantine_table = VersionedTable(spark, f"{table.path}/quarantine")

    def build_records(parsed_df: DataFrame) -> DataFrame:
        return info_pages.build_info_table(
            info_pages.one_record_per_system(info_pages.accepted_fetches(parsed_df))
        )

    def ingest_batch(pages_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(info_pages.parse_info_pages(spread(pages_df), selector))
        concurrently(
            spark,
            lambda: table.add(build_records(parsed_df), batch_id),
            lambda: quarantine_table.publish_once(
                info_pages.rejected_fetches(parsed_df), batch_id
            ),
        )

    stream_df = stream_table(spark, data_dir, "info_pages", files_per_batch)
    table.create(build_records(info_pages.parse_info_pages(stream_df)).schema, buckets)
    run_stream(stream_df, table.path, ingest_batch, poll_every=poll_every)
    return read_streamed_info(spark, out_dir).select(*INFO_SUMMARY)


def _page_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    return BucketedTable(
        spark, f"{out_dir}/ranking_stream", [MONTH, "url"], ranking_pages.current_pages
    )


def read_streamed_rankings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ranking table maintained by stream_ranking_ingest, with all columns."""
    return ranking_pages.ranking_table(_page_table(spark, out_dir).read())


def stream_ranking_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
    buckets: int | None = None,
    selector: Selector = ranking_pages.RANKING_TABLE_CLASS,
) -> DataFrame:
    """Upsert ranking pages as they arrive. A newer valid fetch replaces all of that page's rows.

    Each page is stored as one row with its ranking rows nested, so a shorter or empty page leaves no stale rows.
    The result matches ranking_ingest. Invalid pages and ragged rows are quarantined per micro-batch.
    """
    out_dir = output_folder(spark, out_dir)
    table = _page_table(spark, out_dir)
    quarantine_table = VersionedTable(spark, f"{table.path}/quarantine")

    def ingest_batch(pages_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            ranking_pages.parse_ranking_pages(spread(pages_df), selector)
        )
        concurrently(
            spark,
            lambda: table.add(ranking_pages.current_pages(parsed_df), batch_id),
            lambda: quarantine_table.publish_once(
                ranking_pages.page_findings(parsed_df), batch_id
            ),
        )

    stream_df = stream_table(spark, data_dir, "ranking_pages", files_per_batch)
    table.create(
        ranking_pages.current_pages(
            ranking_pages.parse_ranking_pages(stream_df)
        ).schema,
        buckets,
    )
    run_stream(stream_df, table.path, ingest_batch, poll_every=poll_every)
    return read_streamed_rankings(spark, out_dir).select(*RANKING_SUMMARY)


def _health_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    def sum_by_hour(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start").sum().toDF(*counts_df.columns)

    return BucketedTable(spark, f"{out_dir}/fetch_health", ["hour_start"], sum_by_hour)


def read_fetch_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the hourly counts maintained by stream_fetch_health."""
    return _health_table(spark, out_dir).read()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Monitor a running crawl with hourly counts of timeouts, challenge pages and other failures.

    The streaming state holds each fetch with the timestamp of the first batch that contained it. Using an aggregation
    deduplicates fetches map-side, before the shuffle. Each batch adds its new fetches to the counts per UTC hour.
    """
    out_dir = output_folder(spark, out_dir)
    table = _health_table(spark, out_dir)
    verdict = F.col("verdict")
    count_exprs = {
        "fetch_count": F.count("*"),
        "no_response": F.count_if(verdict == "no_response"),
        "challenged": F.count_if(verdict == "challenge"),
        "usable": F.count_if(verdict == USABLE),
        "other_failures": F.count_if(verdict.isin("bad_status", "too_short")),
    }
    stream_df = stream_table(spark, data_dir, "info_pages", files_per_batch)
    # Spark assigns one timestamp to all rows in a micro-batch and reuses it if the batch is replayed.
    batch_time = F.current_timestamp()
    classified_df = stream_df.withColumns(
        {"verdict": classify_fetch(), "batch_time": batch_time}
    )
    fetches_df = classified_df.groupBy("fetch_id", "fetched_at", "verdict").agg(
        F.min("batch_time").alias("first_seen")
    )

    def count_by_hour(df: DataFrame) -> DataFrame:
        hour_start = F.timestamp_seconds(
            F.floor(F.unix_seconds("fetched_at") / 3600) * 3600
        ).alias("hour_start")
        return df.groupBy(hour_start).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        table.add(count_by_hour(batch_df), batch_id)

    table.create(count_by_hour(fetches_df).schema, buckets=1)
    new_fetches_df = fetches_df.filter(F.col("first_seen") == batch_time)
    run_stream(
        new_fetches_df,
        table.path,
        update_counts,
        output_mode="update",
        poll_every=poll_every,
    )
    return read_fetch_health(spark, out_dir)
