"""Streaming jobs for ranking rows and info records. None uses a watermark, because rows can arrive months late.

Each job has a `read_` function that returns its current table, even while the stream is running elsewhere. The first
run's `buckets` sets a table's initial bucket count, and buckets are split as it grows: see `BucketedTable`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.columns import MONTH
from catalogflow.functions.codes import license_code
from catalogflow.operators.balance import skew_join, semi_join
from catalogflow.operators.keyed import normalize_name_key, latest_per_key
from catalogflow.operators.ordering import with_previous_row
from catalogflow.operators.small import distinct_months
from catalogflow.operators.systems import current_labels
from catalogflow.session import concurrently
from catalogflow.sources.inputs import read_table, stream_table
from catalogflow.streaming.runner import FILES_PER_BATCH, run_stream
from catalogflow.streaming.tables import AppendTable, BucketedTable, deduplicate_by_max
from catalogflow.workspace import materialize, output_folder


def _catalogue_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    return BucketedTable(
        spark,
        f"{out_dir}/current_catalogue",
        ["dbms"],
        deduplicate_by_max("dbms", "batch_id"),
    )


def read_current_catalogue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the catalogue maintained by stream_current_catalogue."""
    return _catalogue_table(spark, out_dir).read().drop("batch_id")


def stream_current_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert incoming ranking rows into the current catalogue, updating scores and preserving manual labels.

    The streaming state holds one row per system, and a late row from an older month never overwrites a newer score.
    Labels are computed once, when the stream starts, and joined to the systems updated in each batch.
    """
    out_dir = output_folder(spark, out_dir)
    table = _catalogue_table(spark, out_dir)
    catalogue_df = read_table(spark, data_dir, "labelled_catalogue")
    labels_df = materialize(
        current_labels(
            catalogue_df, ["has_github_repo", "has_company", "github_repo_link"]
        )
    )

    def with_labels(updates_df: DataFrame, batch_id: int) -> DataFrame:
        return updates_df.join(labels_df, "dbms", "left").withColumn(
            "batch_id", F.lit(batch_id)
        )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.add(with_labels(updates_df, batch_id), batch_id)

    rankings_df = normalize_name_key(
        stream_table(spark, data_dir, "ranking_rows", files_per_batch)
    )
    systems_df = latest_per_key(
        rankings_df,
        ["dbms"],
        [MONTH, "row_id"],
        [MONTH, "score", "overall_rank"],
        first_month=F.min(MONTH),
    ).select(
        "dbms", "first_month", F.col(MONTH).alias("last_month"), "score", "overall_rank"
    )
    table.create(with_labels(systems_df, 0).schema, buckets)
    run_stream(
        systems_df,
        table.path,
        upsert_batch,
        output_mode="update",
        poll_every=poll_every,
    )
    return read_current_catalogue(spark, out_dir)


def _pair_table(spark: SparkSession, out_dir: str) -> AppendTable:
    return AppendTable(spark, f"{out_dir}/ranking_info_pairs")


def read_ranking_info_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all pairs appended by stream_ranking_info_join."""
    return _pair_table(spark, out_dir).read()


def stream_ranking_info_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Join the ranking row and info record streams, emitting each matching pair exactly once.

    Without a watermark, a stream-stream join would keep both inputs in state indefinitely, with each hot key in a single
    partition. Instead, each input is persisted to a table, and a batch reads only the buckets and months it needs.
    """
    out_dir = output_folder(spark, out_dir)
    table = _pair_table(spark, out_dir)
    join_keys = [MONTH, "dbms"]
    info_columns = ["developer", "license", "current_release"]
    ranking_log, info_log = (
        BucketedTable(spark, f"{table.path}/{side}_seen", join_keys)
        for side in ("rankings", "info")
    )
    rankings_df = stream_table(spark, data_dir, "ranking_rows", files_per_batch).select(
        *join_keys, "row_id", "score", F.col("crawled_at").alias("ranked_at")
    )
    info_df = stream_table(spark, data_dir, "info_records", files_per_batch).select(
        MONTH,
        F.col("system_name").alias("dbms"),
        "record_id",
        *info_columns,
        "crawled_at",
    )

    def join_with_history(
        new_df: DataFrame, log_table: BucketedTable, before_batch: int
    ) -> DataFrame:
        history_df = log_table.read(before_batch=before_batch, near=new_df)
        return skew_join(
            history_df.filter(F.col(MONTH).isin(distinct_months(new_df))),
            new_df,
            join_keys,
            "inner",
        )

    def select_output_columns(joined_df: DataFrame) -> DataFrame:
        ready_at = F.greatest("ranked_at", "crawled_at").alias("ready_at")
        return joined_df.select(
            "row_id", "record_id", *join_keys, "score", *info_columns, ready_at
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rankings_df, new_info_df = concurrently(
            spark,
            lambda: ranking_log.add(
                batch_df.select(rankings_df.columns).dropna(subset=["row_id", "dbms"]),
                batch_id,
            ),
            lambda: info_log.add(
                batch_df.select(info_df.columns).dropna(subset="record_id"), batch_id
            ),
        )
        # The side that arrives later emits the pair. If both arrive in the same batch, the info side emits it.
        joined_df = join_with_history(new_info_df, ranking_log, batch_id + 1)
        if batch_id:
            joined_df = joined_df.unionByName(
                join_with_history(new_rankings_df, info_log, batch_id)
            )
        table.batches.publish_once(select_output_columns(joined_df), batch_id)

    ranking_log.create(rankings_df.schema, buckets)
    info_log.create(info_df.schema, buckets)
    table.create(select_output_columns(rankings_df.join(info_df, join_keys)).schema)
    run_stream(
        rankings_df.unionByName(info_df, allowMissingColumns=True),
        table.path,
        join_batch,
        poll_every=poll_every,
    )
    return read_ranking_info_pairs(spark, out_dir)


def _change_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    return BucketedTable(
        spark,
        f"{out_dir}/license_changes",
        ["system_name"],
        deduplicate_by_max("record_id", "batch_id"),
    )


def read_license_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the output of stream_license_changes, excluding retracted changes (stored with equal old and new codes)."""
    changes_df = _change_table(spark, out_dir).read().filter("old_code != new_code")
    return changes_df.select(
        "record_id", "system_name", "changed_at", "old_code", "new_code"
    )


def stream_license_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Track licence changes incrementally as info records arrive.

    A late record is inserted into its system's history in event-time order, which can add a change, or update or retract
    one reported earlier. Each batch reads only the buckets for its own systems, and writes only new changes and existing
    records whose predecessor is new.
    """
    out_dir = output_folder(spark, out_dir)
    table = _change_table(spark, out_dir)
    code_log = BucketedTable(spark, f"{table.path}/codes_seen", ["system_name"])

    def upsert_changes(batch_df: DataFrame, batch_id: int) -> None:
        history_df = new_df = code_log.add(
            batch_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )
        if batch_id:
            history_df = new_df.union(
                semi_join(
                    code_log.read(before_batch=batch_id, near=new_df),
                    new_df,
                    ["system_name"],
                )
            )
        lagged_df = with_previous_row(
            history_df,
            ["system_name"],
            ["changed_at", "record_id"],
            ["new_code", "batch_id"],
            "previous",
        )
        is_new = F.col("batch_id") == batch_id
        previous_is_new = F.col("previous.batch_id") == batch_id
        should_write = F.when(is_new, F.col("old_code") != F.col("new_code")).otherwise(
            previous_is_new
        )
        updates_df = lagged_df.withColumn(
            "old_code", F.col("previous.new_code")
        ).filter(should_write)
        table.add(
            updates_df.drop("previous").withColumn("batch_id", F.lit(batch_id)),
            batch_id,
        )

    licensed_df = stream_table(spark, data_dir, "info_records", files_per_batch).dropna(
        subset="license"
    )
    codes_df = licensed_df.select(
        "record_id",
        "system_name",
        F.col("crawled_at").alias("changed_at"),
        license_code("license").alias("new_code"),
    )
    code_log.create(codes_df.selectExpr("*", "0 AS batch_id").schema, buckets)
    table.create(
        codes_df.selectExpr("*", "0 AS batch_id", "new_code AS old_code").schema,
        buckets,
    )
    run_stream(codes_df, table.path, upsert_changes, poll_every=poll_every)
    return read_license_changes(spark, out_dir)
