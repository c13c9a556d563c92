"""Job output locations, data written in addition to the returned result, and rerun idempotency."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from catalogflow.columns import ATTRIBUTE_COLUMNS
from catalogflow.operators.balance import fits_broadcast
from catalogflow.plans import curation, enrichment, history, history_sql, merges
from catalogflow.sources.csv_files import read_csv, write_csv
from catalogflow.sources.inputs import read_table
from catalogflow.sources.manifests import read_output
from catalogflow.sources.tables import MonthlyTable, write_table
from catalogflow.workspace import materialize, scratch_scope, shared_folder
from tests.support.compare import assert_matches_sql
from tests.support.tables import load


@pytest.mark.parametrize(
    ("job", "table", "first", "also_written"),
    [
        (
            enrichment.ranking_info_join,
            "joined",
            "dbms",
            ["rank_last_year", "score_change_month", "crawled_at"],
        ),
        (
            enrichment.enrich_snapshot,
            "enriched",
            "dbms",
            ["license", "license_recalc", "initial_release"],
        ),
        (merges.fuse_info_months, "info_fused", "system_name", ATTRIBUTE_COLUMNS),
        (merges.fuse_two_keys, "fused", "system_key", []),
        (
            curation.conflict_resolution,
            "labelled_resolved",
            "entry_id",
            ["flag_mesh", "score", "org_name"],
        ),
        (curation.open_source_repo_list, "repositories", "org_name", []),
        (
            history.month_stamped_history,
            "stamped_history",
            "dbms",
            ["Score_Jun-2026", "Rank_Jun-2025"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_output_table_is_complete_and_rerun_adds_no_duplicates(
    spark, tiny_dir, out_dir, job, table, first, also_written
):
    row_count = job(spark, tiny_dir, out_dir).count()
    job(spark, tiny_dir, out_dir)
    written_df = read_output(spark, f"{out_dir}/{table}")
    assert (written_df.columns[0], written_df.count()) == (first, row_count)
    assert set(also_written) <= set(written_df.columns)


def test_partial_files_from_crashed_write_are_never_committed(spark, out_dir):
    table = MonthlyTable(spark, out_dir)
    partial_write_dir = Path(
        out_dir, "_writes", "_write=crashed", "snapshot_month=202602"
    )
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_text(
        "made-up remains of a crashed write"
    )
    assert table.months() == []
    table.replace(
        spark.sql("SELECT 1 AS id, '202601' AS snapshot_month"), ["202601", "202602"]
    )
    assert table.months() == ["202601", "202602"]
    assert table.read().collect() == [(1, "202601")]


def test_out_of_order_incremental_history_matches_full_rebuild(
    spark, awkward_dir, out_dir
):
    first, second, *later = sorted(
        {record["snapshot_month"] for record in load(awkward_dir, "info_records")}
    )
    for month in [first, *later, second]:
        result_df = history.info_history(spark, awkward_dir, out_dir, month=month)
    assert_matches_sql(result_df, history_sql.INFO_HISTORY, awkward_dir)


@pytest.mark.parametrize("table", ["ranking_rows", "labelled_catalogue"])
def test_month_filter_uses_partition_pruning(spark, tiny_dir, out_dir, capsys, table):
    read_table(spark, tiny_dir, table).write.partitionBy("snapshot_month").parquet(
        f"{out_dir}/{table}.parquet"
    )
    month_df = read_table(spark, out_dir, table, "202605")
    month_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(snapshot_month" in capsys.readouterr().out
    assert month_df.first().snapshot_month == "202605"


def test_scratch_scope_uses_shared_folder_and_removes_only_its_own_tables(spark):
    def get_first_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_file(materialize(spark.range(3)))
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    session = Mock(**{"conf": {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}})
    session.sparkContext.getCheckpointDir.return_value = None
    assert shared_folder(session) == "hdfs:///warehouse"

    session.conf["spark.sql.warehouse.dir"], session.sparkContext.master = (
        "file:/home/spark-warehouse",
        "yarn",
    )
    with pytest.warns(UserWarning, match="executors may not reach"):
        shared_folder(session)


def test_failed_overwrite_leaves_previous_output_readable(spark, out_dir):
    monthly_table = MonthlyTable(spark, f"{out_dir}/monthly")
    outputs = [
        (
            lambda df: monthly_table.replace(df, ["202601"]),
            lambda: read_output(spark, monthly_table.path),
        ),
        (
            lambda df: monthly_table.replace(df, ["202601", "202602"]),
            monthly_table.read,
        ),
        (
            lambda df: write_table(df, f"{out_dir}/whole"),
            lambda: read_output(spark, f"{out_dir}/whole"),
        ),
        (
            lambda df: write_csv(df, f"{out_dir}/csv", order=["id"]),
            lambda: read_csv(spark, f"{out_dir}/csv"),
        ),
    ]

    def make_df(cell_expr):
        return spark.range(1).selectExpr(
            "id", f"CAST({cell_expr} AS STRING) AS cell", "'202601' AS snapshot_month"
        )

    for write, read in outputs:
        write(make_df("'first'"))
        write(make_df("'second'"))
        with pytest.raises(Exception, match="executor lost"):
            write(make_df("raise_error('executor lost')"))
        assert read().select("cell").collect() == [("second",)]
    assert not list(Path(out_dir).rglob("_staging-*"))


def test_fits_broadcast_uses_uncompressed_size(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    df = materialize(
        spark.range(20_000, numPartitions=1).selectExpr(
            "id", "repeat('same text', 20) AS text"
        )
    )
    assert not fits_broadcast(df) and fits_broadcast(df.filter("id < 500"))
