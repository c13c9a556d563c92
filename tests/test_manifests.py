"""Tests that output commits are atomic under a crash at any step and under concurrent writers."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest

from catalogflow import cli, files
from catalogflow.plans.cycles import history_extension
from catalogflow.session import concurrently
from catalogflow.sources.csv_files import read_csv, write_csv
from catalogflow.sources.inputs import read_table
from catalogflow.sources.manifests import Output, read_output
from catalogflow.sources.tables import MonthlyTable, VersionedTable, write_table
from catalogflow.streaming.records import stream_current_catalogue
from tests.support.compare import assert_rows, collect_rows
from tests.support.stops import SimulatedCrash, stop_at
from tests.support.tables import write_tables
from tests.test_cycles import ranking_row, ranking_page

MONTHS = ["202601", "202602"]
WRITERS = {
    "whole": write_table,
    "monthly": lambda df, path: MonthlyTable(df.sparkSession, path).replace(df, MONTHS),
    "versioned": lambda df, path: VersionedTable(df.sparkSession, path).publish(df),
    "csv": partial(write_csv, order=["id"]),
}


def table(spark, value):
    month_expr = "concat('20260', id % 2 + 1) AS snapshot_month"
    return spark.range(6, numPartitions=3).selectExpr(
        "id", f"'{value}' AS cell", month_expr
    )


def synchronize_first_commits(monkeypatch, only_under=""):
    """Force a commit race by making both writers choose a version number before either claims it."""
    barrier = Barrier(2, timeout=120)
    original_claim = Output.claim
    first_two_calls = iter(range(2))

    def wait_and_claim(output, *args, **kwargs):
        if only_under in output.path and next(first_two_calls, None) is not None:
            barrier.wait()
        return original_claim(output, *args, **kwargs)

    monkeypatch.setattr(Output, "claim", wait_and_claim)


@pytest.mark.parametrize("layout", WRITERS)
def test_write_is_atomic_under_crash_at_any_step(spark, out_dir, monkeypatch, layout):
    def read_value_counts():
        return collect_rows(
            (read_csv if layout == "csv" else read_output)(spark, out_dir)
            .groupBy("cell")
            .count()
        )

    def crash_mid_write(stream, text):
        stream.write(text[:20].encode())
        stream.close()
        assert read_value_counts() == [("old", 6)]
        raise SimulatedCrash

    WRITERS[layout](table(spark, "old"), out_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "_write", crash_mid_write)
        WRITERS[layout](table(spark, "half a manifest"), out_dir)
    for step, expected in enumerate(["old", "new"]):
        with stop_at(step):
            WRITERS[layout](table(spark, "new"), out_dir)
        assert read_value_counts() == [(expected, 6)]


def test_earlier_versions_stay_readable_and_direct_parquet_read_fails(spark, out_dir):
    original_df = write_table(table(spark, "old"), out_dir)
    write_table(original_df.selectExpr("id", "'new' AS cell"), out_dir)
    assert (
        original_df.first().cell
        == read_output(spark, out_dir, version=1).first().cell
        == "old"
    )
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(out_dir)


def test_exclusive_create_succeeds_for_exactly_one_writer(spark, tmp_path):
    for path in (str(tmp_path / f"claim {trial}") for trial in range(20)):
        with ThreadPoolExecutor(8) as pool:
            created = list(
                pool.map(partial(files.create_exclusively, spark, path), "abcdefgh")
            )
        assert (
            created.count(True) == 1
            and Path(path).read_text() == "abcdefgh"[created.index(True)]
        )
    assert len(list(tmp_path.iterdir())) == 20


def test_concurrent_publishers_create_separate_complete_versions(
    spark, out_dir, monkeypatch
):
    synchronize_first_commits(monkeypatch)
    result_dfs = concurrently(
        spark,
        *(
            partial(WRITERS["versioned"], table(spark, value), out_dir)
            for value in "ab"
        ),
    )
    assert [collect_rows(df.groupBy("cell").count()) for df in result_dfs] == [
        [("a", 6)],
        [("b", 6)],
    ]
    published = [
        collect_rows(read_output(spark, out_dir, version).groupBy("cell").count())
        for version in (1, 2)
    ]
    assert sorted(published) == [[("a", 6)], [("b", 6)]]


def test_concurrent_writes_to_different_months_preserve_both_partitions(
    spark, out_dir, monkeypatch
):
    synchronize_first_commits(monkeypatch)
    concurrently(
        spark,
        *(
            partial(MonthlyTable(spark, out_dir).replace, spark.range(1), [month])
            for month in MONTHS
        ),
    )
    assert_rows(MonthlyTable(spark, out_dir).read(), [(0, month) for month in MONTHS])


@pytest.fixture
def short_history(tmp_path):
    pages = [
        ranking_page(month, 1, ("A", "a", ""), ("B", "b", ""))
        for month in ("202607", "202608")
    ]
    return write_tables(
        tmp_path / "data",
        ranking_rows=[ranking_row(1, "202606", "A")],
        ranking_pages=pages,
    )


def test_interrupted_history_extension_is_atomic_for_batch_and_streaming_reads(
    spark, short_history, out_dir
):
    def read_batch_and_stream():
        streamed_df = stream_current_catalogue(spark, short_history, out_dir).select(
            "dbms", "last_month"
        )
        stored_df = read_table(spark, short_history, "ranking_rows").select("row_id")
        return sorted(collect_rows(stored_df)), sorted(collect_rows(streamed_df))

    with stop_at(0, only_under="ranking_rows"):
        history_extension(spark, short_history, short_history)
    assert read_batch_and_stream() == ([(1,)], [("A", "202606")])
    with stop_at(1, only_under="ranking_rows"):
        history_extension(spark, short_history, short_history)
    assert read_batch_and_stream() == (
        list(zip(range(1, 6))),
        [("A", "202608"), ("B", "202608")],
    )


def test_concurrent_history_extensions_append_each_row_exactly_once(
    spark, short_history, monkeypatch
):
    synchronize_first_commits(monkeypatch, only_under="ranking_rows")
    for history_df in concurrently(
        spark, *[partial(history_extension, spark, short_history, short_history)] * 2
    ):
        assert_rows(history_df.select("row_id"), zip(range(1, 6)))


def test_cli_abandoned_lists_only_old_unreferenced_directories(
    spark, out_dir, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output = Output(spark, out_dir)
    df = spark.range(2)
    write_table(df, out_dir)
    orphaned_dir, referenced_dir = (output.write(df.write.parquet) for _ in range(2))
    output.commit(lambda parts: parts, batch=[f"{referenced_dir}/_bucket=0"])
    write_table(df, out_dir)
    cli.main(["abandoned", out_dir])
    assert capsys.readouterr().out == ""
    cli.main(["abandoned", out_dir, "--days", "0"])
    assert capsys.readouterr().out.splitlines() == [output.location(orphaned_dir)]
    assert Path(output.location(orphaned_dir)).exists()
