"""Streams produce the same final table regardless of file splits, micro-batch boundaries and interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime

import pytest

from catalogflow.sources.manifests import MissingOutputError
from catalogflow.sources.tables import VersionedTable
from catalogflow.streaming import pages, pages_sql, records, records_sql, runner
from tests.support import naive_pages
from tests.support.compare import assert_rows, connect
from tests.support.tables import append_rows, load, write_tables


def sql_reference(sql):
    return lambda data_dir: connect(data_dir).sql(sql).fetchall()


STREAMS = [
    (pages, pages.stream_info_ingest, ["info_pages"], naive_pages.info_ingest),
    (pages, pages.stream_ranking_ingest, ["ranking_pages"], naive_pages.ranking_ingest),
    (
        pages,
        pages.stream_fetch_health,
        ["info_pages"],
        sql_reference(pages_sql.STREAM_FETCH_HEALTH),
    ),
    (
        records,
        records.stream_current_catalogue,
        ["ranking_rows"],
        sql_reference(records_sql.STREAM_CURRENT_CATALOGUE),
    ),
    (
        records,
        records.stream_license_changes,
        ["info_records"],
        sql_reference(records_sql.STREAM_LICENSE_CHANGES),
    ),
    (
        records,
        records.stream_ranking_info_join,
        ["ranking_rows", "info_records"],
        sql_reference(records_sql.STREAM_RANKING_INFO_JOIN),
    ),
]
NAMES = [job.__name__ for _, job, _, _ in STREAMS]


def run_and_fail_before_commit(stream, folder, handle_batch, **options):
    def handle_and_fail(batch_df, batch_id):
        handle_batch(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    runner.run_stream(stream, folder, handle_and_fail, **options)


@pytest.mark.parametrize(("module", "job", "tables", "expected"), STREAMS, ids=NAMES)
def test_result_is_unaffected_by_out_of_order_rows_and_crash(
    spark,
    awkward_dir,
    tmp_path,
    out_dir,
    monkeypatch,
    as_if_large,
    module,
    job,
    tables,
    expected,
):
    shuffled = {table: load(awkward_dir, table) for table in tables}
    for rows in shuffled.values():
        random.Random(1).shuffle(rows)
    initial_rows = {table: rows[0::3] for table, rows in shuffled.items()}
    labelled_rows = load(awkward_dir, "labelled_catalogue")
    data_dir = write_tables(
        tmp_path / "data", **initial_rows, labelled_catalogue=labelled_rows
    )
    job(spark, data_dir, out_dir)

    for table, rows in shuffled.items():
        append_rows(data_dir, table, rows[1::3])
        append_rows(data_dir, table, rows[2::3])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(module, "run_stream", run_and_fail_before_commit)
        job(spark, data_dir, out_dir, files_per_batch=1)

    assert_rows(job(spark, data_dir, out_dir, files_per_batch=1), expected(awkward_dir))


@pytest.mark.parametrize(("module", "job", "tables", "expected"), STREAMS, ids=NAMES)
def test_discovers_month_partitions_added_after_start_and_after_crash(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch, module, job, tables, expected
):
    def append_batch(is_first):
        for table in tables:
            rows = load(awkward_dir, table)
            latest_month = max(row["snapshot_month"] for row in rows)
            batch = [
                row
                for n, row in enumerate(rows)
                if (n % 2 == 0 and row["snapshot_month"] < latest_month) == is_first
            ]
            append_rows(data_dir, table, batch, by_month=True)

    data_dir = str(tmp_path / "data")
    append_rows(
        data_dir,
        "labelled_catalogue",
        load(awkward_dir, "labelled_catalogue"),
        by_month=True,
    )
    for table in tables:
        append_rows(data_dir, table, [], by_month=True)
    empty_df = job(spark, data_dir, out_dir)
    assert empty_df.collect() == []

    append_batch(True)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(module, "run_stream", run_and_fail_before_commit)
        job(spark, data_dir, out_dir)
    append_batch(False)
    result_df = job(spark, data_dir, out_dir)
    assert result_df.dtypes == empty_df.dtypes
    assert_rows(result_df, expected(awkward_dir))


@pytest.mark.parametrize(
    ("job", "expected"), [(job, expected) for _, job, _, expected in STREAMS], ids=NAMES
)
def test_streams_single_file_table(spark, sample_dir, job, expected):
    assert_rows(job(spark, sample_dir), expected(sample_dir))


def test_output_is_readable_while_polling_stream_runs(spark, tmp_path, out_dir):
    def make_fetch(fetch_id):
        return {"fetch_id": fetch_id, "fetched_at": datetime(2026, 6, 1, tzinfo=UTC)}

    def wait_for_fetch_count(count):
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            with suppress(MissingOutputError):
                if pages.read_fetch_health(spark, out_dir).select(
                    "fetch_count"
                ).collect() == [(count,)]:
                    return
            time.sleep(0.2)
        pytest.fail(f"the table never showed {count} fetches")

    data_dir = write_tables(tmp_path / "data", info_pages=[make_fetch(1)])
    with ThreadPoolExecutor() as pool:
        pool.submit(
            pages.stream_fetch_health, spark, data_dir, out_dir, poll_every="1 second"
        )
        try:
            wait_for_fetch_count(1)
            append_rows(data_dir, "info_pages", [make_fetch(1), make_fetch(2)])
            wait_for_fetch_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_streamed_rejects_are_quarantined(spark, awkward_dir, out_dir):
    pages.stream_info_ingest(spark, awkward_dir, out_dir)
    rejects_df = (
        VersionedTable(spark, f"{out_dir}/info_stream/quarantine")
        .read()
        .select("fetch_id", "reason")
    )
    assert_rows(
        rejects_df,
        [
            (f["fetch_id"], f["reason"])
            for f in naive_pages.info_fetches(awkward_dir)
            if f["reason"]
        ],
    )


def test_hourly_windows_use_utc_regardless_of_session_time_zone(
    spark, awkward_dir, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_rows(
        pages.stream_fetch_health(spark, awkward_dir),
        sql_reference(pages_sql.STREAM_FETCH_HEALTH)(awkward_dir),
    )


def test_repeated_dst_hour_is_counted_as_two_windows(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    hours = [datetime(2026, 10, 25, hour, tzinfo=UTC) for hour in (0, 1)]
    data_dir = write_tables(
        tmp_path,
        info_pages=[{"fetch_id": hour.hour, "fetched_at": hour} for hour in hours],
    )
    assert_rows(
        pages.stream_fetch_health(spark, data_dir),
        [(hour, 1, 1, 0, 0, 0) for hour in hours],
    )
