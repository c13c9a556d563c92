"""Tests that each micro-batch reads and writes only the buckets it affects, however long the stream has run."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from catalogflow.operators.small import create_local_df
from catalogflow.sources.manifests import Output
from catalogflow.streaming import records, tables
from catalogflow.streaming.buckets import BUCKET, MAX_MODULUS, Buckets
from catalogflow.streaming.tables import BucketedTable, deduplicate_by_max
from tests.support.compare import assert_rows
from tests.support.tables import append_rows, write_tables

SCHEMA = "key long, at long"


def parse_bucket_ids(paths):
    return {re.search(r"_bucket=(\d+)", path)[1] for path in paths}


def spy_on_scans(monkeypatch):
    scanned_paths, original_scan = [], Output.scan

    def record_scan(output, folders, schema=None):
        scanned_paths.extend(map(output.location, folders := list(folders)))
        return original_scan(output, folders, schema)

    monkeypatch.setattr(Output, "scan", record_scan)
    return scanned_paths


def test_batches_read_and_rewrite_only_affected_buckets(spark, out_dir, monkeypatch):
    scanned_paths = spy_on_scans(monkeypatch)
    rng = random.Random(5)
    table = BucketedTable(spark, out_dir, ["key"], deduplicate_by_max("key", "at"))
    table.create(create_local_df(spark, [], SCHEMA).schema, buckets=8)
    expected, rows_written = {}, {}
    for batch_id in range(100):
        keys = rng.sample(range(2000), 2) if batch_id else range(2000)
        parts_before = set(table.output.parts())
        scanned_paths.clear()
        stored_df = table.add(
            create_local_df(spark, [(key, batch_id) for key in keys], SCHEMA), batch_id
        )
        affected_buckets = parse_bucket_ids(stored_df.inputFiles())
        assert (
            parse_bucket_ids(scanned_paths)
            == {part.name for part in parts_before ^ set(table.output.parts())}
            == affected_buckets
        )
        expected |= dict.fromkeys(keys, batch_id)
        for file in set(Path(out_dir).rglob("*.parquet")) - set(rows_written):
            rows_written[file] = pq.read_metadata(file).num_rows
    assert_rows(table.read(), expected.items())
    # Each row is written once, then rewritten at each of two compaction levels.
    assert sum(rows_written.values()) <= 3 * (2000 + 2 * 99)
    assert max(Counter(part.name for part in table.output.parts()).values()) <= 9


def test_replays_and_restarts_are_idempotent_and_cleanup_is_limited_to_current_run(
    spark, out_dir, monkeypatch
):
    def open_table():
        table = BucketedTable(
            spark,
            out_dir,
            ["key"],
            lambda df: df.groupBy("key").sum("at").toDF("key", "at"),
        )
        table.create(create_local_df(spark, [], SCHEMA).schema, buckets=2)
        return table

    monkeypatch.setattr(tables, "GRACE_BATCHES", 1)
    first_run_files = (
        open_table().add(create_local_df(spark, [(7, 1)], SCHEMA), 0).inputFiles()
    )
    table = open_table()
    for batch_id in range(1, 10):
        rows = [] if batch_id == 5 else [(7, 1)]
        for _ in range(2):
            assert_rows(table.add(create_local_df(spark, rows, SCHEMA), batch_id), rows)
    assert_rows(table.read(), [(7, 9)])
    assert_rows(table.read(before_batch=9), [(7, 8)])
    remaining_files = {file.name for file in Path(out_dir).rglob("*.parquet")}
    assert remaining_files == {
        Path(file).name for file in [*first_run_files, *table.read().inputFiles()]
    }


def test_split_reassigns_only_keys_in_split_bucket(spark):
    initial_layout = Buckets(3)
    split_layout = initial_layout.split({1: 3})
    layouts = [initial_layout, split_layout, split_layout.split({13: 2})]
    assignments = [
        dict(buckets.place(spark.range(600), ["id"]).select("id", BUCKET).collect())
        for buckets in layouts
    ]
    assert (
        [len(set(assignment.values())) for assignment in assignments]
        == [buckets.count for buckets in layouts]
        == [3, 6, 7]
    )
    for before, after, split_bucket in zip(assignments, assignments[1:], [1, 13]):
        assert all(
            (after[key] != bucket) == (bucket == split_bucket)
            for key, bucket in before.items()
        )
    assert Buckets(MAX_MODULUS).split({5: 2}).splits == []


def test_growing_table_splits_buckets_to_bound_key_lookup_cost(spark, out_dir):
    expected, bucket_bytes = {}, 12_000
    for batch_id in range(7):
        table = BucketedTable(spark, out_dir, ["key"], deduplicate_by_max("key", "at"))
        table.create(
            create_local_df(spark, [], SCHEMA).schema,
            buckets=1,
            bucket_bytes=bucket_bytes,
        )
        previous = dict(expected)
        batch = dict.fromkeys(range(4000 * batch_id, 4000 * batch_id + 5000), batch_id)
        assert table.add(
            create_local_df(spark, batch.items(), SCHEMA), batch_id
        ).count() == len(batch)
        expected |= batch
    assert_rows(table.read(), expected.items())
    assert_rows(table.read(before_batch=6), previous.items())
    assert sum(part.size for part in table.output.parts()) > 10 * bucket_bytes

    lookup_df = create_local_df(spark, [(4500, 0)], SCHEMA)
    for before_batch, value in [(1, 0), (None, 1)]:
        pruned_df = table.read(before_batch=before_batch, near=lookup_df)
        assert_rows(pruned_df.filter("key = 4500"), [(4500, value)])
        assert (
            sum(
                Path(file.removeprefix("file://")).stat().st_size
                for file in pruned_df.inputFiles()
            )
            <= 2 * bucket_bytes
        )


def test_hot_key_bucket_is_not_split_on_every_batch(spark, out_dir):
    table = BucketedTable(spark, out_dir, ["key"])
    table.create(
        create_local_df(spark, [], SCHEMA).schema, buckets=1, bucket_bytes=2000
    )
    rows = [(7, at) for at in range(10_000)]
    for batch_id in range(10):
        table.add(create_local_df(spark, rows[batch_id::10], SCHEMA), batch_id)
    assert_rows(table.read(near=create_local_df(spark, rows[:1], SCHEMA)), rows)
    assert 1 <= len(table.output.manifest().notes["splits"]) <= 4
    assert sum(
        pq.read_metadata(file).num_rows for file in Path(out_dir).rglob("*.parquet")
    ) <= 3 * len(rows)


def test_license_batch_scans_only_bucket_of_updated_system(
    spark, tmp_path, out_dir, monkeypatch
):
    def make_record(record_id, system_name, license_text):
        return {
            "record_id": record_id,
            "system_name": system_name,
            "license": license_text,
        }

    data_dir = write_tables(
        tmp_path / "data",
        info_records=[make_record(n, f"S{n}", "commercial") for n in range(200)],
    )
    records.stream_license_changes(spark, data_dir, out_dir, buckets=16)
    append_rows(data_dir, "info_records", [make_record(200, "S7", "Open Source")])
    scanned_paths = spy_on_scans(monkeypatch)
    assert_rows(
        records.stream_license_changes(spark, data_dir, out_dir),
        [(200, "S7", None, "N", "Y")],
    )
    assert (
        len(parse_bucket_ids(path for path in scanned_paths if "codes_seen" in path))
        == 1
    )
