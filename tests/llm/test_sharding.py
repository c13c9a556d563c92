import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from catalogflow.llm import sharding
from catalogflow.llm.jobs import balanced_shards
from catalogflow.llm.sharding import assign_shards, write_shards
from catalogflow.operators.small import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, plan_uses_python
from tests.support.compare import assert_rows
from tests.support.tables import load


def smallest_capacity(sizes, n_shards):
    """Return the minimum shard capacity, using dynamic programming over all contiguous splits."""
    best = ends = [0, *accumulate(sizes)]
    for _ in range(n_shards - 1):
        best = [
            min(max(best[split], end - ends[split]) for split in range(i + 1))
            for i, end in enumerate(ends)
        ]
    return best[-1]


def shard_sizes(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(row.slot for row in members) == list(range(len(members)))
        for members in shards.values()
    )
    return [sum(row.size for row in shards[shard_id]) for shard_id in sorted(shards)]


@pytest.mark.parametrize(
    ("n_groups", "hot_group", "n_shards"),
    [(300, None, 7), (300, 150, 12), (200, 199, 9), (3, 0, 5), (20, None, 1)],
)
def test_shards_are_contiguous_and_minimize_max_size(
    spark, monkeypatch, as_if_large, n_groups, hot_group, n_shards
):
    monkeypatch.setattr(sharding, "FAN_OUT", 8)
    rng = random.Random(n_shards)
    groups = [
        [rng.randrange(1, 400) for _ in range(rng.randrange(1, 4))]
        for _ in range(n_groups)
    ]
    if hot_group is not None:
        groups[hot_group] = [100] * 500
    items = [(key, key, size) for key, sizes in enumerate(groups) for size in sizes]
    df = create_local_df(
        spark, rng.sample(items, len(items)), "doc_id long, key int, bytes long"
    )
    rows = assign_shards(
        df, n_shards, ["key"], group=F.col("key"), size=F.col("bytes")
    ).collect()

    assert [row.key for row in sorted(rows, key=lambda row: (row.shard, row.slot))] == [
        key for key, _, _ in items
    ]
    assert len({(row.key, row.shard) for row in rows}) == n_groups
    sizes = shard_sizes(rows)
    assert len(sizes) == min(n_shards, n_groups)
    assert max(sizes) == smallest_capacity(map(sum, groups), n_shards)
    if n_groups > 100:
        assert sorted(sizes)[-2] < 2 * min(sizes)


def test_edge_case_rows_are_assigned_slots_and_written(spark, odd_docs, out_dir):
    assigned = assign_shards(odd_docs, 3, carry=odd_docs.columns)
    assert assigned.columns == odd_docs.columns
    expected = [
        (doc_id, len((text or "").encode()) + 16, "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(assigned.select("doc_id", "size", "group"), expected)
    write_shards(assigned, out_dir)
    written = spark.read.parquet(out_dir).collect()
    assert len(shard_sizes(written)) == 3
    assert len({(row.text or "", row.shard) for row in written}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 4).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(no_docs, 0)


def test_shard_manifest_on_sample_data(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"].encode() for row in load(tiny_dir, "documents")}
    manifest = balanced_shards(spark, tiny_dir)
    assert not plan_uses_python(manifest)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(manifest.drop("shard", "slot"), expected)
    rows = manifest.orderBy("shard", "slot").collect()
    group_sizes = defaultdict(int)
    for row in rows:
        group_sizes[texts[row.doc_id]] += row.size
    assert len(shard_sizes(rows)) == 40
    assert max(shard_sizes(rows)) == smallest_capacity(group_sizes.values(), 40)
