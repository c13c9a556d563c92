"""Conversation prefix trie: finds shared prefixes and measures how much text prefix sharing would save.

A node is a sequence of leading turns, identified by its digest. A conversation visits one node at each depth. The trie
is partitioned into shards of bounded size. Within a shard, a minimal perfect hash maps nodes to slots, visits are
scattered into flat arrays, and subtree totals are aggregated bottom-up through the array of parent slots.

A subtree with few visits fits in one shard. The nodes above those subtrees, such as a system prompt shared by a third
of all conversations, form the trunk. Trunk visits are counted with a regular aggregation, and the totals of the child
subtrees are then rolled up into the trunk.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from catalogflow.llm.perfect_hash import PerfectHash
from catalogflow.operators.balance import (
    SALT_BUCKETS_PER_PARTITION,
    lookup_join,
    semi_join,
    anti_join,
)
from catalogflow.operators.ordering import number_rows
from catalogflow.workspace import materialize, materialize_result

# Bounds on the target number of rows per shard. The maximum corresponds to roughly 25 MB.
MAX_SHARD_ROWS = 250_000
MIN_SHARD_ROWS = 32
# Turns and ids are aggregated in blocks of this size, so no task has to hold a whole conversation or all its duplicates.
BLOCK_SIZE = 4096

_DIGEST = ["high", "low"]
_PARENT = ["parent_high", "parent_low"]
_NODE_COLUMNS = [*_DIGEST, *_PARENT, "depth", "tokens"]
_TOTAL_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
_NODE_SCHEMA = ", ".join(
    f"{name} long"
    for name in [
        *_NODE_COLUMNS,
        "n_convs",
        *_TOTAL_COLUMNS,
        "conv_id",
        "parent_conv_id",
    ]
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as `nodes` and `ends`, which maps each conv_id to its terminal node.

    Each node has its digest (`node`), its parent's digest (`parent`), its depth, the number of conversations with that
    prefix (n_convs), their minimum id (conv_id), the parent's minimum id (parent_conv_id), and n_children. Two totals
    cover its subtree, including the node itself: n_leaves, and saved_tokens, the number of code points saved by
    processing each node only once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from (conv_id, turn, role, text) rows. Ids in `conversations` are included even without turns.

    The root, at depth 0, has no text and no parent. Turns are ordered by `turn`, nulls first, with ties broken
    deterministically by content. A duplicate row counts as an additional turn. A null role or text is treated as empty,
    and texts of any length are compared in full, by digest. Rows with a null conv_id and all other columns are ignored.
    If there are no conversations, the trie has no nodes.
    """
    spark = turns.sparkSession
    visits = materialize_result(spark, lambda: _build_node_visits(turns, conversations))
    nodes = materialize_result(spark, lambda: _build_nodes(visits))
    parent = F.when(F.col("depth") > 0, _digest_to_bytes(_PARENT)).alias("parent")
    node = _digest_to_bytes(_DIGEST).alias("node")
    return PrefixTrie(
        nodes.select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            *_TOTAL_COLUMNS,
            node,
            parent,
        ),
        visits.filter("visits_left = 1").select("conv_id", node),
    )


def with_ends_checksum(trie: PrefixTrie) -> DataFrame:
    """Add ends_sha256 to each node: the SHA-256 of the ids of conversations that end there, e.g. '3,7,12' or ''.

    Ids are sorted and concatenated per block. Only the sequential hashing of a node's blocks runs in a single task.
    """
    blocks = trie.ends.groupBy("node", _block_index("conv_id")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
        .cast("binary")
        .alias("ids")
    )
    sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block")
    checksums = sorted_blocks.mapInArrow(
        _hash_blocks, "node binary, ends_sha256 string"
    )
    joined = trie.nodes.join(checksums, "node", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )
    return joined.select(*trie.nodes.columns, "ends_sha256")


def number_turns(
    turns: DataFrame, order: Sequence[str], alias: str
) -> tuple[DataFrame, DataFrame | None]:
    """Number turns from 1 and return those of regular and of oversized conversations (None if there are none).

    A single task can sort a regular conversation, so only those above BLOCK_SIZE turns incur the cost of slicing.
    """
    oversized_convs = materialize(
        turns.groupBy("conv_id").count().filter(F.col("count") > BLOCK_SIZE)
    )
    row_number = (
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).cast("long")
    )
    if oversized_convs.isEmpty():
        return turns.withColumn(alias, row_number), None
    regular_turns = anti_join(turns, oversized_convs, ["conv_id"]).withColumn(
        alias, row_number
    )
    return regular_turns, number_rows(
        semi_join(turns, oversized_convs, ["conv_id"]), ["conv_id"], order, alias
    )


def _build_node_visits(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and depth, with the node columns and the visits remaining, including this one.

    A prefix digest is the XOR of its turn hashes, each keyed by depth, so it can be combined from per-block digests.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    content_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    ).alias("said")
    conv_id = F.col("conv_id").cast("long")
    hashed_turns = materialize(
        turns.select(
            conv_id, "turn", content_hash, F.length(text).alias("tokens")
        ).dropna(subset="conv_id")
    )
    conv_ids = (
        (hashed_turns.limit(0) if conversations is None else conversations)
        .select(conv_id)
        .dropna()
    )
    turn_counts = (
        hashed_turns.unionByName(conv_ids, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(F.count("said").alias("last"))
    )
    root_visits = turn_counts.select(
        *(F.lit(0).alias(name) for name in _NODE_COLUMNS),
        "conv_id",
        F.expr("last + 1 AS visits_left"),
    )

    regular_turns, oversized_turns = number_turns(
        hashed_turns, ["turn", "said"], "depth"
    )
    conv_window = Window.partitionBy("conv_id")
    initial_columns = {
        "last": F.count("*").over(conv_window),
        **{f"{half}_before": F.lit(0) for half in _DIGEST},
    }
    visits = _accumulate_prefix_digests(
        _hash_turns(regular_turns).withColumns(initial_columns), conv_window
    ).unionByName(root_visits)
    if oversized_turns is None:
        return visits
    return visits.unionByName(
        _accumulate_prefix_digests(
            _with_block_prefix_digest(_hash_turns(oversized_turns)),
            Window.partitionBy("conv_id", "block"),
        )
    )


def _hash_turns(numbered_turns: DataFrame) -> DataFrame:
    hashes = (F.xxhash64(F.lit(half), "depth", "said").alias(half) for half in _DIGEST)
    return numbered_turns.select("conv_id", "depth", "tokens", *hashes)


def _with_block_prefix_digest(turns: DataFrame) -> DataFrame:
    """Add each turn's block index, the digest of all preceding blocks, and the conversation's maximum depth (`last`)."""
    turns = turns.select("*", _block_index("depth"))
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = turns.groupBy("conv_id", "block").agg(
        F.max("depth").alias("last"), *(F.bit_xor(half).alias(half) for half in _DIGEST)
    )
    prefix_digest = (
        F.zeroifnull(F.bit_xor(half).over(preceding_window)).alias(f"{half}_before")
        for half in _DIGEST
    )
    block_prefixes = blocks.select(
        "conv_id",
        "block",
        F.max("last").over(conv_window).alias("last"),
        *prefix_digest,
    )
    return turns.join(block_prefixes, ["conv_id", "block"])


def _accumulate_prefix_digests(turns: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute node visits with a running XOR. Each turn must carry the digest preceding its window partition."""
    running_window = window.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    digest = {
        half: F.bit_xor(half).over(running_window).bitwiseXOR(F.col(f"{half}_before"))
        for half in _DIGEST
    }
    return turns.withColumns({f"{half}_here": digest[half] for half in _DIGEST}).select(
        *(F.col(f"{half}_here").alias(half) for half in _DIGEST),
        *(
            F.col(f"{half}_here").bitwiseXOR(F.col(half)).alias(name)
            for half, name in zip(_DIGEST, _PARENT)
        ),
        "depth",
        F.col("tokens").cast("long"),
        "conv_id",
        (F.col("last") - F.col("depth") + 1).alias("visits_left"),
    )


def _build_nodes(visits: DataFrame) -> DataFrame:
    n_visits = visits.count()
    n_buckets = (
        int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * SALT_BUCKETS_PER_PARTITION
    )
    shard_rows = min(max(n_visits // n_buckets, MIN_SHARD_ROWS), MAX_SHARD_ROWS)
    node_counts = visits.groupBy(_NODE_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("visits_left").alias("visits_below"),
    )
    trunk = materialize(
        node_counts.filter((F.col("visits_below") > shard_rows) | (F.col("depth") == 0))
    )

    # A conversation has at most shard_rows visits outside the trunk, and the first is to the root of its subtree.
    subtree_root = F.min_by("high", "depth").over(Window.partitionBy("conv_id"))
    shard = F.pmod(subtree_root, F.lit(n_visits // shard_rows + 1))
    subtree_visits = anti_join(visits, trunk, _DIGEST).withColumns(
        {"shard": shard, "n_convs": F.lit(1)}
    )
    parts = [
        _aggregate_shards(
            subtree_visits.withColumns(dict.fromkeys(_TOTAL_COLUMNS, F.lit(0)))
        )
    ]
    shard_roots = _get_shard_roots(parts[0])
    for lower_bound, upper_bound in _get_trunk_depth_ranges(trunk):
        child_roots = (
            shard_roots.union(_get_shard_roots(parts[-1]))
            if len(parts) > 1
            else shard_roots
        )
        trunk_shard = trunk.filter(
            F.col("depth").between(lower_bound + 1, upper_bound)
        ).withColumn("shard", F.lit(lower_bound))
        children = child_roots.filter(
            F.col("depth").between(lower_bound + 2, upper_bound + 1)
        ).groupBy(_PARENT)
        child_totals = children.agg(
            F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")
        ).toDF(*_DIGEST, *_TOTAL_COLUMNS)
        parts.append(
            _aggregate_shards(trunk_shard.join(child_totals, _DIGEST, "left").fillna(0))
        )

    nodes = reduce(DataFrame.union, parts)
    parents = trunk.select(*_DIGEST, "conv_id").toDF(*_PARENT, "parent_conv_id")
    roots_with_parent = lookup_join(
        _get_shard_roots(nodes).drop("parent_conv_id"), parents, _PARENT
    )
    return nodes.filter("parent_conv_id IS NOT NULL OR depth = 0").unionByName(
        roots_with_parent
    )


def _get_shard_roots(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose parent is in another shard."""
    return nodes.filter("parent_conv_id IS NULL AND depth > 0")


def _get_trunk_depth_ranges(trunk: DataFrame) -> list[tuple[int, int]]:
    """Return one (lower, upper] depth range per trunk shard, deepest first. Only very long conversations need several."""
    n_nodes, max_depth = trunk.agg(F.count("*"), F.zeroifnull(F.max("depth"))).first()
    n_shards = math.ceil(n_nodes / MAX_SHARD_ROWS)
    probabilities = [i / n_shards for i in range(1, n_shards)]
    boundaries = (
        trunk.approxQuantile("depth", probabilities, 0.1 / n_shards)
        if probabilities
        else []
    )
    return list(pairwise(sorted({-1, *map(int, boundaries), max_depth})))[::-1]


def _aggregate_shards(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.groupBy("shard").applyInArrow(_aggregate_shard, _NODE_SCHEMA)
    )


def _aggregate_shard(rows: pa.Table) -> pa.Table:
    """Aggregate to one row per node. Each input row holds n_convs visits and the totals of children in other shards."""
    columns = {
        name: rows[name].to_numpy()
        for name in [*_NODE_COLUMNS, "conv_id", "n_convs", *_TOTAL_COLUMNS]
    }
    digests = np.column_stack([columns[half] for half in _DIGEST])
    hash_table = PerfectHash(digests)
    slots = hash_table.slots(digests)
    nodes = {
        name: np.zeros(len(hash_table), np.int64)
        for name in [*_NODE_COLUMNS, "n_convs", *_TOTAL_COLUMNS]
    }
    for name in _NODE_COLUMNS:
        nodes[name][slots] = columns[name]
        if (nodes[name][slots] != columns[name]).any():
            raise ValueError("two different prefixes have the same digest")
    for name in ["n_convs", *_TOTAL_COLUMNS]:
        np.add.at(nodes[name], slots, columns[name])
    nodes["conv_id"] = np.full(len(hash_table), np.iinfo(np.int64).max)
    np.minimum.at(nodes["conv_id"], slots, columns["conv_id"])

    parents = np.where(
        nodes["depth"] > 0,
        hash_table.slots(np.column_stack([nodes[half] for half in _PARENT])),
        -1,
    )
    children = np.flatnonzero(parents >= 0)
    nodes["n_children"] += np.bincount(parents[children], minlength=len(hash_table))
    nodes["n_leaves"] += nodes["n_children"] == 0
    nodes["saved_tokens"] += (nodes["n_convs"] - 1) * nodes["tokens"]
    children = children[np.argsort(-nodes["depth"][children])]
    for level in np.split(
        children, np.flatnonzero(np.diff(nodes["depth"][children])) + 1
    ):
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(nodes[name], parents[level], nodes[name][level])
    return pa.table(
        nodes
        | {"parent_conv_id": pa.array(nodes["conv_id"][parents], mask=parents < 0)}
    )


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_checksum(blocks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(blocks)[1])
        for _, ids in blocks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    blocks = (
        block
        for batch in batches
        for block in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    checksums = (
        (node, compute_checksum(node_blocks))
        for node, node_blocks in groupby(blocks, key=lambda block: block[0])
    )
    for chunk in batched(checksums, BLOCK_SIZE):
        yield pa.record_batch(
            [pa.array(values) for values in zip(*chunk)], ["node", "ends_sha256"]
        )


def _block_index(column: str) -> Column:
    return F.call_function("div", F.col(column), F.lit(BLOCK_SIZE)).alias("block")


def _digest_to_bytes(digest_columns: list[str]) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in digest_columns)))
