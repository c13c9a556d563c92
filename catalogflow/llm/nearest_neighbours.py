"""Approximate nearest neighbour search by inner product.

Every vector is assigned to one leaf in each tree of a `ProjectionForest`, and oversized leaves are split further in
Spark (`leaf_splits`). A query probes leaves from the forest's shared priority queue until its budget is exhausted.
The budget is calibrated on a sample of the queries to reach the target recall against brute-force search.
Clustered vectors need few probes; unstructured vectors need many.

Regardless of the number of trees, each vector belongs to one block, with its neighbours in the first tree. Queries are
routed to the blocks containing members of their leaves, where candidates are deduplicated and scored exactly.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.arrays import (
    flatten_lists,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)
from catalogflow.llm.leaf_splits import descend_levels, split_leaves
from catalogflow.llm.projection_forest import LOWER_LEVELS, ProjectionForest
from catalogflow.llm.samples import bounded_sample
from catalogflow.llm.sharing import (
    WorkerCachedObject,
    materialize_and_join,
    join_lookup,
    materialize_narrow,
)
from catalogflow.operators.balance import spread
from catalogflow.workspace import materialize, release

# A block holds the vectors of 2 ** BLOCK_LEVELS adjacent leaves of the first tree.
BLOCK_LEVELS = 3
# Approximate number of vectors, and of queries, compared per task. Larger blocks are split into tiles.
TILE_ROWS = 8192
QUERY_BATCH_SIZE = 128
MIN_SAMPLE_PER_LEAF = 8
# Initial calibration budget in leaves. The budget is quadrupled until the target recall is reached.
FIRST_TRY_LEAVES = 256

_TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_QUEUE_SCHEMA = "query_id long, leaf long, cost double, weight long, spent long, heights array<float>"


@dataclass(frozen=True)
class VectorIndex:
    """A projection forest with its lower-level split tables (`levels`) and indexed `rows` (vec_id, embedding, leaves).

    `leaf_sizes` is the row count of each fitted leaf. A leaf created by a split has at least `leaf_weight` rows.
    """

    forest: ProjectionForest
    levels: list[DataFrame]
    rows: DataFrame
    leaf_sizes: np.ndarray
    leaf_weight: int


def build_index(
    vectors: DataFrame,
    n_trees: int = 16,
    leaf_rows: int = 512,
    sample_rows: int = 32_768,
    seed: int = 0,
) -> VectorIndex:
    """Fit the forest's top levels on at most `sample_rows` vectors (vec_id, embedding), then index all vectors.

    Leaves hold about `leaf_rows` rows, and exceed twice that only if half are duplicates. Rows with a null vec_id are
    dropped, as are vectors that are null, zero or have a null or non-finite component. Shorter vectors are treated as
    zero-padded. Rows are deduplicated by vec_id, keeping the greatest vector. Other columns are ignored, and empty
    input produces an empty index.
    """
    rows = materialize(_clean_vectors(vectors))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, dimensions, max_norm = rows.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    sample = _to_matrix(
        bounded_sample(rows, sample_rows, "vec_id", seed=seed).toArrow(),
        dimensions or 1,
    )
    n_leaves = max(min(n_rows / leaf_rows, sample_rows / MIN_SAMPLE_PER_LEAF), 1)
    forest = ProjectionForest.fit(
        sample, max_norm or 1.0, n_trees, math.ceil(math.log2(n_leaves)), seed
    )
    cached_forest = WorkerCachedObject(vectors.sparkSession, forest)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = cached_forest.value.leaves(
                _to_matrix(batch, cached_forest.value.dimensions)
            )
            yield batch.append_column("leaves", _matrix_to_list_array(leaves))

    assigned = materialize(
        rows.mapInArrow(assign_leaves, f"{rows.schema.toDDL()}, leaves array<long>")
    )
    release(rows)
    leaf_sizes = np.zeros(forest.thresholds.size, np.int64)
    for leaf, size in (
        assigned.select(F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .collect()
    ):
        leaf_sizes[leaf] = size
    indexed, levels = _split_oversized_leaves(
        assigned, cached_forest, leaf_sizes, 2 * leaf_rows
    )
    return VectorIndex(forest, levels, indexed, leaf_sizes, max(leaf_rows // 2, 1))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    calibration_queries: int = 256,
) -> DataFrame:
    """Return the approximate top `k` neighbours of each query (vec_id, embedding) as query_id, rank, vec_id and score.

    The score is the double-precision inner product, with ties broken by the smaller vec_id. A query never matches its
    own id, and returns all other vectors if there are at most `k`. Queries are cleaned as in `build_index`.
    """
    queries = materialize(_clean_vectors(queries))
    dimensions = index.forest.dimensions
    members = index.rows.withColumn(
        "block", F.shiftright(F.col("leaves")[0], BLOCK_LEVELS)
    )
    routed_queries = _route_queries_to_blocks(
        queries,
        materialize(
            _select_probe_leaves(index, queries, k, recall, calibration_queries)
        ),
        members,
    )

    def rerank_tile(tile_queries: pa.Table, tile_members: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _rerank(
                tile_queries,
                tile_members,
                dimensions,
                k,
                _make_candidate_mask_fn(tile_queries, tile_members),
            )
        )

    routed_queries, members = (
        df.groupBy("block", "tile") for df in _assign_tiles(routed_queries, members)
    )
    top_k = _merge_top_k(
        routed_queries.cogroup(members).applyInArrow(rerank_tile, _TOP_K_SCHEMA), k
    )
    neighbours = top_k.select(
        "query_id",
        F.posexplode(F.arrays_zip("vec_ids", "scores")).alias("place", "found"),
    )
    return neighbours.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "found.vec_ids AS vec_id",
        "found.scores AS score",
    )


def get_probed_leaves(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    calibration_queries: int = 256,
) -> DataFrame:
    """Return the (query_id, leaf) pairs that `search` would probe, to estimate its cost before running it."""
    return _select_probe_leaves(
        index, materialize(_clean_vectors(queries)), k, recall, calibration_queries
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _split_oversized_leaves(
    assigned: DataFrame,
    forest: WorkerCachedObject[ProjectionForest],
    leaf_sizes: np.ndarray,
    max_rows: int,
) -> tuple[DataFrame, list[DataFrame]]:
    """Split leaves larger than `max_rows`. Return the rows with their final leaves, and the lower-level tables."""
    is_oversized = leaf_sizes > max_rows
    if not is_oversized.any():
        return assigned, []
    n_levels = min(
        math.ceil(math.log(leaf_sizes.max() / max_rows, 4 / 3)), LOWER_LEVELS
    )

    def compute_projections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch["leaves"].flatten().to_numpy().reshape(len(batch), -1)
            rows, trees = np.nonzero(is_oversized[leaves])
            projections = forest.value.heights(
                _to_matrix(batch, forest.value.dimensions), n_levels
            )[rows, trees]
            columns = [
                batch["vec_id"].take(rows),
                trees,
                leaves[rows, trees],
                _matrix_to_list_array(projections),
            ]
            yield pa.record_batch(columns, ["vec_id", "tree", "leaf", "heights"])

    rows_to_split = assigned.mapInArrow(
        compute_projections, "vec_id long, tree long, leaf long, heights array<float>"
    )
    members, levels = split_leaves(rows_to_split, len(leaf_sizes), n_levels, max_rows)
    updates = members.groupBy("vec_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tree", "leaf"))).alias("moves")
    )
    leaves = F.transform(
        "leaves",
        lambda leaf, tree: F.coalesce(
            F.try_element_at("moves", tree.cast("long")), leaf
        ),
    )
    reassigned = assigned.join(updates, "vec_id", "left").select(
        "vec_id", "embedding", leaves.alias("leaves")
    )
    return materialize(reassigned) if levels else assigned, levels


def _select_probe_leaves(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, sample_size: int
) -> DataFrame:
    calibrated_budget = _calibrate_budget(
        index, bounded_sample(queries, sample_size, "vec_id"), k, recall
    )
    # Each vector appears in one leaf per tree, so this minimum budget guarantees k other vectors.
    budget = max(calibrated_budget, (k + 1) * len(index.forest.normals))
    return _select_leaves_within_budget(index, spread(queries), budget).select(
        "query_id", "leaf"
    )


def _calibrate_budget(
    index: VectorIndex, sample: DataFrame, k: int, recall: float
) -> int:
    """Return the budget at which the sampled queries reach the target `recall` of their exact neighbours."""
    cached_sample = WorkerCachedObject(sample.sparkSession, sample.toArrow())
    dimensions = index.forest.dimensions

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(cached_sample.value, batch, dimensions, k)

    # The ground truth is small enough to broadcast: k pairs per sampled query.
    ground_truth = _merge_top_k(
        index.rows.drop("leaves").mapInArrow(brute_force_search, _TOP_K_SCHEMA), k
    )
    pairs = index.rows.join(
        F.broadcast(
            ground_truth.select("query_id", F.explode("vec_ids").alias("vec_id"))
        ),
        "vec_id",
    )
    neighbour_leaves = materialize(
        pairs.select("query_id", "vec_id", F.explode("leaves").alias("leaf"))
    )
    budget = FIRST_TRY_LEAVES * index.leaf_weight
    while True:
        with_probes = neighbour_leaves.join(
            _select_leaves_within_budget(index, sample, budget),
            ["query_id", "leaf"],
            "left",
        )
        first_hits = with_probes.groupBy("query_id", "vec_id").agg(
            F.coalesce(F.min("spent"), F.lit(budget))
        )
        spent = first_hits.toArrow()[-1].to_numpy()
        required_budget = (
            int(np.quantile(spent, recall, method="higher")) + 1 if len(spent) else 0
        )
        if required_budget <= budget:
            return required_budget
        budget *= 4


def _select_leaves_within_budget(
    index: VectorIndex, queries: DataFrame, budget: int
) -> DataFrame:
    """Return the leaves each query probes within the budget. A leaf's weight is a lower bound on its row count."""
    forest_and_weights = WorkerCachedObject(
        queries.sparkSession,
        (index.forest, np.minimum(index.leaf_sizes, index.leaf_weight)),
    )
    n_levels = len(index.levels)

    def probe_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                yield _probe_top_leaves(
                    batch.slice(start, QUERY_BATCH_SIZE),
                    budget,
                    n_levels,
                    *forest_and_weights.value,
                )

    return descend_levels(
        queries.mapInArrow(probe_leaves, _QUEUE_SCHEMA),
        index.levels,
        len(index.leaf_sizes),
        budget,
    )


def _probe_top_leaves(
    queries: pa.RecordBatch,
    budget: int,
    n_levels: int,
    forest: ProjectionForest,
    weights: np.ndarray,
) -> pa.RecordBatch:
    """Return each query's priority queue entries for non-empty fitted leaves, up to the budget."""
    entries, projections = [], []
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), _to_matrix(queries, forest.dimensions)
    ):
        spent = 0
        projections_by_tree = forest.query_heights(query, n_levels)
        for leaf, cost in forest.visit(query):
            if weight := int(weights[leaf]):
                entries.append((query_id, leaf, cost, weight, spent))
                projections.append(
                    projections_by_tree[leaf // forest.thresholds.shape[1]]
                )
                spent += weight
            if spent >= budget:
                break
    table = np.array(
        entries,
        [
            ("query_id", "i8"),
            ("leaf", "i8"),
            ("cost", "f8"),
            ("weight", "i8"),
            ("spent", "i8"),
        ],
    )
    projections = _matrix_to_list_array(
        np.array(projections, np.float32).reshape(len(table), n_levels)
    )
    return pa.record_batch(
        {name: table[name] for name in table.dtype.names} | {"heights": projections}
    )


def _route_queries_to_blocks(
    queries: DataFrame, probed_leaves: DataFrame, members: DataFrame
) -> DataFrame:
    """Replicate each query, with its probed `leaves`, to every block that contains members of those leaves.

    A leaf's blocks are stored as a bitmap of 64-bit words, so a query's blocks can be unioned without enumerating them.
    """
    bit = F.expr("shiftleft(1L, int(block % 64))").alias("bit")
    leaf_blocks = members.select(
        F.shiftright("block", 6).alias("word"), bit, F.explode("leaves").alias("leaf")
    )
    leaf_bitmaps = leaf_blocks.groupBy("leaf", "word").agg(
        F.bit_or("bit").alias("bits")
    )
    by_query = materialize_and_join(probed_leaves, leaf_bitmaps, ["leaf"]).groupBy(
        F.col("query_id").alias("vec_id"), "word"
    )
    query_bitmaps = by_query.agg(
        F.bit_or("bits").alias("bits"), F.collect_list("leaf").alias("leaves")
    )
    bit_positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)),
        lambda position: F.bit_get("bits", position) == 1,
    )
    blocks = F.transform(bit_positions, lambda position: 64 * F.col("word") + position)
    return materialize(query_bitmaps.join(queries, "vec_id")).withColumn(
        "block", F.explode(blocks)
    )


def _assign_tiles(
    queries: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides across tiles so that each query-vector pair in a block appears in exactly one tile."""
    n_buckets = F.ceil(F.count("*") / TILE_ROWS)
    grids = queries.groupBy("block").agg(n_buckets.alias("height"))
    grids = materialize_narrow(
        grids.join(members.groupBy("block").agg(n_buckets.alias("width")), "block")
    )
    height, width = F.col("height"), F.col("width")
    row = F.pmod(F.xxhash64("vec_id"), height)
    column = F.pmod(F.xxhash64("vec_id"), width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    column_tiles = F.sequence(column, height * width - 1, width)
    payload_columns = ["vec_id", "embedding", "leaves"]
    queries, members = (
        join_lookup(df, grids, ["block"]).select(
            "block", F.explode(tiles).alias("tile"), *payload_columns
        )
        for df, tiles in ((queries, row_tiles), (members, column_tiles))
    )
    return queries, members


def _make_candidate_mask_fn(
    queries: pa.Table, members: pa.Table
) -> Callable[[slice], np.ndarray]:
    """Return a function that maps a slice of queries to a boolean mask of the members in each query's leaves."""
    leaf_ids, leaf_counts = flatten_lists(members["leaves"])
    order = np.argsort(leaf_ids.to_numpy(), kind="stable")
    leaf_ids, member_idx = (
        leaf_ids.to_numpy()[order],
        np.arange(len(members)).repeat(leaf_counts)[order],
    )

    def build_mask(query_slice: slice) -> np.ndarray:
        query_leaves = queries["leaves"][query_slice].to_numpy()
        mask = np.zeros((len(query_leaves), len(members)), bool)
        for row, leaves in zip(mask, query_leaves):
            starts = np.searchsorted(leaf_ids, leaves)
            row[
                member_idx[
                    concat_ranges(
                        starts, np.searchsorted(leaf_ids, leaves, "right") - starts
                    )
                ]
            ] = True
        return mask

    return build_mask


def _rerank(
    queries: pa.Table,
    members: pa.Table | pa.RecordBatch,
    dimensions: int,
    k: int,
    candidate_mask_fn: Callable[[slice], np.ndarray] | None = None,
) -> list[pa.RecordBatch]:
    """Return each query's top `k` members by exact score, filtered by `candidate_mask_fn` if given."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = members["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries, dimensions)
    vectors = _to_matrix(members, dimensions)
    tolerance = (
        1e-12
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    results = [_select_top_k(query_ids[:0], vec_ids[:0], np.zeros(0), k)]
    for start in range(0, len(query_vectors), QUERY_BATCH_SIZE):
        query_slice = slice(start, start + QUERY_BATCH_SIZE)
        mask = query_ids[query_slice, None] != vec_ids
        if candidate_mask_fn:
            mask &= candidate_mask_fn(query_slice)
        if not len(candidate_idx := np.flatnonzero(mask.any(axis=0))):
            continue
        mask = mask.take(candidate_idx, axis=1)
        kth = max(len(candidate_idx) - k, 0)
        approx_scores = np.where(
            mask, query_vectors[query_slice] @ vectors[candidate_idx].T, -np.inf
        )
        threshold = (
            np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[query_slice]
        )
        query_idx, positions = np.nonzero(mask & (approx_scores >= threshold[:, None]))
        member_idx = candidate_idx[positions]
        # Sum in a fixed order so equal vectors score identically in every tile. A matrix product can't guarantee that.
        scores = sum(
            q[query_idx] * v[member_idx]
            for q, v in zip(query_vectors[query_slice].T, vectors.T)
        )
        results.append(
            _select_top_k(
                query_ids[query_slice][query_idx], vec_ids[member_idx], scores, k
            )
        )
    return results


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge partial top-k results into one row per query, streaming one batch at a time to bound memory."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            top_k = _select_top_k(
                *map(np.concatenate, zip(*map(_flatten_top_k, [*pending, batch]))), k
            )
            yield top_k[:-1]
            pending = [top_k[-1:]]
        yield from pending

    return (
        partial_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, _TOP_K_SCHEMA)
    )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the `k` highest-scoring distinct vectors per query, in ascending query_id order."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = np.delete(
        order,
        np.flatnonzero(
            (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
        )
        + 1,
    )
    unique_query_ids, starts, counts = np.unique(
        query_ids[order], return_index=True, return_counts=True
    )
    top_k_idx = order[concat_ranges(starts, np.minimum(counts, k))]
    offsets = counts_to_offsets(np.minimum(counts, k))
    return pa.record_batch(
        {
            "query_id": unique_query_ids,
            "vec_ids": to_list_array(vec_ids[top_k_idx], offsets),
            "scores": to_list_array(scores[top_k_idx], offsets),
        }
    )


def _flatten_top_k(best: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vec_ids, counts = flatten_lists(best["vec_ids"])
    return (
        best["query_id"].to_numpy().repeat(counts),
        vec_ids.to_numpy(),
        best["scores"].flatten().to_numpy(),
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    values, counts = flatten_lists(rows["embedding"])
    matrix = np.zeros((len(counts), counts.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < counts[:, None]] = values.to_numpy()
    return matrix[:, :dimensions]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
