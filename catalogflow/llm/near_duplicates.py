"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Each distinct shingle set is indexed by every (coordinate, value) of its signature.
2. Prefix filtering: two sets with T collisions must share a posting list in their *prefixes*, that is, their lists
   excluding the T - 1 longest. Only the prefixes are merged. The long lists produced by common passages are skipped:
   a candidate is checked against them using its signature, and pruned as soon as it cannot reach T.
3. Pairs that reach T are verified on their full shingle sets, and the edges are merged into connected components.

Large duplicate groups are never expanded into pairs. Identical sets are deduplicated first. Each set is then compared
with its *leader*, the posting list head it collides with most often. Those that match form a *star* cluster whose
internal pairs need no comparison. All remaining cross-star pairs are counted and verified in tiles of bounded size.
Pages that share a template collide often without being duplicates. They are pruned by their unique shingle counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.links import find_connected_components
from catalogflow.llm.minhash import SET_FIELDS, MinHash
from catalogflow.llm.sharing import (
    materialize_and_join,
    join_lookup,
    join_sparse_lookup,
    partitions_for,
    materialize_narrow,
)
from catalogflow.llm.texts import make_text_udf
from catalogflow.operators.keyed import latest_per_key
from catalogflow.workspace import materialize, materialize_result, release

# Approximate number of signatures on each side of a posting list tile.
TILE_SIGNATURES = 4096
# Approximate number of shingle sets per block; fewer if their combined size exceeds BLOCK_SHINGLES.
BLOCK_SETS = 256
BLOCK_SHINGLES = 500_000

_SET_KEY = ["n_shingles", "set_hash", "set_check"]
_MAX_RANK = 2**63 - 1


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return n_shingles, component_id (the smallest connected doc_id) and kept (doc_id == component_id) per doc_id.

    Texts are never truncated. A text that is null or has no words matches nothing. Rows with a null doc_id are dropped,
    and duplicate rows count once. If an id has several texts, the one with the most shingles is used, with ties broken
    by hash. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text"
    )
    return materialize_result(
        docs.sparkSession, lambda: _find_components(texts, minhash)
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all their columns.

    Rows with a null doc_id are dropped. For duplicate ids, the longest text is kept, with ties broken by row hash.
    """
    rows = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    dedup_results = find_near_duplicates(docs, minhash).join(
        rows.groupBy("doc_id").count(), "doc_id"
    )
    # Most rows pass through unchanged, so join the texts only against ids that are dropped or have multiple rows.
    affected_ids = materialize_narrow(
        dedup_results.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    unaffected_rows = join_sparse_lookup(rows, affected_ids, "doc_id", "left").filter(
        "kept IS NULL"
    )
    duplicate_id_rows = join_sparse_lookup(rows, affected_ids.filter("kept"), "doc_id")
    precedence = F.struct(F.length("row.text"), F.xxhash64(F.to_json("row")))
    deduplicated_rows = duplicate_id_rows.groupBy("doc_id").agg(
        F.max_by("row", precedence).alias("row")
    )
    return unaffected_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _find_components(texts: DataFrame, minhash: MinHash) -> DataFrame:
    sketch_udf = make_text_udf(minhash.sketch, f"{SET_FIELDS}, keys array<long>")
    sketches = texts.select("doc_id", sketch_udf("text").alias("sketch"))
    sketches = materialize(
        sketches.select(
            "doc_id", "sketch.*", F.monotonically_increasing_id().alias("sketch_no")
        )
    )
    documents = materialize_narrow(
        latest_per_key(sketches, ["doc_id"], _SET_KEY, [*_SET_KEY, "sketch_no"])
    )
    # Deduplicate identical shingle sets, using the smallest doc_id (`original`) as the representative.
    distinct_sets = materialize_narrow(
        documents.filter("n_shingles > 0")
        .groupBy(*_SET_KEY)
        .agg(
            F.min("doc_id").alias("original"),
            F.min("sketch_no").alias("sketch_no"),
            F.count("*").alias("copies"),
        )
    )
    with partitions_for(texts.sparkSession, sketches.count() * minhash.coordinates):
        prefixes = _build_prefixes(
            _find_candidate_signatures(sketches, distinct_sets, minhash), minhash
        )
    members = _assign_stars(_with_shingle_sets(prefixes, texts, minhash), minhash)
    star_edges = members.select(F.col("doc_id").alias("a"), F.col("star").alias("b"))
    candidates = _drop_isolated_sets(members, minhash)
    roots = find_connected_components(
        star_edges.union(
            _verify_candidates(
                _find_candidate_block_pairs(candidates, minhash), candidates, minhash
            )
        )
    )

    mapped_docs = join_lookup(
        documents,
        distinct_sets.filter("copies > 1").select(*_SET_KEY, "original"),
        _SET_KEY,
        "left",
    )
    nodes = mapped_docs.withColumn("node", F.coalesce("original", "doc_id"))
    component = F.coalesce("root", "node")
    return join_lookup(nodes, roots, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _find_candidate_signatures(
    sketches: DataFrame, distinct_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the signatures of distinct sets that have few enough unshared keys (n_own) to match another set.

    This prunes most of the corpus with aggregations alone, so only the candidates' postings are ever joined.
    """
    by_key = sketches.select("set_hash", F.explode("keys").alias("key")).groupBy("key")
    unshared = by_key.agg(
        F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last")
    ).filter("set_hash = last")
    candidates = (
        distinct_sets.join(unshared.groupBy("set_hash").count(), "set_hash", "left")
        .select(
            "sketch_no",
            F.col("original").alias("doc_id"),
            F.zeroifnull("count").alias("n_own"),
        )
        .filter(F.col("n_own") <= minhash.coordinates - minhash.min_matches)
    )
    return materialize(
        join_sparse_lookup(
            sketches.select("sketch_no", "keys"),
            materialize_narrow(candidates),
            "sketch_no",
        )
    )


def _build_prefixes(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the key `prefix` and `leader` of each signature that shares enough keys with other signatures."""
    postings = signatures.select("doc_id", "n_own", F.explode("keys").alias("key"))
    # The set with the fewest unshared keys is closest to the centre of its duplicate cluster.
    head = F.min_by("doc_id", F.struct("n_own", "doc_id"))
    posting_lists = materialize_narrow(
        postings.groupBy("key")
        .agg(F.count("*").alias("length"), head.alias("head"))
        .filter("length > 1")
    )
    # Salt the join for posting lists longer than one tile.
    n_salts = F.ceil(F.col("length") / TILE_SIGNATURES)
    with_salt_counts = join_lookup(
        postings,
        posting_lists.select("key", n_salts.alias("n")).filter("n > 1"),
        ["key"],
        "left",
    )
    joined = with_salt_counts.select(
        "doc_id", "key", _piece(F.coalesce("n", F.lit(1))).alias("piece")
    ).join(
        posting_lists.withColumn("piece", F.explode(F.sequence(F.lit(0), n_salts - 1))),
        ["key", "piece"],
    )
    shared_keys = joined.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"),
        F.mode("head", deterministic=True).alias("leader"),
    )
    prefix_length = F.size("lists") - (minhash.min_matches - 1)
    prefix = F.slice("lists.key", 1, prefix_length).alias("prefix")
    return materialize_narrow(
        shared_keys.filter(prefix_length > 0).select("doc_id", "leader", prefix)
    )


def _with_shingle_sets(
    prefixes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    shingle_set_udf = make_text_udf(
        minhash.full_set, f"{SET_FIELDS}, shingles array<long>, marks binary"
    )
    candidate_texts = join_sparse_lookup(texts, prefixes.select("doc_id"), "doc_id")
    sets = candidate_texts.select(
        "doc_id", shingle_set_udf("text").alias("set")
    ).select("doc_id", "set.*")
    return materialize(
        latest_per_key(sets, ["doc_id"], _SET_KEY, ["shingles", "marks"]).join(
            prefixes, "doc_id"
        )
    )


def _assign_stars(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each set a `block` and a `star`: its leader if they meet the Jaccard threshold, otherwise itself."""
    weight = F.greatest(F.size("shingles"), F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    n_blocks = F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("n_blocks")
    # Salted join: replicate each leader's shingle set once per block of its followers.
    block_counts = materialize_narrow(sets.groupBy("leader").agg(n_blocks))
    followers = join_lookup(sets, block_counts, ["leader"]).withColumn(
        "piece", _piece(F.col("n_blocks"))
    )
    leaders = join_lookup(
        sets.selectExpr("doc_id AS leader", "shingles AS theirs"),
        block_counts,
        ["leader"],
    )
    leaders = leaders.select(
        "leader",
        "theirs",
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("piece"),
    )
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    union_size = F.size("shingles").cast("long") + F.size("theirs") - intersection_size
    matches_leader = F.col("theirs").isNotNull() & (
        100 * intersection_size >= minhash.percent * union_size
    )
    members = materialize(
        followers.join(leaders, ["leader", "piece"], "left").select(
            *sets.columns, matches_leader.alias("linked")
        )
    )
    release(sets)

    large_groups = (
        members.groupBy("leader", "linked").agg(n_blocks).filter("n_blocks > 1")
    )
    return materialize_and_join(
        members, large_groups, ["leader", "linked"], "left"
    ).withColumns(
        {
            "star": F.when(F.col("linked"), F.col("leader")).otherwise(F.col("doc_id")),
            "block": F.xxhash64(
                "leader", "linked", _piece(F.coalesce("n_blocks", F.lit(1)))
            ),
        }
    )


def _drop_isolated_sets(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop sets that share too few shingles with all other sets to reach the similarity threshold.

    The filter is exact and costs one aggregation, so it only runs when a large group would be compared pairwise.
    """
    if (
        members.filter("NOT linked")
        .groupBy("leader")
        .count()
        .filter(F.col("count") > BLOCK_SETS)
        .isEmpty()
    ):
        return members
    by_shingle = members.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    ).filter("doc_id = last")
    with_counts = materialize_and_join(
        members,
        unshared.groupBy("doc_id").agg(F.count("*").alias("n_own")),
        ["doc_id"],
        "left",
    )
    set_size = F.size("shingles").cast("long")
    return with_counts.filter(
        100 * (set_size - F.zeroifnull("n_own")) >= minhash.percent * set_size
    )


def _find_candidate_block_pairs(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Merge the prefix posting lists and return the block pairs (low, high) that contain a cross-star match.

    Each list is split into a grid of tiles. Rows bucket the members outside its largest star; columns bucket them all.
    """
    postings = members.select(
        "doc_id", "star", "block", "marks", F.explode("prefix").alias("key")
    )
    grids = (
        postings.groupBy("key", "star")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("star", F.struct("count", "star")).alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / TILE_SIGNATURES).alias("n_rows"),
            F.ceil(F.sum("count") / TILE_SIGNATURES).alias("n_columns"),
        )
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    is_probe = F.col("star") != F.col("largest")
    row, column = _piece(n_rows), _piece(n_columns)
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile = F.explode(
        F.when(is_probe, F.array_union(row_tiles, column_tiles)).otherwise(column_tiles)
    )
    entry = F.struct(
        F.when(is_probe, F.col("star")).otherwise(_MAX_RANK).alias("rank"),
        "block",
        "marks",
    )
    tiled_postings = materialize_and_join(
        postings, grids.filter("n_rows > 0"), ["key"]
    ).withColumn("tile", tile)
    tiles = tiled_postings.groupBy("key", "tile").agg(
        F.collect_list(
            F.when(is_probe & (F.expr("tile DIV n_columns") == row), entry)
        ).alias("probes"),
        F.collect_list(F.when(F.col("tile") % n_columns == column, entry)).alias(
            "targets"
        ),
    )
    return (
        tiles.select("probes", "targets")
        .mapInArrow(minhash.matching_blocks, "low long, high long")
        .distinct()
    )


def _verify_candidates(
    block_pairs: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs_by_block = block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    tiles = materialize_and_join(
        members.select("star", "block", "marks", "shingles"), pairs_by_block, ["block"]
    ).groupBy("low", "high")
    return tiles.applyInArrow(lambda rows: minhash.confirm(rows), "a long, b long")


def _piece(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_buckets)
