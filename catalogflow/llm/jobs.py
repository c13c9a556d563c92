"""Corpus operators configured with production settings, each exposed as a job taking (spark, data_dir).

`data_dir` contains documents.parquet (doc_id, text, lang, source, n_chars), labels.parquet (doc_id, quality, toxic),
embeddings.parquet (vec_id, embedding) and conversations.parquet (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.functions.text import constant
from catalogflow.llm.line_dedup import dedup_lines
from catalogflow.llm.minhash import MinHash
from catalogflow.llm.mixing import calibrate_sampling_probabilities, draw
from catalogflow.llm.near_duplicates import find_near_duplicates
from catalogflow.llm.nearest_neighbours import build_index, search
from catalogflow.llm.packing import chunk_documents, pack_chunks
from catalogflow.llm.prefix_trie import build_prefix_trie, with_ends_checksum
from catalogflow.llm.quality_classifier import score_quality, train_quality
from catalogflow.llm.quality_rules import (
    BASE_POLICY,
    compute_ablations,
    apply_policy,
    build_metrics_table,
)
from catalogflow.llm.samples import assign_fold
from catalogflow.llm.secret_examples import generate_synthetic_findings
from catalogflow.llm.secret_scan import SecretForest, scan_secrets, train_forest
from catalogflow.llm.sharding import assign_shards
from catalogflow.llm.token_counts import count_tokens, list_token_files
from catalogflow.llm.tokenizing import broadcast_encoder
from catalogflow.llm.topics import with_topics
from catalogflow.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from catalogflow.llm.whitening import Grid, fit_whitening, identity_error, whiten
from catalogflow.operators.balance import spread
from catalogflow.sources.inputs import table_path
from catalogflow.workspace import materialize

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
N_SHARDS = 40
N_NEIGHBOURS = 20
QUERY_STRIDE = 20
QUALITY_THRESHOLD = 0.3
N_COMPONENTS = 32
WHITENING_GRID = Grid(scale=64, offset=1_000_000)

# Sources are weighted by the square root of their size, while languages and topics keep their current proportions.
MIX_TARGETS = {"source": 0.5, "lang": 1.0, "topic": 1.0}
MIX_KEEP_FRACTION = 0.6


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return spread(spark.read.parquet(table_path(data_dir, "documents")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 85% on 3-word shingles and mark the first per cluster as kept."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=3, percent=85)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return search(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        N_NEIGHBOURS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its results under the base and current policies."""
    evaluated = apply_policy(build_metrics_table(read_documents(spark, data_dir)))
    base_failed = ~BASE_POLICY.keeps(F.col("failure_bits"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents fail each quality rule and what the current policy would keep without that rule."""
    return compute_ablations(build_metrics_table(read_documents(spark, data_dir)))


def token_file_counts(
    spark: SparkSession,
    path: str,
    *,
    separator_id: int = END_OF_DOCUMENT_ID,
    id_type: str = "<u2",
) -> DataFrame:
    """Return the location and token count of every document in the flat token files under `path`."""
    return count_tokens(list_token_files(spark, path), separator_id, id_type)


def source_mix(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Sample 60% of the tokens to match `MIX_TARGETS`, returning each document's probability and selection flag.

    Without a `tokenizer_file`, words count as tokens.
    """
    encoder = broadcast_encoder(spark, tokenizer_file) if tokenizer_file else None
    docs_with_topics = with_topics(read_documents(spark, data_dir), encoder=encoder)
    rows = materialize(docs_with_topics.select("doc_id", *MIX_TARGETS, "n_tokens"))
    return draw(
        rows,
        calibrate_sampling_probabilities(rows, MIX_TARGETS, MIX_KEEP_FRACTION),
        MIX_TARGETS,
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, forest_path: str | None = None
) -> DataFrame:
    """Return each document's redacted text and the location and classification of its candidate secrets.

    Secret values are omitted. The forest is loaded from `forest_path` if given, else trained on synthetic findings.
    """
    forest = (
        SecretForest.load(spark, forest_path)
        if forest_path
        else train_forest(generate_synthetic_findings(spark))
    )
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", "source"
    )
    return scan_secrets(docs, forest).select(
        "doc_id",
        F.size("findings").alias("n_candidates"),
        F.size(F.filter("findings", lambda finding: finding["is_secret"])).alias(
            "n_secrets"
        ),
        F.transform(
            "findings", lambda finding: finding.dropFields("value", "before", "after")
        ).alias("findings"),
        "redacted_text",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest, with text checksums, of 40 shards of similar byte size that co-locate identical texts.

    `law` names the balancing metric. `grown_shard`, a row's assignment after adding a shard, is null because
    byte-based shard boundaries all shift when the shard count changes.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assigned = assign_shards(docs, N_SHARDS, carry=["doc_id", checksum])
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the `held_out` third from training."""
    docs = read_documents(spark, data_dir)
    return _with_prediction(
        score_toxicity(docs, fit_toxicity_model(docs, data_dir)),
        _is_toxicity_holdout(),
        THRESHOLD,
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding the labels of the held-out third."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return train_toxicity(docs, labels.filter(~_is_toxicity_holdout()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the labels of the `held_out` fifth from training."""
    docs = read_documents(spark, data_dir)
    is_holdout = assign_fold("doc_id", 5) == 0
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~is_holdout)
    return _with_prediction(
        score_quality(docs, train_quality(docs, labels)), is_holdout, QUALITY_THRESHOLD
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the 2,048-token sequences, with a checksum instead of its token ids."""
    chunks = chunk_documents(docs, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID)
    checksummed = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(checksummed, SEQUENCE_LENGTH)


def build_packed_chunks(docs: DataFrame) -> DataFrame:
    """Return the `build_packing_manifest` columns plus the token ids `assemble_sequences` needs for padded rows."""
    chunks = chunk_documents(docs, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID)
    checksummed = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return pack_chunks(checksummed, SEQUENCE_LENGTH)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, with a checksum of its deduplicated text.

    A line of at least 40 characters that appears in five or more documents is kept only in the last of them.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return dedup_lines(docs, min_length=40, min_documents=5, keep="last").select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_prefix_report` on all conversations."""
    return build_prefix_report(
        spark.read.parquet(table_path(data_dir, "conversations"))
    )


def build_prefix_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the totals for each node of the conversation prefix trie, identified by depth and minimum conv_id."""
    return with_ends_checksum(build_prefix_trie(turns, conversations)).drop(
        "node", "parent"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 32 whitened components, one per row, with their explained variance ratios.

    `identity_error` measures how far their empirical covariance is from the identity matrix. `deviation` is null when
    it overflows 64 bits, which happens with tens of millions of rows; `wide_deviation` still holds the value.
    """
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )
    model = fit_whitening(embeddings, N_COMPONENTS, WHITENING_GRID)
    whitened = whiten(embeddings, model)
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(constant(model.explained, "array<double>"), "index").alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


def _is_toxicity_holdout() -> Column:
    return assign_fold("doc_id", 3) == 1


def _with_prediction(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, *scored.columns[2:]
    )
