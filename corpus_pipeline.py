"""From raw documents to packed training sequences, by five operators of `catalogflow.llm`.

Each stage takes (spark, docs, sf_dir), where `sf_dir` holds documents.parquet and labels.parquet. All but the last
return the columns that they were given, extra ones of any name included. Every stage reads long texts whole and gives
no rows for no rows. The stages share their executors, so those that send texts to Python keep the batches small.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.jobs import (
    MIX_KEEP_FRACTION,
    MIX_TARGETS,
    SEQUENCE_LENGTH,
    build_packed_chunks,
    read_documents,
    fit_toxicity_model,
)
from catalogflow.llm.minhash import MinHash
from catalogflow.llm.mixing import calibrate_sampling_probabilities, draw
from catalogflow.llm.near_duplicates import drop_near_duplicates
from catalogflow.llm.packing import assemble_sequences
from catalogflow.llm.secret_examples import generate_synthetic_findings
from catalogflow.llm.secret_scan import redact_secrets, train_forest
from catalogflow.llm.texts import batch_size_restored, configure_arrow_batch_size
from catalogflow.llm.tokenizing import broadcast_encoder
from catalogflow.llm.topics import with_topics
from catalogflow.llm.toxicity import drop_toxic
from catalogflow.sources.fingerprints import FILE_METADATA_COLUMNS, rows_fingerprint
from catalogflow.sources.inputs import table_path
from catalogflow.sources.manifests import Output, replace_output
from catalogflow.workspace import materialize, output_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.7. Keep null and empty texts, null IDs and non-toxic duplicates."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the smallest doc_id per cluster.

    Texts without words are kept and never count as near-duplicates. Each ID is kept at most once; null IDs are dropped.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute n_chars. All rows are preserved, and null text remains null."""
    redacted_df = redact_secrets(docs, train_forest(generate_synthetic_findings(spark)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, downweighting large sources while preserving language and topic proportions.

    Token counts use the packing stage's tokenizer. A null source or language is its own category. Duplicate rows are
    kept or dropped together, and empty texts are sampled at the first topic's rate for their source and language.
    """
    configure_arrow_batch_size(spark)
    nested_df = docs.select(
        "doc_id", "text", "source", "lang", F.struct("*").alias("document")
    )
    df = materialize(
        with_topics(nested_df, encoder=broadcast_encoder(spark)).drop("text")
    )
    sampled_df = draw(
        df,
        calibrate_sampling_probabilities(df, MIX_TARGETS, MIX_KEEP_FRACTION),
        MIX_TARGETS,
    )
    return sampled_df.filter("selected").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Null or empty text becomes a single end-of-document token.

    Each output row is a document chunk with its token IDs, sequence and offset within that sequence. Duplicate rows are
    packed separately, and chunks of equal length are ordered by doc_id and start.
    """
    configure_arrow_batch_size(spark)
    return build_packed_chunks(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline, writing each stage's output under `out_dir` as input to the next stage.

    Return the final stage's table. Its chunks are also assembled into `sequences`, with one padded row per sequence.

    With `resume`, reuse a stage's output if it was fully written and its input file fingerprint is unchanged.
    Otherwise, replace the output only after the new version is fully written.
    """
    out_dir = output_folder(spark, out_dir)

    def run_stage(name: str, compute: Callable[[], DataFrame], input_path: str) -> str:
        output = Output(spark, f"{out_dir}/{name}")
        fingerprint = rows_fingerprint(
            spark.read.load(input_path, "binaryFile").select(*FILE_METADATA_COLUMNS)
        )
        if resume and (
            reusable_parts := [
                part for part in output.parts() if part.made_from == fingerprint
            ]
        ):
            return output.location(reusable_parts[0].folder)
        with scratch_scope(spark), batch_size_restored(spark):
            return replace_output(
                spark, output.path, compute().write.parquet, fingerprint
            )

    docs = read_documents(spark, sf_dir)
    folder = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_stage(name, partial(stage, spark, docs, sf_dir), folder)
        docs = spark.read.parquet(folder)
    if "sequence_id" in docs.columns:
        run_stage(
            "sequences", partial(assemble_sequences, docs, SEQUENCE_LENGTH), folder
        )
    return docs
