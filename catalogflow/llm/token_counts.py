"""Count tokens per document in flat token files that have no index.

Each file contains only fixed-width token ids, with a separator id after each document. Files are read in blocks by byte
range, so even a single large file is scanned by all executors. Each block reports its separator positions, and a prefix
scan over per-block summaries gives it the number of preceding documents and the start offset of the current document.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.llm.arrays import to_list_array
from catalogflow.workspace import materialize

# The prefix scan has two levels, so no single task processes all the blocks of a large file.
BLOCKS_PER_SEGMENT = 4096

# Maps Hadoop URI schemes to their pyarrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and byte `length` of each file in a directory or matching a glob, without reading contents."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path (an unescaped URI) to a pyarrow file system and a path within it."""
    return FileSystem.from_uri(to_arrow_uri(path))


def to_arrow_uri(path: str) -> str:
    """Convert a Spark path to a percent-encoded pyarrow URI. Absolute local paths are returned unchanged."""
    scheme, _, rest = path.partition(":")
    return (
        path
        if path.startswith("/")
        else f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe=':/@')}"
    )


def count_tokens(
    files: DataFrame,
    separator_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in `files` (path, length), which may be on any file system that pyarrow supports.

    Output columns are path, doc_no (zero-based within the file), start (token offset), n_tokens (excluding the
    separator) and terminated. `id_type` is a numpy dtype. A task loads one block at a time, regardless of document size.

    Consecutive separators produce a document with 0 tokens. Ids after a file's last separator form an unterminated
    document, and trailing bytes after the last complete id are ignored. Files are deduplicated by path. Empty files and
    rows with a null path or length are skipped, and extra columns are ignored.
    """
    bytes_per_id = np.dtype(id_type).itemsize
    file_sizes = (
        files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.expr(f"max(length) DIV {bytes_per_id}").alias("file_tokens"))
    )
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = file_sizes.filter("file_tokens > 0").withColumn(
        "block_start", F.explode(block_starts)
    )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                n_ids = min(block_tokens, block["file_tokens"] - block["block_start"])
                file_system, file_path = resolve_arrow_path(block["path"])
                with file_system.open_input_file(file_path) as file:
                    ids = np.frombuffer(
                        file.read_at(
                            n_ids * bytes_per_id, block["block_start"] * bytes_per_id
                        ),
                        id_type,
                        n_ids,
                    )
                positions = np.flatnonzero(ids == separator_id) + block["block_start"]
                yield batch.slice(row_index, 1).append_column(
                    "separators",
                    to_list_array(positions, np.array([0, len(positions)])),
                )

    # Set the partition count explicitly: these rows are small but expensive to process, and Spark would coalesce them.
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "path string, file_tokens long, block_start long, separators array<long>"
    scanned_blocks = materialize(
        blocks.repartition(n_partitions, "path", "block_start").mapInArrow(
            find_separators, schema
        )
    )
    return _merge_block_spans(scanned_blocks, block_tokens)


def _compute_block_carries(scanned_blocks: DataFrame, block_tokens: int) -> DataFrame:
    """For each block, compute how many documents end earlier in its file and the current document's start offset."""

    def exclusive_prefix_scan(
        df: DataFrame, partition_cols: list[str], order_col: str, alias: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        aggregates = F.sum("n_ends").over(window).alias("n_ends"), F.max(
            "last_end"
        ).over(window).alias("last_end")
        return df.select(*partition_cols, order_col, F.struct(*aggregates).alias(alias))

    block_stats = scanned_blocks.selectExpr(
        "path",
        "block_start",
        f"block_start DIV {block_tokens * BLOCKS_PER_SEGMENT} AS segment",
        "size(separators) AS n_ends",
        "array_max(separators) AS last_end",
    )
    segment_key = ["path", "segment"]
    segment_stats = block_stats.groupBy(segment_key).agg(
        F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end")
    )
    prefixes = exclusive_prefix_scan(
        block_stats, segment_key, "block_start", "near"
    ).join(
        exclusive_prefix_scan(segment_stats, ["path"], "segment", "far"), segment_key
    )
    return prefixes.selectExpr(
        "path",
        "block_start",
        "zeroifnull(near.n_ends) + zeroifnull(far.n_ends) AS docs_before",
        "coalesce(near.last_end, far.last_end, -1) + 1 AS open_since",
    )


def _merge_block_spans(scanned_blocks: DataFrame, block_tokens: int) -> DataFrame:
    blocks = scanned_blocks.join(
        _compute_block_carries(scanned_blocks, block_tokens), ["path", "block_start"]
    )
    # Treat the end of the file as the end of any unterminated document in the last block.
    is_last_block = F.col("block_start") + block_tokens >= F.col("file_tokens")
    ends = F.when(
        is_last_block, F.array_append("separators", F.col("file_tokens"))
    ).otherwise(F.col("separators"))
    starts = F.array_prepend(
        F.transform("separators", lambda position: position + 1), F.col("open_since")
    )
    spans = F.posexplode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias(
        "place", "span"
    )
    documents = blocks.select("path", "file_tokens", "docs_before", spans)
    return documents.select(
        "path",
        (F.col("docs_before") + F.col("place")).alias("doc_no"),
        "span.start",
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        (F.col("span.end") < F.col("file_tokens")).alias("terminated"),
    ).filter("terminated OR n_tokens > 0")
