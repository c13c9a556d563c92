"""Pack tokenized documents into fixed-length training sequences.

Documents are split into chunks that fit a sequence, and the chunks are hash-partitioned into groups. Each group is
bin-packed independently with first-fit decreasing, using a tournament tree to find the first fit in logarithmic time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogflow.llm.arrays import to_binary_array, counts_to_offsets, concat_ranges
from catalogflow.llm.texts import iter_text_slices
from catalogflow.llm.tokenizing import broadcast_encoder
from catalogflow.operators.balance import semi_join, anti_join
from catalogflow.operators.ordering import number_rows
from catalogflow.workspace import materialize

ID_BYTES = 4
# Run one task per group up to this limit. Above it, groups are spread evenly over the tasks and run sequentially.
MAX_TASKS = 100_000


def chunk_documents(
    docs: DataFrame,
    sequence_length: int,
    eos_id: int,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks of at most `sequence_length` tokens.

    Each chunk has doc_id, start (its token offset in the document), length, doc_tokens, and ids encoded as
    little-endian uint32. A null or empty text yields only `eos_id`, and long texts are never truncated.
    Every row is chunked, including duplicates and rows with a null doc_id. Other columns are ignored, and empty input
    returns no chunks.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                ids, token_counts = encoder.value.encode(
                    batch["text"][text_slice], eos_id
                )
                n_chunks = -(-token_counts // sequence_length)
                doc_idx = np.arange(len(token_counts)).repeat(n_chunks)
                starts = concat_ranges(0, n_chunks) * sequence_length
                lengths = np.minimum(token_counts[doc_idx] - starts, sequence_length)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][text_slice].take(doc_idx),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": token_counts[doc_idx],
                        "ids": to_binary_array(ids, counts_to_offsets(lengths)),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, sequence_length: int, group_size: int = 8192, seed: int = 0
) -> DataFrame:
    """Assign each chunk from `chunk_documents` a sequence_id and an offset, filling sequences contiguously from 0.

    All columns are preserved, so drop `ids` if only the packing plan is needed. An existing sequence_id or offset is
    overwritten. A task holds one group of about `group_size` chunks. Sequence ids are unique but not consecutive.
    Equal-length chunks are ordered by doc_id and start, duplicates are all packed, and empty input returns no rows.
    The result is deterministic for the same chunks and seed, regardless of input partitioning.
    """
    key = F.xxhash64("doc_id", "start", "length", "doc_tokens", F.lit(seed)).alias(
        "key"
    )
    rows = chunks.drop("sequence_id", "offset")
    keyed_chunks = materialize(
        rows.select(
            F.struct("*").alias("piece"),
            key,
            F.monotonically_increasing_id().alias("row"),
        )
    )
    n_groups = max(math.ceil(keyed_chunks.count() / group_size), 1)

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group_chunks = pa.Table.from_struct_array(group["piece"])
        order = pc.sort_indices(
            group_chunks,
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")],
        )
        bins, offsets = first_fit(
            group_chunks["length"].take(order).to_pylist(), sequence_length
        )
        return pa.table(
            {
                "piece": group["piece"].take(order),
                "sequence_id": (key[0].as_py() << 32) + bins,
                "offset": offsets,
            }
        )

    group = (
        F.pmod(F.xxhash64("key", "copy_no"), F.lit(n_groups)).cast("int").alias("group")
    )
    partitioned = (
        _with_duplicate_index(keyed_chunks)
        .select("piece", group)
        .repartitionById(min(n_groups, MAX_TASKS), "group")
    )
    schema = (
        StructType([partitioned.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        partitioned.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: sequence_id, n_tokens, doc_ids, offsets and ids.

    The ids are padded to `sequence_length`, unless the token count is a power of two and can be batched as is.
    Duplicate chunks and those with a null doc_id are kept. Other columns are ignored, and empty input returns no rows.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = F.rpad(
        ids,
        (ID_BYTES * padded_length).cast("int"),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the first bin with enough capacity. Return each item's bin and offset."""
    if max(lengths) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit a sequence of {capacity}"
        )
    n_bins = 1 << (len(lengths) - 1).bit_length()
    # Tournament tree: leaves store each bin's remaining capacity, and internal nodes store the max of their children.
    remaining = [capacity] * (2 * n_bins)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_bins:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - n_bins)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node > 1 and remaining[node // 2] != (
            max_remaining := max(remaining[node], remaining[node ^ 1])
        ):
            node //= 2
            remaining[node] = max_remaining
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _with_duplicate_index(chunks: DataFrame) -> DataFrame:
    """Number the chunks within each key, so they spread across all groups even if a third of them are duplicates."""
    duplicate_keys = materialize(chunks.groupBy("key").count().filter("count > 1"))
    if duplicate_keys.isEmpty():
        return chunks.withColumn("copy_no", F.lit(1).cast("long"))
    duplicates = number_rows(
        semi_join(chunks, duplicate_keys, ["key"]), ["key"], ["row"], "copy_no"
    )
    return (
        anti_join(chunks, duplicate_keys, ["key"])
        .withColumn("copy_no", F.lit(1))
        .unionByName(duplicates)
    )
