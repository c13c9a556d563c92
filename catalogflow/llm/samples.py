"""Sampling, fold assignment and label cleaning for training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.workspace import materialize


def bounded_sample(
    df: DataFrame, max_rows: int, *keys: str, seed: int = 0
) -> DataFrame:
    """Sample roughly `max_rows` rows, never more, or all rows if they fit. The hash of `keys` selects and orders them.

    The sample is materialized. Otherwise Spark would push later operations below the limit and then take rows in
    whatever order they arrive from the executors.
    """
    key_hash = F.xxhash64(*keys, F.lit(seed))
    return materialize(
        df.filter(F.pmod(key_hash, F.lit(max(df.count(), 1))) < max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def assign_fold(doc_id: Column | str, n_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the decimal id modulo `n_folds`, so that other tools can reproduce it."""
    return F.crc32(F.concat(doc_id).cast("binary")) % n_folds


def clean_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one binary `label` per doc_id, dropping nulls and resolving conflicting labels to 1."""
    binary_labels = labels.select(
        F.col("doc_id").cast("long"),
        (F.col(label_column).cast("int") > 0).cast("int").alias("label"),
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
