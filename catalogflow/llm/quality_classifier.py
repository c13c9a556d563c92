"""Quality classifier: random-indexing word vectors, pooled per document and fed to a two-layer network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.arrays import flatten_lists, to_list_array
from catalogflow.llm.network import Network
from catalogflow.llm.random_indexing import WordVectors, learn_word_vectors
from catalogflow.llm.samples import bounded_sample, clean_labels
from catalogflow.llm.sharing import (
    WorkerCachedObject,
    materialize_and_join,
    materialize_narrow,
)
from catalogflow.llm.texts import make_text_udf
from catalogflow.workspace import scratch_scope


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the classifier network trained on their pooled features."""

    vectors: WordVectors
    network: Network


def train_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all texts and the network on up to `max_examples` texts with a (doc_id, quality) label.

    Features come from the text only. Null labels are ignored. Examples are deduplicated by doc_id, resolving conflicting
    labels to 1 and keeping the text with the highest hash. Unless the examples include both classes, all texts get the
    same score.
    """
    vectors = learn_word_vectors(docs, seed=seed)
    cached_vectors = WorkerCachedObject(docs.sparkSession, vectors)
    n_features = vectors.pooled_width

    def pool_batch(batch: pa.Array) -> dict[str, pa.Array]:
        pooled = cached_vectors.value.pool(batch).astype(np.float32)
        return {
            "inputs": to_list_array(
                pooled.ravel(), np.arange(len(batch) + 1) * n_features
            )
        }

    with scratch_scope(docs.sparkSession):
        doc_labels = materialize_narrow(
            clean_labels(labels, "quality").join(
                docs.select("doc_id").distinct(), "doc_id"
            )
        )
        sampled_labels = bounded_sample(doc_labels, max_examples, "doc_id", seed=seed)
        pooled = make_text_udf(pool_batch, "inputs array<float>")("text")["inputs"]
        labelled_docs = materialize_and_join(
            docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
        ).withColumn("inputs", pooled)
        examples = labelled_docs.groupBy("doc_id", "label").agg(
            F.max_by("inputs", F.xxhash64("text")).alias("inputs")
        )
        examples = (
            examples.withColumn("draw", F.xxhash64("doc_id")).toArrow().sort_by("draw")
        )
    features = flatten_lists(examples["inputs"])[0].to_numpy().reshape(-1, n_features)
    return QualityModel(
        vectors, Network.fit(features, examples["label"].to_numpy(), seed=seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and score, the predicted probability of label 1, for each input row.

    Texts are pooled without truncation. Null and empty texts are scored as the zero vector. Duplicate rows and rows
    with a null id are preserved. Other columns are ignored, and empty input returns no rows.
    """
    cached_model = WorkerCachedObject(docs.sparkSession, model)

    def score_batch(batch: pa.Array) -> dict[str, np.ndarray]:
        return {
            "score": cached_model.value.network.probabilities(
                cached_model.value.vectors.pool(batch)
            )
        }

    return docs.select(
        "doc_id",
        make_text_udf(score_batch, "score double")("text")["score"].alias("score"),
    )
