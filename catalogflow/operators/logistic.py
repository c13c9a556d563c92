"""Logistic regression on binary term features, for vocabularies that grow with the data.

Spark's implementation sends the full gradient to the driver on every iteration, and needs more iterations the rarer
the terms are. Here the driver solves the Newton system only for the intercept and the most frequent terms. All other
weights stay in a DataFrame, where each is updated from its own gradient and curvature, and are collected once to build
the final model. Every term is fitted either way, and the minimum is the same.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.operators.small import create_local_df
from catalogflow.workspace import materialize, release, scratch_scope

# Number of slots solved jointly on the driver. Slot 0 is the intercept, followed by terms in descending frequency.
MAX_COMMON_FEATURES = 192
# Armijo condition: the step size is halved until the loss drops by this fraction of the predicted decrease.
SUFFICIENT_DECREASE = 0.1
# Number of rows per matrix multiplication within a task.
BLOCK_ROWS = 2048

_SUMS_SCHEMA = "slot bigint, other bigint, weight double, slope double, curvature double, loss double"


class TermLogisticRegression(Estimator):
    """Logistic regression that minimizes the mean log loss plus `penalty` / 2 times the squared weights.

    Stops when the expected relative improvement falls below `tolerance`. Takes a 0/1 `label` and `features` from a
    binary CountVectorizer, and produces a standard Spark LogisticRegressionModel.
    """

    def __init__(self, penalty: float, tolerance: float):
        super().__init__()
        self.penalty = penalty
        self.tolerance = tolerance

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        features = F.unwrap_udt("features")
        df = dataset.select(
            F.monotonically_increasing_id().alias("row"),
            "label",
            features["indices"].alias("terms"),
        )
        n_rows, n_positives, n_terms = dataset.agg(
            F.count("*"), F.sum("label"), F.max(features["size"])
        ).first()
        weights = np.zeros(max(n_terms + 1, MAX_COMMON_FEATURES))
        if 0 < n_positives < n_rows:
            with scratch_scope(dataset.sparkSession):
                weights[:MAX_COMMON_FEATURES], rare_weights = self._minimize(
                    materialize(df), n_rows
                )
                collected = rare_weights.select(
                    F.col("slot").cast("int"), "weight"
                ).toArrow()
            weights[collected["slot"].to_numpy()] = collected["weight"].to_numpy()
        else:
            weights[0] = inf if n_positives else -inf
        # PySpark has no public API for constructing this model from its coefficients.
        java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
        java_args = self.uid, Vectors.dense(weights[1 : n_terms + 1]), float(weights[0])
        return LogisticRegressionModel(
            LogisticRegressionModel._new_java_obj(java_class, *java_args)
        )

    def _minimize(self, df: DataFrame, n_rows: int) -> tuple[np.ndarray, DataFrame]:
        empty_weights = create_local_df(
            df.sparkSession, [], "slot bigint, weight double"
        )
        state = _evaluate_objective(
            df, n_rows, self.penalty, np.zeros(MAX_COMMON_FEATURES), empty_weights
        )
        step_size = 1.0
        while (
            step_size * state.promise / 2
            > max(self.tolerance, np.finfo(float).eps) * state.loss
        ):
            candidate = _evaluate_objective(
                df, n_rows, self.penalty, *state.moved(step_size)
            )
            if (
                candidate.loss
                <= state.loss - SUFFICIENT_DECREASE * step_size * state.promise
            ):
                release(state.sums)
                state, step_size = candidate, 1.0
            else:
                release(candidate.sums)
                step_size /= 2
        return state.moved(step_size)


@dataclass(frozen=True)
class _OptimizerState:
    """Current weights, their loss, the next step and its first-order predicted loss decrease (`promise`)."""

    common: np.ndarray
    step: np.ndarray
    sums: DataFrame
    loss: float
    promise: float

    def moved(self, step_size: float) -> tuple[np.ndarray, DataFrame]:
        """Return the common and rare weights after applying the step scaled by `step_size`."""
        weight = F.col("weight") - step_size * F.col("slope") / F.col("curvature")
        rare_weights = self.sums.filter(F.col("slot") >= len(self.common)).select(
            "slot", weight.alias("weight")
        )
        return self.common - step_size * self.step, rare_weights


def _evaluate_objective(
    df: DataFrame,
    n_rows: int,
    penalty: float,
    common_weights: np.ndarray,
    rare_weights: DataFrame,
) -> _OptimizerState:
    """Compute the loss and the next step in one pass over the data.

    The driver collects one row per pair of common slots, and a single row for all rare slots.
    """
    n_common = len(common_weights)
    slot = F.col("slot")
    weight = F.sum("weight")
    postings = df.select("row", F.explode("terms").alias("term")).withColumn(
        "slot", F.col("term") + 1
    )
    offsets = (
        postings.filter(slot >= n_common)
        .join(rare_weights, "slot")
        .groupBy("row")
        .agg(weight.alias("offset"))
    )
    partial_sums = _partition_sums(
        df.join(offsets, "row", "left").fillna(0, "offset").drop("row"),
        n_rows,
        common_weights,
    )
    weight_rows = rare_weights.selectExpr(
        "slot",
        "slot AS other",
        "weight",
        "0D AS slope",
        "0D AS curvature",
        "0D AS loss",
    )
    rare_penalty = F.when(slot >= n_common, penalty).otherwise(0.0)
    sums = materialize(
        partial_sums.union(weight_rows)
        .groupBy("slot", "other")
        .agg(
            weight.alias("weight"),
            (F.sum("slope") + rare_penalty * weight).alias("slope"),
            (F.sum("curvature") + rare_penalty).alias("curvature"),
            (F.sum("loss") + rare_penalty * weight * weight / 2).alias("loss"),
        )
    )
    totals = sums.groupBy(
        *(F.least(name, F.lit(n_common)) for name in ("slot", "other"))
    ).agg(
        *map(F.sum, ("slope", "curvature", "loss")),
        F.sum(
            F.when(slot >= n_common, F.expr("slope * slope / curvature")).otherwise(0.0)
        ),
    )
    slots, other_slots, gradients, curvatures, losses, predicted_decreases = (
        values.to_numpy() for values in totals.toArrow().columns
    )
    hessian = np.zeros((n_common + 1, n_common + 1))
    hessian[slots, other_slots] = hessian[other_slots, slots] = curvatures
    penalties = np.where(np.arange(n_common) > 0, penalty, 0.0)
    gradient = (
        np.bincount(slots, gradients, n_common)[:n_common] + penalties * common_weights
    )
    step = np.linalg.solve(hessian[:n_common, :n_common] + np.diag(penalties), gradient)
    return _OptimizerState(
        common_weights,
        step,
        sums,
        losses.sum() + penalties @ common_weights**2 / 2,
        predicted_decreases.sum() + gradient @ step,
    )


def _partition_sums(
    df: DataFrame, n_rows: int, common_weights: np.ndarray
) -> DataFrame:
    """Compute each partition's contribution to the mean log loss and its derivatives.

    A row's `offset` is the sum of its rare weights.
    """
    n_common = len(common_weights)
    block_rows = BLOCK_ROWS
    names = [field.split()[0] for field in _SUMS_SCHEMA.split(",")]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(n_common)
        hessian = np.zeros((n_common, n_common))
        for block in (
            batch.slice(start, block_rows)
            for batch in batches
            for start in range(0, len(batch), block_rows)
        ):
            row = np.repeat(
                np.arange(len(block)), block["terms"].value_lengths().to_numpy()
            )
            slot = block["terms"].flatten().to_numpy().astype(np.int64) + 1
            label = block["label"].to_numpy()
            is_rare = slot >= n_common
            design_matrix = np.zeros((len(block), n_common))
            design_matrix[:, 0] = design_matrix[row[~is_rare], slot[~is_rare]] = 1
            margin = design_matrix @ common_weights + block["offset"].to_numpy()
            probability = np.exp(-np.logaddexp(0, -margin))
            error, variance = (probability - label) / n_rows, probability * (
                1 - probability
            ) / n_rows
            loss += (np.logaddexp(0, margin) - label * margin).sum() / n_rows
            gradient += error @ design_matrix
            design_matrix *= np.sqrt(variance)[:, None]
            hessian += design_matrix.T @ design_matrix

            # A row's rare weights are updated simultaneously, so scale its curvature by its number of rare terms.
            row = row[is_rare]
            scaled_variance = variance * np.bincount(row, minlength=len(block))
            slots, inverse = np.unique(slot[is_rare], return_inverse=True)
            if len(slots):
                derivatives = (
                    np.bincount(inverse, values[row])
                    for values in (error, scaled_variance)
                )
                zeros = np.zeros(len(slots))
                yield pa.record_batch([slots, slots, zeros, *derivatives, zeros], names)

        slots, other_slots = np.nonzero(np.triu(hessian) + np.eye(n_common))
        derivatives = np.diag(gradient)[slots, other_slots], hessian[slots, other_slots]
        yield pa.record_batch(
            [
                slots,
                other_slots,
                np.zeros(len(slots)),
                *derivatives,
                (other_slots == 0) * loss,
            ],
            names,
        )

    return df.mapInArrow(aggregate_partition, _SUMS_SCHEMA)
