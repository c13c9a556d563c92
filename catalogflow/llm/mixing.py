"""Sample a corpus to match target weights on several columns at once, such as source, language and topic.

Reweighting each column independently would skew the others, since sources differ in language and topic. Iterative
proportional fitting (raking) scales the token totals of the *cells*, one per combination of values, to each column's
targets in turn until they converge. This gives each cell the probability with which its documents are sampled.
"""

import logging
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogflow.llm.sharing import materialize_and_join, materialize_narrow
from catalogflow.operators.small import create_local_df
from catalogflow.workspace import materialize, materialize_result, release

log = logging.getLogger(__name__)

# A weight per column value, or an exponent for the current token counts: 1 keeps the proportions, 0 makes them uniform.
Target = Mapping[object, float] | float

# Up to this many cells are raked on the driver; larger inputs are raked as a DataFrame. The result is the same.
CELLS_IN_MEMORY = 250_000
# Without a cap, the weight of a cell with too few tokens to meet its target would grow without bound.
MAX_WEIGHT = 1e9


def calibrate_sampling_probabilities(
    rows: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tolerance: float = 1e-7,
    max_sweeps: int = 2000,
) -> DataFrame:
    """Compute the sampling `probability` per `cell` that retains `keep_share` of all n_tokens in the target mix.

    Documents are never upsampled, so a value with too few tokens is kept in full and falls short of its target. If
    targets conflict, the first column takes precedence. A value missing from a mapping gets no tokens, a weight for a
    value without tokens is ignored, and null is treated as a regular value. Null or negative n_tokens count as 0, and
    a cell without tokens gets probability 0. Raking stops when every probability changes by less than `tolerance`, or
    with a warning after `max_sweeps`. The `residual` column holds the largest change in the last sweep.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    value_keys = [_key([name]).alias(f"value_{i}") for i, name in enumerate(targets)]
    tokens = F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("tokens")
    cells = materialize_narrow(
        rows.groupBy(_key(targets).alias("cell"), *value_keys)
        .agg(tokens)
        .filter("tokens > 0")
    )
    n_cells, total_tokens = cells.agg(
        F.count("*"), F.zeroifnull(F.sum("tokens"))
    ).first()
    cells_with_targets = cells
    for i, (name, target) in enumerate(targets.items()):
        weights = _weights(cells, f"value_{i}", target, rows.select(name).schema)
        scale = (
            keep_share * total_tokens / (weights.agg(F.sum("weight")).first()[0] or 1)
        )
        target_totals = weights.select(
            f"value_{i}", (F.col("weight") * scale).alias(f"goal_{i}")
        )
        cells_with_targets = materialize_and_join(
            cells_with_targets, target_totals, [f"value_{i}"]
        )
    rake = _rake_in_memory if n_cells <= CELLS_IN_MEMORY else _rake_as_table
    raked, residual = rake(cells_with_targets, len(targets), tolerance, max_sweeps)
    if residual >= tolerance:
        log.warning(
            "probabilities still move by %.1e after %d sweeps; the targets may conflict",
            residual,
            max_sweeps,
        )
    return raked.withColumn("residual", F.lit(float(residual)))


def draw(
    rows: DataFrame, cells: DataFrame, columns: Iterable[str], seed: int = 0
) -> DataFrame:
    """Add the sampling `probability` of each row's cell over the calibrated `columns`, and a `selected` flag.

    Sampling uses a hash of doc_id, n_tokens and the seed, so it is deterministic across runs and duplicate rows, and
    handles null ids. Existing columns with the two output names are overwritten and all others are preserved. Empty
    input yields an empty result.
    """
    keyed = rows.select(_key(columns).alias("cell"), F.struct("*").alias("row"))
    keyed = materialize_and_join(
        keyed, cells.select("cell", "probability"), ["cell"], "left"
    )
    probability = F.coalesce("probability", F.lit(0.0))
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.n_tokens", F.lit(seed)), 11)
        / 2.0**53
    )
    output_row = (
        F.col("row")
        .withField("probability", probability)
        .withField("selected", uniform_hash < probability)
    )
    return keyed.select(output_row.alias("row")).select("row.*")


def summarize_achieved_mix(rows: DataFrame, column: str) -> DataFrame:
    """Return the original, expected and selected token counts per value of `column`, given the output of `draw`."""
    return rows.groupBy(column).agg(
        F.sum("n_tokens").alias("tokens"),
        F.sum(F.col("n_tokens") * F.col("probability")).alias("expected_tokens"),
        F.sum(F.when(F.col("selected"), F.col("n_tokens")).otherwise(0)).alias(
            "selected_tokens"
        ),
    )


def _key(columns: Iterable[str]) -> Column:
    """Hash `columns` into a single key. Serializing to JSON first distinguishes nulls in different columns."""
    return F.xxhash64(F.to_json(F.struct(*columns)))


def _weights(
    cells: DataFrame, key_column: str, target: Target, schema: StructType
) -> DataFrame:
    totals = cells.groupBy(key_column).agg(F.sum("tokens").alias("tokens"))
    if not isinstance(target, Mapping):
        return totals.select(key_column, F.pow("tokens", float(target)).alias("weight"))
    if min(target.values(), default=0) < 0:
        raise ValueError("target weights cannot be negative")
    pairs = [((key,), float(weight)) for key, weight in target.items()]
    target_weights = create_local_df(
        cells.sparkSession,
        pairs,
        StructType().add("of", schema).add("weight", "double"),
    )
    target_weights = target_weights.select(_key(["of.*"]).alias(key_column), "weight")
    return totals.join(target_weights, key_column, "left").select(
        key_column, F.zeroifnull("weight").alias("weight")
    )


def _rake_in_memory(
    cells: DataFrame, n_columns: int, tolerance: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by("cell")
    tokens = table["tokens"].to_numpy()
    weight = np.ones(len(table))
    residual = np.inf
    marginals = [
        (
            np.unique(table[f"value_{i}"].to_numpy(), return_inverse=True)[1],
            table[f"goal_{i}"].to_numpy(),
        )
        for i in reversed(range(n_columns))
    ]
    for _ in range(max_sweeps):
        previous_probability = np.minimum(weight, 1)
        for value_codes, target_totals in marginals:
            totals = np.bincount(value_codes, tokens * np.minimum(weight, 1))[
                value_codes
            ]
            weight = np.minimum(
                weight * target_totals / np.where(totals > 0, totals, 1), MAX_WEIGHT
            )
        if (
            residual := np.abs(np.minimum(weight, 1) - previous_probability).max(
                initial=0
            )
        ) < tolerance:
            break
    raked = pa.table({"cell": table["cell"], "probability": np.minimum(weight, 1)})
    return cells.sparkSession.createDataFrame(raked), residual


def _rake_as_table(
    cells: DataFrame, n_columns: int, tolerance: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    probability = F.least("weight", F.lit(1.0))

    def run_sweep() -> DataFrame:
        raked = cells.withColumn("before", probability)
        for i in reversed(range(n_columns)):
            totals = raked.groupBy(f"value_{i}").agg(
                F.sum(F.col("tokens") * probability).alias("reached")
            )
            scaled = F.zeroifnull(
                F.try_divide(F.col("weight") * F.col(f"goal_{i}"), "reached")
            )
            raked = materialize_and_join(raked, totals, [f"value_{i}"])
            raked = raked.withColumn("weight", F.least(scaled, F.lit(MAX_WEIGHT))).drop(
                "reached"
            )
        return raked

    cells, residual = materialize(cells.withColumn("weight", F.lit(1.0))), np.inf
    for _ in range(max_sweeps):
        previous_cells, cells = cells, materialize_result(cells.sparkSession, run_sweep)
        release(previous_cells)
        if (
            residual := cells.agg(F.max(F.abs(probability - F.col("before")))).first()[
                0
            ]
        ) < tolerance:
            break
    return cells.select("cell", probability.alias("probability")), residual
