"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

Values are quantized to integers, so sums and cross-products are exact (`bit_planes`) and centring happens before any
floating-point rounding. The model is therefore bit-for-bit identical regardless of row order and partitioning, and a
large mean causes no loss of precision. Only a dimensions-by-dimensions matrix is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.arrays import flatten_lists, to_list_array
from catalogflow.llm.bit_planes import sum_cross_products
from catalogflow.llm.sharing import WorkerCachedObject
from catalogflow.operators.small import create_local_df
from catalogflow.sources.manifests import read_output
from catalogflow.sources.tables import write_table

# Differences between quantized values must fit in 64 bits.
GRID_LIMIT = 2**61

# Sums can overflow every Spark numeric type, so they are serialized as decimal strings.
_SUMS_SCHEMA = "dimension int, sums array<string>"
_MODEL_SCHEMA = "scale double, offset long, n long, sums array<string>, projection array<double>, explained array<double>"


@dataclass(frozen=True)
class Grid:
    """Quantization grid that maps a value c to the integer floor(scale * c) + offset."""

    scale: float = 64
    offset: int = 0

    def holds(self, vector_col: str) -> Column:
        """Return whether the vector is non-empty and all its values are finite and within the grid's range."""
        in_range = F.forall(
            vector_col,
            lambda x: F.abs(x.cast("double") * self.scale) + abs(self.offset)
            < GRID_LIMIT,
        )
        return (F.size(vector_col) > 0) & in_range

    def numbers(self, vectors: pa.Array) -> np.ndarray:
        """Quantize equal-length vectors into an integer matrix with one row per vector."""
        values = (
            flatten_lists(vectors)[0].to_numpy(zero_copy_only=False).astype(np.float64)
        )
        return (
            np.floor(values * self.scale).astype(np.int64).reshape(len(vectors), -1)
            + self.offset
        )


@dataclass(frozen=True)
class Whitening:
    """Whitening model fitted on `n` vectors, with the per-dimension `sums` of their quantized values.

    `projection` has one column per component, by descending variance: its unit eigenvector divided by its standard
    deviation. `explained` holds each component's explained variance ratio.
    """

    grid: Grid
    n: int
    sums: tuple[int, ...]
    projection: np.ndarray
    explained: tuple[float, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the model most recently saved to `path`."""
        scale, offset, n, sums, projection, explained = read_output(spark, path).first()
        matrix = np.reshape(projection, (len(sums), len(explained)))
        return cls(
            Grid(scale, offset), n, tuple(map(int, sums)), matrix, tuple(explained)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly, so that later vectors, such as queries, are projected into the same space."""
        arrays = (
            list(map(str, self.sums)),
            self.projection.ravel().tolist(),
            list(self.explained),
        )
        row = float(self.grid.scale), self.grid.offset, self.n, *arrays
        write_table(create_local_df(spark, [row], _MODEL_SCHEMA), path)


def fit_whitening(
    df: DataFrame, n_components: int, grid: Grid = Grid(), vector_col: str = "embedding"
) -> Whitening:
    """Fit a model from the top `n_components` eigenvectors of the population covariance of all valid vectors.

    A vector is valid if it passes `Grid.holds` (not null or empty, with no null, non-finite or out-of-range values) and
    has the most common length among those that do, with ties going to the longer length. Rows are not deduplicated,
    and no other column is read. Zero-variance directions cannot be whitened and are dropped, so an empty table, or one
    of identical vectors, yields no components. Components with equal variance are ordered deterministically. Each
    component's sign is chosen so that its largest-magnitude entry is positive.
    """
    length_counts = (
        df.filter(grid.holds(vector_col))
        .groupBy(F.size(vector_col).alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    if most_common is None:
        return Whitening(grid, 0, (), np.zeros((0, 0)), ())

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = sum(sum_cross_products(grid.numbers(batch[0])) for batch in batches)
        if np.ndim(products):
            yield _sums_batch(range(len(products)), products)

    valid_df = df.filter(
        _is_valid_vector(vector_col, grid, most_common["length"])
    ).select(vector_col)
    by_dimension = valid_df.mapInArrow(sum_partition, _SUMS_SCHEMA).groupBy("dimension")
    totals = (
        by_dimension.applyInArrow(_merge_sums, _SUMS_SCHEMA)
        .toArrow()
        .sort_by("dimension")
    )
    products = _parse_integers(totals["sums"])
    n, sums = products[0, 0], products[0, 1:]
    scatter = n * products[1:, 1:] - np.outer(sums, sums)

    variances, eigenvectors = np.linalg.eigh((scatter / n**2).astype(np.float64))
    is_nonzero = variances > variances[-1] * len(variances) * np.finfo(np.float64).eps
    top_indices = np.flatnonzero(is_nonzero)[::-1][:n_components]
    variances = variances[top_indices]
    eigenvectors = eigenvectors[:, top_indices]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(top_indices))]
    )
    explained = variances / (scatter.trace() / n**2)
    return Whitening(
        grid,
        n,
        tuple(sums),
        eigenvectors * signs / np.sqrt(variances),
        tuple(explained.tolist()),
    )


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Filter to rows whose vector is valid for the model and add its components as the array column `whitened`.

    Also adds `deviation`, the sum over dimensions of (n * x - sum)**2, or n**2 times the squared distance from the
    mean. It is exact, or null if it exceeds 38 digits. Duplicate rows and null ids are preserved. Existing columns with
    either name are overwritten, and all others are kept. Empty input yields no rows.
    """
    cached_model = WorkerCachedObject(df.sparkSession, model)

    def project(vectors: pa.Array) -> pa.Array:
        return _project(vectors, cached_model.value)

    result = F.arrow_udf(project, "whitened array<double>, deviation string")(
        vector_col
    ).alias("found")
    valid_df = df.filter(
        _is_valid_vector(vector_col, model.grid, len(model.sums))
    ).select(F.struct("*").alias("row"), result)
    row = F.col("row").withField("whitened", F.col("found.whitened"))
    row = row.withField("deviation", F.col("found.deviation").try_cast("decimal(38,0)"))
    return valid_df.select(row.alias("row")).select("row.*")


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity, or 0 if empty."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            flatten_lists(batch[0])[0].to_numpy().reshape(len(batch), -1)
            for batch in batches
        )
        products = sum(block.T @ block for block in blocks)
        if np.ndim(products):
            yield pa.record_batch(
                {"place": np.arange(products.size), "total": products.ravel()}
            )

    with_leading_one = whitened.select(
        F.array_prepend("whitened", 1.0).alias("whitened")
    )
    partial_sums = with_leading_one.mapInArrow(
        sum_partition, "place long, total double"
    )
    totals = (
        partial_sums.groupBy("place")
        .agg(F.sum("total"))
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )
    if len(totals) <= 1:
        return 0.0
    moments = totals.reshape(round(len(totals) ** 0.5), -1) / totals[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _is_valid_vector(vector_col: str, grid: Grid, length: int) -> Column:
    return (F.size(vector_col) == length) & grid.holds(vector_col)


def _parse_integers(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array([list(map(int, row.as_py())) for row in strings], object)


def _sums_batch(
    dimensions: range | list[int], sums: np.ndarray | list[np.ndarray]
) -> pa.RecordBatch:
    serialized_sums = [list(map(str, row)) for row in sums]
    return pa.record_batch(
        {"dimension": pa.array(dimensions, pa.int32()), "sums": serialized_sums}
    )


def _merge_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _sums_batch(
        [key[0].as_py()],
        [sum(_parse_integers(batch["sums"]).sum(axis=0) for batch in batches)],
    )


def _project(vectors: pa.Array, model: Whitening) -> pa.Array:
    # Subtract the mean in two steps: the integer part exactly, then the fractional part.
    mean_floor, remainders = np.array(
        [divmod(total, model.n) for total in model.sums], np.int64
    ).T
    centred = model.grid.numbers(vectors) - mean_floor
    components = (centred - remainders / model.n) @ model.projection

    max_abs = int(np.abs(centred).max())
    exact = (
        centred
        if len(mean_floor) * max_abs * max(max_abs, model.n) < 2**63
        else centred.astype(object)
    )
    squares = (exact * exact).sum(axis=1).astype(object)
    cross_terms = (exact @ remainders.astype(exact.dtype)).astype(object)
    deviations = (
        model.n**2 * squares
        - 2 * model.n * cross_terms
        + sum(r**2 for r in remainders.tolist())
    )
    whitened = to_list_array(
        components.ravel(), np.arange(len(vectors) + 1) * components.shape[1]
    )
    return pa.record_batch(
        {"whitened": whitened, "deviation": list(map(str, deviations))}
    ).to_struct_array()
