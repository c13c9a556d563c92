"""Test whitening against reference matrix products, using Python integers where results must be exact."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogflow.llm.bit_planes import sum_cross_products
from catalogflow.llm.jobs import whitened_embeddings
from catalogflow.llm.whitening import (
    Grid,
    Whitening,
    fit_whitening,
    identity_error,
    whiten,
)
from catalogflow.operators.small import create_local_df
from tests.support.compare import assert_rows
from tests.support.tables import load


def vectors(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(3)


def reference_whitening(embeddings, n_components):
    """Return each row's whitened components and deviation, and each component's explained variance ratio."""
    quantized = np.array(
        [[math.floor(64 * value) for value in row] for row in embeddings], object
    )
    n = len(quantized)
    centred = n * quantized - quantized.sum(axis=0)
    u, singular_values, _ = np.linalg.svd(
        (centred / n).astype(float), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        u[:, :n_components] * math.sqrt(n),
        (centred**2).sum(axis=1).tolist(),
        variance_ratios[:n_components],
    )


def assert_close_up_to_sign(actual, expected):
    actual = np.array(actual)
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


@pytest.mark.parametrize(
    ("n_rows", "reach"), [(1, 5), (63, 1), (64, 100), (65, 2**31), (200, 2**61)]
)
def test_bit_plane_cross_products_are_exact(n_rows, reach):
    matrix = np.random.default_rng(n_rows).integers(-reach, reach, (n_rows, 5))
    matrix[:, 2] = -7
    augmented = np.hstack((np.ones((n_rows, 1), np.int64), matrix)).astype(object)
    assert sum_cross_products(matrix).tolist() == (augmented.T @ augmented).tolist()


@pytest.mark.parametrize(("mean", "spread"), [(0, 1), (1e13, 1), (0, 1e12)])
def test_preserves_precision_with_large_mean_or_variance(
    spark, configure, mean, spread
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = np.random.default_rng(1)
    embeddings = (
        rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * spread + mean
    ).tolist()
    df = vectors(spark, enumerate(embeddings))
    model = fit_whitening(df, 4)
    actual = whiten(df, model).orderBy("vec_id").collect()
    components, deviations, variance_ratios = reference_whitening(embeddings, 4)
    assert_close_up_to_sign([row.whitened for row in actual], components)
    assert [row.deviation for row in actual] == deviations
    assert model.explained == pytest.approx(variance_ratios)
    assert identity_error(whiten(df, model)) < 1e-10
    assert (fit_whitening(df.repartition(7), 4).projection == model.projection).all()


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    valid_rows = [(1, [0.0, 5.0]), (1, [0.0, 5.0]), (None, [2.0, 5.0]), (3, [2.5, 5.9])]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e300, 0.0],
        [1.0],
        [1.0] * 100_000,
    ]
    extra_columns = dict.fromkeys(
        ["whitened", "row", "found", "length", "count"], F.lit("extra")
    )
    df = vectors(
        spark, valid_rows + [(9, vector) for vector in invalid_vectors]
    ).withColumns(extra_columns)
    model = fit_whitening(df, 32, Grid(scale=1, offset=10))
    assert (model.n, model.sums, model.explained) == (4, (44, 60), (1.0,))
    expected = [
        (vec_id, [1.0 if vector[0] else -1.0], 16, "extra", "extra")
        for vec_id, vector in valid_rows
    ]
    assert_rows(
        whiten(df, model).select("vec_id", "whitened", "deviation", "row", "found"),
        expected,
    )


@pytest.mark.parametrize(
    "entries",
    [[], [None], [[0.5, 1.5]] * 3],
    ids=["no rows", "no vectors", "equal vectors"],
)
def test_zero_variance_yields_no_components(spark, tmp_path, entries):
    vectors(spark, enumerate(entries)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitens_equal_variances_and_computes_identity_error_from_data(spark):
    square_df = vectors(
        spark, enumerate([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]])
    )
    model = fit_whitening(square_df, 2)
    assert identity_error(whiten(square_df, model)) == pytest.approx(0)
    assert identity_error(
        whiten(square_df.filter("vec_id IN (0, 3)"), model)
    ) == pytest.approx(1)


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    embeddings = [
        row["embedding"]
        for row in sorted(load(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    ]
    actual = (
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").toArrow()
    )
    cols = {
        name: actual[name].to_numpy().reshape(len(embeddings), 32)
        for name in actual.column_names
    }
    components, deviations, variance_ratios = reference_whitening(embeddings, 32)
    assert_close_up_to_sign(cols["whitened"], components)
    assert cols["deviation"][:, 31].tolist() == deviations and cols["explained"][
        -1
    ] == pytest.approx(variance_ratios)
    assert (cols["component"] == np.arange(1, 33)).all() and (
        cols["n"] == len(embeddings)
    ).all()
    assert cols["identity_error"].max() < 1e-10


@pytest.mark.parametrize("n_rows", [0, 200])
def test_saved_model_round_trips_and_whitens_new_vectors(spark, out_dir, n_rows):
    df = spark.range(210).selectExpr(
        "id", "array(1e15 + id % 7, sin(id), cos(3 * id)) AS embedding"
    )
    model = fit_whitening(df.filter(f"id < {n_rows}"), 2, Grid(64, 5))
    model.save(spark, out_dir)
    loaded = Whitening.load(spark, out_dir)
    np.testing.assert_equal(vars(loaded), vars(model))
    actual, expected = (
        [row.whitened for row in whiten(df, whitening).collect()]
        for whitening in (loaded, model)
    )
    assert len(actual) == (210 if n_rows else 0)
    np.testing.assert_allclose(actual, expected, atol=1e-12)
