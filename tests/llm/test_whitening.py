from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pytest

from shelfmargin.llm.eigen_refinement import eigenpairs, refine_eigenvectors
from shelfmargin.llm.moments import Moments
from shelfmargin.llm.whitening import fit, identity_error, load, save, whiten
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, bag, table

SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "apart": np.linspace(1, 50, 40),
    "closer than single precision": np.r_[
        1 + 1e-9 * np.arange(10), 2 + 1e-8 * np.arange(5), 3, 4
    ],
    "clusters within a cluster": np.r_[
        1 + 1e-6 * np.arange(4), 1 + 1e-12 * np.arange(1, 4), 5
    ],
    "one cluster": 1 + 1e-10 * np.arange(12),
    "equal": np.r_[np.ones(8), np.zeros(8), 2],
    "graded": 10.0 ** -np.arange(14),
    "beyond single range": np.array([1e200, 2e200, 3e200]),
    "one number": np.array([7.0]),
    "zero": np.zeros(3),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    scale = SPECTRA[name].max()
    eigenvalues, eigenvectors = eigenpairs(matrix)
    assert np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max() <= 1e-14 * scale
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-14 * scale
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-14
    )


def test_refinement_reduces_eigenvector_residual():
    matrix = make_matrix_with_spectrum(eigenvalues := SPECTRA["apart"])
    initial = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(float)
    refined = refine_eigenvectors(matrix, initial, np.arange(len(eigenvalues)))
    assert (
        np.abs(matrix @ refined - refined * eigenvalues).max()
        < 1e-6 * np.abs(matrix @ initial - initial * eigenvalues).max()
    )


@pytest.mark.parametrize("offset", [0, 1e5, 1e12])
def test_merged_moments_match_exact_arithmetic_for_any_order_and_offset(offset):
    rng = np.random.default_rng(3)
    vectors = offset + np.sort(rng.normal(size=(200, 3)), axis=0)
    exact = np.frompyfunc(Fraction, 1, 1)(vectors)
    centred = exact - exact.sum(axis=0) / len(exact)
    partial_moments = [
        Moments.of(batch) for batch in np.split(vectors, [0, 0, 1, 2, 50, 50, 199])
    ]
    for _ in range(10):
        merged = reduce(add, rng.permutation(partial_moments))
        assert merged.count == len(vectors)
        assert np.abs(
            merged.mean - exact.sum(axis=0) / len(exact)
        ).max() <= 2 * np.spacing(offset + 1)
        assert (
            np.abs(merged.covariance - centred.T @ centred / len(exact)).max() < 1e-14
        )


@pytest.mark.parametrize("count", [0, 25, 30])
def test_incremental_fit_from_saved_model_matches_full_fit(spark, tmp_path, count):
    rows = list(
        enumerate((1e9 + np.random.default_rng(4).normal(size=(30, 5))).tolist())
    )
    save(spark, fit(table(spark, rows[:count], SCHEMA), 1), str(tmp_path / "model"))
    wrong_dim_rows = [(-1, [1.0, 2.0])] * 9 * (count == 25)
    updated_model = fit(
        table(spark, rows[count:] + wrong_dim_rows, SCHEMA),
        3,
        earlier=load(spark, str(tmp_path / "model")),
    )
    full_model = fit(table(spark, rows, SCHEMA), 3)
    assert updated_model.count == 30 and updated_model.variances == pytest.approx(
        full_model.variances, 1e-13
    )
    assert np.abs(updated_model.components - full_model.components).max() < 1e-12


def test_whitens_vectors_with_large_mean_and_drops_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = 1e7 + rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    vectors[-1] = vectors[-2]
    rows = [(min(i, 298) or None, vector) for i, vector in enumerate(vectors.tolist())]
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([1.0] * 5 + [value] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    embeddings = table(
        spark, rows + [(-1, vector) for vector in invalid_vectors], SCHEMA
    )
    model = fit(embeddings, 4)
    whitened = whiten(embeddings, model)

    eigenvalues, components = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = ((vectors - vectors.mean(axis=0)) @ components / np.sqrt(eigenvalues))[
        :, :1:-1
    ]
    actual = np.array([row.whitened for row in whitened.sort("vec_id").collect()])
    assert whitened.columns == [*embeddings.columns, "whitened"]
    assert np.allclose(actual * np.sign(actual[0] * expected[0]), expected, atol=1e-7)
    assert model.explained == pytest.approx(
        eigenvalues[:1:-1] / eigenvalues.sum(), 1e-9
    )
    assert identity_error(whitened, model) < 1e-12


@pytest.mark.parametrize("count", [0, 20])
def test_loaded_model_matches_fitted_model_on_held_out_vectors(spark, tmp_path, count):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(30, 5)).tolist()))
    model = fit(table(spark, rows[:count], SCHEMA), 3)
    held_out = table(spark, rows[20:], SCHEMA)
    save(spark, model, str(tmp_path / "model"))
    loaded = load(spark, str(tmp_path / "model"))
    whitened = whiten(held_out, loaded).collect()
    assert bag(whitened) == bag(whiten(held_out, model).collect()) and len(
        whitened
    ) == min(count, 10)
    assert (loaded.count, loaded.explained.tolist()) == (
        count,
        model.explained.tolist(),
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], []),
        ([[0.1, 0.7]] * 7, [[0, 0]] * 7),
        ([[1.0, 5.0], [3.0, 5.0]], [[-1, 0], [1, 0]]),
    ],
)
def test_zero_variance_components_whiten_to_zero(spark, vectors, expected):
    embeddings = table(spark, [(1, vector) for vector in vectors], SCHEMA)
    model = fit(embeddings, 8)
    whitened = whiten(embeddings, model)
    assert bag(whitened) == bag(
        [
            (1, vector, *CONFLICTING_COLUMN_NAMES, output)
            for vector, output in zip(vectors, expected)
        ]
    )
    assert identity_error(whitened, model) == 0
