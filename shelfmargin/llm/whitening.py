"""PCA whitening: center embeddings, project them onto their principal components and scale each to unit variance.

Executors aggregate the vectors' ``moments`` in a single pass. Only the covariance matrix, whose size is independent of
the row count, is decomposed on the driver, using ``eigen_refinement``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc, explode

from shelfmargin.llm import ragged
from shelfmargin.llm.corpus import (
    ARRAY_ROW_SCHEMA,
    to_array_row,
    select_aliased,
    restore_columns,
    materialize,
    sum_arrays,
)
from shelfmargin.llm.eigen_refinement import eigenpairs
from shelfmargin.llm.moments import Moments

_MODEL_SCHEMA = "width int, moments array<double>, components array<double>, variances array<double>"


@dataclass(frozen=True)
class Whitening:
    """Fitted whitening model: the input ``moments``, top principal ``components`` (as columns) and ``variances``."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def count(self) -> int:
        return self.moments.count

    @property
    def mean(self) -> np.ndarray:
        return self.moments.mean

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / (np.trace(self.moments.covariance) or 1.0)


def fit(
    embeddings_df: DataFrame,
    num_components: int | None = None,
    column: str = "embedding",
    earlier: Whitening | None = None,
) -> Whitening:
    """Fit the top principal components (all by default) from the population covariance of the valid vectors.

    A vector is invalid if it is null or empty, has a null or non-finite entry, or differs from the most common
    dimension among otherwise valid vectors (the larger on a tie). Duplicate rows are all counted. Equal eigenvalues get
    an arbitrary orthonormal basis of their eigenspace, and variances within rounding error of zero are set to 0. If
    there are no valid rows, the model has no components.

    Pass an ``earlier`` model to fit incrementally. Its vectors are included without being reread and determine the
    expected dimension.
    """
    vectors_df = select_aliased(embeddings_df, vector=column).select(
        col("vector").cast("array<double>")
    )
    if earlier and earlier.count:
        moments = (
            earlier.moments
            if vectors_df.isEmpty()
            else earlier.moments + _compute_moments(vectors_df, len(earlier.mean))
        )
    else:
        moments = _compute_moments(vectors_df, _most_common_dimension(vectors_df))
    variances, components = eigenpairs(moments.covariance)
    tolerance = np.finfo(float).eps * len(variances)
    variances[
        variances
        <= tolerance * variances.sum() + (tolerance * np.linalg.norm(moments.mean)) ** 2
    ] = 0
    return Whitening(
        moments, components[:, :num_components], variances[:num_components]
    )


def whiten(
    embeddings_df: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array column, dropping rows whose vector is invalid for the model.

    Zero-variance components yield 0. IDs are not used, and any existing ``whitened`` column is replaced.
    """
    scales = np.divide(
        1,
        np.sqrt(model.variances),
        out=np.zeros_like(model.variances),
        where=model.variances > 0,
    )
    mean = model.mean
    projection = model.components * scales

    @arrow_udf("array<array<double>>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        """Return a single-element list with the projection of each valid vector, or an empty list if it is invalid."""
        is_valid, matrix = _select_valid_vectors(vectors, len(mean))
        offsets = np.arange(len(matrix) + 1) * projection.shape[1]
        whitened = ragged.list_array(offsets, ((matrix - mean) @ projection).ravel())
        return ragged.list_array(ragged.lengths_to_offsets(is_valid), whitened)

    vectors_df = select_aliased(embeddings_df, carry=True, vector=column)
    whitened = explode(project_vectors(col("vector").cast("array<double>")))
    return restore_columns(
        vectors_df.withColumn("whitened", whitened), embeddings_df, "whitened"
    )


def identity_error(whitened_df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    ``whitened_df`` is the output of ``whiten`` on the model's training rows. Zero-variance components are excluded.
    """
    covariance = _compute_moments(
        select_aliased(whitened_df, vector="whitened"), len(model.variances)
    ).covariance
    return float(np.abs(covariance - np.diag(model.variances > 0)).max(initial=0))


def save(spark: SparkSession, model: Whitening, path: str) -> None:
    """Write the model to a new directory so that later jobs can whiten other vectors or fit incrementally."""
    arrays = (
        array.ravel().tolist()
        for array in (model.moments.flat(), model.components, model.variances)
    )
    materialize(
        spark.createDataFrame([(len(model.mean), *arrays)], _MODEL_SCHEMA), path
    )


def load(spark: SparkSession, path: str) -> Whitening:
    dim, *arrays = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    moments, components, variances = map(np.array, arrays)
    return Whitening(
        Moments.from_flat(moments, dim),
        components.reshape(dim, len(variances)),
        variances,
    )


def _compute_moments(vectors_df: DataFrame, dim: int) -> Moments:
    """Compute the moments of the valid vectors of dimension ``dim``. The input must be non-empty if ``dim`` > 0."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_moments = (
            Moments.of(_select_valid_vectors(batch["vector"], dim)[1])
            for batch in batches
        )
        if first := next(batch_moments, None):
            yield to_array_row(sum(batch_moments, first).flat())

    def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (Moments.from_flat(left, dim) + Moments.from_flat(right, dim)).flat()

    if not dim:
        return Moments.of(np.zeros((0, dim)))
    return Moments.from_flat(
        sum_arrays(
            vectors_df.mapInArrow(aggregate_partition, ARRAY_ROW_SCHEMA), merge_moments
        ),
        dim,
    )


def _most_common_dimension(vectors_df: DataFrame) -> int:
    dims_df = vectors_df.mapInArrow(_count_dimensions, "width long, count long").filter(
        col("width") > 0
    )
    dim, _ = dims_df.groupBy("width").sum("count").sort(
        desc("sum(count)"), desc("width")
    ).first() or (0, 0)
    return dim


def _count_dimensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(np.unique(_vector_dimensions(batch["vector"]), return_counts=True)),
            names=["width", "count"],
        )


def _vector_dimensions(vectors: pa.Array) -> np.ndarray:
    """Return the dimension of each vector, or 0 if it is null or has a null or non-finite entry."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    is_non_finite = ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    return np.where(
        ragged.count_true(is_non_finite, ragged.lengths_to_offsets(lengths)), 0, lengths
    )


def _select_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with one row per valid vector."""
    is_valid = (_vector_dimensions(vectors) == dim) & (dim > 0)
    return is_valid, vectors.filter(is_valid).flatten().to_numpy(
        zero_copy_only=False
    ).reshape(is_valid.sum(), dim)
