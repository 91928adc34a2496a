"""Principal component analysis of many sparse vectors of moderate dimension.

Each task reduces its vectors to a second-moment matrix and Spark sums the matrices. Only the sum, whose size
is independent of the row count, is decomposed on the driver. Unlike MLlib's PCA, this keeps the mean, which
is needed for reconstruction, and drops axes with zero variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from forgepulse.functions.vectors import DECIMALS, to_dense_matrix

_MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model: the ``mean`` vector and one unit vector per row of ``axes``. Missing axes are zero."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dim: int, num_axes: int) -> PrincipalAxes:
        """Fit the top ``num_axes`` principal axes to the sparse vectors in ``indices`` and ``values``."""
        moments = _second_moments(vectors, dim)
        moments /= max(moments[dim, dim], 1)
        mean = moments[dim, :dim]
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments[:dim, :dim] - np.outer(mean, mean)
        )
        components = eigenvectors.T[eigenvalues > _MIN_VARIANCE][::-1][:num_axes]
        axes = np.zeros((num_axes, dim))
        for axis, component in zip(axes, components):
            axis[:] = component * np.sign(
                component[np.abs(component).round(DECIMALS).argmax()]
            )
        return cls(mean, axes)

    def coordinates(self) -> Column:
        """Project each vector onto the principal axes and return its coordinates as an array column."""
        mean, axes = self.mean, self.axes

        @arrow_udf("array<double>")
        def project(indices: pa.Array, values: pa.Array) -> pa.Array:
            projected = (to_dense_matrix(indices, values, len(mean)) - mean) @ axes.T
            return pa.array(
                list(projected.round(DECIMALS) + 0.0), pa.list_(pa.float64())
            )

        return project("indices", "values")

    def reconstruction_error(self) -> Column:
        """Return the Euclidean distance between each vector and its reconstruction from the principal axes."""
        mean, axes = self.mean, self.axes

        @arrow_udf("double")
        def distance(indices: pa.Array, values: pa.Array) -> pa.Array:
            residual = to_dense_matrix(indices, values, len(mean))
            residual -= mean
            residual -= (residual @ axes.T) @ axes
            return pa.array(
                np.sqrt(np.einsum("ij,ij->i", residual, residual)).round(DECIMALS)
            )

        return distance("indices", "values")


def _second_moments(vectors: DataFrame, dim: int) -> np.ndarray:
    """Sum the vectors' outer products. Each is augmented with a 1, so the result also holds the sums and count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            matrix = to_dense_matrix(batch["indices"], batch["values"], dim + 1)
            matrix[:, dim] = 1
            total += matrix.T @ matrix
        nonzero_rows = np.flatnonzero(total.diagonal())
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                "sums": pa.array(list(total[nonzero_rows]), pa.list_(pa.float64())),
            }
        )

    partial_sums = vectors.select("indices", "values").mapInArrow(
        sum_partition, "row bigint, sums array<double>"
    )
    moments = np.zeros((dim + 1, dim + 1))
    for row, sums in (
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    ):
        moments[row] = sums.toArray()
    return moments
