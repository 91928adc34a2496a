"""Helpers for vectors stored as two array columns: sorted ``indices`` and ``values``. Dense vectors have null indices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Model outputs are rounded to this many decimals to mask floating-point differences caused by summation order.
DECIMALS = 9


def with_ml_vector(df: DataFrame, size: int) -> DataFrame:
    """Add an MLlib vector column ``features`` built from ``indices`` and ``values``, without leaving the JVM."""
    zeros_before = "array_repeat(0D, at - coalesce(get(indices, i - 1), -1) - 1)"
    entries = f"flatten(transform(indices, (at, i) -> array_append({zeros_before}, values[i])))"
    zeros_after = f"array_repeat(0D, {size:d} - coalesce(array_max(indices), -1) - 1)"
    dense_df = df.withColumn(
        "_dense", array_to_vector(expr(f"concat({entries}, {zeros_after})"))
    )
    annotated_df = dense_df.withMetadata("_dense", {"ml_attr": {"num_attrs": size}})
    # VectorAssembler uses the sparse representation whenever it is smaller.
    return (
        VectorAssembler(inputCols=["_dense"], outputCol="features")
        .transform(annotated_df)
        .drop("_dense")
    )


def to_dense_matrix(
    indices: pa.ListArray, values: pa.ListArray, size: int
) -> np.ndarray:
    """Convert an Arrow batch of vectors to a dense matrix, for use on executors."""
    matrix = np.zeros((len(indices), size))
    if indices.null_count:
        matrix[:, : len(values[0])] = (
            values.flatten().to_numpy().reshape(len(values), -1)
        )
    else:
        row_indices = np.repeat(
            np.arange(len(indices)), indices.value_lengths().to_numpy()
        )
        matrix[row_indices, indices.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix.astype(np.float64), axis=1, keepdims=True).astype(
        matrix.dtype
    )
    return matrix / np.where(norms > 0, norms, 1)
