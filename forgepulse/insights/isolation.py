"""Isolation forest scoring (Liu, Ting and Zhou, 2008) for short univariate series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_TREES = 100
SAMPLE_SIZE = 256
SEED = 32


def isolation_scores(series_col: str) -> Column:
    """Score each element of a numeric array column within its array; see :func:`compute_isolation_forest_scores`."""

    @arrow_udf("array<double>")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_isolation_forest_scores(series.values.to_numpy())
                for series in batch
            ],
            pa.list_(pa.float64()),
        )

    return score(series_col)


def compute_isolation_forest_scores(series: np.ndarray) -> np.ndarray:
    """Return anomaly scores between -1 and 0, where values isolated by fewer random splits score lower.

    In one dimension, a node is a contiguous range of the sorted distinct values, so all trees are built
    together as arrays of range bounds, one level per iteration. Each tree's subsample determines when a node
    is a leaf and its path length adjustment. Split points are drawn from the node's full value range,
    including unsampled values, so that an extreme outlier is isolated early in every tree.
    """
    values, inverse_indices, counts = np.unique(
        series, return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(SEED)
    sample_size = min(SAMPLE_SIZE, len(series))
    sample_counts = rng.multivariate_hypergeometric(counts, sample_size, size=NUM_TREES)
    prefix_sums = np.pad(sample_counts.cumsum(axis=1), ((0, 0), (1, 0)))

    tree_idx = np.arange(NUM_TREES)[:, None]
    value_idx = np.arange(len(values))
    start = np.zeros_like(sample_counts)
    stop = np.full_like(sample_counts, len(values))
    depth = np.zeros_like(sample_counts)
    for _ in range(int(np.ceil(np.log2(sample_size)))):
        can_split = (prefix_sums[tree_idx, stop] - prefix_sums[tree_idx, start] > 1) & (
            stop - start > 1
        )
        if not can_split.any():
            break
        threshold = values[start] + rng.random(sample_counts.shape)[tree_idx, start] * (
            values[stop - 1] - values[start]
        )
        split_idx = np.searchsorted(values, threshold, side="right")
        start = np.where(can_split & (value_idx >= split_idx), split_idx, start)
        stop = np.where(can_split & (value_idx < split_idx), split_idx, stop)
        depth += can_split

    path_lengths = depth + _average_path_length(
        prefix_sums[tree_idx, stop] - prefix_sums[tree_idx, start]
    )
    return -np.exp2(
        -path_lengths.mean(axis=0) / max(_average_path_length(sample_size), 1)
    )[inverse_indices]


def _average_path_length(num_samples: np.ndarray | int) -> np.ndarray:
    """Return the expected path length in a random tree built from ``num_samples`` values."""
    harmonic = np.log(np.maximum(num_samples - 1, 1)) + np.euler_gamma
    return np.where(
        num_samples > 2,
        2 * harmonic - 2 * (num_samples - 1) / np.maximum(num_samples, 1),
        np.maximum(num_samples - 1, 0),
    )
