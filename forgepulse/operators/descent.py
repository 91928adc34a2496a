"""Distributed fitting of bounded-size models: tasks compute partial gradients and Spark sums them.

Floating-point sums depend on the order of addition, and an optimiser amplifies the differences. Terms rounded with
:func:`quantize` sum exactly, so the same rows produce the same model regardless of partitioning.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Arrays are summed in stripes of this many values, so no single reducer receives every task's full array.
STRIPE_SIZE = 1 << 14

_LBFGS_HISTORY_SIZE = 8


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to multiples of 2^-20, so that their floating-point sums are exact up to 2^33."""
    return np.rint(np.asarray(values, np.float64) * 2**20) / 2**20


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` by group id, returning one row for each of the ``num_groups`` groups."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T], axis=1
    )


def to_stripes(values: np.ndarray) -> pa.RecordBatch:
    """Split an array into (``stripe``, ``sums``) rows, omitting all-zero stripes."""
    chunks = {
        start: values.ravel()[start : start + STRIPE_SIZE]
        for start in range(0, values.size, STRIPE_SIZE)
    }
    stripes = {start: chunk for start, chunk in chunks.items() if chunk.any()}
    columns = pa.array(stripes.keys(), pa.int64()), pa.array(
        stripes.values(), pa.list_(pa.float64())
    )
    return pa.record_batch([*columns], ["stripe", "sums"])


def sum_stripes(stripes: DataFrame, size: int) -> np.ndarray:
    """Sum flat arrays of length ``size`` that tasks rounded with :func:`quantize` and split with :func:`to_stripes`.

    MLlib derives sums from a running mean, whose low-order bits depend on row order. Quantizing again removes that
    error if it is below half a quantization step, which holds comfortably for sums of up to a few million.
    """
    aggregated = (
        stripes.groupBy("stripe")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))))
        .toArrow()
    )
    total = np.zeros(size)
    for start, sums in zip(aggregated[0].to_pylist(), aggregated[1]):
        total[start : start + STRIPE_SIZE] = sums.values.to_numpy()
    return quantize(total)


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_fn`` over all Arrow batches. It must return a flat, quantized array of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_stripes(sum(map(batch_fn, batches), np.zeros(size)))

    return sum_stripes(
        df.mapInArrow(sum_partition, "stripe bigint, sums array<double>"), size
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    curvature: np.ndarray,
    passes: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS, starting at zero. ``objective`` returns a point's value and gradient.

    ``curvature`` estimates the Hessian diagonal, which saves most passes on poorly scaled problems. The search
    stops after ``passes`` evaluations, or once a step's relative improvement is at most ``tolerance``.
    """
    return minimise_batched(
        lambda points: [objective(points[0])], curvature[None], passes, tolerance
    )[0]


def minimise_batched(
    objectives: Callable[[np.ndarray], Iterable[tuple[float, np.ndarray]]],
    curvatures: np.ndarray,
    passes: int,
    tolerance: float,
) -> np.ndarray:
    """Like :func:`minimise`, for several functions (one per row) that ``objectives`` evaluates in a single pass.

    The searches are otherwise independent, so each gives the same result as it would on its own.
    """
    searches = [_SearchState(curvature, tolerance) for curvature in curvatures]
    for _ in range(passes):
        if all(search.has_ended for search in searches):
            break
        evaluations = objectives(
            np.stack([search.point + search.step for search in searches])
        )
        for search, (value, gradient) in zip(searches, evaluations):
            if not search.has_ended:
                search.advance(value, gradient)
    return np.stack([search.point for search in searches])


class _SearchState:
    """State of one L-BFGS search: the best ``point`` so far and the next ``step`` to try from it."""

    def __init__(self, curvature: np.ndarray, tolerance: float) -> None:
        self.curvature = curvature
        self.tolerance = tolerance
        self.point = self.step = self.gradient = np.zeros_like(curvature)
        self.value = np.inf
        self.history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        self.has_ended = False

    def advance(self, value: float, gradient: np.ndarray) -> None:
        """Accept the step that produced this value and gradient, or backtrack if it fails the Armijo condition."""
        if value > self.value + 1e-4 * (self.gradient @ self.step):
            self.step = self.step / 4
            return
        if self.step @ (gradient - self.gradient) > 0:
            self.history.append((self.step, gradient - self.gradient))
        decrease, self.point, self.value, self.gradient = (
            self.value - value,
            self.point + self.step,
            value,
            gradient,
        )
        self.step = -_quasi_newton_step(gradient, self.curvature, self.history)
        self.has_ended = decrease <= self.tolerance * abs(value) or not self.step.any()


def _quasi_newton_step(
    gradient: np.ndarray, curvature: np.ndarray, history: deque
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / curvature
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / curvature))
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
