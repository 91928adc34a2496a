"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for inner-product search over integer vectors.

Each internal node has several split points, and a vector is assigned to the subtree of the nearest one. The tree
tracks the range of distances from each split point to every subtree of the node, not just its own. By the triangle
inequality, a single distance from a query to a split point can then prune several subtrees.

The inner product is not a metric, so each indexed vector is augmented with a coordinate that raises its norm to the
maximum, and each query with a zero (Bachrach et al., 2014). Distance then decreases as the inner product increases,
and an interval of inner products maps to an annulus around the query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEGREE = 8

# A node becomes a leaf when it has at most this many sampled vectors or reaches the maximum depth.
SAMPLE_PER_LEAF = 2 * DEGREE
MAX_DEPTH = 16

# Ranges are widened by this fraction of the maximum vector norm, well above any rounding error in a distance.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VectorSpace:
    """A space of vectors with up to ``size`` dimensions and a squared norm of at most ``reach``."""

    size: int
    reach: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Return the vectors as zero-padded matrix rows, in the fastest dtype that keeps inner products exact."""
        return pad_to_matrix(vectors, 0, self.size).astype(
            np.float64 if self.reach < 2**52 else np.int64
        )

    def distances(self, vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the pairwise distances between two sets of indexed vectors in the augmented space."""
        extra_coords = [
            np.sqrt(np.maximum(self.reach - _squared_norms(matrix), 0))
            for matrix in (vectors, points)
        ]
        return np.sqrt(
            np.maximum(
                2 * (self.reach - vectors @ points.T - np.outer(*extra_coords)), 0
            )
        )

    def radii(self, queries: np.ndarray, inner_products: np.ndarray) -> np.ndarray:
        """Convert each query's inner products with indexed vectors to distances in the augmented space."""
        return np.sqrt(
            np.maximum(
                _squared_norms(queries)[:, None] + self.reach - 2.0 * inner_products, 0
            )
        )


@dataclass(frozen=True)
class SplitTree:
    """A GNAT stored as the split ``points`` and ``children`` of each internal node.

    Leaf n is encoded as node ID ~n, and neighbouring leaves have close values of n.
    """

    space: VectorSpace
    root: int
    points: list[np.ndarray]
    children: list[list[int]]

    @classmethod
    def grow(cls, space: VectorSpace, sample: np.ndarray, seed: int) -> SplitTree:
        """Build a tree from a sample. The choice of split points affects pruning efficiency, never search results."""
        rng = np.random.default_rng(seed)
        leaf_ids = count()
        points = []
        children = []

        def build_node(vectors: np.ndarray, depth: int) -> int:
            if len(vectors) <= SAMPLE_PER_LEAF or depth == MAX_DEPTH:
                return ~next(leaf_ids)
            split_points = _select_farthest_points(
                space, vectors[rng.permutation(len(vectors))[: 3 * DEGREE]]
            )
            nearest = space.distances(vectors, split_points).argmin(axis=1)
            children.append(
                [
                    build_node(vectors[nearest == child], depth + 1)
                    for child in range(DEGREE)
                ]
            )
            points.append(split_points)
            return len(points) - 1

        return cls(space, build_node(np.unique(sample, axis=0), 0), points, children)

    def place(
        self, vectors: np.ndarray, ranges: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each vector's leaf. If given, ``ranges`` is widened in place to cover the distances along each path."""
        leaf_ids = np.zeros(len(vectors), np.int64)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaf_ids[indices] = ~node
                continue
            distances = self.space.distances(vectors[indices], self.points[node])
            nearest = distances.argmin(axis=1)
            for child in np.unique(nearest):
                stack.append((self.children[node][child], indices[nearest == child]))
                if ranges is not None:
                    (min_dists, max_dists), child_dists = (
                        ranges[:, node, child],
                        distances[nearest == child],
                    )
                    np.minimum(min_dists, child_dists.min(axis=0), out=min_dists)
                    np.maximum(max_dists, child_dists.max(axis=0), out=max_dists)
        return leaf_ids

    def empty_ranges(self) -> np.ndarray:
        """Return the initial minimum and maximum distances for an empty tree, indexed by node, child and split point."""
        return np.stack(
            [
                np.full((len(self.points), DEGREE, DEGREE), initial)
                for initial in (np.inf, -np.inf)
            ]
        )

    def reached(
        self,
        ranges: np.ndarray,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each unpruned leaf with the indices of the queries whose inner-product intervals it may match."""
        tolerance = _TOLERANCE * self.space.reach**0.5
        inner_radii = self.space.radii(queries, upper_bounds) - tolerance
        outer_radii = np.where(
            lower_bounds <= upper_bounds,
            self.space.radii(queries, lower_bounds) + tolerance,
            -np.inf,
        )
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if node < 0:
                yield ~node, query_indices
                continue
            # Compare each range with the split-point distances the annulus allows. Axes: query, interval, child, split point.
            dists = self.space.radii(
                queries[query_indices], queries[query_indices] @ self.points[node].T
            )[:, None, None, :]
            inner = inner_radii[query_indices, :, None, None]
            outer = outer_radii[query_indices, :, None, None]
            overlaps = (ranges[0, node] <= dists + outer) & (
                ranges[1, node] >= np.maximum(dists - outer, inner - dists)
            )
            child_masks = overlaps.all(axis=3).any(axis=1).T
            stack += [
                (child, query_indices[mask])
                for child, mask in zip(self.children[node], child_masks)
                if mask.any()
            ]


def pad_to_matrix(
    lists: pa.Array, fill_value: int, width: int | None = None
) -> np.ndarray:
    """Pad integer lists into the rows of a matrix. ``width`` defaults to the length of the longest list."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full(
        (len(lists), width or lengths.max(initial=1)), fill_value, np.int64
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _select_farthest_points(space: VectorSpace, candidates: np.ndarray) -> np.ndarray:
    """Select ``DEGREE`` split points from the candidates by farthest-point sampling."""
    distances = space.distances(candidates, candidates)
    selected = [0]
    while len(selected) < DEGREE:
        selected.append(distances[selected].min(axis=0).argmax())
    return candidates[selected]
