"""Weighted MinHash LSH band keys using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity. For each sample,
an element has random variables r and c, both Gamma(2, 1), and a uniform beta. Its step is t = floor(ln(weight) / r +
beta) and its cost is c / exp(r (t - beta + 1)). The sample is the minimum-cost element together with its step.

The variables are derived from the element's full hash and the sample index via three exponential variables a, b and
d: c = a + b, r = d + ln(c / a) and beta = d / r. The joint distribution is unchanged, but the cost simplifies to
a / exp(r t). For weights up to 1 this is at least a, so most elements are pruned after one multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from forgepulse.llm.words import combine_hashes, mix_bits
from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Long vectors are processed in chunks of this many elements to bound memory usage.
_SLICE = 2048

# The minimum cost is exponential with rate equal to the total weight. The initial cost threshold is this multiple
# of its mean.
_FIRST_REACH = 8.0

_UINT64_MAX = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class WeightedMinHash:
    """Hash a weighted vector to ``bands`` (b) LSH keys of ``band_samples`` (r) samples each.

    Vectors with similarity s share at least one key with probability 1 - (1 - s^r)^b. With the defaults, the false
    negative rate is 6 in 100,000 pairs at similarity 0.8, and 3 in ten million at 0.85.
    """

    bands: int = 32
    band_samples: int = 6
    seed: int = 0

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the band keys for distinct 64-bit hashes with positive weights. An empty vector has no keys."""
        if not len(elements):
            return np.empty(0, np.int64)
        elements = mix_bits(elements.view(np.uint64))
        threshold = _FIRST_REACH / weights.sum()
        costs, samples = self._cheapest(elements, weights, threshold)
        while costs.max() > threshold:
            threshold *= 2
            costs, samples = self._cheapest(elements, weights, threshold)
        band_ids = np.arange(self.bands, dtype=np.uint64)
        return combine_hashes(
            [band_ids, *samples.reshape(self.band_samples, self.bands)]
        ).view(np.int64)

    def _cheapest(
        self, elements: np.ndarray, weights: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sample's minimum cost and value (element hash plus step). Exact for costs up to ``threshold``."""
        min_costs = np.full(len(self._multipliers), np.inf)
        samples = np.zeros_like(self._multipliers)
        limits = np.where(
            weights > 1,
            np.uint64(_UINT64_MAX),
            np.uint64(min(int(threshold * 2**64), _UINT64_MAX)),
        )
        for start in range(0, len(elements), _SLICE):
            chunk = slice(start, start + _SLICE)
            draws = elements[chunk, None] * self._multipliers
            candidates = np.flatnonzero(draws <= limits[chunk, None])
            element_idx, sample_idx = np.divmod(candidates, len(min_costs))
            costs, steps = _compute_sample_costs(
                draws.take(candidates), weights[chunk][element_idx]
            )
            np.minimum.at(min_costs, sample_idx, costs)
            min_idx = np.flatnonzero(costs == min_costs[sample_idx])
            samples[sample_idx[min_idx]] = elements[chunk][
                element_idx[min_idx]
            ] + steps[min_idx].astype(np.int64).view(np.uint64)
        return min_costs, samples

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return (
            rng.integers(2**64, size=self.bands * self.band_samples, dtype=np.uint64)
            | 1
        )


def _compute_sample_costs(
    draws: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    a = -np.log1p(((draws >> 12) + 0.5) / -(2.0**52))
    b, d = -np.log((mix_bits(draws).view(np.uint32) + 0.5) / 2.0**32).reshape(-1, 2).T
    r = d + np.log1p(b / a)
    steps = np.floor((np.log(weights) + d) / r)
    return a * np.exp(-r * steps), steps
