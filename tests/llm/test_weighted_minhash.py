import numpy as np
import pytest

from forgepulse.llm import weighted_minhash
from forgepulse.llm.weighted_minhash import WeightedMinHash

MINHASH = WeightedMinHash(bands=800, band_samples=1)


def hashes(size, seed=0):
    return np.sort(np.random.default_rng(seed).integers(-(2**63), 2**63, size))


@pytest.mark.parametrize("pattern", [[1.0], [1.0, 0.9, 1.0, 2.0]])
def test_band_keys_are_independent_of_slice_size(monkeypatch, pattern):
    elements = hashes(20_000)
    weights = np.resize(pattern, 20_000)
    expected = MINHASH.band_keys(elements, weights)
    monkeypatch.setattr(weighted_minhash, "_SLICE", 1000)
    assert (MINHASH.band_keys(elements, weights) == expected).all()


def test_unit_weights_match_general_weighted_sampling():
    elements, ones = hashes(4000), np.ones(4000)
    assert (
        MINHASH.band_keys(elements, ones) == MINHASH.band_keys(elements, ones + 1e-12)
    ).all()


def test_collision_rate_matches_jaccard_for_long_vectors_of_unequal_length():
    collisions = []
    for seed in range(20):
        longer = hashes(10_000, seed)
        shorter = longer[np.arange(10_000) % 5 > 0]
        collisions.append(
            MINHASH.band_keys(longer, np.ones(10_000))
            == MINHASH.band_keys(shorter, np.ones(8000))
        )
    assert np.mean(collisions) == pytest.approx(0.8, abs=0.01)


@pytest.mark.parametrize("reach", [0.01, 1e9])
def test_pruning_high_cost_elements_preserves_band_keys(monkeypatch, reach):
    elements = hashes(3000)
    weights = np.resize([1.0, 0.07, 0.5, 3.0, 0.99], 3000)
    expected = MINHASH.band_keys(elements, weights)
    monkeypatch.setattr(weighted_minhash, "_FIRST_REACH", reach)
    assert (MINHASH.band_keys(elements, weights) == expected).all()


def test_collision_rate_matches_weighted_jaccard_for_very_long_vectors():
    weights = np.r_[np.ones(6250), np.full(100_000, 0.5), np.ones(6250)]
    collisions = []
    for seed in range(4):
        elements = np.random.default_rng(seed).permutation(hashes(len(weights), seed))
        a, b = (
            MINHASH.band_keys(elements[subset], weights[subset])
            for subset in (slice(6250, None), slice(-6250))
        )
        collisions.append(a == b)
    assert np.mean(collisions) == pytest.approx(0.8, abs=0.02)


def test_samples_within_band_are_independent():
    minhash, collisions = WeightedMinHash(), []
    for seed in range(500):
        elements = hashes(10, seed)
        collisions.append(
            minhash.band_keys(elements, np.ones(10))
            == minhash.band_keys(elements[2:], np.ones(8))
        )
    assert (
        np.mean(collisions) == pytest.approx(0.8**6, abs=0.012)
        and np.any(collisions, axis=1).all()
    )
