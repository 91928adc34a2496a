import numpy as np

from forgepulse.operators.descent import (
    STRIPE_SIZE,
    minimise,
    minimise_batched,
    quantize,
    sum_over_batches,
)


def test_sum_is_exact_across_partitions_and_stripes(spark):
    size = STRIPE_SIZE + 7

    def sum_terms(ids):
        return quantize(1000 * np.sin(ids[:, None] + np.arange(size))).sum(axis=0)

    total = sum_over_batches(
        spark.range(0, 100, 1, 7), lambda batch: sum_terms(batch["id"].to_numpy()), size
    )
    assert np.array_equal(total, sum_terms(np.arange(100)))


def test_batched_minimisation_matches_independent_runs():
    rng, evaluations = np.random.default_rng(0), []

    def make_quadratic(matrix, centre):
        return lambda point: (
            1 + (point - centre) @ matrix @ (point - centre) / 2,
            matrix @ (point - centre),
        )

    def evaluate_objectives(points):
        evaluations.append(points)
        return [objective(point) for objective, point in zip(objectives, points)]

    centres = [np.zeros(4), *rng.normal(size=(2, 4))]
    objectives = [
        make_quadratic(a @ a.T + np.eye(4), centre)
        for a, centre in zip(rng.normal(size=(3, 4, 4)), centres)
    ]
    solutions = minimise_batched(evaluate_objectives, np.ones((3, 4)), 100, 1e-14)
    assert np.array_equal(
        solutions,
        [minimise(objective, np.ones(4), 100, 1e-14) for objective in objectives],
    )
    assert np.allclose(solutions, centres, atol=1e-5) and len(evaluations) < 30
