import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from forgepulse.llm import vector_index
from forgepulse.llm.hard_negatives import mine_hard_negatives
from forgepulse.llm.split_tree import VectorSpace, SplitTree
from tests.llm.support import table
from tests.support import rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
ANCHOR_CONDITION = "vec_id % 50 = 0"


def brute_force_triplets(input_rows):
    """Compute the expected triplets by scoring every anchor against every row with exact integer arithmetic."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in input_rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % 50 == 0
    ):
        candidates = [
            (sum(a * b for a, b in zip(anchor, vector)), i, label)
            for i, vector, label in valid_rows
            if i != anchor_id
        ]
        candidates.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id, _ in [
            row for row in candidates if row[2] == anchor_label
        ][:5]:
            negatives = [
                row
                for row in candidates
                if row[2] != anchor_label
                and 80 * pos_score <= 100 * row[0] <= 100 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, i, pos_score, score)
                for rank, (score, i, _) in enumerate(negatives[:5], 1)
            ]
    return sorted(triplets)


def mine_triplets(spark, input_rows, **options):
    conflicting_columns = {
        name: lit(name)
        for name in ("id", "vector", "leaf", "number", "query", "rank", "score", "cell")
    }
    embeddings = (
        spark.createDataFrame(input_rows, EMBEDDINGS_SCHEMA)
        .coalesce(3)
        .withColumns(conflicting_columns)
    )
    return rows(mine_hard_negatives(embeddings, expr(ANCHOR_CONDITION), **options))


def make_clustered_vectors(count, dim, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(40, dim))
    points = centroids[rng.integers(40, size=count)] + rng.normal(0, 0.1, (count, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_sample_embeddings_match_brute_force(spark, data_dir):
    input_rows = [
        tuple(row.values()) for row in table(str(data_dir / "sf0.1"), "embeddings")
    ]
    expected = brute_force_triplets(input_rows)
    assert (
        len(expected) > 900
        and mine_triplets(spark, input_rows, leaf_rows=32) == expected
    )


def test_handles_duplicates_ties_and_varying_norms_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "TILE_VALUES", 64 * 12)
    rng = np.random.default_rng(1)
    vectors = (make_clustered_vectors(900, 3) * rng.uniform(0.5, 2, (900, 1))).round(1)
    vectors[::3] = vectors[0]
    input_rows = [
        (i - 300, vector, int(rng.integers(3)))
        for i, vector in enumerate(vectors.tolist())
    ]
    assert mine_triplets(spark, input_rows, leaf_rows=16) == brute_force_triplets(
        input_rows
    )


def test_indexes_all_duplicates_but_scores_only_lowest_ids(spark):
    duplicates = spark.range(0, 30_000, 1, 3).selectExpr(
        "id", "string(id % 2) AS label", "array(3L, 4L) AS vector"
    )
    index = vector_index.VectorIndex.build(duplicates, depth=5)
    assert index.rows.count() == 30_000 and rows(index.contenders, "id") == [
        (i,) for i in range(12)
    ]
    with pytest.raises(ValueError, match="at most 5"):
        index.search(duplicates, 6, same_label=True)


def test_repeated_anchor_among_lowest_id_duplicates_gets_all_triplets(spark):
    input_rows = [(i, [1.0, 0.5], i % 2) for i in [*range(200), *[0] * 7, 3]]
    assert mine_triplets(spark, input_rows) == brute_force_triplets(input_rows) != []


def test_handles_edge_case_rows(spark):
    input_rows = [
        (0, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (1, [1.25], 1),
        (2, [-1.0, 1.0], 1),
        (3, [], 1),
    ]
    input_rows += [
        (4, [1.0, 5.0, 1.0], 2),
        (5, [0.999], 2),
        (6, [1.25], 2),
        (6, [1.25], 2),
        (7, [0.0, 1.0], 2),
    ]
    input_rows += [
        (None, [1.1], 2),
        (8, None, 2),
        (9, [1.1], None),
        (50, [1.0], 7),
        (100, [0.0], 2),
    ]
    input_rows += [
        (10 + i, [1.1, invalid], 2)
        for i, invalid in enumerate([None, math.nan, math.inf, -math.inf, 1e30])
    ]
    actual = mine_triplets(spark, input_rows)
    assert actual == brute_force_triplets(input_rows)
    expected = [(1, 1, 6), (1, 2, 6), (1, 3, 4), (1, 4, 50), (3, 1, 7), (3, 2, 100)]
    assert [row[1:4] for row in actual if row[0] == 0] == sorted(2 * expected)


def test_scores_are_exact_beyond_double_precision(spark):
    input_rows = [
        (i, [2.0**21 + 1 / 256, (i % 7 + 1) / 256], i % 2) for i in range(120)
    ]
    assert (
        mine_triplets(spark, input_rows, leaf_rows=16)
        == brute_force_triplets(input_rows)
        != []
    )


def test_empty_input_or_no_anchors_returns_no_triplets(spark):
    assert (
        mine_triplets(spark, [])
        == mine_triplets(spark, [(1, [1.0], 1), (2, [1.0], 1)])
        == []
    )


def test_tree_prunes_most_leaves_without_missing_matches():
    vectors = np.floor(256 * make_clustered_vectors(20_000, 16))
    space = VectorSpace(16, float((vectors**2).sum(axis=1).max()))
    tree = SplitTree.grow(space, vectors[::10], seed=0)
    ranges = tree.empty_ranges()
    leaves = tree.place(vectors, ranges)
    queries = vectors[::100]
    scores = queries @ vectors.T

    def get_visited_mask(low, high):
        visited = np.zeros(scores.shape, bool)
        for leaf, query_indices in tree.reached(
            ranges, queries, np.full((200, 1), low), np.full((200, 1), high)
        ):
            visited[np.ix_(query_indices, leaves == leaf)] = True
        assert visited[(low <= scores) & (scores <= high)].all()
        return visited

    assert get_visited_mask(60_000, 66_000).mean() < 0.1
    # The upper score bound also prunes leaves whose vectors are all too close to the query.
    assert get_visited_mask(-66_000, 30_000)[scores > 64_000].mean() < 0.3
    assert not get_visited_mask(1, 0).any()
