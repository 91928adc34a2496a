import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from forgepulse.llm.queries import shard_placements
from forgepulse.llm.sharding import (
    Shard,
    assign_shards,
    locate_shard,
    build_uniform_tree,
    write_shards,
)
from tests.llm.support import documents, make_documents, spark_hash, table
from tests.support import rows

NUM_KEYS = 48_000


def count_key_moves(spark, old_tree, new_tree):
    """Count the keys for each (old, new) pair of placements in two shard trees."""
    grouped = spark.range(NUM_KEYS).groupBy(
        locate_shard("id", old_tree).alias("old"),
        locate_shard("id", new_tree).alias("new"),
    )
    return grouped.count().collect()


def assert_contiguous_slots(placements):
    slots_by_shard = defaultdict(list)
    for row in placements:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_placement(key, leaves):
    """Return the key's (region, rack, shard), using weighted rendezvous hashing (CRUSH straw2) at each level."""
    path = []
    for level in range(3):
        weights = Counter()
        for leaf in leaves:
            weights[leaf[level]] += leaf.weight
        hashes = {
            node: spark_hash(spark_hash(np.int32(0), key), *np.int32([*path, node]))
            for node in weights
        }
        path.append(
            max(
                weights,
                key=lambda node: math.log(((hashes[node] % 2**64 >> 11) + 1) / 2**53)
                / weights[node],
            )
        )
        leaves = [leaf for leaf in leaves if leaf[level] == path[-1]]
    return tuple(path)


def test_placements_and_slots_match_reference_and_duplicates_are_rarely_adjacent(spark):
    tree = [
        leaf._replace(weight=1 + leaf.shard % 3 / 2) for leaf in build_uniform_tree(14)
    ]
    occurrences = [
        (doc_id, occurrence) for doc_id in range(700) for occurrence in (1, 2)
    ]
    expected, next_slot = [], Counter()
    for doc_id, _ in sorted(
        occurrences, key=lambda row: spark_hash(spark_hash(np.int32(1), row[0]), row[1])
    ):
        placement = reference_placement(doc_id, tree)
        expected.append((doc_id, *placement, next_slot[placement]))
        next_slot[placement] += 1
    docs = documents(spark, [(doc_id, "text") for doc_id, _ in occurrences])
    actual = rows(
        assign_shards(docs, tree), "doc_id", "region", "rack", "shard", "slot"
    )
    assert actual == sorted(expected)
    assert (
        sum(
            second[-1] - first[-1] == 1
            for first, second in zip(actual[::2], actual[1::2])
        )
        < 35
    )


def test_shard_sizes_follow_weights_and_rows_move_only_into_upweighted_subtree(spark):
    old_tree = build_uniform_tree(36)
    new_tree = [
        leaf._replace(weight=4.0) if leaf.shard == 5 else leaf for leaf in old_tree
    ]
    counts = Counter()
    for old, new, count in count_key_moves(spark, old_tree, new_tree):
        counts[new.shard] += count
        if old != new:
            level = next(level for level in range(3) if old[level] != new[level])
            assert new[: level + 1] == (0, 1, 5)[: level + 1]
    assert counts == pytest.approx(
        {leaf.shard: NUM_KEYS * leaf.weight / 39 for leaf in new_tree}, rel=0.12
    )


@pytest.mark.parametrize("shards", [1, 4, 12, 24])
def test_adding_shard_to_full_tree_moves_rows_only_to_new_shard(spark, shards):
    moves = [
        move
        for move in count_key_moves(
            spark, build_uniform_tree(shards), build_uniform_tree(shards + 1)
        )
        if move.old != move.new
    ]
    assert {move.new.shard for move in moves} == {shards}
    assert sum(move["count"] for move in moves) == pytest.approx(
        NUM_KEYS / (shards + 1), rel=0.1
    )


@pytest.mark.parametrize(
    "tree",
    [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0, -1)], [Shard(0, 0, 1), Shard(1, 0, 1)]],
)
def test_rejects_invalid_trees(tree):
    with pytest.raises(ValueError):
        locate_shard("doc_id", tree)


def test_duplicate_and_null_ids_get_distinct_slots(spark, small_groups_are_hot):
    docs = documents(
        spark,
        [(7, "same")] * 30 + [(None, None)] * 9 + [(i, str(i)) for i in range(60)],
    )
    placements = assign_shards(
        docs, [Shard(0, 0, 0), Shard(0, 1, 1), Shard(1, 0, 2, weight=0)]
    ).collect()
    assert len(placements) == 99 and {row.shard for row in placements} == {0, 1}
    assert_contiguous_slots(placements)


def test_sharding_by_text_colocates_duplicates_and_round_trips(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents(spark, [f"text {i % 20}" for i in range(200)]),
        build_uniform_tree(6),
        key="text",
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, *sharded_df.columns) == rows(sharded_df)
    assert len(set(rows(written_df, "text", "shard"))) == 20


def test_shard_placements_report_satisfies_invariants(spark, small):
    placements = shard_placements(spark, small).collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in table(small)}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in placements) == expected
    assert {row.shard for row in placements} == set(range(24))
    assert {row.grown_shard for row in placements if row.grown_shard != row.shard} == {
        24
    }
    assert_contiguous_slots(placements)
