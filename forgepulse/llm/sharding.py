"""Shard assignment by hierarchical weighted rendezvous hashing, using built-in Spark functions.

Each row is routed from the root to a region, a rack and a shard. At each level, every child is scored by a hash of
the row's key and the child's name, scaled by its weight, and the highest score is selected (CRUSH straw buckets,
Weil et al., 2006). Each child therefore receives rows in proportion to its weight, and rows never move between two
children whose weights are unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from forgepulse.functions.columns import ColumnOrName, let
from forgepulse.llm.rows import restore_columns, stash_columns
from forgepulse.llm.tape import compute_group_offsets
from forgepulse.operators.ranking import with_running_values

LEVELS = ("region", "rack", "shard")

_SHARDS_TYPE = "array<struct<name: int, weight: double>>"
_RACKS_TYPE = f"array<struct<name: int, weight: double, children: {_SHARDS_TYPE}>>"
_REGIONS_TYPE = f"array<struct<name: int, weight: double, children: {_RACKS_TYPE}>>"


class Shard(NamedTuple):
    """A leaf of the shard tree. Shard IDs are unique across the tree; rack IDs are unique within their region."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build a tree of equally weighted shards, numbered from 0, filling racks and regions in order.

    If all regions are full, adding a shard creates a new region and rows move only to that shard. Otherwise, rows
    move only into or within the last region, but some of them move to its existing shards.
    """
    return [
        Shard(*divmod(shard_id // shards_per_rack, racks_per_region), shard_id)
        for shard_id in range(num_shards)
    ]


def locate_shard(key: ColumnOrName, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the ``region``, ``rack`` and ``shard`` for a key. Null keys are valid; zero-weight shards get no rows."""
    if len({leaf.shard for leaf in tree}) < len(tree) or any(
        leaf.weight < 0 for leaf in tree
    ):
        raise ValueError(
            "shards need distinct numbers and weights that are not negative"
        )
    leaves = sorted(leaf for leaf in tree if leaf.weight > 0)
    if not leaves:
        raise ValueError("there is no shard with any weight")

    def traverse(key_hash: Column, children: Column, path: list[Column]) -> Column:
        def score_child(child: Column, i: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, *path, child["name"]), 11) + 1
            ) / 2.0**53
            return struct(log(uniform) / child["weight"], i.alias("place"))

        def descend(best_child: Column) -> Column:
            child_path = [*path, best_child["name"]]
            if len(child_path) < len(LEVELS):
                return traverse(key_hash, best_child["children"], child_path)
            return struct(
                *[name.alias(level) for name, level in zip(child_path, LEVELS)]
            )

        return let(
            get(children, array_max(transform(children, score_child))["place"]), descend
        )

    regions = from_json(lit(json.dumps(_build_nodes(leaves, LEVELS))), _REGIONS_TYPE)
    return let(
        xxhash64(lit(seed), key), lambda key_hash: traverse(key_hash, regions, [])
    )


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``region``, ``rack``, ``shard`` and ``slot``, its zero-based position within the shard.

    Rows with equal keys go to the same shard, so ``key="text"`` co-locates duplicates. Slots are ordered by a hash of
    the ID and its occurrence number. This shuffles each shard, so repeated rows are adjacent only by chance.
    """
    hash_cols = {"id": xxhash64(lit(seed + 1), "doc_id"), "tie": xxhash64("text")}
    df = stash_columns(docs, place=locate_shard(key, tree, seed), **hash_cols)
    numbered = with_running_values(df, ["id"], ["tie"], position="occurrence")
    assigned = numbered.selectExpr(
        "* EXCEPT (place)", "place.*", "xxhash64(id, occurrence) AS turn", "1 AS size"
    )
    with_offsets = compute_group_offsets(assigned, "shard").rows
    return restore_columns(
        with_offsets.withColumnRenamed("start", "slot"), docs, *LEVELS, "slot"
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by region, rack and shard, with files and rows in slot order."""
    sort_cols = [*LEVELS, "slot"]
    assigned_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy(*LEVELS).parquet(path)


def _build_nodes(leaves: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    """Recursively group sorted leaves into nodes at ``levels[0]``, each with its total weight and children."""
    groups = (
        [(name, list(group)) for name, group in groupby(leaves, attrgetter(levels[0]))]
        if levels
        else []
    )
    return [
        {
            "name": name,
            "weight": sum(leaf.weight for leaf in group),
            "children": _build_nodes(group, levels[1:]),
        }
        for name, group in groups
    ]
