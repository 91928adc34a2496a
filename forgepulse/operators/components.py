"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from forgepulse.operators.joins import lookup
from forgepulse.session import register_pickle_by_value, stage

register_pickle_by_value(__name__)

# Target number of edges per task. A larger task flushes its union-find state once it tracks twice this many nodes.
TASK_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``component`` label, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration draws a new pseudo-random
    order and merges every node into the minimum of itself and its neighbours. This removes a constant fraction
    of the nodes regardless of topology, so a chain of n nodes takes about log n iterations over shrinking
    tables. To speed this up, each task first contracts its local components into stars rooted at their
    minimum node. Neighbours are aggregated rather than collected into lists, so node degree is not
    limited. The label is one of the component's nodes.
    """
    mappings: list[DataFrame] = []
    while edge_count := (edges := stage(_normalize_edges(edges))).count():
        stars = _contract_to_stars(
            edges.coalesce(1 + edge_count // TASK_EDGES), len(mappings)
        )
        root = F.min(struct(xxhash64(lit(len(mappings)), "a"), "a"))["a"].alias(
            "component"
        )
        mappings.append(
            stage(
                stars.selectExpr("a", "explode(array(a, b)) AS node")
                .groupBy("node")
                .agg(root)
            )
        )
        for endpoint in ("a", "b"):
            edges = lookup(
                edges,
                mappings[-1].withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        roots = labels.selectExpr("node AS component", "component AS label")
        labels = lookup(mappings.pop(), roots, "component").selectExpr(
            "node", "coalesce(label, component) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite each partition's edges as stars with the same connectivity. ``a`` precedes ``b`` in seeded hash order."""
    max_nodes = 2 * TASK_EDGES

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[tuple, tuple] = {}
        for batch in batches:
            a_hashes, a_nodes, b_hashes, b_nodes = (
                column.to_pylist() for column in batch.columns
            )
            for a, b in zip(zip(a_hashes, a_nodes), zip(b_hashes, b_nodes)):
                if len(parents) >= max_nodes:
                    yield _build_star_edges(parents, batch["a"].type)
                    parents = {}
                min_root, max_root = sorted([_root(parents, a), _root(parents, b)])
                parents[max_root] = min_root
        if parents:
            yield _build_star_edges(parents, batch["a"].type)

    hashed_edges = edges.selectExpr(
        f"xxhash64({seed}, a) AS a_turn", "a", f"xxhash64({seed}, b) AS b_turn", "b"
    )
    return hashed_edges.mapInArrow(union_find, edges.schema)


def _root(parents: dict[tuple, tuple], node: tuple) -> tuple:
    while parents.setdefault(node, node) != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def _build_star_edges(parents: dict[tuple, tuple], kind: pa.DataType) -> pa.RecordBatch:
    edges = [
        (_root(parents, node)[1], node[1]) for node in parents if parents[node] != node
    ]
    return pa.record_batch(
        [pa.array(endpoints, kind) for endpoints in zip(*edges)], ["a", "b"]
    )
