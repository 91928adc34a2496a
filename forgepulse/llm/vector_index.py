"""An index of labelled integer vectors for exact top-k search within inner-product ranges (windows).

A :class:`SplitTree` of bounded size determines which leaves a query must scan. The vectors stay in a DataFrame, with
adjacent leaves grouped into cells, and a query is routed once to each cell that contains any of its leaves. A cell's
vectors and queries are both salted into bounded buckets, so skew on either side produces more tiles (bucket pairs)
rather than larger ones. Each tile scores its leaves exactly and returns only the top hits per window.

Rows with the same label and vector tie for every query, and ties go to the smaller id. Only the first few of these
duplicates can ever be returned, so the rest are pruned before scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    unhex,
    xxhash64,
)

from forgepulse.functions.columns import once
from forgepulse.llm.split_tree import (
    SAMPLE_PER_LEAF,
    VectorSpace,
    SplitTree,
    pad_to_matrix,
)
from forgepulse.operators.joins import lookup
from forgepulse.operators.ranking import top_per_group
from forgepulse.session import register_pickle_by_value, stage

register_pickle_by_value(__name__)

LEAVES_PER_CELL = 32

# Approximate number of vector components on each side of a tile. Each vector counts as at least 64.
TILE_VALUES = 1 << 21

# Bounds on any inner product. They hold because vectors whose squared norm reaches the upper bound are dropped.
LEAST_SCORE, GREATEST_SCORE = -(2**62), 2**62

# Number of queries a task routes, and number of scores it holds in memory, at a time.
_ROUTING_BATCH_SIZE = 256
_MAX_SCORES_PER_BATCH = 1 << 19

_RANGE_TYPE = "struct<slot: bigint, least: double, greatest: double>"
_QUERY_COLUMNS = ["query", "id", "label", "vector", "lows", "highs"]


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``rows``, each with its ``leaf`` and a unique ``number``, plus the tree and its distance ranges.

    ``contenders`` holds the candidate rows that can rank in a query's top ``depth``.
    """

    rows: DataFrame
    contenders: DataFrame
    depth: int
    space: VectorSpace
    tree: Broadcast
    ranges: Broadcast

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        depth: int,
        leaf_rows: int = 1024,
        max_sample: int = 1 << 23,
        seed: int = 0,
    ) -> VectorIndex:
        """Index rows of ``id``, ``label`` and ``vector``, dropping those with nulls or that could overflow a long.

        Split points come from a sample large enough to keep leaves under about ``leaf_rows`` rows, capped at
        ``max_sample`` vector components in total. Distance ranges are computed over all rows. Searches can request
        up to ``depth`` rows per window.
        """
        sq_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        rows = rows.dropna(subset=["id", "label"]).withColumn("square", once(sq_norm))
        rows = stage(
            rows.filter(col("square") < GREATEST_SCORE).withColumn(
                "number", monotonically_increasing_id()
            )
        )
        n_rows, n_dims, max_sq_norm = rows.agg(
            F.count("*"), F.max(size("vector")), F.max("square")
        ).first()
        space = VectorSpace(n_dims or 1, max_sq_norm or 0.0)

        n_samples = min(n_rows * SAMPLE_PER_LEAF // leaf_rows, max_sample // space.size)
        sample = rows.filter(
            pmod(xxhash64(lit(seed), "id"), lit(max(n_rows, 1))) < n_samples
        ).select("vector")
        tree = SplitTree.grow(
            space,
            space.matrix(sample.limit(n_samples).toArrow()["vector"].combine_chunks()),
            seed,
        )
        broadcast_tree = rows.sparkSession.sparkContext.broadcast(
            (tree.root, tree.points, tree.children)
        )

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _assign_leaves(batches, SplitTree(space, *broadcast_tree.value))

        content_hash = unhex(sha2(concat(col("vector").cast("string"), "label"), 256))
        rows = rows.drop("square").withColumn("content", content_hash)
        combined = stage(
            rows.mapInArrow(
                index_partition,
                f"{rows.schema.toNullable().toDDL()}, leaf bigint, range {_RANGE_TYPE}",
            )
        )
        indexed = combined.filter("leaf IS NOT NULL").drop("range")
        partition_ranges = combined.filter("leaf IS NULL").select("range.*")
        slots, *extrema = (
            partition_ranges.groupBy("slot")
            .agg(F.min("least"), F.max("greatest"))
            .toArrow()
            .columns
        )
        ranges = tree.empty_ranges()
        for bounds, values in zip(ranges, extrema):
            bounds.flat[slots.to_numpy()] = values.to_numpy()
        broadcast_ranges = rows.sparkSession.sparkContext.broadcast(ranges)
        return cls(
            indexed.drop("content"),
            _select_candidates(indexed, depth),
            depth,
            space,
            broadcast_tree,
            broadcast_ranges,
        )

    def route(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and ``cell`` to search, with the cell's ``leaves`` that could not be pruned.

        Each query has a unique ``query`` number, an ``id``, a ``label`` and a ``vector`` no longer than the longest
        indexed vector. ``lows`` and ``highs`` are the inclusive bounds of its score windows.
        """
        space = self.space
        broadcast_tree = self.tree
        broadcast_ranges = self.ranges

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree = SplitTree(space, *broadcast_tree.value)
            for batch in batches:
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                    yield _visits(
                        batch.slice(start, _ROUTING_BATCH_SIZE),
                        tree,
                        broadcast_ranges.value,
                    )

        queries = queries.select(*_QUERY_COLUMNS)
        return queries.mapInArrow(
            route_partition,
            f"{queries.schema.toDDL()}, cell bigint, leaves array<bigint>",
        )

    def route_home(self, queries: DataFrame) -> DataFrame:
        """Route queries that are indexed rows to their own ``leaf`` only, with the same columns as :meth:`route`."""
        return queries.selectExpr(
            *_QUERY_COLUMNS,
            f"leaf DIV {LEAVES_PER_CELL} AS cell",
            "array(leaf) AS leaves",
        )

    def search(
        self, routed_queries: DataFrame, count: int, same_label: bool
    ) -> DataFrame:
        """Return the ``id``, ``score`` and ``rank`` of the top ``count`` rows per ``query`` and zero-based ``window``.

        Results have the query's label if ``same_label`` is true, and a different label otherwise. The query's own
        id is excluded. Ties go to the smaller id.
        """
        if count > self.depth:
            raise ValueError(
                f"the index was built for at most {self.depth} rows per window"
            )
        tile_rows = max(TILE_VALUES // max(self.space.size, 64), 1)
        candidates = self.contenders.withColumn(
            "cell", expr(f"leaf DIV {LEAVES_PER_CELL}")
        )
        routed_queries = stage(routed_queries)

        def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(F.count("*") / tile_rows).alias(output_col)
            )

        def salt_and_replicate(
            df: DataFrame, id_col: str, salt_col: str, other_salt_col: str
        ) -> DataFrame:
            other_salts = explode(sequence(lit(0), col(other_salt_col) - 1))
            salted = lookup(df, bucket_counts, "cell", "inner").withColumn(
                salt_col, pmod(xxhash64(id_col), salt_col)
            )
            return salted.withColumn(other_salt_col, other_salts)

        bucket_counts = count_buckets(routed_queries, "crowd").join(
            count_buckets(candidates, "share"), "cell"
        )
        tile_keys = ("cell", "share", "crowd")
        score_tile = partial(_score_tile, self.space, count, same_label)
        tiles = salt_and_replicate(candidates, "number", "share", "crowd").groupBy(
            *tile_keys
        )
        tiles = tiles.cogroup(
            salt_and_replicate(routed_queries, "query", "crowd", "share").groupBy(
                *tile_keys
            )
        )
        hits = tiles.applyInArrow(
            lambda a, b: score_tile(a, b),
            "query bigint, window bigint, score bigint, id bigint",
        )
        return top_per_group(
            hits, ["query", "window"], [desc("score"), "id"], count, "rank"
        )


def _assign_leaves(
    batches: Iterator[pa.RecordBatch], tree: SplitTree
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows with their ``leaf``, then rows holding only the distance ``range`` observed per slot."""
    ranges, batch = tree.empty_ranges(), None
    range_type = pa.struct(
        {"slot": pa.int64(), "least": pa.float64(), "greatest": pa.float64()}
    )
    for batch in batches:
        batch = batch.append_column(
            "leaf", pa.array(tree.place(tree.space.matrix(batch["vector"]), ranges))
        )
        yield pa.record_batch(
            [*batch.columns, pa.nulls(len(batch), range_type)],
            [*batch.schema.names, "range"],
        )
    if len(slots := np.flatnonzero(ranges[1] >= 0)):
        range_array = pa.StructArray.from_arrays(
            [slots, ranges[0].flat[slots], ranges[1].flat[slots]], fields=[*range_type]
        )
        null_columns = [pa.nulls(len(slots), column.type) for column in batch.columns]
        yield pa.record_batch(
            [*null_columns, range_array], [*batch.schema.names, "range"]
        )


def _select_candidates(rows: DataFrame, depth: int) -> DataFrame:
    """Keep the rows with the ``depth + 1`` smallest ids per ``content``; one extra because a query skips its own id.

    Cutoff ids are computed from content hashes rather than vectors, and only for contents with that many ids.
    """
    smallest_ids = top_per_group(
        rows.select("content", "id").distinct(), ["content"], ["id"], depth + 1
    )
    cutoffs = stage(
        smallest_ids.filter(col("position") > depth).selectExpr("content", "id AS last")
    )
    candidates = lookup(rows, cutoffs, "content").filter("last IS NULL OR id <= last")
    return candidates.select("number", "id", "label", "vector", "leaf")


def _window_bounds(queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper bounds as query-by-window matrices, padded with empty windows."""
    return pad_to_matrix(queries["lows"], GREATEST_SCORE), pad_to_matrix(
        queries["highs"], LEAST_SCORE
    )


def _visits(
    queries: pa.RecordBatch, tree: SplitTree, ranges: np.ndarray
) -> pa.RecordBatch:
    queries_by_leaf = tree.reached(
        ranges, tree.space.matrix(queries["vector"]), *_window_bounds(queries)
    )
    pairs = [
        np.stack([indices, np.full_like(indices, leaf)])
        for leaf, indices in queries_by_leaf
    ]
    pair_queries, pair_leaves = np.hstack([np.empty((2, 0), np.int64), *pairs])
    routes = pa.table(
        {
            "asker": pair_queries,
            "cell": pair_leaves // LEAVES_PER_CELL,
            "leaf": pair_leaves,
        }
    )
    query_idx, cells, leaves = (
        routes.group_by(["asker", "cell"], use_threads=False)
        .aggregate([("leaf", "list")])
        .columns
    )
    routed_queries = queries.take(query_idx.combine_chunks()).append_column(
        "cell", cells.combine_chunks()
    )
    return routed_queries.append_column("leaves", leaves.combine_chunks())


def _score_tile(
    space: VectorSpace,
    count: int,
    same_label: bool,
    hosts: pa.Table,
    visitors: pa.Table,
) -> pa.Table:
    top_hits = np.empty((4, 0), np.int64)
    if hosts.num_rows and visitors.num_rows:
        (hosts,), (visitors,) = (
            table.combine_chunks().to_batches() for table in (hosts, visitors)
        )
        buffer, n_buffered = [], 0
        for hits in _find_hits(space, same_label, hosts, visitors):
            buffer.append(hits)
            n_buffered += hits.shape[1]
            if n_buffered > _MAX_SCORES_PER_BATCH:
                top_hits = _top_k_hits(np.hstack([top_hits, *buffer]), count)
                buffer = []
                n_buffered = 0
        top_hits = _top_k_hits(np.hstack([top_hits, *buffer]), count)
    return pa.table(list(top_hits), ["query", "window", "score", "id"])


def _find_hits(
    space: VectorSpace,
    same_label: bool,
    hosts: pa.RecordBatch,
    visitors: pa.RecordBatch,
) -> Iterator[np.ndarray]:
    """Yield (query, window, score, id) for each candidate that scores within a window of a query routed to its leaf.

    ``hosts`` holds the candidate rows and ``visitors`` the routed queries.
    """
    row_vectors = space.matrix(hosts["vector"])
    query_vectors = space.matrix(visitors["vector"])
    labels = (
        pa.concat_arrays([hosts["label"], visitors["label"]])
        .dictionary_encode()
        .indices.to_numpy()
    )
    row_ids = hosts["id"].to_numpy()
    query_ids = visitors["id"].to_numpy()
    query_numbers = visitors["query"].to_numpy()
    lows, highs = _window_bounds(visitors)
    pair_leaves = visitors["leaves"].flatten().to_numpy()
    pair_queries = visitors["leaves"].value_parent_indices().to_numpy()
    for leaf in np.unique(pair_leaves):
        row_idx = np.flatnonzero(hosts["leaf"].to_numpy() == leaf)
        query_idx = pair_queries[pair_leaves == leaf]
        for query_batch in np.array_split(
            query_idx, len(query_idx) * len(row_idx) // _MAX_SCORES_PER_BATCH + 1
        ):
            scores = (query_vectors[query_batch] @ row_vectors[row_idx].T).astype(
                np.int64
            )
            query, row = np.nonzero(
                scores >= lows[query_batch].min(axis=1, keepdims=True)
            )
            score = scores[query, row]
            query = query_batch[query]
            row = row_idx[row]
            is_eligible = (
                (labels[row] == labels[len(hosts) + query]) == same_label
            ) & (row_ids[row] != query_ids[query])
            window, pair = np.nonzero(
                is_eligible & (lows[query].T <= score) & (score <= highs[query].T)
            )
            yield np.stack(
                [query_numbers[query[pair]], window, score[pair], row_ids[row[pair]]]
            )


def _top_k_hits(hits: np.ndarray, count: int) -> np.ndarray:
    query, window, score, ids = hits
    hits = hits[:, np.lexsort([ids, -score, window, query])]
    is_top_k = np.ones(hits.shape[1], bool)
    is_top_k[count:] = (hits[:2, count:] != hits[:2, :-count]).any(axis=0)
    return hits[:, is_top_k]
