"""Cluster exact and near-duplicate documents using weighted MinHash LSH.

Two texts are connected by an edge if their weighted MinHash signatures share a band, which puts them in the same
bucket, and the weighted Jaccard similarity of their TF-IDF shingle vectors meets a threshold. A duplicate class is a
connected component of this graph. Exact duplicates are collapsed into one node up front.

A skewed bucket may hold much of the corpus, so candidate pairs are never materialized. Texts connected through buckets
are partitioned into blocks of bounded size. Each task verifies a tile of one or two blocks and returns only the edges
that merge classes. Three passes resolve every pair that shares a bucket:

1. Each block is verified independently. This resolves most buckets.
2. If a bucket spans blocks and still has several classes, a representative of its largest class is compared against
   all its blocks. This merges a large group of near duplicates at linear cost.
3. Similar texts that stay below the threshold, such as pages from one template, leave buckets unresolved. These are
   replaced with finer buckets using an exact prefix filter: two texts can meet the threshold only if they share one
   of their rarest shingles. Every text outside the largest class of such a shingle's bucket is then compared against
   that bucket's blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from forgepulse.llm.rows import digest, restore_columns, stash_columns, whole_text
from forgepulse.llm.shingles import ShingleWeights, compute_weighted_signatures
from forgepulse.llm.weighted_minhash import WeightedMinHash
from forgepulse.llm.words import sizes_to_offsets, expand_ranges
from forgepulse.operators.components import connected_components
from forgepulse.operators.joins import lookup
from forgepulse.operators.ranking import first_per_key
from forgepulse.session import register_pickle_by_value, stage, stage_with_cleanup

register_pickle_by_value(__name__)

# Approximate amount of text per block. Each text counts as at least MIN_TEXT_BYTES.
BLOCK_BYTES = 2 << 20
MIN_TEXT_BYTES = 2 << 10

# Sentinel block id for the second pass, so that all representatives compared against a block share one tile.
_REPRESENTATIVES_BLOCK_ID = -1

# Prevents a pair exactly at the threshold from being dropped because of floating-point summation order.
_FLOAT_TOLERANCE = 1e-9

_EDGES_SCHEMA = "a bigint, b bigint"


def with_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    minhash: WeightedMinHash = WeightedMinHash(),
) -> DataFrame:
    """Add each document's ``class_id``, the smallest id in its duplicate class, and the row count ``class_size``.

    Null ids are ignored, so a class id is null only if every id in the class is null. A text without words is
    grouped only with its exact duplicates.
    """
    classes = _cluster_distinct_texts(docs, threshold, shingle_words, minhash)
    rows = lookup(stash_columns(docs, digest=digest(whole_text())), classes, "digest")
    return restore_columns(rows, docs, "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    minhash: WeightedMinHash = WeightedMinHash(),
) -> DataFrame:
    """Keep the row with the smallest id in each class of :func:`with_duplicate_classes`, breaking ties arbitrarily."""
    duplicates = stage(
        _cluster_distinct_texts(docs, threshold, shingle_words, minhash)
        .filter("NOT is_first")
        .select("digest")
    )
    rows = stash_columns(docs, digest=digest(whole_text()), doc_id="doc_id")
    distinct = first_per_key(rows, ["digest"], [asc_nulls_last("doc_id")])
    return restore_columns(distinct.join(duplicates, "digest", "left_anti"), docs)


def _cluster_distinct_texts(
    docs: DataFrame, threshold: float, shingle_words: int, minhash: WeightedMinHash
) -> DataFrame:
    """Return each distinct text's ``digest``, ``class_id``, ``class_size`` and whether it ``is_first`` in its class."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    by_text = docs.select("doc_id", whole_text().alias("text")).groupBy("text")
    distinct = by_text.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    distinct = distinct.withColumn("digest", digest("text"))
    return stage_with_cleanup(
        distinct,
        lambda texts: _classify(
            texts, threshold - _FLOAT_TOLERANCE, shingle_words, minhash
        ),
    )


def _classify(
    distinct: DataFrame, threshold: float, shingle_words: int, minhash: WeightedMinHash
) -> DataFrame:
    rows, texts, weights = compute_weighted_signatures(
        distinct, shingle_words, minhash.band_keys, threshold
    )
    texts = _with_duplicate_class(
        texts, _find_duplicate_components(texts, rows, weights, threshold)
    )
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    classes = texts.groupBy("class").agg(first_doc, F.sum("copies").alias("class_size"))
    return lookup(texts, classes, "class").selectExpr(
        "digest",
        "first.doc_id AS class_id",
        "class_size",
        "digest = first.digest AS is_first",
    )


def _find_duplicate_components(
    texts: DataFrame, rows: DataFrame, weights: ShingleWeights, threshold: float
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        members = tiles.select(
            "tile", "node", "block", "class", "buckets", "text", "frequencies"
        )
        return members.groupBy("tile").applyInArrow(
            lambda tile: _verify_tile(tile, weights, threshold), _EDGES_SCHEMA
        )

    @arrow_udf("array<bigint>")
    def prefix_shingles(text: pa.Array, frequencies: pa.Array) -> pa.Array:
        prefixes = weights.prefixes(
            pa.table({"text": text, "frequencies": frequencies}), threshold
        )
        return pa.array(list(prefixes), pa.list_(pa.int64()))

    def rebucket_by_prefix(memberships: DataFrame) -> DataFrame:
        members = candidates.join(
            memberships.select("node").distinct(), "node", "left_semi"
        )
        return stage(
            members.select(
                "node",
                "block",
                explode(prefix_shingles("text", "frequencies")).alias("bucket"),
            )
        )

    memberships = texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.min("node").alias("least"), count("*").alias("count"))
        .filter("count > 1")
    )
    memberships = stage(
        lookup(memberships, shared_buckets.drop("count"), "bucket", "inner")
    )
    candidates = stage(
        rows.select("node", "text").join(
            stage(_assign_blocks(texts, memberships)), "node"
        )
    )

    components = connected_components(
        find_edges(candidates.selectExpr("*", "block AS tile", "node AS class"))
    )
    memberships = memberships.select("node", "bucket").join(
        candidates.select("node", "block"), "node"
    )

    def filter_unresolved(memberships: DataFrame) -> DataFrame:
        return stage(
            _find_unresolved_buckets(
                _with_duplicate_class(
                    memberships.select("node", "bucket", "block"), components
                )
            )
        )

    def merge_across_blocks(hosts: DataFrame, visitors: DataFrame) -> DataFrame:
        tiles = lookup(
            _visits(hosts, visitors), candidates.drop("block"), "node", "inner"
        )
        edges = stage(find_edges(tiles))
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    if (memberships := filter_unresolved(memberships)).isEmpty():
        return components
    components = merge_across_blocks(memberships, _select_representatives(memberships))
    memberships = filter_unresolved(rebucket_by_prefix(filter_unresolved(memberships)))
    return merge_across_blocks(
        memberships, memberships.filter("class <> largest.class")
    )


def _with_duplicate_class(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("class", coalesce("component", "node"))
        .drop("component")
    )


def _assign_blocks(texts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assign a ``block`` to each text that shares a bucket, packing connected texts into as few blocks as possible."""
    bucket_components = connected_components(
        memberships.selectExpr("node AS a", "least AS b")
    )
    texts = texts.join(bucket_components, "node")
    total_bytes = F.sum(greatest("bytes", lit(MIN_TEXT_BYTES)))
    block_counts = texts.groupBy("component").agg(
        ceil(total_bytes / BLOCK_BYTES).alias("parts")
    )
    block_id = shiftrightunsigned(
        xxhash64("component", pmod(xxhash64("digest"), "parts")), 1
    )
    return lookup(texts, block_counts, "component").select(
        "node", "buckets", "frequencies", block_id.alias("block")
    )


def _find_unresolved_buckets(memberships: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple blocks and classes, with each bucket's ``largest`` class."""
    block_range = F.min("low").alias("low"), F.max("high").alias("high")
    classes = memberships.selectExpr("*", "block AS low", "block AS high").groupBy(
        "bucket", "class"
    )
    classes = classes.agg(
        count("*").alias("count"), F.min("node").alias("envoy"), *block_range
    )
    largest = F.max(struct("count", "class", "envoy")).alias("largest")
    buckets = classes.groupBy("bucket").agg(
        largest, count("*").alias("classes"), *block_range
    )
    return lookup(
        memberships,
        buckets.filter("classes > 1 AND low < high").select("bucket", "largest"),
        "bucket",
        "inner",
    )


def _select_representatives(memberships: DataFrame) -> DataFrame:
    return memberships.filter("node = largest.envoy").withColumn(
        "block", lit(_REPRESENTATIVES_BLOCK_ID).cast("long")
    )


def _visits(hosts: DataFrame, visitors: DataFrame) -> DataFrame:
    """Assign a two-block ``tile`` to the ``visitors`` and ``hosts`` that share a bucket but are in different blocks."""

    def assign_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = lookup(
            left,
            right.selectExpr("bucket", "block AS other").distinct(),
            "bucket",
            "inner",
        )
        tile = sort_array(array("block", "other")).alias("tile")
        return joined.filter("block <> other").select(tile, "node", "block", "class")

    return assign_tiles(hosts, visitors).union(assign_tiles(visitors, hosts)).distinct()


def _verify_tile(tile: pa.Table, weights: ShingleWeights, threshold: float) -> pa.Table:
    """Compare texts that share a bucket but not a class, and return the edges that merge near-duplicate classes."""
    shingles, values = zip(*weights.vectors(tile))
    offsets = sizes_to_offsets([*map(len, shingles)])
    sizes = np.diff(offsets)
    values = np.concatenate(values)
    totals = np.add.reduceat(values, offsets[:-1])
    _, columns, doc_freqs = np.unique(
        np.concatenate(shingles), return_inverse=True, return_counts=True
    )
    # A text's overlap with any other is bounded by the weight of the shingles it shares with the rest of the tile.
    max_overlap = np.add.reduceat(values * (doc_freqs[columns] > 1), offsets[:-1])
    nodes, blocks, classes = (
        tile[name].to_numpy().copy() for name in ("node", "block", "class")
    )
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    is_single_block = blocks.min() == blocks.max()

    def meets_threshold(overlap: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
        return overlap / (totals[i] + totals[others] - overlap) >= threshold

    edges, dense_vector = [], np.zeros(len(doc_freqs))
    for i in range(len(nodes) - 1):
        candidates = np.arange(i + 1, len(nodes))
        candidates = candidates[
            (classes[candidates] != classes[i])
            & (is_single_block | (blocks[candidates] != blocks[i]))
        ]
        candidates = candidates[
            meets_threshold(
                np.minimum(max_overlap[i], max_overlap[candidates]), i, candidates
            )
        ]
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        if not len(candidates):
            continue
        text_slice = slice(offsets[i], offsets[i + 1])
        candidate_idx = expand_ranges(offsets[candidates], sizes[candidates])
        dense_vector[columns[text_slice]] = values[text_slice]
        overlap = np.add.reduceat(
            np.minimum(dense_vector[columns[candidate_idx]], values[candidate_idx]),
            sizes_to_offsets(sizes[candidates])[:-1],
        )
        dense_vector[columns[text_slice]] = 0
        for j in candidates[meets_threshold(overlap, i, candidates)]:
            if classes[j] != classes[i]:
                edges.append((nodes[i], nodes[j]))
                classes[classes == classes[j]] = classes[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
