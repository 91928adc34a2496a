"""Merkle tree manifests for datasets: a root hash that commits to every row, with per-row inclusion proofs.

Each row is a leaf. The leaves of a group form a binary tree whose root is the group's subroot, and the subroots form
a top-level tree whose root is the dataset root. Digests are lowercase hexadecimal SHA-256. A parent node is the hash
of its two children's concatenated digests, or of its only child's digest.

Proofs are generated one page of adjacent leaves at a time, as an Octopus multiproof (Aumasson and Endignoux, 2018).
For each page, we find the minimal set of nodes that cannot be computed from its leaves, fetch each once with a join,
compute the intermediate nodes, and extract every leaf's proof. A full page fetches about as many nodes as one leaf.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    zeroifnull,
)

from forgepulse.functions.columns import ColumnOrName, to_column, once, sums
from forgepulse.operators.joins import lookup, union_all
from forgepulse.operators.ranking import with_global_row_number
from forgepulse.session import register_pickle_by_value, stage
from forgepulse.sources.folders import Folder

register_pickle_by_value(__name__)

# A page is a subtree with this many levels. A task holds at most one page in memory at a time.
PAGE_LEVELS = 10

# Id reserved for the top-level tree. Per-group trees are numbered from 0.
TOP_TREE_ID = -1

_TABLES = ("entries", "groups", "nodes")
_SUMMARY_FILE = "manifest.json"

_NODE_KEY = ["tree", "level", "position"]
_NODES_SCHEMA = (
    "tree bigint, width bigint, level bigint, position bigint, digest string"
)
_PROOF_COLUMN_TYPES = {
    "subroot": "string",
    "root": "string",
    "proof": "array<struct<before: string, after: string>>",
}
_PACKED_PROOF_COLUMNS = ("tree", "width", "n_groups", "positions", "leaves", "nodes")
_ARROW_PROOF_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None if it is empty) and the tables needed to build inclusion proofs.

    ``entries`` holds each row's ``key`` and ``leaf`` hash, with the leaf's ``tree`` and ``position``. ``groups``
    holds each ``group`` with its ``tree``, leaf count ``width`` and ``subroot``. ``nodes`` holds the ``digest``
    of every node, keyed by ``tree``, ``level`` and ``position``.
    """

    fields: Sequence[str]
    key: str
    root: str | None
    n_groups: int
    entries: DataFrame
    groups: DataFrame
    nodes: DataFrame

    def write(self, path: str) -> None:
        """Write the tables to a new directory, followed by a JSON summary containing the root."""
        folder = Folder(self.entries.sparkSession, path)
        for name in _TABLES:
            getattr(self, name).write.parquet((folder / name).path)
        summary = {
            name: value for name, value in vars(self).items() if name not in _TABLES
        }
        (folder / _SUMMARY_FILE).write_bytes(json.dumps(summary).encode())

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest saved by :meth:`write`."""
        folder = Folder(spark, path)
        summary = json.loads((folder / _SUMMARY_FILE).read_bytes())
        return cls(
            **summary,
            **{name: spark.read.parquet((folder / name).path) for name in _TABLES},
        )


def build_manifest(
    rows: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "lang"
) -> Manifest:
    """Build a manifest over the ``fields`` of all rows. Other columns are ignored, and only leaves are shuffled.

    Leaves are sorted by ``key`` and groups by their UTF-8 bytes, ascending with nulls first. Ties on key are broken
    by leaf hash and duplicate rows each get their own leaf, so the root is independent of row order.
    """
    leaves = stage(
        rows.select(col(group).cast("string"), key, leaf_digest(fields)).toDF(
            "group", "key", "leaf"
        )
    )
    ranked = with_global_row_number(leaves, ["group", "key", "leaf"], "rank")
    # Wrap the group in a struct to make the join null-safe.
    ranked = stage(ranked.withColumn("group", struct("group")))
    groups = stage(
        ranked.groupBy("group").agg(
            F.min("rank").alias("first"), count("*").alias("width")
        )
    )
    n_groups, max_width = groups.agg(count("*"), zeroifnull(F.max("width"))).first()
    groups = stage(
        with_global_row_number(groups, ["first"], "tree").withColumn(
            "tree", col("tree") - 1
        )
    )
    entries = lookup(ranked, groups, "group").selectExpr(
        "key", "leaf", "tree", "width", "rank - first AS position"
    )

    trees = _build_merkle_trees(entries.withColumnRenamed("leaf", "digest"), max_width)
    subroots = _select_tree_roots(trees).withColumnRenamed("tree", "position")
    top_tree = _build_merkle_trees(
        subroots.selectExpr("*", f"{TOP_TREE_ID}L AS tree", f"{n_groups}L AS width"),
        n_groups,
    )
    root = _select_tree_roots(top_tree).agg(F.max("digest")).first()[0]
    groups = groups.join(_select_tree_roots(trees), "tree").selectExpr(
        "group.group", "tree", "width", "digest AS subroot"
    )
    return Manifest(
        list(fields),
        key,
        root,
        n_groups,
        entries.drop("width"),
        groups,
        trees.union(top_tree).drop("width"),
    )


def audit_rows(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Verify some or all of a dataset's current rows against its manifest.

    Duplicate rows are reported once, with their ``key`` and number of ``copies``. A row's current hash ``found_leaf``
    is combined with the ``proof`` of the recorded ``leaf`` to compute ``folded_root``, and the row is ``verified`` if
    that equals the manifest's ``root``. If several leaves share its key, a row is matched to the one with the same
    hash, falling back to the first. A row with an unknown key has no proof and is not verified. Use
    :func:`find_missing_entries` to detect deleted rows.
    """
    actual = rows.select(manifest.key, leaf_digest(manifest.fields)).toDF(
        "key", "found_leaf"
    )
    actual = actual.groupBy(struct("key").alias("key"), "found_leaf").agg(
        count("*").alias("copies")
    )
    expected = manifest.entries.withColumns(
        {"key": struct("key"), "found_leaf": col("leaf")}
    )
    first_entry = F.min(struct("tree", "position", "leaf"))
    joined = actual.join(
        expected.groupBy("key", "found_leaf").agg(first_entry.alias("own")),
        ["key", "found_leaf"],
        "left",
    )
    joined = lookup(
        joined, expected.groupBy("key").agg(first_entry.alias("first")), "key"
    )
    joined = joined.withColumn("seat", coalesce("own", "first")).select(
        "key.key", "copies", "found_leaf", "seat.*"
    )
    joined = stage(joined)

    with_proofs = union_all(
        [
            with_inclusion_proofs(manifest, joined.filter("leaf IS NOT NULL")),
            joined.filter("leaf IS NULL"),
        ]
    )
    with_roots = with_proofs.withColumn(
        "folded_root", once(compute_root_from_proof("found_leaf", "proof"))
    )
    root = lit(manifest.root).cast("string")
    return with_roots.withColumns(
        {"root": root, "verified": coalesce(col("folded_root") == root, lit(False))}
    )


def find_missing_entries(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Return each manifest ``key`` and ``leaf`` with copies missing from ``rows``, and the missing count ``absent``.

    A modified row is reported as missing under its original hash. An empty result means the dataset is complete.
    """
    expected = manifest.entries.selectExpr("key", "leaf", "1 AS absent")
    actual = rows.select(
        leaf_digest(manifest.fields).alias("leaf"), col(manifest.key).alias("key")
    )
    grouped = union_all([expected, actual.withColumn("absent", lit(-1))]).groupBy(
        "key", "leaf"
    )
    return grouped.agg(*sums("absent")).filter("absent > 0")


def with_inclusion_proofs(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Add the inclusion ``proof`` of each given manifest entry, and the ``subroot`` and ``root`` it resolves to.

    A proof has one step per level on the path from the leaf through the subroot to the root. Each step holds the
    left sibling in ``before`` or the right sibling in ``after``. Both are empty if the node has no sibling.
    """
    pages = _assign_pages(manifest, entries)
    n_groups = manifest.n_groups

    def build_page_proofs(page: pa.Table, proof_nodes: pa.Table) -> pa.Table:
        tree = page["tree"][0].as_py()
        width = page["_width"][0].as_py()
        positions = page["position"].to_pylist()
        siblings = {tree: defaultdict(dict), TOP_TREE_ID: defaultdict(dict)}
        for node in proof_nodes.to_pylist():
            siblings[node["tree"]][node["level"]][node["position"]] = node["digest"]
        subroot, leaf_proofs = _compute_root_and_proofs(
            dict(zip(positions, page["leaf"].to_pylist())), siblings[tree], width
        )
        root, subroot_proofs = _compute_root_and_proofs(
            {tree: subroot}, siblings[TOP_TREE_ID], n_groups
        )
        proofs = pa.array(
            [leaf_proofs[position] + subroot_proofs[tree] for position in positions],
            _ARROW_PROOF_TYPE,
        )
        proof_columns = (
            pa.repeat(subroot, len(page)),
            pa.repeat(root, len(page)),
            proofs,
        )
        return pa.table(
            [*page.columns, *proof_columns], [*page.column_names, *_PROOF_COLUMN_TYPES]
        )

    schema = pages.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in _PROOF_COLUMN_TYPES.items()}
    ).schema
    fetched = stage(_fetch_proof_nodes(manifest, pages))
    return (
        pages.groupBy("_page")
        .cogroup(fetched.groupBy("_page"))
        .applyInArrow(build_page_proofs, schema)
        .drop("_page", "_width")
    )


def build_multiproofs(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Return the deduplicated proof nodes that each ``page`` of ``entries`` needs in addition to its own leaves."""
    return _fetch_proof_nodes(
        manifest, _assign_pages(manifest, entries)
    ).withColumnRenamed("_page", "page")


def build_packed_proofs(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Build self-contained multiproofs for ``entries``, one row per page, for a verifier that has only the root.

    Each row holds its ``tree``, that tree's ``width``, ``n_groups``, and the ``keys``, ``positions`` and ``leaves``
    of its deduplicated entries. ``nodes`` holds the proof digests without their coordinates, which can be derived
    from the positions. Use :func:`with_packed_roots` to verify these rows.
    """
    pages = _assign_pages(
        manifest, entries.select("key", "leaf", "tree", "position").distinct()
    )
    sorted_entries = expr(
        "sort_array(collect_list(struct(position, key, leaf))) AS seats"
    )
    sorted_nodes = expr(
        f"sort_array(collect_list(struct(tree = {TOP_TREE_ID}, level, position, digest))) AS nodes"
    )
    fetched = _fetch_proof_nodes(manifest, pages).groupBy("_page").agg(sorted_nodes)
    packed = (
        pages.groupBy("_page", "tree", "_width")
        .agg(sorted_entries)
        .join(fetched, "_page", "left")
    )
    return packed.selectExpr(
        "tree",
        "_width AS width",
        f"{manifest.n_groups}L AS n_groups",
        "seats.key AS keys",
        "seats.position AS positions",
        "seats.leaf AS leaves",
        "coalesce(nodes.digest, array()) AS nodes",
    )


def with_packed_roots(proofs: DataFrame) -> DataFrame:
    """Add the ``root`` computed from each row of :func:`build_packed_proofs`, hashing every shared node once.

    All leaves of a proof belong to the dataset with that root. The root is null if the proof is malformed: it contains
    a null, a position is duplicated or out of range, or its digests are not exactly the required ones.
    """

    @arrow_udf("string")
    def compute_roots(packed: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_packed_root(*proof.values()) for proof in packed.to_pylist()],
            pa.string(),
        )

    return proofs.withColumn("root", compute_roots(struct(*_PACKED_PROOF_COLUMNS)))


def leaf_digest(fields: Sequence[ColumnOrName]) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    values = [to_column(field).cast("string") for field in fields]
    encoded = [
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof, without needing the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def find_required_proof_nodes(
    positions: Iterable[int], width: int
) -> Iterator[tuple[int, int]]:
    """Yield (level, position) for the minimal node set needed to compute the root from the leaves at ``positions``."""
    known = set(positions)
    for level in range(_tree_height(width)):
        siblings = {position ^ 1 for position in known} - known
        yield from (
            (level, sibling) for sibling in sorted(siblings) if sibling << level < width
        )
        known = {position >> 1 for position in known}


def _tree_height(width: int) -> int:
    return max(width - 1, 0).bit_length()


def _compute_parent_nodes(level: Mapping[int, str]) -> dict[int, str]:
    """Return the parent digests by position. A left node whose sibling is not in ``level`` is hashed on its own."""
    pairs = (
        (position >> 1, left + level.get(position + 1, ""))
        for position, left in level.items()
        if ~position & 1
    )
    return {
        position: sha256(children.encode()).hexdigest() for position, children in pairs
    }


def _select_tree_roots(nodes: DataFrame) -> DataFrame:
    return nodes.filter("shiftright(width - 1, int(level)) = 0").select(
        "tree", "digest"
    )


def _build_merkle_trees(leaves: DataFrame, max_width: int) -> DataFrame:
    """Build all tree nodes bottom-up from ``leaves``. The page roots of each tier are the leaves of the next."""
    page_levels = PAGE_LEVELS

    def build_subtree(page: pa.Table) -> pa.Table:
        tree, width, base_level = (
            page[name][0].as_py() for name in ("tree", "width", "level")
        )
        digests, nodes = (
            dict(zip(page["position"].to_pylist(), page["digest"].to_pylist())),
            [],
        )
        for level in range(
            base_level + 1, min(base_level + page_levels, _tree_height(width)) + 1
        ):
            digests = _compute_parent_nodes(digests)
            nodes += [(tree, width, level, *node) for node in digests.items()]
        return pa.table(
            [*map(pa.array, zip(*nodes))], page.drop_columns("page").column_names
        )

    tiers = [leaves.selectExpr("tree", "width", "0L AS level", "position", "digest")]
    for base_level in range(0, _tree_height(max_width), page_levels):
        base_nodes = tiers[-1].filter(
            f"level = {base_level} AND width > {1 << base_level}"
        )
        pages = base_nodes.withColumn(
            "page", shiftright("position", page_levels)
        ).groupBy("tree", "page")
        tiers.append(stage(pages.applyInArrow(build_subtree, _NODES_SCHEMA)))
    return union_all(tiers)


def _assign_pages(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Add each entry's ``_page`` and its tree's ``_width``. Pages oversized by duplicate entries are split."""
    entries = entries.drop(*_PROOF_COLUMN_TYPES).withColumn(
        "_page", shiftright("position", PAGE_LEVELS)
    )
    sizes = entries.groupBy("tree", "_page").agg(
        ceil(count("*") / (1 << PAGE_LEVELS)).alias("_parts")
    )
    sizes = lookup(
        sizes, manifest.groups.selectExpr("tree", "width AS _width"), "tree", "inner"
    )
    page_id = concat_ws(
        "/", "tree", "_page", monotonically_increasing_id() % col("_parts")
    )
    paged = lookup(entries, sizes, ["tree", "_page"], "inner").withColumn(
        "_page", page_id
    )
    return stage(paged.select(*entries.columns, "_width"))


def _fetch_proof_nodes(manifest: Manifest, pages: DataFrame) -> DataFrame:
    n_groups = manifest.n_groups

    def list_node_keys(page: pa.Table) -> pa.Table:
        page_id, tree, width = (
            page[name][0].as_py() for name in ("_page", "tree", "_width")
        )
        required = [
            (tree, *node)
            for node in find_required_proof_nodes(page["position"].to_pylist(), width)
        ]
        required += [
            (TOP_TREE_ID, *node) for node in find_required_proof_nodes([tree], n_groups)
        ]
        key_columns = [
            pa.array([node[i] for node in required], pa.int64())
            for i in range(len(_NODE_KEY))
        ]
        return pa.table(
            [pa.repeat(page_id, len(required)), *key_columns], ["_page", *_NODE_KEY]
        )

    by_page = pages.select("_page", "tree", "_width", "position").groupBy("_page")
    node_keys = by_page.applyInArrow(
        list_node_keys, "_page string, tree bigint, level bigint, position bigint"
    )
    return lookup(node_keys, manifest.nodes, _NODE_KEY, "inner")


def _compute_packed_root(
    tree: int,
    width: int,
    n_groups: int,
    positions: list[int],
    leaves: list[str],
    nodes: list[str],
) -> str | None:
    if (
        None in (tree, width, n_groups, positions, leaves, nodes)
        or None in positions + leaves + nodes
    ):
        return None
    valid_leaves = {
        position: leaf
        for position, leaf in zip(positions, leaves)
        if 0 <= position < width
    }
    required = [
        (tree, *node) for node in find_required_proof_nodes(valid_leaves, width)
    ]
    required += [
        (TOP_TREE_ID, *node) for node in find_required_proof_nodes([tree], n_groups)
    ]
    is_valid = (
        0 <= tree < n_groups
        and 0 < len(valid_leaves) == len(positions) == len(leaves)
        and len(required) == len(nodes)
    )
    if not is_valid or not all(
        re.fullmatch("[0-9a-f]{64}", digest) for digest in leaves + nodes
    ):
        return None
    siblings = {tree: defaultdict(dict), TOP_TREE_ID: defaultdict(dict)}
    for (tree_id, level, position), digest in zip(required, nodes):
        siblings[tree_id][level][position] = digest
    subroot, _ = _compute_root_and_proofs(valid_leaves, siblings[tree], width)
    return _compute_root_and_proofs({tree: subroot}, siblings[TOP_TREE_ID], n_groups)[0]


def _compute_root_and_proofs(
    leaves: Mapping[int, str], fetched: Mapping[int, Mapping[int, str]], width: int
) -> tuple[str, dict[int, list[tuple[str, str]]]]:
    """Compute a tree's root and the inclusion proof of each given leaf. Shared nodes are hashed only once."""
    known, steps = leaves, []
    for level in range(_tree_height(width)):
        nodes = {**known, **fetched[level]}
        steps.append(
            {
                pos: (nodes[pos - 1], "") if pos & 1 else ("", nodes.get(pos + 1, ""))
                for pos in known
            }
        )
        known = _compute_parent_nodes(nodes)
    return known[0], {
        leaf: [level_steps[leaf >> level] for level, level_steps in enumerate(steps)]
        for leaf in leaves
    }
