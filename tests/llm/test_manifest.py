from dataclasses import replace
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from forgepulse.llm import manifest as manifest_module
from forgepulse.llm.manifest import (
    Manifest,
    find_missing_entries,
    audit_rows,
    build_manifest,
    find_required_proof_nodes,
    build_multiproofs,
    build_packed_proofs,
    with_inclusion_proofs,
    with_packed_roots,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import rows

FIELDS = ["doc_id", "text", "lang", "source"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(values):
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def compute_root_and_siblings(leaves):
    """Return the Merkle root and the sibling hashes on each leaf's path to it."""
    level, siblings = [(leaf, [index]) for index, leaf in enumerate(leaves)], [
        [] for _ in leaves
    ]
    while len(level) > 1:
        pairs = [level[start : start + 2] for start in range(0, len(level), 2)]
        for pair in pairs:
            for (_, indices), (sibling, _) in (
                zip(pair, pair[::-1]) if len(pair) == 2 else []
            ):
                for index in indices:
                    siblings[index].append(sibling)
        level = [
            (
                digest(*[node for node, _ in pair]),
                sum((indices for _, indices in pair), []),
            )
            for pair in pairs
        ]
    return level[0][0], siblings


def build_merkle_proofs(entries):
    """Return (key, leaf, subroot, root, siblings) for each (group, key, leaf) entry."""
    groups = {}
    for group, key, leaf in sorted(
        entries, key=lambda e: (e[0] is not None, e[0] or "", e[1] is not None, *e[1:])
    ):
        groups.setdefault(group, []).append((key, leaf))
    trees = [
        compute_root_and_siblings([leaf for _, leaf in members])
        for members in groups.values()
    ]
    root, subroot_paths = compute_root_and_siblings([subroot for subroot, _ in trees])
    return [
        (key, leaf, subroot, root, leaf_path + subroot_path)
        for members, (subroot, leaf_paths), subroot_path in zip(
            groups.values(), trees, subroot_paths
        )
        for (key, leaf), leaf_path in zip(members, leaf_paths)
    ]


def listed(proofs_df):
    siblings = "array_remove(transform(proof, step -> step.before || step.after), '')"
    return sorted(
        map(repr, rows(proofs_df, "key", "leaf", "subroot", "root", siblings))
    )


SAMPLE_ROWS = [
    *[(i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)],
    *[(100 - i, f"text {i}", "de", None) for i in range(37)],
    *[
        (200 + i, "x", lang, "web")
        for i, lang in enumerate([None, None, "", "Z", "é", "\U0001f600", "\uffff"])
    ],
    *[(300, "twice", "fr", "web")] * 2,
    (300, "same id", "fr", "web"),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def manifest(spark):
    """Build a manifest with four leaves per page, so the trees span several tiers."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(manifest_module, "PAGE_LEVELS", 2)
        colliding_cols = {
            name: lit(name)
            for name in ("key", "leaf", "group", "tree", "position", "rank", "_page")
        }
        yield build_manifest(
            documents(spark, SAMPLE_ROWS).withColumns(colliding_cols), FIELDS
        )


def test_inclusion_proofs_match_unpaged_reference_tree(manifest):
    expected = build_merkle_proofs(
        [(row[2], row[0], compute_leaf_hash(row)) for row in SAMPLE_ROWS]
    )
    assert listed(with_inclusion_proofs(manifest, manifest.entries)) == sorted(
        map(repr, expected)
    )
    assert manifest.root == expected[0][3]
    assert {subroot for (subroot,) in rows(manifest.groups, "subroot")} == {
        proof[2] for proof in expected
    }
    expected_subset = sorted(
        repr(proof) for proof in expected if proof[0] is not None and proof[0] % 7 == 3
    )
    assert (
        listed(with_inclusion_proofs(manifest, manifest.entries.filter("key % 7 = 3")))
        == expected_subset
    )


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.sets(st.integers(0, n - 1), min_size=1))
    )
)
def test_required_proof_nodes_are_siblings_not_on_any_path_to_root(case):
    width, leaves = case
    path_nodes = {
        (level, leaf >> level)
        for leaf in leaves
        for level in range((width - 1).bit_length())
    }
    siblings = {
        (level, position ^ 1)
        for level, position in path_nodes
        if position ^ 1 <= (width - 1) >> level
    }
    assert [*find_required_proof_nodes(leaves, width)] == sorted(siblings - path_nodes)


def test_page_multiproof_omits_duplicate_and_derivable_nodes(manifest):
    nodes_df = build_multiproofs(
        manifest, manifest.entries.filter("key BETWEEN 64 AND 67")
    )
    assert rows(nodes_df.filter("tree >= 0"), "level", "position") == [
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_packed_proofs_verify_without_manifest_and_detect_tampering(spark, manifest):
    subset_df = manifest.entries.filter("key % 3 IS DISTINCT FROM 1")
    packed_df = build_packed_proofs(manifest, subset_df.union(subset_df))
    proofs = [row.asDict() for row in packed_df.collect()]
    assert sorted(leaf for proof in proofs for leaf in proof["leaves"]) == [
        leaf for (leaf,) in rows(subset_df, "leaf")
    ]

    valid_proof = next(proof for proof in proofs if proof["keys"] == [65, 66])
    (first, second), nodes = valid_proof["leaves"], valid_proof["nodes"]
    # Deliberately corrupted proofs: some are well formed but hash to the wrong root, others are malformed.
    tampered = [
        {"leaves": [second, first]},
        {"leaves": [first, digest("forged")]},
        {"nodes": nodes[::-1]},
    ]
    malformed = [
        *[
            {"nodes": value}
            for value in (
                nodes[1:],
                [*nodes, first],
                [None, *nodes[1:]],
                ["", *nodes[1:]],
                None,
            )
        ],
        *[{"positions": value} for value in ([1, 1], [1, 37], [1], [])],
        {"tree": -1},
    ]
    corrupted_proofs = [valid_proof | override for override in tampered + malformed]
    received_df = spark.createDataFrame(
        proofs + corrupted_proofs, packed_df.schema.toNullable()
    )
    root_matches = [
        row.root and row.root == manifest.root
        for row in with_packed_roots(received_df).collect()
    ]
    assert root_matches == [True] * len(proofs) + [False] * len(tampered) + [
        None
    ] * len(malformed)


def test_saved_manifest_detects_altered_unknown_and_duplicate_rows(
    spark, manifest, tmp_path
):
    manifest.write(str(tmp_path / "manifest"))
    # Deliberately corrupted rows: edited text, null replaced by "", a shifted field boundary, many forgeries of one ID.
    altered = [
        (100, "text 0!", "de", None),
        (0, "", "en", "web"),
        (99, "text 1d", "e", None),
    ]
    altered += [(300, f"forged {i}", "fr", "web") for i in range(9)]
    current_df = documents(spark, [*SAMPLE_ROWS, *altered, (999, "new", "en", "web")])
    audited = audit_rows(
        Manifest.read(spark, str(tmp_path / "manifest")), current_df
    ).collect()
    assert sum(row.copies for row in audited if row.verified) == len(SAMPLE_ROWS)
    assert sorted(row.key for row in audited if not row.verified) == [
        0,
        99,
        100,
        *[300] * 9,
        999,
    ]
    assert [row.key for row in audited if row.proof is None] == [999]
    assert all(
        row.verified == (row.folded_root == row.root) == (row.leaf == row.found_leaf)
        for row in audited
    )


def test_forged_entry_fails_verification(spark, manifest):
    # Inject the leaf hash of a forged row into the manifest's entries.
    forged = (203, "forged", "Z", "web")
    entries = manifest.entries.withColumn(
        "leaf", expr(f"if(key = 203, '{compute_leaf_hash(forged)}', leaf)")
    )
    assert rows(
        audit_rows(replace(manifest, entries=entries), documents(spark, [forged])),
        "verified",
    ) == [(False,)]


def test_root_is_independent_of_row_order_and_page_size(spark, manifest, monkeypatch):
    monkeypatch.setattr(manifest_module, "PAGE_LEVELS", 10)
    assert (
        build_manifest(documents(spark, SAMPLE_ROWS[::-1]).repartition(5), FIELDS).root
        == manifest.root
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    single_row_df = documents(spark, SAMPLE_ROWS[:1])
    empty_df = documents(spark, [])
    audit_df = audit_rows(
        single_manifest := build_manifest(single_row_df, FIELDS), single_row_df
    )
    assert rows(
        with_packed_roots(
            build_packed_proofs(single_manifest, single_manifest.entries)
        ),
        "nodes",
        "root",
    ) == [([], single_manifest.root)]
    assert rows(audit_df, "root", "subroot", "proof", "verified") == [
        (compute_leaf_hash(SAMPLE_ROWS[0]), compute_leaf_hash(SAMPLE_ROWS[0]), [], True)
    ]
    empty_manifest = build_manifest(empty_df, FIELDS)
    assert (
        empty_manifest.root is None
        and rows(audit_rows(empty_manifest, empty_df))
        == rows(build_packed_proofs(empty_manifest, empty_manifest.entries))
        == []
    )
    assert rows(audit_rows(empty_manifest, single_row_df), "verified") == [(False,)]


def test_missing_entries_include_deleted_and_altered_rows_but_not_added_rows(spark):
    def make_df(*records):
        return spark.createDataFrame(
            records, "doc_id bigint, lang string, text string"
        ).coalesce(1)

    original_rows = [
        (1, "en", "a"),
        (2, "en", "b"),
        (None, None, None),
        *[(3, "de", "c")] * 3,
    ]
    original_manifest = build_manifest(
        make_df(*original_rows), ["doc_id", "lang", "text"]
    )
    assert find_missing_entries(
        original_manifest, make_df(*original_rows, *original_rows, (9, "en", "new"))
    ).isEmpty()
    corrupted_df = make_df((1, "en", "a"), (2, "en", "B"), (3, "de", "c"))
    assert set(
        rows(find_missing_entries(original_manifest, corrupted_df), "key", "absent")
    ) == {(None, 1), (2, 1), (3, 2)}
