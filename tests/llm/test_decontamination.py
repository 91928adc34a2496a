import hashlib
from collections import defaultdict

import pytest

from forgepulse.llm import decontamination
from forgepulse.llm.decontamination import drop_contaminated, mark_contamination
from forgepulse.llm.queries import benchmark_overlaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_lowercase,
    make_documents,
    random_words,
    table,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id bigint, text string"


def make_brute_force_matcher(items):
    """Return a function that maps a text to its word count, matched word positions and matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_lowercase(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)

    def find_matches(text):
        words = tokenize_lowercase(text)
        hit_positions = set()
        matched_ids = set()
        for size in {*map(len, item_ids_by_ngram)}:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids - {None}
        return len(words), hit_positions, matched_ids

    return find_matches


def test_matches_ten_word_ngrams_or_entire_short_items(spark):
    items = spark.createDataFrame(
        [(1, "a b c d e f g h i j k"), (2, "Hello, World"), (3, "..."), (4, None)],
        ITEMS_SCHEMA,
    )
    docs = documents(
        spark,
        [
            (1, "x A,b c d e f g h i J x"),
            (2, "b c d e f g h i j"),
            (None, "hello\nWORLD hello"),
        ],
    )
    assert rows(
        mark_contamination(docs, items),
        "doc_id",
        "n_words",
        "spans",
        "n_hit",
        "item_ids",
    ) == [
        (None, 3, [(0, 2)], 2, [2]),
        (1, 12, [(1, 11)], 10, [1]),
        (2, 9, [], 0, []),
    ]
    assert rows(drop_contaminated(docs, items), "doc_id") == [(2,)]


@pytest.mark.parametrize("gram, filter_cells", [(7, 1 << 22), (3, 1), (12, 1 << 22)])
def test_ngram_matching_has_no_false_negatives_or_positives(
    spark, monkeypatch, gram, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    items = [
        (seed, " ".join(random_words(seed, 4 + seed, vocabulary=3)))
        for seed in range(25)
    ]
    items += [
        (None, "one"),
        (30, "ÉCOLE"),
        (31, "w1 " * 30),
        (31, "trailing line"),
        items[20],
    ]
    texts = [
        " ".join(random_words(100 + size, size, vocabulary=3))
        for size in (*range(15), 3000, 3001)
    ]
    texts += (
        [text for _, text in items]
        + ["w1 " * 200, " ".join(random_words(7, 200_000)) + " w1" * 10]
        + EDGE_CASE_TEXTS
    )
    actual = collect_by_id(
        mark_contamination(
            make_documents(spark, texts),
            spark.createDataFrame(items, ITEMS_SCHEMA),
            gram=gram,
        )
    )
    find_matches = make_brute_force_matcher(items)
    for i, text in enumerate(texts):
        n_words, hit_positions, ids = find_matches(text)
        assert (actual[i].n_words, actual[i].n_hit, actual[i].item_ids) == (
            n_words,
            len(hit_positions),
            sorted(ids),
        )
        assert {
            position for span in actual[i].spans for position in range(*span)
        } == hit_positions


def test_benchmark_overlaps_match_brute_force(spark, small):
    find_matches = make_brute_force_matcher(
        [(item["item_id"], item["text"]) for item in table(small, "benchmark")]
    )
    expected = []
    for doc in table(small):
        n_words, hit_positions, ids = find_matches(doc["text"])
        ids_digest = hashlib.sha256(
            ",".join(sorted(map(str, ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                n_words,
                len(hit_positions),
                len(ids),
                ids_digest,
                bool(hit_positions),
            )
        )
    assert rows(benchmark_overlaps(spark, small)) == sorted(expected) and any(
        row[-1] for row in expected
    )
