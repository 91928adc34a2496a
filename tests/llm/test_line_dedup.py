import random
import string

from forgepulse.llm.line_dedup import remove_repeated_lines
from forgepulse.llm.queries import texts_without_repeats
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_documents, table
from tests.support import rows


def reference_line_dedup(texts):
    """Yield each text with previously seen three-line windows removed, and the number of lines removed."""
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            (i, content)
            for i, line in enumerate(lines)
            if (content := line.strip(string.whitespace))
        ]
        removed = set()
        for (first, a), (_, b), (last, c) in zip(
            non_blank, non_blank[1:], non_blank[2:]
        ):
            if (a, b, c) in seen:
                removed.update(range(first, last + 1))
            seen.add((a, b, c))
        yield (
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
            if removed
            else text
        ), len(removed)


def test_removes_later_occurrences_and_merges_overlapping_ranges(spark):
    docs = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny"),
        (3, "a\nb"),
        (4, "z\nz\nz\nz\nz"),
        (None, "a\nb\nc"),
    ]
    deduped_df = remove_repeated_lines(documents(spark, [*docs, docs[0]]))
    assert rows(deduped_df, "doc_id", "text", "n_lines", "removed", "n_removed") == [
        (None, "", 3, [(0, 3)], 3),
        (1, "a\nb\nc\nd", 4, [], 0),
        (1, "a\nb\nc\nd", 4, [], 0),
        (2, "x\ny", 7, [(1, 6)], 5),
        (3, "a\nb", 2, [], 0),
        (4, "z", 5, [(1, 5)], 4),
    ]


def test_random_and_edge_case_texts_match_reference(spark):
    rng = random.Random(0)
    lines = ["", " ", *"abcdefg", "a ", "\tb"]
    texts = [
        "\n".join(rng.choices(lines, k=size)) for size in (*range(40), 50_000)
    ] + EDGE_CASE_TEXTS
    actual = rows(
        remove_repeated_lines(make_documents(spark, texts)),
        "doc_id",
        "text",
        "n_removed",
    )
    assert [row[1:] for row in actual] == list(reference_line_dedup(texts))


def test_corpus_dedup_matches_sequential_reference(spark, small):
    texts = [doc["text"] for doc in sorted(table(small), key=lambda doc: doc["doc_id"])]
    actual = rows(texts_without_repeats(spark, small), "doc_id", "text", "n_removed")
    assert [row[1:] for row in actual] == list(reference_line_dedup(texts)) and any(
        row[2] for row in actual
    )
