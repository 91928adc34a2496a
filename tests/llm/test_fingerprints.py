import random
import tracemalloc
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from forgepulse.llm import fingerprints
from forgepulse.llm.fingerprints import (
    estimate_jaccard_similarity,
    with_fingerprints,
    with_phrases,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    table,
)
from tests.support import get_physical_plan, rows


def splitmix64(value):
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def toss_coins(labels):
    bit_positions = [0] + [
        next(bit for bit in range(64) if (a ^ b) >> bit & 1)
        for a, b in pairwise(labels)
    ]
    return [2 * bit + (label >> bit & 1) for bit, label in zip(bit_positions, labels)]


def reference_levels(text):
    """Compute the phrase hashes at each level with a sequential, symbol-by-symbol reference parser."""
    hashes, levels = [splitmix64(byte) for byte in (text or "").encode()], []
    while hashes and (len(hashes) > 1 or not levels):
        hashes = [(value + len([*run])) % 2**64 for value, run in groupby(hashes)]
        labels = toss_coins(toss_coins(toss_coins(toss_coins(hashes))))
        assert max(labels) < 6 and all(a != b for a, b in pairwise(labels))
        boundaries = [
            0,
            *[
                i
                for i in range(2, len(hashes) - 1)
                if labels[i - 1] < labels[i] > labels[i + 1]
            ],
            len(hashes),
        ]
        phrases = [hashes[start:end] for start, end in pairwise(boundaries)]
        hashes = [
            sum(splitmix64(value + (pos << 48)) for pos, value in enumerate(phrase))
            % 2**64
            for phrase in phrases
        ]
        levels.append(hashes)
    return levels


def sketched_names(text):
    levels = reference_levels(text)
    return {phrase_hash for level in levels[1:] or levels for phrase_hash in level}


def fingerprint_of(text):
    bins = {}
    for phrase_hash in sorted(sketched_names(text)):
        bins.setdefault((phrase_hash >> 16) % 64, max(phrase_hash % 2**16, 1))
    root_hash = reference_levels(text)[-1][0] if text else 0
    return f"{root_hash:016x}:" + "".join(
        f"{bins.get(bin_index, 0):04x}" for bin_index in range(64)
    )


def compute_similarities(spark, pairs, **options):
    texts = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string"
    )
    fingerprinted = with_fingerprints(texts, {"of_a": "a", "of_b": "b"}, **options)
    return [
        value
        for _, value in rows(
            fingerprinted.select("i", estimate_jaccard_similarity("of_a", "of_b"))
        )
    ]


def test_fingerprints_match_reference_implementation(spark, tiny):
    rng = random.Random(1)
    binary_alphabet_texts = [
        "".join(rng.choices("ab", k=length)) for length in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *binary_alphabet_texts,
        "ab" * 5000,
        "one",
        *[doc["text"] for doc in table(tiny)[:40]],
    ]
    actual = rows(
        with_fingerprints(make_documents(spark, texts)), "doc_id", "fingerprint"
    )
    assert actual == [(i, fingerprint_of(text)) for i, text in enumerate(texts)]
    assert len({fingerprint[:16] for _, fingerprint in actual}) == len(
        {text or "" for text in texts}
    )


def test_interior_phrases_are_shift_invariant(spark):
    passage = " ".join(random_words(0, 600))
    prefixes = [
        " ".join(random_words(offset, 200))[:offset] for offset in (0, 1, 2, 7, 1000)
    ]
    texts = [prefix + passage + prefix[::-1] for prefix in prefixes]
    actual = collect_by_id(
        with_phrases(make_documents(spark, [*texts, "ab", None]), level=3)
    )
    interior_spans = []
    for i, prefix in enumerate(prefixes):
        spans = [
            (start - len(prefix), end - len(prefix), phrase_hash)
            for phrase_hash, start, end in actual[i].phrases
        ]
        assert all(a[1] == b[0] for a, b in pairwise(spans)) and spans[-1][1] - spans[
            0
        ][0] == len(texts[i])
        interior_spans.append(
            [span for span in spans if 200 < span[0] < len(passage) - 200]
        )
    assert len(interior_spans[0]) > 80 and all(
        doc_spans == interior_spans[0] for doc_spans in interior_spans
    )
    assert actual[5].phrases == actual[6].phrases == []


def test_similarity_approximates_exact_jaccard(spark):
    words = random_words(1, 1000)
    variants = [
        random_words(2, 1000 - overlap) + words[:overlap]
        for overlap in (0, 250, 750, 990)
    ]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    exact = [
        len(a & b) / len(a | b)
        for a, b in (map(sketched_names, pair) for pair in pairs)
    ]
    assert compute_similarities(spark, pairs, bins=512) == pytest.approx(
        exact, abs=0.06
    )
    assert exact[0] < 0.05 and 0.5 < exact[2] < 0.7 and exact[3] > 0.9


def test_similarity_of_equal_empty_and_incompatible_fingerprints(spark):
    assert compute_similarities(
        spark, [(None, ""), ("same", "same"), ("", "text"), ("a", "b")]
    ) == [1, 1, 0, 0]
    incompatible = [
        estimate_jaccard_similarity(lit("0:0001"), other)
        for other in (lit(None).cast("string"), lit("0:00010001"))
    ]
    assert rows(spark.range(1).select(*incompatible)) == [(None, None)]


def test_last_byte_of_long_text_changes_root_hash(spark):
    text = " ".join(random_words(3, 400_000))
    result = with_fingerprints(make_documents(spark, [text + "a", text + "b"]))
    (first,), (second,) = rows(result, "fingerprint")
    assert first[:16] != second[:16] and first[17:] == second[17:]
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 64, 1000])
def test_results_are_independent_of_chunk_boundaries(monkeypatch, piece_bytes):
    rng = random.Random(piece_bytes)
    short_texts = ["".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(40)]
    texts = [
        "",
        "a" * 300,
        "a" * 301,
        "",
        "ab" * 200 + "c" * 90,
        *short_texts,
        " ".join(random_words(4, 300)),
        "é",
        "",
    ]
    expected = [
        fingerprints._extract_phrases_batch(pa.array(texts), level) for level in (1, 3)
    ]
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", piece_bytes)
    assert fingerprints._compute_fingerprints_batch(
        pa.array(texts), 64, 2
    ).to_pylist() == [*map(fingerprint_of, texts)]
    assert [
        fingerprints._extract_phrases_batch(pa.array(texts), level) for level in (1, 3)
    ] == expected


def test_parsing_long_text_has_bounded_peak_memory():
    text = pa.array([random.Random(5).randbytes(10_000_000).hex()])
    tracemalloc.start()
    try:
        fingerprints._compute_fingerprints_batch(text, 64, 2)
        assert tracemalloc.get_traced_memory()[1] < 3 * text.nbytes
    finally:
        tracemalloc.stop()
