import math
import random
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from forgepulse.llm.quality import fit_language_profiles, evaluate_quality
from forgepulse.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents,
    random_words,
    spaced_words,
    table,
)
from tests.support import rows

MEASURES = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()


def reference_measures(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def count_character_classes(text):
    classes = [
        ("Ll", "Lo", "Lm", "M"),
        (),
        ("Lu", "Lt"),
        ("Pd", "Pi", "Pf"),
        ("N",),
        ("",),
    ]
    overrides = {
        **dict.fromkeys(" \t\n\x0b\x0c\r", 1),
        **dict.fromkeys(".,;:!?'\"()", 3),
    }
    counts = [0] * len(classes)
    for char, count in Counter(text).items():
        category = unicodedata.category(char)
        counts[
            overrides.get(char)
            or next(
                i for i, prefixes in enumerate(classes) if category.startswith(prefixes)
            )
        ] += count
    return counts


def reference_profile(texts):
    """Return median character class shares, the common words, and their weights followed by the remaining weight."""
    shares = [
        [
            (2000 * count // len(text) + 1) // 2
            for count in count_character_classes(text)
        ]
        for text in texts
    ]
    weights = Counter()
    for words in map(spaced_words, texts):
        weight_per_word = math.ceil(
            min(len(set(words)), 200) * 2**16 / max(len(words), 1)
        )
        weights.update(
            {word: count * weight_per_word for word, count in Counter(words).items()}
        )
    candidates = [
        word
        for word in weights
        if len(word) <= 5 and count_character_classes(word)[0] == len(word)
    ]
    common = sorted(candidates, key=lambda word: (-weights[word], word))[:16]
    return (
        [*map(statistics.median, zip(*shares))],
        common,
        counts_with_remainder(weights, common),
    )


def counts_with_remainder(counts, common):
    return [
        *(common_counts := [counts[word] for word in common]),
        counts.total() - sum(common_counts),
    ]


def jensen_shannon(a, b):
    pairs = [(x / sum(a), y / sum(b)) for x, y in zip(a, b)]
    return math.sqrt(
        abs(
            sum(
                prob * math.log2(2 * prob / (p + q))
                for p, q in pairs
                for prob in (p, q)
                if prob
            )
        )
        / 2
    )


def prose(seed, common=("the", "the", "of", "and"), count=300):
    """Generate synthetic text in which every third word is sampled from `common`, unless it is empty."""
    rng = random.Random(seed)
    rare_words = ("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(count))
    return " ".join(
        rng.choice(common) if common and i % 3 == 0 else word
        for i, word in enumerate(rare_words)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    english = [(seed, prose(seed)) for seed in range(20)] + [
        (20, "| " * 5000),
        (21, prose(21).upper()),
        (22, None),
    ]
    english += [(23, " ".join(random_words(0, 200_000)))] + [
        (seed, "spam " * 300) for seed in range(60, 70)
    ]
    german = [(seed, prose(seed, ("der", "und")), "de") for seed in range(30, 40)]
    others = [(50, prose(50, ("le",)), "fr"), (None, prose(51), None)]
    return fit_language_profiles(
        documents(spark, english + german + others), common_words=3
    )


def test_low_quality_documents_do_not_skew_profiles(profiles):
    actual = collect_by_id(profiles, "lang")
    assert actual.keys() == {"en", "de", None} and actual[None].common is None
    assert actual["en"].common[0] == "the" and set(actual["en"].common) == {
        "the",
        "of",
        "and",
    }
    assert actual["en"].character_shares[2:] == [0, 0, 0, 0]
    assert sum(actual["en"].word_shares) == pytest.approx(1)


def test_each_rule_rejects_with_expected_reason(spark, profiles):
    cases = [
        (prose(100), "en", None),
        (prose(101), None, None),
        (prose(102), "fr", None),
        ("one two three four five six seven eight nine", "en", "short"),
        ("1 2 3 4 5 6 7 8 9 10", "en", None),
        (
            prose(103, count=20) + " a b c d e " + prose(104, count=20) + " a b c d e",
            "en",
            None,
        ),
        (
            prose(103, count=19) + " a b c d e " + prose(104, count=20) + " a b c d e",
            "en",
            "repetitive",
        ),
        (prose(105).upper(), "en", "characters"),
        (prose(106).replace(" ", " | "), None, "characters"),
        (prose(107, common=()), "en", "words"),
        (prose(108), "de", "words"),
        (None, None, "short"),
    ]
    docs = documents(
        spark, [(i, text, lang) for i, (text, lang, _) in enumerate(cases)]
    )
    expected = [(i, reason, reason is None) for i, (_, _, reason) in enumerate(cases)]
    assert (
        rows(evaluate_quality(docs, profiles), "doc_id", "reason", "kept") == expected
    )


def test_distances_match_hand_computed_values(spark):
    profile = ("en", [1.0, 0.0, 0.0, 0.0, 0.0, 0.0], ["ab"], [0.5, 0.5])
    profiles = spark.createDataFrame(
        [profile], ["lang", "character_shares", "common", "word_shares"]
    )
    actual = collect_by_id(
        evaluate_quality(make_documents(spark, ["ab", "AB", ""]), profiles)
    )
    expected_word_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [actual[i].character_distance for i in range(3)] == [0, 1, None]
    assert [actual[i].word_distance for i in range(3)] == [
        pytest.approx(expected_word_distance)
    ] * 2 + [None]


def test_measures_match_reference_for_edge_case_texts(spark, profiles):
    lines = "a <b>\n\n \na <b>\r\na <b>\n \n#$\n#$\n#$"
    texts = [
        *EDGE_CASE_TEXTS,
        lines,
        "a " * 5,
        "a " * 6,
        "ab c d e f a bc d e f",
        " ".join(random_words(1, 100_000, 15)),
    ]
    actual = rows(
        evaluate_quality(make_documents(spark, texts), profiles), "doc_id", *MEASURES
    )
    assert actual == [(i, *reference_measures(text)) for i, text in enumerate(texts)]


def test_quality_report_matches_reference_measures_and_labels(spark, small):
    actual = collect_by_id(quality_verdicts(spark, small))
    for doc in table(small):
        measures = reference_measures(doc["text"])
        assert actual[doc["doc_id"]][1:7] == (
            *measures,
            measures[0] < 10 or 100 * measures[4] > 20 * measures[0],
        )
    assert not any(row.kept and row.base_failed for row in actual.values())
    labeled = [
        (actual[label["doc_id"]], label["quality"]) for label in table(small, "labels")
    ]
    bad_kept, good_kept = (
        [row.kept for row, label in labeled if label == quality and not row.base_failed]
        for quality in (0, 1)
    )
    assert sum(good_kept) > 0.99 * len(good_kept) and sum(bad_kept) < 0.1 * len(
        bad_kept
    )


def test_distances_and_verdicts_match_reference(spark, small):
    actual = collect_by_id(quality_verdicts(spark, small))
    docs_by_language = defaultdict(list)
    for doc in table(small):
        docs_by_language[doc["lang"]].append(doc)
    for docs in docs_by_language.values():
        character_shares, common, weights = reference_profile(
            [doc["text"] for doc in docs]
        )
        for doc in docs:
            row = actual[doc["doc_id"]]
            text = doc["text"]
            words = spaced_words(doc["text"])
            character_distance = jensen_shannon(
                count_character_classes(text), character_shares
            )
            word_distance = jensen_shannon(
                counts_with_remainder(Counter(words), common), weights
            )
            assert (row.character_distance, row.word_distance) == pytest.approx(
                (character_distance, word_distance)
            )
            is_outlier = len(
                text
            ) >= 150 and character_distance**2 > 0.15**2 + 12 / len(text)
            is_outlier |= len(words) >= 40 and word_distance**2 > 0.22**2 + 4 / len(
                words
            )
            assert row.kept == (not row.base_failed and not is_outlier)


def test_common_word_ties_are_broken_lexicographically(spark):
    profiles = fit_language_profiles(
        make_documents(spark, ["zu b é a zu"]), common_words=3, min_documents=1
    )
    assert collect_by_id(profiles, "lang")["en"].common == ["zu", "a", "b"]
