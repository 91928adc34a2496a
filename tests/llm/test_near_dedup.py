import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_set, sort_array

from forgepulse.llm import near_dedup, shingles
from forgepulse.llm.near_dedup import drop_near_duplicates, with_duplicate_classes
from forgepulse.llm.queries import duplicate_classes
from forgepulse.llm.weighted_minhash import WeightedMinHash
from tests.llm.support import (
    documents,
    tokenize_lowercase,
    make_documents,
    random_words,
    table,
)
from tests.support import rows


def tf_idf(texts):
    """Return the TF-IDF vector of five-word shingles for each distinct text."""
    shingles_by_text = {}
    for text in set(texts):
        words = tokenize_lowercase(text.lower())
        shingles_by_text[text] = [
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, 1) if words else 0)
        ]
    doc_frequency = Counter(
        shingle
        for text_shingles in shingles_by_text.values()
        for shingle in set(text_shingles)
    )
    vectors = {text: Counter() for text in shingles_by_text}
    for text, text_shingles in shingles_by_text.items():
        for shingle, n in zip(
            text_shingles,
            smooth_frequencies([doc_frequency[shingle] for shingle in text_shingles]),
        ):
            vectors[text][shingle] += 1 + math.log(
                (1 + len(shingles_by_text)) / (1 + n)
            )
    return vectors


def smooth_frequencies(frequencies):
    """Yield each shingle's document frequency, clamped to a lower bound.

    A frequency stays below the text's lower tertile only as far as those of all shingles overlapping a run of
    eleven words do.
    """
    sorted_frequencies = sorted(frequencies)
    for i, frequency in enumerate(frequencies):
        starts = range(max(i - 14, -4), min(i, len(frequencies) - 11) + 1)
        window_maxima = [
            max(frequencies[max(start, 0) : start + 15]) for start in starts
        ]
        yield max(
            frequency,
            min([sorted_frequencies[len(sorted_frequencies) // 3], *window_maxima]),
        )


def brute_force_duplicate_classes(texts):
    """Label each text with the lowest index in its near-duplicate class."""
    vectors = tf_idf(texts)
    inverted_index = defaultdict(list)
    for text, vector in vectors.items():
        for shingle in vector:
            inverted_index[shingle].append(text)
    labels = {text: texts.index(text) for text in vectors}
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        intersection = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        if intersection >= 0.8 * (
            sum(vectors[a].values()) + sum(vectors[b].values()) - intersection
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                text: low if label == high else label for text, label in labels.items()
            }
    return [labels[text] for text in texts]


def edited(words, seed, num_edits):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}" if position in positions else word
        for position, word in enumerate(words)
    ]


@pytest.mark.parametrize("size", [3, 200, 10_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = np.sort(rng.integers(-(2**63), 2**63, size))
    a = rng.choice([0.3, 1.0, 1.0, 6.0], size)
    b = a * np.resize([1, 4, 0], size)
    minhash = WeightedMinHash(bands=800, band_samples=1)
    collisions = minhash.band_keys(elements, a) == minhash.band_keys(
        elements[b > 0], b[b > 0]
    )
    assert collisions.mean() == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.06
    )


@pytest.mark.parametrize(
    "partitions, fan_out", [(1, shingles.FAN_OUT), (7, shingles.FAN_OUT), (7, 3)]
)
def test_all_shingles_are_counted_exactly(spark, monkeypatch, partitions, fan_out):
    monkeypatch.setattr(shingles, "FAN_OUT", fan_out)
    monkeypatch.setattr(shingles, "BUNDLE_BYTES", 5000)
    passages = {step: random_words(-step, 6) for step in (2, 3, 5, 6, 7, 20)}
    texts = [
        " ".join(
            random_words(100 + i, 20)
            + [w for step, words in passages.items() if i % step == 0 for w in words]
        )
        for i in range(300)
    ]
    texts += texts[:1] * 10
    vectors = tf_idf(texts)
    distinct_df = (
        make_documents(spark, texts).select("text").distinct().repartition(partitions)
    )
    nodes, signatures, weights = shingles.compute_weighted_signatures(
        distinct_df, 5, lambda _, values: values.view(np.int64)
    )
    actual = nodes.select("node", "text").join(signatures, "node").toArrow()
    assert (
        sorted(actual["text"].to_pylist()) == sorted(vectors)
        and len(set(vectors[texts[0]].values())) > 3
    )
    for row, (_, actual_weights) in zip(
        actual.to_pylist(), weights.vectors(actual), strict=True
    ):
        expected = np.sort([*vectors[row["text"]].values()])
        assert np.sort(actual_weights) == pytest.approx(expected / expected.max())
        assert row["buckets"] == actual_weights.view(np.int64).tolist()


def test_partial_count_rows_scale_linearly_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(shingles, "BUNDLE_BYTES", 5000)
    monkeypatch.setattr(shingles, "FAN_OUT", 16)
    original_totals, row_counts = shingles._totals, []

    def totals_spy(partial_counts_df, *args):
        row_counts[-1] += partial_counts_df.count()
        return original_totals(partial_counts_df, *args)

    monkeypatch.setattr(shingles, "_totals", totals_spy)
    for num_docs in (250, 500):
        row_counts.append(0)
        docs = make_documents(
            spark, [" ".join(random_words(seed, 100)) for seed in range(num_docs)]
        )
        shingles.compute_weighted_signatures(docs.select("text"), 5, lambda *_: [])
    assert 1.8 < row_counts[1] / row_counts[0] < 2.4


def test_shuffle_replication_is_bounded_for_templated_pages(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 10 * near_dedup.MIN_TEXT_BYTES)
    original_visits = near_dedup._visits
    row_counts = []

    def visits_spy(*args):
        row_counts.append(original_visits(*args).count())
        return original_visits(*args)

    monkeypatch.setattr(near_dedup, "_visits", visits_spy)
    # Each page shares one passage with the previous page and another with the next, so no shingle is unique.
    template = random_words(0, 400)
    passages = [random_words(seed, 15) for seed in range(1, 602)]
    texts = [
        " ".join(prefix + template + suffix)
        for prefix, suffix in zip(passages, passages[1:])
    ]
    assert drop_near_duplicates(
        make_documents(spark, [*texts, texts[7] + " again"])
    ).count() == len(texts)
    first_pass_replication, second_pass_replication = (
        count / (len(texts) + 1) for count in row_counts
    )
    assert (
        0 < first_pass_replication <= 1 + WeightedMinHash().bands
        and 0 < second_pass_replication <= 2
    )


def test_duplicates_of_unrelated_text_do_not_affect_classes(spark):
    passage = random_words(1, 184)
    texts = [" ".join(passage + random_words(seed, 20)) for seed in (2, 3)] + [
        " ".join(random_words(4, 2000))
    ] * 600
    expected = brute_force_duplicate_classes(texts)
    assert expected[:3] == [0, 1, 2]
    assert rows(
        with_duplicate_classes(make_documents(spark, texts)), "doc_id", "class_id"
    ) == list(enumerate(expected))


def test_duplicate_classes_match_hand_computed_values(spark):
    base = random_words(1, 200)
    long_words = random_words(2, 150_000)
    edited_once = edited(base, 1, 3)
    texts = {
        5: " ".join(base),
        3: " ".join(base).upper() + "!",
        8: " ".join(edited_once),
        9: " ".join(edited(edited_once, 2, 3)),
        10: " ".join(edited(base, 3, 30)),
        11: " ".join(long_words),
        12: " ".join(long_words[:75_000] + random_words(3, 75_000)),
        13: " ".join(edited(long_words, 4, 500)),
        20: None,
        21: "",
        22: "???",
        23: "Two words",
        24: "two, words",
    }
    docs = documents(
        spark, [*texts.items(), (3, texts[3]), (None, texts[5]), (None, "no id at all")]
    )
    classes = with_duplicate_classes(docs).groupBy("class_id", "class_size")
    actual = rows(classes.agg(sort_array(collect_set("doc_id"))))
    assert actual == [
        (None, 1, []),
        (3, 6, [3, 5, 8, 9]),
        (10, 1, [10]),
        (11, 2, [11, 13]),
        (12, 1, [12]),
        (20, 2, [20, 21]),
        (22, 1, [22]),
        (23, 2, [23, 24]),
    ]
    assert rows(drop_near_duplicates(docs), "doc_id") == [row[:1] for row in actual]


def test_shared_boilerplate_does_not_cause_false_positives(spark):
    boilerplate = random_words(0, 200)
    texts = [" ".join(boilerplate + random_words(seed, 15)) for seed in range(1, 60)]
    assert drop_near_duplicates(make_documents(spark, texts)).count() == len(texts)


@pytest.mark.parametrize("copies", [3, 400])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, copies):
    base = random_words(1, 150)
    # Unweighted similarity to the original is at least 0.81 after three edits, and far below 0.8 after twelve.
    cluster = [base, *[edited(base, seed, 3) for seed in range(copies)]]
    singletons = [
        edited(base, 1000, 12),
        *[random_words(seed, 150) for seed in range(2, 100)],
    ]
    classes_df = with_duplicate_classes(
        make_documents(spark, [" ".join(words) for words in cluster + singletons])
    )
    assert rows(classes_df, "doc_id", "class_id") == [
        (n, n if n > copies else 0) for n in range(len(cluster + singletons))
    ]


def test_clusters_spanning_many_blocks_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 4 * near_dedup.MIN_TEXT_BYTES)
    base = random_words(1, 250)
    chain = [random_words(2, 150)]
    for seed in range(30):
        chain.append(edited(chain[-1], seed, 2))
    cluster = [edited(base, seed, 1 + seed % 5) for seed in range(80)]
    outliers = [edited(cluster[4 + 5 * seed], 100 + seed, 1) for seed in range(10)]
    distant = [edited(base, 200 + seed, 5 + seed % 3) for seed in range(24)]
    distant += [edited(distant[2 + 3 * seed], 300 + seed, 1) for seed in range(6)]
    unrelated = [random_words(seed, 8) for seed in range(3, 3000)]
    texts = [
        " ".join(words) for words in cluster + outliers + chain + distant + unrelated
    ]
    expected = brute_force_duplicate_classes(texts)
    assert rows(
        with_duplicate_classes(make_documents(spark, texts)), "doc_id", "class_id"
    ) == list(enumerate(expected))
    assert len(set(expected[:90])) == 1 and len(set(expected[90:121])) == 1
    assert 3 < len(set(expected[121:151])) < 20


def test_corpus_classes_match_brute_force_reference(spark, small):
    ids, texts = zip(*sorted((doc["doc_id"], doc["text"]) for doc in table(small)))
    expected = [
        (doc_id, ids[min_index])
        for doc_id, min_index in zip(ids, brute_force_duplicate_classes(texts))
    ]
    assert rows(duplicate_classes(spark, small), "doc_id", "class_id") == expected
