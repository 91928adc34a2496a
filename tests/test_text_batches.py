"""Tests that batched term counting and text scoring match reference implementations. All messages are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array_max

from forgepulse.text import discourse, terms
from forgepulse.text.classifier import TokenClassifier, with_token_hashes
from forgepulse.text.parts_of_speech import compute_tag_shares
from forgepulse.text.phrases import tokenize_ascii_words
from tests.support import assert_same_rows, rows


def comments(texts, num_repos=1):
    return [
        {
            "msg_id": n,
            "repo_id": n % num_repos,
            "issue_id": 1,
            "msg_kind": "issue",
            "msg_text": text,
        }
        for n, text in enumerate(texts)
    ]


def make_random_messages(count):
    words = [a + b for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [" ".join(rng.choices(words, weights, k=12)) for _ in range(count)]


def test_tokenizer_returns_row_indices_relative_to_batch_slice():
    words, row_indices = tokenize_ascii_words(
        pa.array(["gone", "It's  Naïve", None, "", "x_YZ9"])[1:], 2
    )
    assert [*zip(words.to_pylist(), row_indices)] == [
        ("it", 0),
        ("na", 0),
        ("ve", 0),
        ("yz", 3),
    ]


@pytest.mark.parametrize("first_buckets", [1, 400])
def test_vocabulary_is_exact_regardless_of_initial_bucket_count(
    spark, store_of, monkeypatch, first_buckets
):
    monkeypatch.setattr(terms, "VOCABULARY_SIZE", 30)
    monkeypatch.setattr(terms, "FIRST_BUCKETS", first_buckets)
    messages = comments(
        [*make_random_messages(300), None, "", "AA@bob_1 x AB.é ac"], 10
    )
    repo_term_counts = Counter()
    for message in messages:
        words = re.findall(
            "[a-z]{2,}", re.sub(r"@\w+", "", message["msg_text"] or "").lower()
        )
        ngrams = [
            words[start : start + n]
            for n in range(1, 5)
            for start in range(len(words) - n + 1)
        ]
        repo_term_counts.update(
            (message["repo_id"], " ".join(ngram)) for ngram in ngrams
        )
    doc_freq = Counter(term for _, term in repo_term_counts)
    term_freq = Counter(term for _, term in repo_term_counts.elements())
    vocabulary = sorted(
        (term for term in term_freq if doc_freq[term] <= 9),
        key=lambda term: (-term_freq[term], term),
    )[:30]
    actual = rows(
        terms.repo_term_weights(spark, store_of(messages=messages)),
        "repo_id",
        "term",
        "occurrences",
    )
    assert actual == sorted(
        (*repo_term, count)
        for repo_term, count in repo_term_counts.items()
        if repo_term[1] in vocabulary
    )


def test_rare_ngrams_are_not_materialized(store_of, monkeypatch):
    monkeypatch.setattr(terms, "VOCABULARY_SIZE", 30)
    monkeypatch.setattr(terms, "FIRST_BUCKETS", 240)
    captured_dfs = []
    original_counts = terms.Terms.counts

    def capture_counts(*args):
        captured_dfs.append(original_counts(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(terms.Terms, "counts", capture_counts)
    corpus = terms.Corpus.of(store_of(messages=comments(make_random_messages(300), 10)))
    assert corpus.vocabulary(corpus.terms()).count() == 30
    assert sum(df.select("term").distinct().count() for df in captured_dfs) < 400


def test_neighbour_features_span_chunks_and_pos_features_match_tag_shares(
    spark, store_of, monkeypatch
):
    monkeypatch.setattr(discourse, "STRETCH", 2)
    first_words = ["one", "two", "three", "four", "five"]
    messages_df = store_of(
        messages=comments([word + " is odd" * n for n, word in enumerate(first_words)])
    ).read("messages")
    tagger_df = spark.sql("VALUES ('odd', 'X-1') AS t(context, tag)")
    features_df = discourse.build_act_features(messages_df, tagger_df)
    tokens = rows(features_df, "msg_id", "explode(tokens)")
    expected_previous = [
        (n + 1, f"previous opens {word}") for n, word in enumerate(first_words[:-1])
    ]
    expected_next = [
        (n, f"next opens {word}") for n, word in enumerate(first_words[1:])
    ]
    assert [pair for pair in tokens if " opens " in pair[1]] == sorted(
        expected_previous + expected_next
    )
    expected_shares = rows(
        compute_tag_shares(messages_df, "msg_id", tagger_df),
        "msg_id",
        "tag || ' share ' || int(4 * share)",
    )
    assert [pair for pair in tokens if " share " in pair[1]] == expected_shares


def test_batch_predictions_match_ml_pipeline(spark):
    labelled_rows = [
        {"tokens": text.split(), "label": "abbccc"[n % 6], "weight": 1}
        for n, text in enumerate(make_random_messages(60))
    ]
    training_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [*labelled_rows, {"tokens": [], "label": "a", "weight": 1}]
        )
    )
    classifier = TokenClassifier.fit(training_df)
    confidence = array_max(vector_to_array("_probabilities"))
    expected_df = classifier.model.transform(with_token_hashes(training_df)).select(
        *training_df.columns, "predicted", confidence
    )
    assert_same_rows(classifier.predict(training_df), expected_df)
