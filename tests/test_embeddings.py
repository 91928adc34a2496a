"""Tests for word embeddings and comment novelty detection. All injected comments are synthetic."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from forgepulse import Scope, Store
from forgepulse.functions.vectors import normalise_rows
from forgepulse.text import skip_gram
from forgepulse.text.embeddings import (
    Embeddings,
    read_comment_words,
    discussion_embeddings,
    embedding_novelty,
    with_mean_vectors,
)
from tests.support import THREE_PARTITIONS_CONF, at, append_source_rows, rows, settings

COOKING_WORDS = "simmer onions garlic butter saucepan whisk flour oven roast basil dough knead".split()
FIRST_SYNTHETIC_ID = 10**9


def make_synthetic_messages(texts, first_id=FIRST_SYNTHETIC_ID):
    common_fields = {
        "repo_id": 1,
        "msg_kind": "issue",
        "msg_timestamp": at("2024-01-01"),
    }
    return [
        {**common_fields, "msg_id": msg_id, "msg_text": text}
        for msg_id, text in enumerate(texts, first_id)
    ]


@pytest.fixture(scope="module")
def trained(spark, small, tmp_path_factory):
    """Train on the test comments plus a few about cooking, and return the store and the vocabulary rows."""
    source = tmp_path_factory.mktemp("source")
    rng = np.random.default_rng(0)
    append_source_rows(source, "messages", pq.read_table(f"{small}/messages.parquet"))
    append_source_rows(
        source,
        "messages",
        make_synthetic_messages(
            " ".join(rng.choice(COOKING_WORDS, 7)) for _ in range(6)
        ),
    )
    store = Store(spark, str(source))
    return store, rows(discussion_embeddings(spark, store))


def test_repeated_words_have_frequencies_and_vectors_reflecting_shared_context(trained):
    store, vocab = trained
    texts = [words for (words,) in rows(read_comment_words(store, Scope()), "words")]
    term_freq = Counter(w for doc in texts for w in doc)
    doc_freq = Counter(w for doc in texts for w in set(doc))
    assert [row[:3] for row in vocab] == sorted(
        (word, n, doc_freq[word]) for word, n in term_freq.items() if n > 1
    )
    vectors = np.array([row[3] for row in vocab])
    assert (
        vectors.shape[1] == 300
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )

    neighbours = defaultdict(set)
    for a, b in (pair for words in texts for pair in pairwise(words)):
        neighbours[a].add(b)
        neighbours[b].add(a)
    frequent = [index for index, row in enumerate(vocab) if row[1] >= 20]
    contexts = [neighbours[vocab[index][0]] for index in frequent]
    off_diag = ~np.eye(len(frequent), dtype=bool)
    jaccard = np.array([[len(a & b) / len(a | b) for b in contexts] for a in contexts])
    nearest = np.where(
        off_diag,
        normalise_rows(vectors[frequent]) @ normalise_rows(vectors[frequent]).T,
        -1,
    ).argmax(axis=1)
    assert (
        len(frequent) > 200
        and jaccard[np.arange(len(frequent)), nearest].mean()
        > 1.5 * jaccard[off_diag].mean()
    )


def test_off_topic_comments_have_high_reconstruction_error(trained):
    scores = trained[0].read("embedding_novelty").toPandas()
    is_injected = scores.msg_id >= FIRST_SYNTHETIC_ID
    assert is_injected.sum() == 6 and scores[is_injected].is_novel.all()
    assert scores[is_injected].reconstruction_error.min() > scores[
        ~is_injected
    ].reconstruction_error.quantile(0.97)


def test_saved_model_scores_new_comments(spark, trained):
    store, vocab = trained
    assert rows(Embeddings.saved(store).words.where("word <> ''")) == vocab
    before = dict(
        rows(store.read("embedding_novelty"), "msg_id", "reconstruction_error")
    )
    texts = [
        "Knead the dough, roast garlic and onions in butter",
        "Could you share the error for your config?",
        None,
    ]
    append_source_rows(
        store.source.path, "messages", make_synthetic_messages(texts, -3)
    )
    embedding_novelty(spark, store, Scope([1]))
    after = rows(
        store.read("embedding_novelty"), "msg_id", "reconstruction_error", "is_novel"
    )
    assert [is_novel for *_, is_novel in after[:3]] == [True, False, False]
    assert {
        msg_id: error for msg_id, error, _ in after[3:]
    } == before and store.superseded("models/embeddings") == []


def test_comment_vector_is_normalised_mean_with_rare_word_fallback(spark):
    words_df = spark.sql(
        "VALUES ('a', array(3F, 0F)), ('', array(0F, -9F)) AS t(word, vector)"
    )
    texts = ["a a a x x x x".split(), ["a"], ["y"], []]
    comments_df = spark.createDataFrame(
        [*enumerate(texts)], "msg_id int, words array<string>"
    )
    actual = [
        values
        for _, values in rows(
            with_mean_vectors(comments_df, words_df, 2), "msg_id", "values"
        )
    ]
    assert np.array(actual) == pytest.approx(
        np.array([[0.6, -0.8], [1, 0], [0, -1], [0, 0]]), abs=1e-3
    )
    assert rows(
        with_mean_vectors(comments_df, words_df.where("word = 'a'"), 2),
        "msg_id",
        "values",
    )[2] == (2, [0, 0])


def test_vectors_depend_on_context_and_seed_not_spelling_or_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(skip_gram, "BLOCK_WORDS", 4)
    texts = [f"the {pet} sleeps".split() for pet in ("cat", "dog")] + [
        "merge cats now".split(),
        ["alone"],
        [],
    ]
    corpus_df = spark.createDataFrame(
        [(words,) for words in texts * 2 + [["once"]]], "words array<string>"
    )

    def fit_vectors(df, seed=0):
        return dict(
            rows(
                skip_gram.SkipGram(size=16, own_contexts=6, passes=2, seed=seed).fit(
                    df
                ),
                "word",
                "vector",
            )
        )

    vectors = fit_vectors(corpus_df)
    cat, dog, cats = normalise_rows(
        np.array([vectors[word] for word in ("cat", "dog", "cats")])
    )
    assert (
        cat @ dog > 0.9 > cat @ cats and any(vectors["alone"]) and "once" not in vectors
    )
    with settings(spark, THREE_PARTITIONS_CONF):
        assert (
            fit_vectors(corpus_df.repartition(5))
            == vectors
            != fit_vectors(corpus_df, seed=1)
        )
