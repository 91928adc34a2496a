"""Tests for text processing and text models. Inline messages are synthetic."""

import re
import string
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import LocalLDAModel

from forgepulse import Store
from forgepulse.text import clusters, discourse, emoticons, novelty, sentiment, topics
from forgepulse.text.classifier import TokenClassifier
from forgepulse.text.cleaning import read_discussion_messages, normalize_messages
from forgepulse.text.one_vs_rest import load_one_vs_rest
from forgepulse.text.parts_of_speech import (
    TAGGER_PATH,
    part_of_speech_profile,
    train_tagger,
)
from forgepulse.text.terms import Corpus, repo_term_weights
from tests.support import (
    THREE_PARTITIONS_CONF,
    assert_same_rows,
    at,
    connect_duckdb,
    append_source_rows,
    rows,
    settings,
)


def comments(texts, repo_id=1, **overrides):
    common_fields = {
        "repo_id": repo_id,
        "issue_id": 1,
        "msg_kind": "issue",
        "msg_timestamp": at("2024-01-01"),
        **overrides,
    }
    return [
        {"msg_id": 1000 * repo_id + n, "msg_text": text, **common_fields}
        for n, text in enumerate(texts)
    ]


def reference_clean_text(text):
    text = re.sub(r"[\r\n(){}]", " ", text or "")
    for pattern in ("<strong>.*?</strong>", "<[^<>]*>", "`[^`]*`"):
        text = re.sub(pattern, "", text)
    text = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()
    text = " ".join(
        word
        for word in re.sub(r"\w*@\w*", " ", text).split(" ")
        if not word.startswith("http")
    )
    text = "".join(
        " " if char in ".-_/&" else "" if char in string.punctuation else char
        for char in text
    )
    text = re.sub(
        r"\d", "", " ".join(word for word in text.lower().split() if len(word) <= 30)
    )
    return " ".join(text.replace("lgtm", "look good").split())


def test_cleaning_matches_python_reference(spark, small, store_of):
    fragments = [
        *"<>`@ \t\r\n(.-'1Aé①ﬁ＠\u2028\xa0",
        "<strong>",
        "</strong>",
        "http",
        "HTTP",
        "lg",
        "tm",
        "x" * 15,
        "🎉",
    ]
    rng = np.random.default_rng(5)
    texts = [None, "", *("".join(rng.choice(fragments, 14)) for _ in range(3000))]
    texts += [
        text
        for (text,) in connect_duckdb(small)
        .sql("SELECT msg_text FROM messages")
        .fetchall()
    ]
    messages = comments(texts)
    cleaned_df = normalize_messages(spark, store_of(messages=messages))
    assert rows(cleaned_df, "msg_id", "clean_text") == [
        (m["msg_id"], reference_clean_text(m["msg_text"])) for m in messages
    ]
    assert cleaned_df.where("terms IS NULL").isEmpty()


def test_terms_are_stemmed_and_exclude_contractions_and_stop_words(spark, store_of):
    texts = [
        "We'll merge the fix, it isn't stopping",
        "Merging fixes stopped",
        "merged, fixed and stops",
        "well",
    ]
    actual = rows(
        normalize_messages(spark, store_of(messages=comments(texts))), "terms"
    )
    assert actual == [("merg fix stop",)] * 3 + [("well",)]


def test_emotion_counts_use_custom_lexicon(spark, store_of):
    store = store_of(messages=comments(["Meh, meh2 mehh yay", None]))
    counts_df = discourse.emotion_counts(
        spark, store, lexicon={"boredom": ["MEH"], "any": ["meh", "yay"]}
    )
    assert rows(counts_df, "boredom", "any") == [(0, 0), (2, 3)]


def test_parts_of_speech(spark, store_of):
    store = store_of(
        messages=comments(
            ["The parser quickly failed. We can't reproduce 2 errors in `x = y` @ann"]
        )
    )
    profile_df = part_of_speech_profile(spark, store)
    expected = Counter("DT NN RB VBD PRP MD RB VB CD NNS IN".split())
    assert_same_rows(
        profile_df, [(1, tag, count, count / 11) for tag, count in expected.items()]
    )


def test_tagger_learns_context_from_tagged_sentences(spark, store_of):
    def parse_tagged_sentence(text):
        return {
            "words": [
                dict(zip(["word", "tag"], word.split("/"))) for word in text.split()
            ]
        }

    training_texts = [
        *["The/DT fix/NN"] * 3,
        *["Please/UH fix/VB it"] * 2,
        "a/DT fix/JJ",
    ]
    sentences = [
        *map(parse_tagged_sentence, training_texts),
        {"words": None},
        {"words": [None]},
    ]
    store = store_of(
        tagged_sentences=sentences, messages=comments(["Please fix a fix"])
    )
    assert rows(part_of_speech_profile(spark, store), "tag", "words") == [
        ("DT", 1),
        ("NN", 1),
        ("UH", 1),
        ("VB", 1),
    ]


def test_tagger_beats_rule_baseline_on_holdout_sentences(spark, small):
    store = Store(spark, small)
    train_tagger(store)
    metrics = store.read("model_quality/parts_of_speech").first()
    assert metrics.withheld > 500 and metrics.accuracy > max(
        0.88, metrics.baseline + 0.1
    )


def test_custom_emoticons_score_the_same_as_their_meanings(spark, store_of):
    training_messages = comments(["good"] * 8, 2, sentiment_label=1) + comments(
        ["bad"] * 8, 3, sentiment_label=-1
    )
    emoticon_rows = [
        {"emoticon": "^_^", "meaning": "Good"},
        {"emoticon": "T_T", "meaning": "bad"},
        {"emoticon": "x"},
    ]
    store = store_of(
        messages=training_messages + comments(["so\n^_^", "T_T", "good", "bad"]),
        emoticons=emoticon_rows,
    )
    scores = [
        score
        for _, score in rows(
            sentiment.message_sentiment(spark, store), "msg_id", "score"
        )
    ]
    assert scores[:2] == scores[2:4] and scores[0] > 0 > scores[1]


@pytest.mark.parametrize("shared", [0, emoticons.MAX_SHARED_EMOTICONS])
def test_emoticons_load_from_tsv_and_are_replaced_at_any_lookup_size(
    spark, store_of, tmp_path, monkeypatch, shared
):
    monkeypatch.setattr(emoticons, "MAX_SHARED_EMOTICONS", shared)
    (tmp_path / "moods.tsv").write_bytes(
        '\ufeff"_"\tsad\t-1\r\n:o\twow\n:o\tamazed\n\n:|\n\tnone\n'.encode()
    )
    emoticons_df = emoticons.load_emoticons(
        spark, store_of(), str(tmp_path / "moods.tsv")
    )
    assert rows(emoticons_df) == [('"_"', "sad"), (":o", "amazed")]
    texts_df = spark.createDataFrame(
        [(':o "_"\n:o',), (':o "_"\n:o',), ("a:o",), ("",)], "text string"
    )
    assert rows(emoticons.replace_emoticons(texts_df, "text", emoticons_df)) == [
        ("",),
        ("a:o",),
        *[("amazed sad\namazed",)] * 2,
    ]


def test_topic_coherence_and_diversity(spark):
    vectors_df = spark.sql(
        "VALUES array(0, 1), array(0, 1, 2), array(2), array(3) AS t(indices)"
    )
    assert topics.compute_topic_quality(vectors_df, [[0, 1], [0, 2]]) == {
        "coherence": 0.5,
        "diversity": 0.75,
    }
    assert topics.compute_topic_quality(vectors_df, [[0, 3]]) == {
        "coherence": -1,
        "diversity": 1,
    }


def test_sentiment_beats_baseline_and_is_deterministic(spark, small):
    store = Store(spark, small)
    scores = rows(sentiment.message_sentiment(spark, store))
    metrics = store.read("model_quality/sentiment").first()
    assert metrics.withheld > 100 and metrics.accuracy > metrics.baseline + 0.25
    assert (
        metrics.accuracy > metrics.bayes_accuracy - 0.03
        and abs(metrics.confidence - metrics.accuracy) < 0.08
    )
    assert len(scores) == store.read("messages").count()
    assert all(
        1 / 3 <= confidence <= 1 and score == label * confidence
        for *_, label, confidence, score in scores
    )

    messages_df = store.read("messages").select("msg_id", "repo_id", "msg_text")
    assert (
        rows(
            sentiment.with_sentiment(
                messages_df, load_one_vs_rest(store, "sentiment")
            ).drop("msg_text")
        )
        == scores
    )
    with settings(spark, THREE_PARTITIONS_CONF):
        assert rows(sentiment.message_sentiment(spark, small)) == scores


def test_sentiment_accounts_for_negation_and_emoticons(spark, store_of):
    labels_by_text = {
        "good": 1,
        "not bad": 1,
        ":)": 1,
        "bad": -1,
        "not good": -1,
        ":(": -1,
        "done": 0,
    }
    training_messages = [
        m
        for n, text in enumerate(labels_by_text, 2)
        for m in comments([text] * 8, n, sentiment_label=labels_by_text[text])
    ]
    test_messages = comments(
        ["It isn’t good", "never bad", "not now, good", ";-D", ":cry:"]
    )
    scores_df = sentiment.message_sentiment(
        spark, store_of(messages=training_messages + test_messages)
    ).where("repo_id = 1")
    assert [label for _, label in rows(scores_df, "msg_id", "sentiment")] == [
        -1,
        1,
        1,
        1,
        -1,
    ]


def test_models_handle_missing_late_and_single_class_labels(spark, store_of):
    unlabelled_store = store_of(messages=comments(["a", None], sentiment_label=7))
    assert (
        rows(
            sentiment.message_sentiment(spark, unlabelled_store),
            "sentiment",
            "confidence",
        )
        == [(0, 1.0)] * 2
    )
    assert rows(
        discourse.discourse_acts(spark, unlabelled_store), "position", "discourse_act"
    ) == [(1, None), (2, None)]
    append_source_rows(
        unlabelled_store.source.path,
        "messages",
        comments(["a"], 2, sentiment_label=1, discourse_label="question"),
    )
    assert sentiment.load_or_train_sentiment(unlabelled_store).labels.tolist() == ["1"]
    assert (
        rows(
            discourse.discourse_acts(spark, unlabelled_store, retrain=False),
            "discourse_act",
        )
        == [("question",)] * 3
    )
    single_class_store = store_of(messages=comments(["a"], sentiment_label=-1))
    assert rows(sentiment.message_sentiment(spark, single_class_store), "score") == [
        (-1.0,)
    ]


def test_discourse_classifier_beats_baseline_on_holdout_threads(spark, small):
    store = Store(spark, small)
    acts_df = discourse.discourse_acts(spark, store)
    metrics = store.read("model_quality/discourse").first()
    assert metrics.withheld > 100 and metrics.accuracy > metrics.baseline + 0.35
    assert rows(acts_df, "msg_id", "position") == rows(
        discourse.discourse_features(spark, store), "msg_id", "position"
    )

    unlabelled_df = read_discussion_messages(store).selectExpr(
        "* EXCEPT (discourse_label)", "string(NULL) AS discourse_label"
    )
    features_df = discourse.build_act_features(unlabelled_df, store.read(TAGGER_PATH))
    predictions_df = TokenClassifier.load(store, "discourse").predict(features_df)
    assert rows(predictions_df, "msg_id", "position", "predicted") == rows(acts_df)


def test_act_features_include_emotions_pos_tags_and_adjacent_first_words(store_of):
    store = store_of(messages=comments(["Why?", "Because we hope", "Thanks"]))
    features_df = discourse.build_act_features(
        store.read("messages"), train_tagger(store)
    )
    tokens = set(features_df.where("position = 2").first().tokens)
    assert {
        "because",
        "previous opens why",
        "previous asks true",
        "next opens thanks",
        "next asks false",
    } <= tokens
    assert {
        "anticipation 1",
        "IN share 1",
        "PRP share 1",
        "VBP share 1",
    } <= tokens and "anger 0" not in tokens


def test_messages_with_rare_words_have_higher_reconstruction_error(spark, small):
    store = Store(spark, small)
    scores_df = novelty.message_novelty(spark, store)
    texts = dict(rows(normalize_messages(spark, store), "msg_id", "clean_text"))
    word_counts = Counter(word for text in texts.values() for word in text.split())
    errors_by_rarity = defaultdict(list)
    errors_by_text = defaultdict(set)
    for msg_id, _, length, error, threshold, is_novel in rows(scores_df):
        assert length == len(texts[msg_id]) and is_novel == (
            error > threshold and length > 10
        )
        errors_by_text[texts[msg_id]].add(error)
        if words := texts[msg_id].split():
            errors_by_rarity[
                np.mean([word_counts[word] < 20 for word in words]) > 0.3
            ].append(error)
    assert np.mean(errors_by_rarity[True]) > np.mean(errors_by_rarity[False]) + 0.1
    assert all(len(errors) == 1 for errors in errors_by_text.values())

    vectors_df = novelty.with_word_vectors(read_discussion_messages(store))
    rescored_df = novelty.with_errors(
        vectors_df, novelty.load_or_train_novelty(store, vectors_df.limit(0))
    )
    assert rows(rescored_df, "msg_id", "reconstruction_error") == rows(
        scores_df, "msg_id", "reconstruction_error"
    )
    with settings(spark, THREE_PARTITIONS_CONF):
        assert rows(novelty.message_novelty(spark, small)) == rows(scores_df)


def test_k_means_converges_and_coordinates_match_pca_projection(spark, small):
    store = Store(spark, small)
    cluster_rows = rows(clusters.cluster_repos(spark, store))
    weights = (
        repo_term_weights(spark, store)
        .toPandas()
        .pivot(index="repo_id", columns="term", values="weight")
    )
    points = weights.reindex([row[0] for row in cluster_rows]).fillna(0).to_numpy()
    training_mask, assignments, assigned_distances, *coordinates = map(
        np.array, list(zip(*cluster_rows))[2:]
    )

    centroids = np.array(
        [
            points[training_mask & (assignments == cluster)].mean(axis=0)
            for cluster in range(4)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == assignments).all() and np.allclose(
        distances.min(axis=1), assigned_distances, atol=1e-6
    )
    centred = points - points[training_mask].mean(axis=0)
    assert np.allclose(
        np.abs(np.linalg.svd(centred[training_mask])[2][:2] @ centred.T),
        np.abs(coordinates),
        atol=1e-6,
    )

    model = clusters.ClusterModel.load(store)
    assert (
        rows(
            model.assign(
                clusters.build_document_vectors(Corpus.of(store), model.vocabulary)
            )
        )
        == cluster_rows
    )
    with settings(spark, THREE_PARTITIONS_CONF):
        assert rows(clusters.cluster_repos(spark, small)) == cluster_rows


def test_distinct_document_count_limits_clusters_and_components(spark, store_of):
    texts = ["red apple", "red apple", "blue sky", "blue sky"]
    store = store_of(
        messages=[m for n, text in enumerate(texts) for m in comments([text], n)]
    )
    actual = rows(
        clusters.cluster_repos(spark, store),
        "cluster",
        "distance",
        "round(abs(x), 3)",
        "y",
    )
    assert actual == [(0, 0, 0.707, 0)] * 2 + [(1, 0, 0.707, 0)] * 2


def test_topic_model_separates_disjoint_vocabularies(spark, store_of):
    texts = ["kernel memory thread lock " * 20, "colour layout font button " * 20]
    store = store_of(
        messages=[m for n in range(12) for m in comments([texts[n % 2]], n)]
        + comments([None], 99)
    )
    topics_df = topics.repo_topics(spark, store, topics=2)
    assert rows(topics_df.where("repo_id = 99"), "probability") == [(0.5,), (0.5,)]
    dominant_topics = rows(
        topics_df.where("probability > 0.9"), "repo_id", "slice(top_words, 1, 4)"
    )
    assert [(n, set(words)) for n, words in dominant_topics] == [
        (n, set(texts[n % 2].split())) for n in range(12)
    ]


def test_topic_probabilities_sum_to_one_and_run_is_recorded(spark, small):
    store = Store(spark, small)
    topics_df = topics.repo_topics(spark, store)
    assert all(
        abs(total - 1) < 1e-6
        for _, total in rows(topics_df.groupBy("repo_id").sum("probability"))
    )
    assert rows(topics_df.select("topic_id", "top_words").distinct()) == rows(
        store.read("topic_words")
    )
    top_word_counts = rows(
        store.read("topic_words"), "topic_id", "size(array_distinct(top_words))"
    )
    assert top_word_counts == [(topic, 12) for topic in range(1, 9)]
    run = store.read("topic_model_runs").first()
    assert 8 * run.documents == topics_df.count() and run.perplexity > 1
    assert (
        LocalLDAModel.load(
            (store.published(topics.MODEL_PATH) / "lda").path
        ).vocabSize()
        == run.vocabulary_size
    )
    with settings(spark, THREE_PARTITIONS_CONF):
        assert rows(topics.repo_topics(spark, small)) == rows(topics_df)
