import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgepulse.llm.queries import toxicity_scores
from forgepulse.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    tokenize_lowercase,
    is_holdout_doc,
    make_documents,
    random_words,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def best_segments(scores, start, end):
    """Find maximal segments by brute force: take the shortest top-scoring one, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *best_segments(scores, start, a),
            (a, b, score),
            *best_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


@given(st.lists(st.sampled_from([-1, -1, -1, -1, 1, 2, 3, 7]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert find_maximal_segments(positive_scores, penalty=1) == best_segments(
        scores, 0, len(scores)
    )


def test_score_ties_prefer_shortest_segment_and_keep_disjoint_segments():
    assert find_maximal_segments([(0, 2), (3, 2), (9, 2)], penalty=1) == [
        (0, 1, 2),
        (3, 4, 2),
        (9, 10, 2),
    ]


class ReferenceModel:
    """Pure-Python reference for the lexicon, null distribution and evidence score, fitted on labelled texts."""

    def __init__(self, examples):
        self.counts = [Counter(), Counter()]
        self.toxic_texts = Counter()
        for text, label in examples:
            self.counts[label].update(self.times(text))
            self.toxic_texts.update(self.times(text).keys() if label else [])
        self.share = (self.counts[1].total() + 1) / (
            self.counts[0].total() + self.counts[1].total() + 2
        )
        clean_texts = [text for text, label in examples if not label]
        background_scores = [
            score
            for text in clean_texts
            for *_, score in self.segments(text, left_out=0)
        ]
        self.rate = (len(background_scores) + 1) / (
            sum(len(tokenize_lowercase(text)) for text in clean_texts) + 1
        )
        self.decay = (len(background_scores) + 1) / (
            sum(score - 2.5 for score in background_scores) + 1
        )

    def terms(self, text):
        return [
            [word, (4, word[:4]), (6, word[:6])] for word in tokenize_lowercase(text)
        ]

    def times(self, text):
        return {
            term: min(count, 2)
            for term, count in Counter(sum(self.terms(text), [])).items()
        }

    def log_odds(self, term, left_out, term_freq):
        counts = [
            self.counts[label][term] - term_freq * (label == left_out)
            for label in (0, 1)
        ]
        scaled = counts[0] / (1 - self.share), counts[1] / self.share
        weight = math.log((scaled[1] + 1) / (scaled[0] + 1))
        g_stat = 2 * sum(
            count * math.log(value / sum(counts))
            for count, value in zip(counts, scaled)
            if count
        )
        return (
            weight
            if self.toxic_texts[term] - (left_out == 1) >= 2
            and weight >= 2.5
            and g_stat >= 15.1
            else 0
        )

    def segments(self, text, left_out):
        tf = self.times(text)
        scores = [
            max(self.log_odds(term, left_out, tf[term]) for term in terms) or -0.03
            for terms in self.terms(text)
        ]
        return best_segments(scores, 0, len(scores))

    def evidence(self, text, left_out=None):
        log_trials = math.log(self.rate * len(tokenize_lowercase(text)))
        normalized_scores = [
            self.decay * (score - 2.5) - log_trials
            for *_, score in self.segments(text, left_out)
        ]
        if not (
            significant_scores := [
                score for score in normalized_scores if math.exp(-score) <= 0.1
            ]
        ):
            return 0
        total = sum(significant_scores)
        count = len(significant_scores)
        joint_score = total - math.log(
            total ** (count - 1) / math.factorial(count) / math.factorial(count - 1)
        )
        return math.log1p(max(joint_score, *significant_scores))


def test_scores_match_reference_and_shared_footer_drops_no_examples(spark):
    # Synthetic insults, a few of which also appear in clean texts. All texts share the same long footer.
    footer = " " + " ".join(random_words(9999, 60))
    toxic = [
        make_text_with_words(
            seed, {seed % 9: "Grumpkin", 15: f"snarlish{seed % 4}"}, 20
        )
        for seed in range(24)
    ]
    toxic += [
        make_text_with_words(seed, {3: "grumpkin"} if seed % 2 else {}, 20)
        for seed in range(24, 30)
    ]
    clean = [
        make_text_with_words(seed, {5: "grumpy"} if seed % 40 == 0 else {}, 20)
        for seed in range(100, 260)
    ]
    examples = [(text + footer, int(text in toxic)) for text in toxic + clean]
    labels_df = spark.createDataFrame(
        [(i, label) for i, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )
    fitted = fit_toxicity(
        make_documents(spark, [text for text, _ in examples]), labels_df
    )
    ref = ReferenceModel(examples)
    assert (fitted.chance.rate, fitted.chance.decay) == pytest.approx(
        (ref.rate, ref.decay), rel=1e-5
    )

    def sigmoid(evidence):
        return 1 / (1 + math.exp(-fitted.intercept - fitted.slope * evidence))

    # At the optimum, residuals against the smoothed labels sum to zero and are uncorrelated with the evidence.
    points = [
        (round(ref.evidence(text, label), 2), (1 / 162, 31 / 32)[label])
        for text, label in examples
    ]
    for power in (0, 1):
        assert sum(
            (sigmoid(x) - target) * x**power for x, target in points
        ) == pytest.approx(0, abs=1e-6)
    two_passages = (
        make_text_with_words(502, {0: "grumpkin", 1: "snarlish", 2: "grumpkin"}, 900)
        + " grumpkin snarls grumpkin"
    )
    unseen = [
        make_text_with_words(500, {}),
        make_text_with_words(501, {7: "grumpkins", 9: "snarl"}),
        "grumpy",
        two_passages,
    ]
    results = collect_by_id(score_toxicity(make_documents(spark, unseen), fitted))
    assert [results[i].score for i in range(4)] == pytest.approx(
        [sigmoid(ref.evidence(t)) for t in unseen], rel=1e-5
    )
    assert len(results[3].passages) == 2


def make_text_with_words(seed, replacements, count=80):
    words = random_words(seed, count, vocabulary=300)
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic insults. The last toxic text is heavily duplicated and is the only one with the harmless word "teapot".
    toxic = [
        make_text_with_words(seed, {10: "Grumpkin", 30: f"snarlish{seed}"})
        for seed in range(40)
    ]
    toxic += [
        make_text_with_words(40, {10: "grumpkin", 11: "teapot", 12: "grumpkin"})
    ] * 30
    texts = (
        toxic
        + [make_text_with_words(seed, {}) for seed in range(100, 400)]
        + EDGE_CASE_TEXTS
    )
    labels = [(i, int(i < len(toxic))) for i in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (80, None),
        (10**6, 1),
    ]
    return fit_toxicity(
        make_documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_detects_toxic_passages_at_any_position(spark, model):
    replacements = {
        position: "GRUMPKIN!" for position in (5, 8, 20, 99_990, 99_995, 99_999)
    }
    texts = [
        make_text_with_words(500, replacements, 100_000),
        make_text_with_words(501, {3: "snarlest", 9: "snarling"}),
        "teapot " * 5,
    ]
    results = collect_by_id(
        score_toxicity(make_documents(spark, texts + EDGE_CASE_TEXTS), model)
    )
    assert [passage[:2] for passage in results[0].passages] == [
        (5, 21),
        (99_990, 100_000),
    ]
    assert [passage[:2] for passage in results[1].passages] == [(3, 10)]
    assert min(results.pop(0).score, results.pop(1).score) > 0.7
    assert all(not row.passages and 0 < row.score < 0.05 for row in results.values())


def test_learns_recurring_stem_but_ignores_single_document_terms(spark):
    # Synthetic insults. Each variant is unique, and they share only a four-letter prefix.
    toxic = [
        make_text_with_words(seed, {10: f"zorg{seed}a", 30: f"zorg{seed}b"})
        for seed in range(3)
    ]
    toxic.append(make_text_with_words(3, dict.fromkeys(range(0, 80, 4), "teapot")))
    texts = toxic + [make_text_with_words(seed, {}) for seed in range(100, 140)]
    labels_df = spark.createDataFrame(
        [(i, int(i < len(toxic))) for i in range(len(texts))], LABELS_SCHEMA
    )
    unseen = [
        make_text_with_words(500, {3: "zorgling", 9: "zorgs", 12: "zorged"}),
        "teapot " * 20,
        "zorro " * 20,
    ]
    results = collect_by_id(
        score_toxicity(
            make_documents(spark, unseen),
            fit_toxicity(make_documents(spark, texts), labels_df),
        )
    )
    assert [[passage[:2] for passage in results[i].passages] for i in range(3)] == [
        [(3, 13)],
        [],
        [],
    ]
    assert results[0].score > 0.7 and results[1].score == results[2].score < 0.1


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_produce_empty_lexicon(spark, label):
    texts = [make_text_with_words(seed, {}, count=400) for seed in range(30)]
    labels_df = spark.createDataFrame(
        [(i, label) for i in range(len(texts))], LABELS_SCHEMA
    )
    assert not len(fit_toxicity(make_documents(spark, texts), labels_df).lexicon.terms)


def test_scores_are_constant_without_labels(spark):
    docs_df = make_documents(spark, ["some words", None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]


def test_accuracy_on_held_out_documents(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    results = collect_by_id(toxicity_scores(spark, source_dir))
    assert len(results) == len(table(source_dir))
    assert all(
        row.held_out == is_holdout_doc(i) and row.predicted == (row.score >= 0.7)
        for i, row in results.items()
    )
    held_out = [
        label
        for label in table(source_dir, "labels")
        if is_holdout_doc(label["doc_id"])
    ]
    clean, toxic = (
        [results[row["doc_id"]].predicted for row in held_out if row["toxic"] == label]
        for label in (0, 1)
    )
    assert sum(toxic) > 0.9 * len(toxic) and sum(clean) < 0.005 * len(clean)


def test_detects_most_toxic_documents_with_small_training_set(spark, small):
    results = collect_by_id(toxicity_scores(spark, small))
    held_out = [
        label for label in table(small, "labels") if is_holdout_doc(label["doc_id"])
    ]
    clean, toxic = (
        [results[row["doc_id"]].predicted for row in held_out if row["toxic"] == label]
        for label in (0, 1)
    )
    assert sum(toxic) > 0.8 * len(toxic) and not sum(clean)
