from copy import deepcopy

import numpy as np
import pytest

from forgepulse.llm.byte_network import ByteCNN
from forgepulse.llm.language_id import fit_language_model, identify_languages
from forgepulse.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    is_holdout_doc,
    make_documents,
    table,
)
from tests.support import rows

SENTENCES = {
    "en": "the weather was nice and they walked through the old town with their children",
    "de": "das wetter war schön und sie gingen mit ihren kindern durch die alte stadt",
    "ru": "погода была хорошая и они гуляли с детьми по старому городу",
}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteCNN(classes=3, widths=(1, 3), filters=2, random=rng)
    windows = rng.integers(0, 4, (5, 8), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -network.log_probabilities(windows)[np.arange(5), labels].mean(
            dtype=float
        )

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        parameter[max_grad_index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[max_grad_index], rel=0.05
        )
        parameter[max_grad_index] -= 1e-3


@pytest.fixture(scope="module")
def examples(spark):
    labeled_rows = [(i, text, lang) for i, (lang, text) in enumerate(SENTENCES.items())]
    return documents(
        spark,
        [
            *labeled_rows,
            labeled_rows[0],
            (None, "no language", None),
            (9, None, "fr"),
            (10, "123", "es"),
        ],
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, epochs=5)


def test_trains_only_on_labeled_texts_with_letters(examples, model):
    assert model.languages == ["de", "en", "ru"]
    retrained_model = fit_language_model(examples.repartition(5), epochs=5)
    assert np.array_equal(retrained_model.network.output, model.network.output)


def test_prediction_uses_entire_text(spark, model):
    mostly_german = f"{SENTENCES['en']} " * 500 + f"{SENTENCES['de']} " * 2000
    texts = [mostly_german, SENTENCES["ru"].upper(), "they walked"]
    assert rows(
        identify_languages(make_documents(spark, texts), model), "doc_id", "lang_pred"
    ) == [
        (0, "de"),
        (1, "ru"),
        (2, "en"),
    ]


def reference_identify_language(model, text):
    data = f" {text.lower()} ".encode()
    network = model.network
    log_prob_sum = 0
    for start in range(0, len(data), 60):
        window, pooled = data[start : start + 64].ljust(64, b"\0"), []
        for kernel in network.kernels:
            ngrams = [
                window[offset : offset + len(kernel)]
                for offset in range(65 - len(kernel))
            ]
            pooled += np.max(
                [
                    sum(weights[byte] for weights, byte in zip(kernel, ngram))
                    for ngram in ngrams
                ],
                axis=0,
            ).tolist()
        exp_scores = np.exp(pooled @ network.output + network.bias)
        log_prob_sum += np.log(exp_scores / exp_scores.sum()) * min(
            len(data) - start, 60
        )
    exp_scores = np.exp(log_prob_sum / len(data))
    return model.languages[exp_scores.argmax()], pytest.approx(
        exp_scores.max() / exp_scores.sum(), rel=1e-4
    )


def test_predictions_match_reference_implementation(spark, model, tiny):
    texts = [
        "a",
        "Schön",
        "x" * 59,
        *SENTENCES.values(),
        *[doc["text"] for doc in table(tiny)[:25]],
    ]
    actual = rows(
        identify_languages(make_documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual == [
        (i, *reference_identify_language(model, text)) for i, text in enumerate(texts)
    ]


def test_ties_resolve_to_first_language(spark, model):
    tied_model = deepcopy(model)
    tied_model.network.output[:], tied_model.network.bias[:] = 0, [-1, 0, 0]
    assert rows(
        identify_languages(make_documents(spark, [SENTENCES["ru"]]), tied_model),
        "lang_pred",
    ) == [("en",)]


def test_training_covers_both_ends_of_long_text(spark):
    # Two synthetic languages, each with a single training text that switches alphabets halfway through.
    texts = {
        "one": "aba cab " * 2000 + "sus tut " * 2000,
        "two": "ded fed " * 2000 + "xyx zyz " * 2000,
    }
    model = fit_language_model(
        documents(spark, [(1, text, lang) for lang, text in texts.items()]), epochs=5
    )
    predictions = identify_languages(
        make_documents(spark, ["cab aba", "tut sus", "fed ded", "zyz xyx"]), model
    )
    expected = [(i, lang, True) for i, lang in enumerate(["one", "one", "two", "two"])]
    assert rows(predictions, "doc_id", "lang_pred", "score > 0.9") == expected


def test_texts_without_letters_are_undetermined(spark, model):
    for row in identify_languages(
        make_documents(spark, [*EDGE_CASE_TEXTS, "42"]), model
    ).collect():
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
            if has_letter
            else row[-2:] == ("und", 0)
        )


def test_accuracy_on_held_out_documents(spark, small):
    predictions = collect_by_id(predicted_languages(spark, small))
    assert all(row.held_out == is_holdout_doc(i) for i, row in predictions.items())
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in table(small)
        if is_holdout_doc(doc["doc_id"])
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
