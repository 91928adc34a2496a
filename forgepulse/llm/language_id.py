"""Language identification with a byte-level convolutional neural network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, ceil, col, lit, struct, when

from forgepulse.functions.columns import once
from forgepulse.llm.byte_network import ByteCNN
from forgepulse.llm.rows import restore_columns, stash_columns, whole_text
from forgepulse.llm.words import sizes_to_offsets, apply_text_udf, expand_ranges
from forgepulse.operators.joins import lookup
from forgepulse.operators.ranking import top_per_group
from forgepulse.session import register_pickle_by_value, stage

register_pickle_by_value(__name__)

UNDETERMINED_LANGUAGE = "und"

WINDOW_BYTES = 64

# Batch size chosen so that the network's activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 128

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier and the language label of each output class."""

    languages: list[str]
    network: ByteCNN

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict each text's ``lang`` and ``score`` from the mean log-probability over all its bytes."""
        windows, starts, sizes = _build_sliding_windows(texts)
        # Overlap the windows enough for the widest filter to see every byte n-gram.
        stride = WINDOW_BYTES - max(map(len, self.network.kernels)) + 1
        counts = -(-sizes // stride)
        offsets = stride * expand_ranges(np.zeros_like(counts), counts)
        window_indices = np.repeat(starts, counts) + offsets
        batches = np.split(
            window_indices,
            range(_WINDOWS_PER_BATCH, len(window_indices), _WINDOWS_PER_BATCH),
        )
        log_probs = np.vstack(
            [self.network.log_probabilities(windows[batch]) for batch in batches]
        )

        weights = np.minimum(np.repeat(sizes, counts) - offsets, stride)
        means = (
            np.add.reduceat(log_probs * weights[:, None], sizes_to_offsets(counts)[:-1])
            / sizes[:, None]
        )
        scores = np.exp(means.max(axis=1) - np.logaddexp.reduce(means, axis=1))
        predictions = pa.array(self.languages).take(means.argmax(axis=1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    max_examples: int = 100_000,
    widths: Sequence[int] = (2, 3, 5),
    filters: int = 16,
    epochs: int = 25,
    seed: int = 0,
) -> LanguageModel | None:
    """Train on documents with a non-null ``lang`` and at least one letter. Return None if there are none.

    The training set is a hash-based stratified sample of ``examples_per_language`` documents per language, reduced
    evenly if the total would exceed ``max_examples``. Executors sample ``epochs`` random windows from each example,
    oversampling languages with too few examples to balance the classes. The network has ``filters`` filters for
    each kernel width in ``widths``; increase ``filters`` when training on dozens of languages.
    """
    labeled = docs.select(
        col("lang").cast("string"), whole_text().alias("text"), col("doc_id")
    )
    labeled = labeled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    labeled = labeled.selectExpr(
        "lang",
        "text",
        f"shiftrightunsigned(xxhash64({seed:d}, doc_id, text), 1) AS turn",
    )
    sample = _stratified_sample(
        stage(labeled.select("lang", "turn").distinct()),
        examples_per_language,
        max_examples,
    )
    if not (n_languages := sample.select("lang").distinct().count()):
        return None

    windows_per_language = epochs * min(
        examples_per_language, max_examples // n_languages
    )
    window_counts = sample.groupBy("lang").agg(
        ceil(windows_per_language / F.count("*")).alias("windows")
    )
    examples = labeled.join(
        broadcast(sample.join(window_counts, "lang")), ["lang", "turn"]
    ).distinct()
    sampled_windows = arrow_udf(_sample_windows, "binary")("text", "turn", "windows")
    dataset = (
        examples.select("lang", "turn", sampled_windows.alias("windows"))
        .toArrow()
        .sort_by("lang")
        .sort_by("turn")
    )

    languages, labels = np.unique(dataset["lang"].to_numpy(), return_inverse=True)
    labels = np.repeat(
        labels, pc.binary_length(dataset["windows"]).to_numpy() // WINDOW_BYTES
    )
    windows = np.frombuffer(b"".join(dataset["windows"].to_pylist()), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    rng = np.random.default_rng(seed)
    network = ByteCNN(len(languages), widths, filters, rng)
    batches = np.array_split(
        rng.permutation(len(labels)), len(labels) // _WINDOWS_PER_BATCH + 1
    )
    network.train(((windows[batch], labels[batch]) for batch in batches), len(batches))
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add each text's predicted language ``lang_pred`` and its probability ``score``.

    Falls back to ``und`` with a score of 0 if the text has no letters or ``model`` is None. Ties go to the
    language that sorts first.
    """
    prediction = struct(
        lit(UNDETERMINED_LANGUAGE).alias("lang"), lit(0.0).alias("score")
    )
    if model:
        model_output = apply_text_udf(
            model.identify, "struct<lang: string, score: double>", whole_text()
        )
        prediction = when(whole_text().rlike(_LETTER_PATTERN), model_output).otherwise(
            prediction
        )
    rows = stash_columns(docs, found=once(prediction)).selectExpr(
        "*", "found.lang AS lang_pred", "found.score"
    )
    return restore_columns(rows, docs, "lang_pred", "score")


def _build_sliding_windows(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding-window view over the texts' bytes, along with each text's start offset and length.

    Each text is lowercased and padded with a space on both sides. Windows that run past its end are zero-padded.
    """
    encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    buffer = b"".join(b" %b %b" % (text, bytes(WINDOW_BYTES)) for text in encoded)
    sizes = np.array([len(text) + 2 for text in encoded])
    windows = sliding_window_view(np.frombuffer(buffer, np.uint8), WINDOW_BYTES)
    return windows, sizes_to_offsets(sizes + WINDOW_BYTES)[:-1], sizes


def _stratified_sample(hashes: DataFrame, per_language: int, limit: int) -> DataFrame:
    """Select each language's smallest hashes (``turn``), round-robin across languages up to ``limit`` rows.

    Hashes are uniform over 63 bits, so a language's row count gives an upper bound on its smallest hashes, with a
    failure probability below 10^-20. Only rows under that bound are ranked, regardless of the language's size.
    """
    candidates = lookup(hashes, hashes.groupBy("lang").count(), "lang")
    candidates = candidates.filter(
        col("turn") / 2.0**63 * col("count") <= 2 * per_language + 100
    )
    ranked = top_per_group(candidates, ["lang"], ["turn"], per_language).orderBy(
        "position", "lang"
    )
    return stage(ranked.limit(limit).select("lang", "turn"))


def _sample_windows(texts: pa.Array, seeds: pa.Array, counts: pa.Array) -> pa.Array:
    """Sample and concatenate random windows of each text. Half are truncated so the network learns short texts."""
    windows, starts, sizes = _build_sliding_windows(texts)
    samples = []
    for start, size, seed, count in zip(
        starts, sizes, seeds.to_pylist(), counts.to_pylist()
    ):
        rng = np.random.default_rng(seed)
        lengths = np.minimum(rng.integers(4, 2 * WINDOW_BYTES, count), WINDOW_BYTES)
        offsets = rng.integers(np.maximum(size - lengths, 0) + 1)
        samples.append(
            (
                windows[start + offsets] * (np.arange(WINDOW_BYTES) < lengths[:, None])
            ).tobytes()
        )
    return pa.array(samples, pa.binary())
