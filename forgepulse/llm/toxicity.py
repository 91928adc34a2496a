"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds of appearing in toxic text if those are significantly high, and gets a small
penalty otherwise. A linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). Long clean texts can score
high by chance, so each segment is tested against the extreme-value distribution of scores in clean text. A text's
significant segments are then combined using the sum statistic of Karlin and Altschul (1993).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from forgepulse.functions.columns import let, once, sums
from forgepulse.llm.rows import restore_columns, stash_columns, whole_text
from forgepulse.llm.words import (
    TokenizedTexts,
    iter_chunks,
    hash_strings,
    apply_text_udf,
    split_words,
    lookup_sorted,
)
from forgepulse.session import register_pickle_by_value, stage

register_pickle_by_value(__name__)

# Each word yields a term for itself and one per stem length, so rare forms share statistics with related words.
# Shorter stems would leak an insult's score to harmless words.
STEM_LENGTHS = (4, 6)

# Cap on term frequency per text. Insults repeat while incidental words do not, but no single text should dominate.
MAX_TERM_COUNT = 2

# Number of hash buckets for terms, which bounds the lexicon size.
NUM_TERM_BUCKETS = 1 << 24

# A term enters the lexicon if it occurs in several toxic texts, has odds of at least 12:1, and its likelihood-ratio
# statistic is significant at p < 0.0001, assuming independent occurrences.
MIN_TOXIC_TEXTS = 2
MIN_LOG_ODDS = 2.5
MIN_TEST_STATISTIC = 15.1

# Penalty for words outside the lexicon. It ends a passage after about 100 harmless words.
WORD_PENALTY = 0.03

# A passage is significant if a clean text of equal length is expected to have at most this many that score as high.
MAX_E_VALUE = 0.1

# Each leave-one-out case is the (label, term count) of the text held out of a term's counts.
_NO_HOLDOUT = (0, 0)
_LEAVE_ONE_OUT_CASES = [_NO_HOLDOUT, *product((0, 1), range(1, MAX_TERM_COUNT + 1))]

_SEGMENT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()}
)
_SCAN_RESULT_TYPE = "struct<n_words: bigint, segments: array<struct<start: int, end: int, log_odds: double>>>"


class Lexicon(NamedTuple):
    """Hashes of the toxic terms, in ascending order, and their log-odds."""

    terms: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class NullDistribution:
    """Null model: clean text has ``rate * exp(-decay * x)`` segments per word scoring at least ``MIN_LOG_ODDS + x``."""

    rate: float
    decay: float

    def significant(self, scan_result: Column) -> Column:
        """Return the significant segments, each with a ``surprise`` field holding its negative log E-value."""

        def add_surprise(segment: Column) -> Column:
            excess = self.decay * (segment["log_odds"] - MIN_LOG_ODDS)
            return segment.withField(
                "surprise", excess - log(self.rate * scan_result["n_words"])
            )

        return F.filter(
            transform(scan_result["segments"], add_surprise),
            lambda s: exp(-s["surprise"]) <= MAX_E_VALUE,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores, and the logistic calibration from evidence to probability."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 500_000, prior: float = 1.0
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0; other labels are ignored.

    At most ``max_labels`` labelled documents are used, sampled by id hash. A document with conflicting labels is
    treated as toxic. Term counts are capped at ``MAX_TERM_COUNT`` per text, and exact duplicates count once.
    ``prior`` is the pseudocount of the Dirichlet prior that a term is equally common in both classes. If either
    class has no examples, the lexicon is empty and all texts get the same score.
    """
    examples = _select_training_examples(docs, labels, max_labels)
    term_counts = examples.mapInArrow(
        _count_terms, "term bigint, toxic bigint, clean bigint, toxic_texts bigint"
    )
    term_counts = stage(
        term_counts.groupBy("term").agg(*sums("toxic", "clean", "toxic_texts"))
    )
    lexicons = _build_lexicons(term_counts, prior)

    # Scan each example with leave-one-out counts so that it scores like an unseen text.
    def scan_held_out(label: int) -> DataFrame:
        scan_result = _scan(
            docs, [lexicons[label, count] for count in range(1, MAX_TERM_COUNT + 1)]
        )
        return examples.filter(col("toxic") == label).select(
            "toxic", scan_result.alias("scanned")
        )

    scanned = stage(scan_held_out(0).unionByName(scan_held_out(1)))
    null_dist = _fit_null_distribution(scanned.filter("toxic = 0").select("scanned.*"))
    bins = scanned.groupBy(
        "toxic",
        F.round(_evidence(null_dist.significant(col("scanned"))), 2).alias("evidence"),
    )
    return ToxicityModel(
        lexicons[_NO_HOLDOUT],
        null_dist,
        *_fit_platt_scaling(sorted(bins.count().collect())),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's significant ``passages`` and its ``score``, the probability that it is toxic.

    Each passage has ``start`` and ``end`` word offsets, ``log_odds`` and ``surprise``. Texts without passages,
    including empty texts, get the lowest score. Ties between overlapping segments go to the shortest, while
    disjoint segments with equal scores are reported as separate passages.
    """
    df = stash_columns(docs, scanned=once(_scan(docs, [model.lexicon])))
    df = df.withColumn("passages", model.chance.significant(col("scanned")))
    df = df.withColumn(
        "score",
        1 / (1 + exp(-model.intercept - model.slope * _evidence(col("passages")))),
    )
    return restore_columns(df, docs, "passages", "score")


def find_maximal_segments(
    scores: Iterable[tuple[int, float]], penalty: float
) -> list[tuple[int, int, float]]:
    """Return the start, end and score of every maximal-scoring segment, in linear time.

    ``scores`` yields (position, positive score) pairs by ascending position; all other positions score ``-penalty``.
    """
    # Entries: (start, end, cumulative score before, cumulative score after, index of the last entry with a lower low).
    stack: list[tuple[int, int, float, float, int]] = []
    high, end = 0.0, 0
    for start, score in scores:
        low = high - penalty * (start - end)
        high, end = low + score, start + 1
        prev_idx = len(stack) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, lower_idx = stack[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[prev_idx:]
            prev_idx = lower_idx
        stack.append((start, end, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample and deduplicate labelled texts, so a heavily duplicated text cannot make all its words look toxic."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = broadcast(valid_labels.orderBy(xxhash64("doc_id")).limit(max_labels))
    return stage(
        docs.select("doc_id", whole_text().alias("text"))
        .join(sample, "doc_id")
        .drop("doc_id")
        .distinct()
    )


def _extract_terms(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and the hashed terms of each vocabulary word (row 0) and its stems (other rows)."""
    words = split_words(pc.utf8_lower(texts))
    stems = [
        ~hash_strings(pc.utf8_slice_codeunits(words.vocabulary, 0, size)) + size
        for size in STEM_LENGTHS
    ]
    return words, (
        np.stack([hash_strings(words.vocabulary), *stems]) % NUM_TERM_BUCKETS
    ).astype(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per chunk, each term's capped counts in toxic and clean texts and its toxic document frequency."""
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for texts in iter_chunks(batch["text"]):
            words, terms = _extract_terms(texts)
            pair_keys, counts = np.unique(
                words.owners() * NUM_TERM_BUCKETS + terms[:, words.codes],
                return_counts=True,
            )
            unique_terms, term_idx = np.unique(
                pair_keys % NUM_TERM_BUCKETS, return_inverse=True
            )
            counts = np.minimum(counts, MAX_TERM_COUNT)
            pair_labels = labels[pair_keys // NUM_TERM_BUCKETS]
            weights = {
                "toxic": counts * pair_labels,
                "clean": counts * (1 - pair_labels),
                "toxic_texts": pair_labels,
            }
            totals = {
                name: np.bincount(term_idx, values).astype(np.int64)
                for name, values in weights.items()
            }
            labels = labels[len(texts) :]
            yield pa.record_batch({"term": unique_terms, **totals})


def _build_lexicons(
    term_counts: DataFrame, prior: float
) -> dict[tuple[int, int], Lexicon]:
    """Build one lexicon for each case in ``_LEAVE_ONE_OUT_CASES``."""
    toxic_total, clean_total = (
        term_counts.agg(*sums("toxic", "clean")).fillna(0).first()
    )
    toxic_fraction = (toxic_total + 1) / (toxic_total + clean_total + 2)
    log_odds = [
        _log_odds(label, count, toxic_fraction, prior)
        for label, count in _LEAVE_ONE_OUT_CASES
    ]
    scored = term_counts.select(
        "term", once(array(*log_odds)).alias("log_odds")
    ).filter("array_max(log_odds) > 0")
    table = scored.toArrow().sort_by("term")
    terms = table["term"].to_numpy()
    matrix = (
        pc.list_flatten(table["log_odds"])
        .to_numpy()
        .reshape(-1, len(_LEAVE_ONE_OUT_CASES))
    )
    return {
        holdout: Lexicon(terms[scores > 0], scores[scores > 0])
        for holdout, scores in zip(_LEAVE_ONE_OUT_CASES, matrix.T)
    }


def _log_odds(
    holdout_label: int, holdout_count: int, toxic_fraction: float, prior: float
) -> Column:
    """Compute a term's log-odds with one text held out, or 0 if the term fails the lexicon thresholds."""
    n_toxic = greatest(col("toxic") - holdout_count * holdout_label, lit(0))
    n_clean = greatest(col("clean") - holdout_count * (1 - holdout_label), lit(0))
    # Correct for class imbalance by scaling each class's count to the size of the full training set.
    scaled_toxic = n_toxic / toxic_fraction
    scaled_clean = n_clean / (1 - toxic_fraction)
    total = n_toxic + n_clean
    log_odds = log((scaled_toxic + prior) / (scaled_clean + prior))
    statistic = 2 * (
        n_toxic * log(scaled_toxic / total)
        + zeroifnull(n_clean * log(scaled_clean / total))
    )
    is_candidate = (col("toxic_texts") - holdout_label >= MIN_TOXIC_TEXTS) & (
        log_odds >= MIN_LOG_ODDS
    )
    return when(
        when(is_candidate, statistic >= MIN_TEST_STATISTIC), log_odds
    ).otherwise(0.0)


def _score_words(
    words: TokenizedTexts,
    terms: np.ndarray,
    lexicons: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Return each word's maximum term log-odds. A term seen k times in its text uses the k-th lexicon, or the last."""
    log_odds = np.stack(
        [lookup_sorted(terms, *lexicon, default=0.0) for lexicon in lexicons]
    )
    positions = np.flatnonzero(log_odds.any(axis=(0, 1))[words.codes])
    codes = words.codes[positions]
    pair_keys = words.owners()[positions] * NUM_TERM_BUCKETS + terms[:, codes]
    _, pair_idx, counts = np.unique(pair_keys, return_inverse=True, return_counts=True)
    lexicon_idx = (
        np.minimum(counts, len(lexicons))[pair_idx].reshape(1, *pair_keys.shape) - 1
    )
    scores = np.zeros(len(words.codes))
    scores[positions] = np.take_along_axis(
        log_odds[:, :, codes], lexicon_idx, axis=0
    ).max(axis=(0, 1))
    return scores


def _scan(docs: DataFrame, lexicons: Sequence[Lexicon]) -> Column:
    """Return the word count and maximal segments of the ``text`` column, scored with :func:`_score_words`."""
    broadcast_lexicons = docs.sparkSession.sparkContext.broadcast(
        [*map(tuple, lexicons)]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        words, terms = _extract_terms(texts)
        scores = _score_words(words, terms, broadcast_lexicons.value)
        segments = []
        for start, end in pairwise(words.bounds):
            positions = np.flatnonzero(scores[start:end])
            segments.append(
                find_maximal_segments(
                    zip(positions.tolist(), scores[start + positions].tolist()),
                    WORD_PENALTY,
                )
            )
        columns = [np.diff(words.bounds), pa.array(segments, pa.list_(_SEGMENT_TYPE))]
        return pa.StructArray.from_arrays(columns, ["n_words", "segments"])

    return apply_text_udf(scan_batch, _SCAN_RESULT_TYPE, whole_text())


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Fit the exponential tail of segment scores. A pseudocount of one keeps the fit defined without segments."""
    excess = aggregate(
        "segments.log_odds", lit(0.0), lambda acc, score: acc + score - MIN_LOG_ODDS
    )
    totals = clean_scans.agg(
        F.sum("n_words"),
        F.sum(F.size("segments")),
        F.sum(excess.cast("decimal(20, 6)")),
    )
    n_words, n_segments, excess = (float(total or 0) for total in totals.first())
    return NullDistribution(
        rate=(n_segments + 1) / (n_words + 1), decay=(n_segments + 1) / (excess + 1)
    )


def _evidence(passages: Column) -> Column:
    """Return log1p of the joint surprise, where r passages of total surprise t have p = e^-t t^(r-1) / (r! (r-1)!)."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def joint_surprise(total: Column) -> Column:
        corrections = transform(
            passages, lambda _, i: when(i > 0, log(i / total * (i + 1))).otherwise(0.0)
        )
        return total + sum_array(corrections)

    return log1p(
        greatest(
            let(sum_array(passages["surprise"]), joint_surprise),
            array_max(passages["surprise"]),
        )
    )


def _fit_platt_scaling(bin_counts: list[tuple[int, float, int]]) -> tuple[float, float]:
    """Fit Platt scaling to (label, evidence, count) bins. Label smoothing keeps the coefficients finite."""
    labels, evidence, counts = np.array(bin_counts, float).reshape(-1, 3).T
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([np.ones_like(evidence), evidence])
    # The curvature of the logistic loss is at most 1/4, so this fixed step guarantees descent on every iteration.
    step = np.linalg.pinv((features * counts) @ features.T / 4)
    coefs = np.zeros(2)
    for _ in range(5000):
        coefs += step @ (
            features @ (counts * (targets - 1 / (1 + np.exp(-coefs @ features))))
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)
