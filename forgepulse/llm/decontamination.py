"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing selects the minimum k-gram hash in each window of words. Two texts that share a window select the same
k-gram from it, so joining on fingerprints finds every shared window. Each fingerprint stores its surrounding words,
and candidate matches are extended over them word by word, which makes the result exact.

Almost no corpus fingerprints occur in the benchmark. A size-capped Bloom filter drops non-matches before the
shuffle, so the join processes little more than the true matches, regardless of benchmark size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    shiftrightunsigned,
    sort_array,
    zip_with,
)

from forgepulse.llm.rows import (
    total_span_length,
    digest,
    merged,
    restore_columns,
    stash_columns,
    span,
    whole_text,
)
from forgepulse.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    ngram_hashes,
    apply_text_udf,
    expand_ranges,
    split_words,
)
from forgepulse.operators.joins import anti_join, lookup
from forgepulse.session import register_pickle_by_value, stage

register_pickle_by_value(__name__)

# The Bloom filter takes 128 kB to 32 MB. Saturation adds false positives but never false negatives.
MIN_BLOOM_FILTER_CELLS = 1 << 14
MAX_FILTER_CELLS = 1 << 22

# Each fingerprint sets three bits in one 64-bit cell. These shifts extract the bit and cell indices from its hash.
_BIT_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18

_FINGERPRINT_SCHEMA = "struct<window: int, hash: bigint, position: int, before: array<string>, onward: array<string>>"
_WINNOWED_SCHEMA = (
    f"struct<n_words: bigint, fingerprints: array<{_FINGERPRINT_SCHEMA}>>"
)


def mark_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Add ``n_words``, the ``spans`` and count (``n_hit``) of contaminated words, and the matching ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is any ``window``
    consecutive words of an item in ``benchmark_df`` (``item_id``, ``text``). A shorter item forms a single window,
    and an item without words has none. A document word is contaminated if it lies within an occurrence of a window.
    ``item_ids`` lists the distinct non-null ids of the matching items, in ascending order.

    ``gram`` is the number of words per fingerprint. It affects only performance, not the result.
    """
    winnowed_df, overlaps_df = _find_benchmark_overlaps(
        docs_df, benchmark_df, window, gram
    )
    contamination_df = (
        winnowed_df.select("digest", "n_words")
        .dropDuplicates(["digest"])
        .join(overlaps_df, "digest", "left")
    )
    contamination_df = contamination_df.withColumns(
        {
            "spans": merged("spans"),
            "item_ids": sort_array(coalesce("item_ids", array())),
        }
    )
    marked_df = lookup(
        stash_columns(docs_df, digest=digest(whole_text())),
        contamination_df.withColumn("n_hit", total_span_length("spans")),
        "digest",
    )
    return restore_columns(marked_df, docs_df, "n_words", "spans", "n_hit", "item_ids")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Return the documents with no benchmark overlap, as defined by :func:`mark_contamination`."""
    _, overlaps_df = _find_benchmark_overlaps(docs_df, benchmark_df, window, gram)
    clean_df = anti_join(
        stash_columns(docs_df, digest=digest(whole_text())),
        stage(overlaps_df.select("digest")),
        "digest",
    )
    return restore_columns(clean_df, docs_df)


def _find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for all documents, and ``spans`` and ``item_ids`` for contaminated ones, by ``digest``."""
    if min(window, gram) < 1:
        raise ValueError("a window and a fingerprint need at least one word")
    winnow_items = partial(_winnow_benchmark_items, window=window, gram=gram)
    items_df = benchmark_df.select(
        "item_id",
        apply_text_udf(winnow_items, _WINNOWED_SCHEMA, whole_text()).alias("winnowed"),
    )
    item_fingerprints_df = stage(
        items_df.select("item_id", inline("winnowed.fingerprints"))
    )
    counts_by_window = dict(item_fingerprints_df.groupBy("window").count().collect())
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints_df, sum(counts_by_window.values()))
    )

    def winnow_documents(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        return _winnow(
            words,
            sorted({window, *counts_by_window}),
            gram,
            lambda _, hashes, __: _might_contain(bloom_filter.value, hashes),
        )

    winnowed = apply_text_udf(winnow_documents, _WINNOWED_SCHEMA, whole_text())
    winnowed = stage(
        docs_df.select(
            digest(whole_text()).alias("digest"), winnowed.alias("w")
        ).select("digest", "w.*")
    )

    item_fingerprints_df = item_fingerprints_df.selectExpr(
        "item_id", "window", "hash", "before AS item_before", "onward AS item_onward"
    )
    candidates_df = lookup(
        winnowed.select("digest", inline("fingerprints")),
        item_fingerprints_df,
        ["hash", "window"],
        "inner",
    )
    start = col("position") - _count_matching_words("before")
    end = col("position") + _count_matching_words("onward")
    matches_df = candidates_df.withColumn("span", span(start, end)).filter(
        "span.end - span.start >= window"
    )
    overlap_aggs = collect_set("span").alias("spans"), collect_set("item_id").alias(
        "item_ids"
    )
    return winnowed, matches_df.groupBy("digest").agg(*overlap_aggs)


def _count_matching_words(side: str) -> Column:
    """Count the consecutive words that match between a document and an item on one side of a fingerprint."""
    word_matches = zip_with(
        side, f"item_{side}", lambda doc_word, item_word: doc_word.eqNullSafe(item_word)
    )
    return array_position(array_append(word_matches, False), False).cast("int") - 1


def _winnow_benchmark_items(texts: pa.Array, window: int, gram: int) -> pa.Array:
    """Winnow each benchmark item, capping the window size at the item's word count."""
    words = split_words(texts)
    item_window_sizes = np.minimum(np.diff(words.bounds), window)
    return _winnow(
        words,
        range(1, window + 1),
        gram,
        lambda window_size, _, text_indices: item_window_sizes[text_indices]
        == window_size,
    )


def _winnow(
    words: TokenizedTexts,
    window_sizes: Sequence[int],
    gram: int,
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> pa.Array:
    """Return each text's fingerprints per window size, filtered by ``predicate(window_size, hashes, text_indices)``."""
    word_hashes = words.hashes()
    text_indices = words.owners()
    selected_by_window = []
    for window_size in window_sizes:
        gram_hashes = ngram_hashes(word_hashes, min(gram, window_size))
        minima = _find_window_minima(gram_hashes, text_indices, window_size)
        minima = minima[
            predicate(window_size, gram_hashes[minima], text_indices[minima])
        ]
        selected_by_window.append(
            np.stack(
                [
                    minima,
                    np.full_like(minima, window_size),
                    gram_hashes[minima].view(np.int64),
                ]
            )
        )
    selected = np.concatenate(selected_by_window, axis=1)
    positions, window_size, hashes = selected[:, np.argsort(selected[0], kind="stable")]

    # Store every word that can share a window with the fingerprint: preceding words (nearest first), then the rest.
    text_starts = words.bounds[text_indices[positions]]
    text_ends = words.bounds[text_indices[positions] + 1]
    n_before = np.minimum(
        window_size - np.minimum(gram, window_size), positions - text_starts
    )
    n_onward = np.minimum(window_size, text_ends - positions)

    def build_word_lists(word_positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts),
            words.vocabulary.take(words.codes[word_positions]).cast("string"),
        )

    before = build_word_lists(-expand_ranges(1 - positions, n_before), n_before)
    onward = build_word_lists(expand_ranges(positions, n_onward), n_onward)
    columns = [
        window_size.astype(np.int32),
        hashes,
        (positions - text_starts).astype(np.int32),
        before,
        onward,
    ]
    fingerprints = pa.StructArray.from_arrays(
        columns, ["window", "hash", "position", "before", "onward"]
    )
    fingerprints_by_text = pa.ListArray.from_arrays(
        np.searchsorted(positions, words.bounds), fingerprints
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), fingerprints_by_text], ["n_words", "fingerprints"]
    )


def _find_window_minima(
    gram_hashes: np.ndarray, text_indices: np.ndarray, window: int
) -> np.ndarray:
    """Return the distinct positions of the leftmost minimum hash in each window that lies within a single text."""
    if len(text_indices) < window:
        return np.empty(0, np.int64)
    min_offsets = sliding_window_view(
        gram_hashes, window - (len(text_indices) - len(gram_hashes))
    ).argmin(axis=1)
    window_starts = np.flatnonzero(
        text_indices[: len(min_offsets)] == text_indices[window - 1 :]
    )
    positions = window_starts + min_offsets[window_starts]
    return positions[np.diff(positions, prepend=-1) > 0]


def _build_bloom_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    cells = np.zeros(
        min(max(4 * count, MIN_BLOOM_FILTER_CELLS), MAX_FILTER_CELLS), np.int64
    )
    cell_index = shiftrightunsigned("hash", _CELL_SHIFT) % len(cells)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    indices, values = (
        fingerprints.groupBy(cell_index).agg(bit_or(bitmask)).toArrow().columns
    )
    cells[indices.to_numpy()] = values.to_numpy()
    return cells.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = bloom_filter[(hashes >> _CELL_SHIFT) % len(bloom_filter)]
    return np.all(
        [(cells >> ((hashes >> shift) & 63)) & 1 for shift in _BIT_SHIFTS], axis=0
    )
