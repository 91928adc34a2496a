"""TF-IDF vectors over word shingles.

A shingle's weight is its count in the text times 1 + ln((1 + N) / (1 + df)), where df is its document frequency
among the corpus's N distinct texts. Boilerplate therefore contributes little to the similarity of two texts.

In a large cluster of near duplicates, the shared content is also frequent while the edits are rare, so plain TF-IDF
would make the duplicates less similar as the cluster grows. To compensate, shingles in a short edit are weighted like
the surrounding text. Longer unique passages keep their weight, so pages built from one template remain distinct.

Document frequencies are exact, and no single task holds all of them. Texts are batched into bundles and the hash
space is range-partitioned into stripes, both of bounded size. Each bundle emits one partial count per shingle, so even
a shingle present in every text causes no skew. Each stripe sums the partial counts and returns the totals above one to
the bundles. The numbers of bundles and stripes both grow with the corpus, so partial counts pass through as many
levels of intermediate aggregators (relays) as are needed to keep each sender's fan-out bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from forgepulse.llm.words import (
    sizes_to_offsets,
    iter_chunks,
    ngram_hashes,
    split_words,
    lookup_sorted,
)
from forgepulse.session import register_pickle_by_value, stage

register_pickle_by_value(__name__)

# Approximate text size of a bundle. A stripe holds about as many shingles as a bundle.
BUNDLE_BYTES = 8 << 20

# Approximate maximum number of stripes each sender writes to. One level of relays scales to corpora over 100 TB.
FAN_OUT = 4096

# Maximum number of consecutive rare words treated as an edit. Longer runs, about a sentence, count as unique content.
EDIT_WORDS = 10

_COUNTS_DDL = "bundle bigint, stripe bigint, shingles binary, counts binary"
_COUNTS_SCHEMA = pa.schema(
    {
        "bundle": pa.int64(),
        "stripe": pa.int64(),
        "shingles": pa.binary(),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class ShingleWeights:
    """TF-IDF weighting for shingles of ``size`` words in a corpus of ``n_texts`` distinct texts.

    Weights are relative to that of a shingle found in only one text.
    """

    size: int
    n_texts: int

    def vectors(self, texts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted distinct shingle hashes and their weights for each row of ``text`` and ``frequencies``."""
        return ((shingles, weights) for shingles, weights, _ in self._described(texts))

    def prefixes(self, texts: pa.Table, threshold: float) -> Iterator[np.ndarray]:
        """Yield each text's prefix-filter shingles. Texts whose similarity reaches ``threshold`` share at least one.

        With shingles in a global rarest-first order, the overlap of two texts lies in the suffix starting at their
        first common shingle, so that suffix must hold at least ``threshold`` of each text's weight. Shingles found in
        only one text are omitted.
        """
        for shingles, weights, frequencies in self._described(texts):
            by_freq_desc = frequencies.argsort(kind="stable")[::-1]
            prefix = by_freq_desc[
                weights[by_freq_desc].cumsum() >= threshold * weights.sum()
            ]
            yield shingles[prefix[frequencies[prefix] > 1]]

    def weigh(self, inverse: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Compute a text's distinct shingle weights from :func:`index_shingles` indices and document frequencies."""
        smoothed = self._with_edits_levelled(frequencies[inverse].astype(np.int64))
        idf = 1 - np.log((1 + smoothed) / 2) / (1 + np.log((1 + self.n_texts) / 2))
        return np.bincount(inverse, idf, len(frequencies))

    def _with_edits_levelled(self, frequencies: np.ndarray) -> np.ndarray:
        """Smooth frequencies given in text order, raising each edit-length dip to the lower of its two sides.

        Raised values are capped at the text's copy count, estimated as the frequency two thirds of its shingles reach.
        """
        if (
            not len(frequencies)
            or (n_copies := np.sort(frequencies)[len(frequencies) // 3]) == 1
        ):
            return frequencies
        window_size = EDIT_WORDS + self.size
        # Words at either end of the text appear in fewer shingles; the zero padding compensates for this.
        padding = np.repeat([n_copies, 0], [window_size - 1, self.size - 1])
        rolling_max = sliding_window_view(
            np.concatenate([padding, frequencies, padding[::-1]]), window_size
        ).max(axis=1)
        envelope = sliding_window_view(rolling_max, window_size).min(axis=1)[
            self.size - 1 :
        ][: len(frequencies)]
        return np.maximum(frequencies, np.minimum(envelope, n_copies))

    def _described(
        self, texts: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        indexed = index_shingles(texts["text"].combine_chunks(), self.size)
        for (shingles, inverse), packed in zip(
            indexed, texts["frequencies"].to_pylist(), strict=True
        ):
            frequencies = _unpack_counts(packed, len(shingles))
            yield shingles, self.weigh(inverse, frequencies), frequencies


def count_shingles(
    texts: pa.Array, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sorted distinct shingle hashes and their counts.

    Case and ASCII punctuation are ignored. A text with at least one but fewer than ``size`` words is a single shingle.
    """
    return (
        np.unique(shingles, return_counts=True)
        for shingles in _iter_shingle_hashes(texts, size)
    )


def index_shingles(
    texts: pa.Array, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's hashes as in :func:`count_shingles`, and the inverse indices that restore text order."""
    return (
        np.unique(shingles, return_inverse=True)
        for shingles in _iter_shingle_hashes(texts, size)
    )


def compute_weighted_signatures(
    texts: DataFrame,
    size: int,
    sign: Callable[[np.ndarray, np.ndarray], np.ndarray],
    threshold: float = 0.0,
) -> tuple[DataFrame, DataFrame, ShingleWeights]:
    """Compute document frequencies and a signature for each text. ``texts`` must be deduplicated on ``text``.

    Returns the texts with a ``node`` ID, their signatures, and the weights. A signature row replaces the text with
    its shingles' ``frequencies`` and the ``buckets`` that ``sign`` returns for its vector. ``buckets`` is empty if
    the text's unique shingles alone keep its similarity to every other text below ``threshold``.
    """
    texts = stage(_assign_bundles(texts))
    n_texts, n_bytes = texts.agg(count("*"), F.sum("bytes")).fillna(0).first()
    weights = ShingleWeights(size, n_texts)
    shared_counts = stage(
        _count_shared_shingles(texts, size, stripes=n_bytes // BUNDLE_BYTES + 1)
    )

    def compute_bundle_signatures(bundle: pa.Table, totals: pa.Table) -> pa.Table:
        freq_lookup = _sort_totals_by_shingle(totals)
        packed = []
        buckets = []
        for shingles, inverse in index_shingles(bundle["text"].combine_chunks(), size):
            doc_freqs = lookup_sorted(shingles, *freq_lookup, default=1)
            tfidf = weights.weigh(inverse, doc_freqs)
            packed.append(_pack_counts(doc_freqs))
            buckets.append(
                sign(shingles, tfidf)
                if tfidf @ (doc_freqs > 1) >= threshold * tfidf.sum()
                else []
            )
        result = bundle.drop_columns(["text", "bundle"]).append_column(
            "frequencies", pa.array(packed, pa.binary())
        )
        return result.append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))

    signature_cols = {
        "frequencies": lit(None).cast("binary"),
        "buckets": lit(None).cast("array<bigint>"),
    }
    schema = texts.drop("text", "bundle").withColumns(signature_cols).schema
    signatures = (
        texts.groupBy("bundle")
        .cogroup(shared_counts.groupBy("bundle"))
        .applyInArrow(compute_bundle_signatures, schema)
    )
    return texts.drop("bundle"), stage(signatures), weights


def _iter_shingle_hashes(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(texts):
        words = split_words(pc.utf8_lower(chunk))
        hashes = words.hashes()
        for start, end in pairwise(words.bounds):
            yield ngram_hashes(hashes[start:end], max(min(size, end - start), 1)).view(
                np.int64
            )


def _assign_bundles(texts: DataFrame) -> DataFrame:
    """Add ``node``, ``bytes`` and ``bundle`` columns. A bundle is a run of consecutive rows keyed by its first node."""

    def add_bundle_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bundle_indices = (
                sizes_to_offsets(batch["bytes"].to_numpy())[:-1] // BUNDLE_BYTES
            )
            yield batch.append_column(
                "bundle",
                batch["node"].take(np.searchsorted(bundle_indices, bundle_indices)),
            )

    texts = texts.withColumns(
        {"node": monotonically_increasing_id(), "bytes": octet_length("text")}
    )
    return texts.mapInArrow(
        add_bundle_ids, texts.withColumn("bundle", lit(None).cast("long")).schema
    )


def _count_shared_shingles(texts: DataFrame, size: int, stripes: int) -> DataFrame:
    """Return the ``shingles`` found in multiple texts and their corpus-wide ``counts``, per ``bundle`` and ``stripe``."""
    initial_stripes = min(FAN_OUT, stripes)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch["bundle"].unique().to_pylist():
                per_text = count_shingles(
                    batch["text"].filter(pc.equal(batch["bundle"], bundle)), size
                )
                shingles, counts = np.unique(
                    np.concatenate([hashes for hashes, _ in per_text]),
                    return_counts=True,
                )
                yield from _split_into_stripes(
                    bundle, shingles, counts, initial_stripes
                ).to_batches()

    return _totals(
        texts.select("bundle", "text").mapInArrow(emit_partial_counts, _COUNTS_DDL),
        initial_stripes,
        stripes,
    )


def _totals(reports: DataFrame, stripes: int, needed: int) -> DataFrame:
    """Replace the partial counts in ``reports`` with corpus-wide totals.

    The input is partitioned into ``stripes`` stripes, and ``needed`` stripes are required for each to fit in a task.
    Oversized stripes are salted across several relays. Each relay aggregates its share and emits it in finer stripes,
    acting as a bundle for the next level.
    """
    if stripes == needed:
        return reports.groupBy("stripe").applyInArrow(
            lambda stripe: _sum_partial_counts(stripe), _COUNTS_DDL
        )
    relays_per_stripe = -(-needed // stripes)
    next_stripes = min(stripes * FAN_OUT, needed)

    def aggregate_and_split(partials: pa.Table) -> pa.Table:
        shingles, counts, _ = _concat_counts_rows(partials)
        distinct, inverse = np.unique(shingles, return_inverse=True)
        return _split_into_stripes(
            partials["relay"][0].as_py(),
            distinct,
            np.bincount(inverse, counts).astype(np.int64),
            next_stripes,
        )

    def propagate_totals(partials: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, _, offsets = _concat_counts_rows(partials)
        return _with_corpus_totals(
            partials,
            shingles,
            lookup_sorted(shingles, *_sort_totals_by_shingle(totals), default=1),
            offsets,
        )

    relay_id = col("stripe") * relays_per_stripe + pmod(
        xxhash64("bundle"), lit(relays_per_stripe)
    )
    by_relay = stage(reports.withColumn("relay", relay_id)).groupBy("relay")
    totals = stage(
        _totals(
            by_relay.applyInArrow(aggregate_and_split, _COUNTS_DDL),
            next_stripes,
            needed,
        )
    )
    return by_relay.cogroup(totals.groupBy("bundle")).applyInArrow(
        propagate_totals, _COUNTS_DDL
    )


def _split_into_stripes(
    bundle: int, shingles: np.ndarray, counts: np.ndarray, stripes: int
) -> pa.Table:
    """Range-partition sorted shingles and their counts into one row per non-empty stripe."""
    stripe_ids = ((shingles >> 32) + (1 << 31)) * stripes >> 32
    slices = pairwise(
        [*np.flatnonzero(np.diff(stripe_ids, prepend=-1)), len(stripe_ids)]
    )
    return pa.Table.from_pylist(
        [
            _encode_counts_row(bundle, stripe_ids[a], shingles[a:b], counts[a:b])
            for a, b in slices
        ],
        _COUNTS_SCHEMA,
    )


def _sum_partial_counts(reports: pa.Table) -> pa.Table:
    shingles, counts, offsets = _concat_counts_rows(reports)
    _, inverse = np.unique(shingles, return_inverse=True)
    return _with_corpus_totals(
        reports,
        shingles,
        np.bincount(inverse, counts).astype(np.int64)[inverse],
        offsets,
    )


def _with_corpus_totals(
    reports: pa.Table, shingles: np.ndarray, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Replace the partial counts in ``reports`` with ``totals``, dropping shingles found in only one text."""
    rows = []
    for bundle, stripe, (a, b) in zip(
        reports["bundle"].to_pylist(), reports["stripe"].to_pylist(), pairwise(offsets)
    ):
        if len(shared_indices := a + np.flatnonzero(totals[a:b] > 1)):
            rows.append(
                _encode_counts_row(
                    bundle, stripe, shingles[shared_indices], totals[shared_indices]
                )
            )
    return pa.Table.from_pylist(rows, _COUNTS_SCHEMA)


def _sort_totals_by_shingle(totals_table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingles, totals, _ = _concat_counts_rows(totals_table)
    order = shingles.argsort()
    return shingles[order], totals[order]


def _encode_counts_row(
    bundle: int, stripe: int, shingles: np.ndarray, counts: np.ndarray
) -> dict:
    return {
        "bundle": bundle,
        "stripe": stripe,
        "shingles": shingles.tobytes(),
        "counts": _pack_counts(counts),
    }


def _concat_counts_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode and concatenate the shingles and counts of all rows, and return them with the row offsets."""
    hash_buffers = rows["shingles"].to_pylist()
    sizes = [len(buffer) // 8 for buffer in hash_buffers]
    counts = np.concatenate(
        [
            np.empty(0, np.int64),
            *map(_unpack_counts, rows["counts"].to_pylist(), sizes),
        ],
        dtype=np.int64,
    )
    return (
        np.frombuffer(b"".join(hash_buffers), np.int64),
        counts,
        sizes_to_offsets(sizes),
    )


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts using the smallest dtype that fits them, usually one byte each."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes()


def _unpack_counts(packed: bytes, length: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // length if length else 1}")
