"""Text fingerprinting by locally consistent parsing.

A text's bytes are split into short phrases, each phrase is hashed, and the hashes are parsed recursively until a
single root hash remains. Boundaries are chosen by deterministic coin tossing (Cole and Vishkin, 1986; Mehlhorn,
Sundar and Uhrig, 1997), which depends on a few neighbours and never on absolute position. Identical passages therefore
produce the same phrases at every level, apart from a few at their ends, regardless of the text or offset.

Parsing is partition-local and needs no shuffle. Texts are streamed in chunks, and each level buffers only a few
pending hashes between chunks, so working memory does not grow with text length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    equal_null,
    length,
    lit,
    sequence,
    size,
    substring,
    substring_index,
    unhex,
    when,
)

from forgepulse.functions.columns import ColumnOrName, to_column, let, once
from forgepulse.llm.rows import restore_columns, stash_columns, whole_text
from forgepulse.llm.words import sizes_to_offsets, iter_chunks, apply_text_udf, mix_bits
from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Each round shrinks the label alphabet: from 64 bits to 128 values, then to 14, 8 and 6.
_COIN_TOSSING_ROUNDS = 4

# Whether a hash starts a phrase depends on the next hash and this many preceding ones.
_CONTEXT_SIZE = _COIN_TOSSING_ROUNDS + 1

# Number of bytes parsed per chunk. Affects speed and memory use, but not results.
PIECE_BYTES = 1 << 17

_EMPTY_BIN = np.iinfo(np.uint64).max
_PHRASES_SCHEMA = "array<struct<name: bigint, start: bigint, end: bigint>>"


class _PhraseLevel(NamedTuple):
    """Consecutive phrases of concatenated texts: hashes (``names``), byte offsets, and start/end-of-text flags."""

    names: np.ndarray = np.empty(0, np.uint64)
    starts: np.ndarray = np.empty(0, np.int64)
    opens: np.ndarray = np.empty(0, bool)
    closes: np.ndarray = np.empty(0, bool)

    def only(self, selector: slice | np.ndarray) -> _PhraseLevel:
        return _PhraseLevel(*[values[selector] for values in self])

    def followed_by(self, *others: _PhraseLevel) -> _PhraseLevel:
        return _PhraseLevel(*map(np.concatenate, zip(self, *others)))

    def joined(
        self, start_indices: np.ndarray, lengths: np.ndarray, hashes: np.ndarray
    ) -> _PhraseLevel:
        return _PhraseLevel(
            hashes,
            self.starts[start_indices],
            self.opens[start_indices],
            self.closes[start_indices + lengths - 1],
        )


def with_fingerprints(
    docs_df: DataFrame,
    texts: Mapping[str, str] | None = None,
    bins: int = 64,
    lowest_level: int = 2,
) -> DataFrame:
    """Add a ``fingerprint`` column, or one per entry of ``texts``, which maps output names to input columns.

    A fingerprint is the root hash and a MinHash sketch for :func:`estimate_jaccard_similarity`, hex-encoded and
    separated by a colon. The sketch buckets the hashes of the root and all phrases from ``lowest_level`` up into
    ``bins``, keeping two bytes of each bin's minimum. A phrase at level n spans about 3^n bytes. Identical texts have
    identical fingerprints, and the fingerprint of a null or empty text is all zeros.
    """
    if min(bins, lowest_level) < 1:
        raise ValueError("a sketch needs a bin, and levels count from 1")
    texts = texts or {"fingerprint": "text"}

    def fingerprint(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        fingerprints = pa.concat_arrays(
            [
                _compute_fingerprints_batch(chunk, bins, lowest_level)
                for chunk in iter_chunks(encoded.dictionary)
            ]
        )
        row_major_indices = (
            encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(row_major_indices) + 1, len(columns)),
            fingerprints.take(row_major_indices),
        )

    fingerprinted_df = stash_columns(
        docs_df,
        _found=once(
            arrow_udf(fingerprint, "array<string>")(*map(whole_text, texts.values()))
        ),
    )
    return restore_columns(
        fingerprinted_df.withColumns(
            {name: col("_found")[i] for i, name in enumerate(texts)}
        ),
        docs_df,
        *texts,
    )


def estimate_jaccard_similarity(
    fingerprint: ColumnOrName, other: ColumnOrName
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases as the fraction of non-empty bins that match.

    Returns 1 for identical texts, including empty ones, and null if a fingerprint is null or the bin counts differ.
    """
    fingerprint, other = to_column(fingerprint), to_column(other)

    def compare_sketches(sketches: Column) -> Column:
        def get_bin_values(offset: Column) -> list[Column]:
            return [substring(sketches[side], offset, 2) for side in (0, 1)]

        bin_offsets = sequence(lit(1), length(sketches[0]), lit(2))
        non_empty_offsets = F.filter(
            bin_offsets, lambda offset: concat(*get_bin_values(offset)) != lit(bytes(4))
        )
        return let(
            non_empty_offsets,
            lambda offsets: size(
                F.filter(offsets, lambda offset: equal_null(*get_bin_values(offset)))
            )
            / size(offsets),
        )

    sketches = array(
        *[unhex(substring_index(side, ":", -1)) for side in (fingerprint, other)]
    )
    return when(fingerprint == other, 1.0).when(
        length(fingerprint) == length(other), let(sketches, compare_sketches)
    )


def with_phrases(docs_df: DataFrame, level: int) -> DataFrame:
    """Add the ``phrases`` at ``level``, each with its hash (``name``) and UTF-8 byte offsets (``start``, ``end``).

    Group by ``name`` to find passages shared between documents. A text whose root is below ``level`` has no phrases.
    """
    if level < 1:
        raise ValueError("levels count from 1")
    phrases = apply_text_udf(
        partial(_extract_phrases_batch, level=level), _PHRASES_SCHEMA, whole_text()
    )
    return restore_columns(
        stash_columns(docs_df, phrases=once(phrases)), docs_df, "phrases"
    )


def _compute_fingerprints_batch(
    texts: pa.Array, bins: int, lowest_level: int
) -> pa.Array:
    data, text_offsets = _to_byte_buffer(texts)
    root_hashes = np.zeros(len(texts), np.uint64)
    min_hashes = np.full((len(texts), bins), _EMPTY_BIN)
    for height, level in _parse_phrase_levels(data, text_offsets):
        is_root = level.opens & level.closes
        sketch_indices = np.flatnonzero(is_root | (height >= lowest_level))
        hashes = level.names[sketch_indices]
        text_indices = (
            np.searchsorted(text_offsets, level.starts[sketch_indices], "right") - 1
        )
        root_hashes[text_indices[is_root[sketch_indices]]] = level.names[is_root]
        np.minimum.at(
            min_hashes.ravel(),
            text_indices * bins + ((hashes >> 16) % bins).astype(np.int64),
            hashes,
        )
    # Zero is reserved for empty bins, so clamp truncated hashes to at least 1.
    sketches = np.where(
        min_hashes == _EMPTY_BIN, 0, np.maximum(min_hashes & 0xFFFF, 1)
    ).astype(">u2")
    fingerprints = [
        f"{root_hash:016x}:{sketch.tobytes().hex()}"
        for root_hash, sketch in zip(root_hashes.tolist(), sketches)
    ]
    return pa.array(fingerprints, pa.string())


def _extract_phrases_batch(texts: pa.Array, level: int) -> pa.Array:
    data, text_offsets = _to_byte_buffer(texts)
    phrases = _PhraseLevel().followed_by(
        *[
            chunk
            for height, chunk in _parse_phrase_levels(data, text_offsets)
            if height == level
        ]
    )
    text_indices = np.searchsorted(text_offsets, phrases.starts, "right") - 1
    ends = np.where(
        phrases.closes, text_offsets[text_indices + 1], np.roll(phrases.starts, -1)
    )
    fields = {
        "name": phrases.names.view(np.int64),
        "start": phrases.starts - text_offsets[text_indices],
        "end": ends - text_offsets[text_indices],
    }
    return pa.ListArray.from_arrays(
        np.searchsorted(phrases.starts, text_offsets),
        pa.record_batch(fields).to_struct_array(),
    )


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    byte_strings = texts.cast(pa.large_binary()).to_pylist()
    return np.frombuffer(b"".join(byte_strings), np.uint8), sizes_to_offsets(
        [*map(len, byte_strings)]
    )


def _parse_phrase_levels(
    data: np.ndarray, text_offsets: np.ndarray
) -> Iterator[tuple[int, _PhraseLevel]]:
    """Yield the level number and finalised phrases for each chunk, parsing each text until only its root remains."""
    byte_hashes = mix_bits(np.arange(256, dtype=np.uint64))
    builders = defaultdict(_PhraseBuilder)
    for start in range(0, len(data), PIECE_BYTES):
        end = min(start + PIECE_BYTES, len(data))
        is_text_boundary = np.zeros(end - start + 1, bool)
        is_text_boundary[
            text_offsets[slice(*np.searchsorted(text_offsets, [start, end + 1]))]
            - start
        ] = True
        level = _PhraseLevel(
            byte_hashes[data[start:end]],
            np.arange(start, end),
            is_text_boundary[:-1],
            is_text_boundary[1:],
        )
        for height in count(1):
            level = builders[height].feed(level)
            yield height, level
            if (is_root := level.opens & level.closes).all():
                break
            if is_root.any():
                level = level.only(~is_root)


class _PhraseBuilder:
    """Streaming parser that groups the hashes of one level into the phrases of the next."""

    def __init__(self) -> None:
        # The trailing run, which may continue in the next chunk, and its repeat count.
        self.run, self.repeats = _PhraseLevel(), 0
        # The hashes of the incomplete phrase, preceded by ``settled`` finalised hashes kept only as context.
        self.tail, self.settled = _PhraseLevel(), 0

    def feed(self, chunk: _PhraseLevel) -> _PhraseLevel:
        """Consume a chunk and return the finalised phrases, which later input cannot change."""
        runs = self._join_runs(self.run.followed_by(chunk))
        return (
            self._join_phrases(self.tail.followed_by(runs)) if len(runs.names) else runs
        )

    def _join_runs(self, level: _PhraseLevel) -> _PhraseLevel:
        """Collapse each run of equal hashes into one hash, since coin tossing requires adjacent values to differ."""
        boundaries = _find_phrase_boundaries(
            level, level.names != np.roll(level.names, 1), 0
        )
        start_indices = boundaries[:-1]
        lengths = np.diff(boundaries)
        run_hashes = level.names[start_indices] + lengths.view(np.uint64)
        run_hashes[:1] += np.uint64(self.repeats)
        self.repeats = max(len(level.names) - boundaries[-1] - 1, 0) + (
            0 if len(run_hashes) else self.repeats
        )
        self.run = level.only(slice(boundaries[-1], boundaries[-1] + 1))
        return level.joined(start_indices, lengths, run_hashes)

    def _join_phrases(self, level: _PhraseLevel) -> _PhraseLevel:
        """Split before each local maximum of the labels, unless that would create a single-element phrase."""
        labels = level.names
        text_starts = np.flatnonzero(level.opens)
        for _ in range(_COIN_TOSSING_ROUNDS):
            labels = _coin_tossing_round(labels, text_starts)
        is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
        is_local_max[-1] = False
        boundaries = _find_phrase_boundaries(
            level, is_local_max & ~np.roll(level.opens, 1) & ~level.closes, self.settled
        )
        start_indices = boundaries[:-1]
        lengths = np.diff(boundaries)
        positions = np.arange(boundaries[0], boundaries[-1]) - np.repeat(
            start_indices, lengths
        )
        positional_hashes = mix_bits(
            level.names[boundaries[0] : boundaries[-1]]
            + (positions.view(np.uint64) << 48)
        )
        self.settled = 0 if level.closes[-1] else min(boundaries[-1], _CONTEXT_SIZE)
        self.tail = level.only(slice(boundaries[-1] - self.settled, None))
        return level.joined(
            start_indices,
            lengths,
            np.add.reduceat(positional_hashes, start_indices - boundaries[0]),
        )


def _find_phrase_boundaries(
    level: _PhraseLevel, is_split: np.ndarray, start_index: int
) -> np.ndarray:
    """Return ``start_index`` and all later split points and text ends. Anything after the last one is incomplete."""
    is_boundary = np.append(is_split | level.opens, level.closes[-1])
    is_boundary[:start_index], is_boundary[start_index] = False, True
    return np.flatnonzero(is_boundary)


def _coin_tossing_round(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Map each label to twice the index of the lowest bit that differs from the previous label, plus that bit's value.

    Distinct adjacent labels remain distinct. The first label of a text is treated as differing in bit 0.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    diff_bits &= -diff_bits
    return 2 * np.bitwise_count(diff_bits - 1) + (labels & diff_bits != 0)
