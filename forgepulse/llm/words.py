"""Vectorized tokenization and hashing for the Arrow batches of text that Spark passes to tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from forgepulse.functions.columns import ColumnOrName
from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate amount of text a task processes at a time, since intermediate arrays are many times the input size.
CHUNK_BYTES = 1 << 20

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# 2^64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The shifts and multipliers of the SplitMix64 finalizer.
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of about ``CHUNK_BYTES`` without splitting any individual text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time. The column must not contain nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    return arrow_udf(apply, return_type)(text)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts. Text i spans ``codes[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts by splitting on non-alphanumeric ASCII characters and lowercasing A-Z."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    normalized = b" ".join([b"", *raw_texts, b""]).translate(_NORMALIZATION_TABLE)
    is_space = np.frombuffer(normalized, np.uint8) == 32
    edges = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts, ends = edges[::2], edges[1::2]
    buffers = pa.py_buffer(sizes_to_offsets(ends - starts)), pa.py_buffer(
        normalized.translate(None, b" ")
    )
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in raw_texts])
    )
    return TokenizedTexts(bounds, words.indices.to_numpy(), words.dictionary)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    return pd.util.hash_array(
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def combine_hashes(columns: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Combine several columns of hashes into one hash per row. The result depends on column order."""
    combined = np.zeros_like(columns[0])
    for hashes in columns:
        combined += hashes
        combined *= _HASH_MULTIPLIER
    return combined ^ (combined >> np.uint64(32))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = values + _HASH_MULTIPLIER
    for shift, multiplier in _SPLITMIX_ROUNDS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash for each n-gram of ``size`` consecutive words."""
    ngram_count = max(len(hashes) - size + 1, 0)
    return combine_hashes(
        [hashes[offset : offset + ngram_count] for offset in range(size)]
    )


def lookup_sorted(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if it is missing. ``keys`` must be sorted ascending."""
    if not len(keys):
        return np.full(query_keys.shape, default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
