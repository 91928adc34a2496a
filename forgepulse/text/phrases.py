"""Word and n-gram extraction from a single Arrow batch of texts, for use inside a task.

Nearly all n-grams are rare, and building their strings dominates the cost of counting them. They are therefore
hashed into buckets first, and only those in the selected buckets are materialised as strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKET_BITS = 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWER_OR_SPACE = np.array(
    [byte | 32 if bytes([byte]).isalpha() else 32 for byte in range(256)], np.uint8
)


def tokenize_ascii_words(
    texts: pa.Array, min_length: int = 1
) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased runs of at least ``min_length`` ASCII letters, and the source row index of each."""
    validity, offsets, data = texts.buffers()
    normalised_data = pa.py_buffer(
        _LOWER_OR_SPACE[np.frombuffer(data or b"", np.uint8)]
    )
    normalised_texts = pa.Array.from_buffers(
        texts.type,
        len(texts),
        [validity, offsets, normalised_data],
        offset=texts.offset,
    )
    tokens = pc.ascii_split_whitespace(normalised_texts)
    is_word = pc.greater_equal(pc.binary_length(tokens.flatten()), min_length)
    return (
        tokens.flatten().filter(is_word).cast(pa.string()),
        tokens.value_parent_indices().filter(is_word).to_numpy(),
    )


def iter_ngram_buckets(
    words: pa.Array, row_indices: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start indices, hash buckets) for each n up to ``max_n``, excluding n-grams that span rows."""
    encoded = words.dictionary_encode()
    word_hashes = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices.to_numpy()
    ]
    ngram_hashes = np.zeros_like(word_hashes)
    for offset in range(max_n):
        last_word_hashes = word_hashes[offset:]
        ngram_hashes = (
            ngram_hashes[: len(last_word_hashes)] + last_word_hashes
        ) * _HASH_MULTIPLIER
        starts = np.flatnonzero(
            row_indices[: len(last_word_hashes)] == row_indices[offset:]
        )
        yield offset + 1, starts, (
            ngram_hashes[starts] >> np.uint64(64 - BUCKET_BITS)
        ).astype(np.intp)


def build_ngram_strings(words: pa.Array, starts: np.ndarray, n: int) -> pa.Array:
    """Build the space-separated n-gram of ``n`` words beginning at each index in ``starts``."""
    return pc.binary_join_element_wise(
        *[words.take(starts + offset) for offset in range(n)], " "
    )
