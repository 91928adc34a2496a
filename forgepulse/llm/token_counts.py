"""Count byte-level BPE tokens without encoding most of the text.

A byte-level BPE tokenizer splits text into pre-tokens with a regex and encodes each independently, so a text's token
count is the sum of their encoded lengths. Tasks look up each length in a broadcast table of frequent pre-tokens, then
in a per-worker cache, and fall back to the tokenizer on a miss. No shuffle is required.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit
from tokenizers import Tokenizer

from forgepulse.functions.columns import once
from forgepulse.llm.rows import restore_columns, stash_columns, whole_text
from forgepulse.llm.words import sizes_to_offsets, hash_strings, apply_text_udf
from forgepulse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The pre-tokenization regex used by byte-level tokenizers.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The lookup table uses 10 bytes per slot. The per-worker cache uses about 200 per entry and skips long pre-tokens.
TABLE_SLOTS = 1 << 19
CACHE_ENTRIES = 1 << 18
_MAX_CACHED_CHARS = 64

# Number of leading characters of each sampled document used to build the lookup table.
_EXCERPT_CHARS = 2000

# Matches characters added to Unicode so recently that libraries disagree on whether they are letters.
_UNKNOWN_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, sample_documents: int = 2000
) -> DataFrame:
    """Add ``n_tokens``: the length of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Each special token in the text counts as one token. ``tokenizer_file`` is read on the driver and must define
    a byte-level BPE tokenizer with no normalizer.

    The lookup table is built from excerpts of about ``sample_documents`` documents. Sampling affects only
    performance: token counts are always exact.
    """
    definition = _load_validated_tokenizer_json(tokenizer_file)
    fraction = min(sample_documents / max(docs.count(), 1), 1.0)
    sample = (
        docs.select(left(whole_text(), lit(_EXCERPT_CHARS)))
        .sample(fraction, seed=0)
        .take(2 * sample_documents)
    )
    lookup_table = _CachingEncoder(definition).frequent_lengths(
        [excerpt for (excerpt,) in sample]
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": lookup_table}
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache warm.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"])
        return state["encoder"].count(texts, *state["table"])

    return restore_columns(
        stash_columns(
            docs, n_tokens=once(apply_text_udf(count_batch, "bigint", whole_text()))
        ),
        docs,
        "n_tokens",
    )


def _load_validated_tokenizer_json(tokenizer_file: str) -> str:
    """Validate that token counts sum over pre-tokens, and return the tokenizer JSON without truncation or padding."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_boundary_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or has_boundary_flags
    )
    if not uses_byte_level_regex or alters_text or config["model"].get("dropout"):
        raise ValueError(f"{tokenizer_file} is no plain byte-level BPE tokenizer")
    return json.dumps(config | {"truncation": None, "padding": None})


class _CachingEncoder:
    """A tokenizer wrapper with an LRU cache of encoded pre-token lengths."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._pattern = regex.compile(PRE_TOKEN_PATTERN)
        self._cached_length = lru_cache(CACHE_ENTRIES)(self._length)

    def frequent_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Build a hash table (keys, lengths) of repeated pre-tokens, keeping the most frequent on a slot collision."""
        counts = Counter(chain.from_iterable(map(self._pre_tokens, texts)))
        repeated = [pre_token for pre_token, count in counts.most_common() if count > 1]
        hashes = hash_strings(pa.array(repeated, pa.string()))
        slots, first_indices = np.unique(hashes % TABLE_SLOTS, return_index=True)
        # Initialize each slot with a key that maps to a different slot, so empty slots never match.
        keys = np.arange(1, TABLE_SLOTS + 1, dtype=np.uint64)
        lengths = np.zeros(TABLE_SLOTS, np.uint16)
        keys[slots], lengths[slots] = hashes[first_indices], [
            self._length(repeated[i]) for i in first_indices
        ]
        return keys, lengths

    def count(
        self, texts: pa.Array, table_keys: np.ndarray, table_lengths: np.ndarray
    ) -> pa.Array:
        """Count tokens per text. Texts that the regex might split differently from the tokenizer are encoded whole."""
        skip_split = pc.match_substring_regex(texts, _UNKNOWN_CHAR_PATTERN).to_pylist()
        split_texts = [
            [text] if skip else self._pre_tokens(text)
            for text, skip in zip(texts.to_pylist(), skip_split)
        ]
        pre_tokens = pa.array(
            split_texts, pa.list_(pa.large_string())
        ).values.dictionary_encode()

        hashes = hash_strings(pre_tokens.dictionary)
        lengths = table_lengths[hashes % TABLE_SLOTS].astype(np.int64)
        is_missing = table_keys[hashes % TABLE_SLOTS] != hashes
        lengths[is_missing] = [
            (
                self._cached_length(pre_token)
                if len(pre_token) <= _MAX_CACHED_CHARS
                else self._length(pre_token)
            )
            for pre_token in pre_tokens.dictionary.filter(is_missing).to_numpy(
                zero_copy_only=False
            )
        ]
        token_offsets = sizes_to_offsets(lengths[pre_tokens.indices.to_numpy()])
        return pa.array(
            np.diff(token_offsets[sizes_to_offsets([*map(len, split_texts)])])
        )

    def _pre_tokens(self, text: str) -> list[str]:
        """Split a text into pre-tokens and special tokens. Order is not preserved."""
        parts = self._special.split(text)
        return list(chain(parts[1::2], *map(self._pattern.findall, parts[::2])))

    @cached_property
    def _special(self) -> regex.Pattern:
        tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return regex.compile(
            f"({'|'.join(map(regex.escape, sorted(tokens, key=len, reverse=True))) or '(?!)'})"
        )

    def _length(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))
