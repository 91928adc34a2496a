"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "!!! ???",
    "ÉCOLE école İstanbul ǅ K ß",
    "a\u00a0b\u2028c\x85d\x00e \U0001f600 日本語のテキスト",
    "trailing line\n",
    "x" * 300_000,
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return documents(spark, list(enumerate(texts)))


def table(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def random_words(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    """Sample ``count`` words uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def spaced_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def is_holdout_doc(doc_id: int) -> bool:
    """Return whether the document is held out from model training."""
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def spark_hash(*values: str | int | np.int32) -> int:
    """Compute Spark's xxhash64 of strings, longs and ints."""
    state = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else np.asarray(value).tobytes()
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)
