"""String expressions for ingestion and search."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    translate,
    unhex,
    when,
)

from forgepulse.functions.columns import ColumnOrName, to_column


def strip_nul_chars(text: ColumnOrName) -> Column:
    """Remove NUL characters, which many downstream systems cannot store."""
    return replace(text, lit("\0"))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert an empty string to null."""
    return when(to_column(text) != "", to_column(text))


def clean_fetched_text(text: ColumnOrName) -> Column:
    """Convert an empty string to null so it cannot overwrite a stored value on merge, then remove NUL characters."""
    return strip_nul_chars(null_if_empty(text))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(string.whitespace))


def packed_hash(text: ColumnOrName) -> Column:
    """Encode a string as binary without collisions, roughly halving its size if it is lowercase hexadecimal."""
    decoded = unhex(text)
    is_hexadecimal = lower(F.hex(decoded)) == to_column(text)
    raw_encoding = concat(lit(b"\1"), to_column(text).cast("binary"))
    return when(is_hexadecimal, concat(lit(b"\0"), decoded)).otherwise(raw_encoding)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_words(text: ColumnOrName) -> Column:
    """Tokenize a string into lowercase runs of ASCII letters. Null input yields an empty array."""
    letters = regexp_replace(coalesce(text, lit("")), "[^A-Za-z]+", " ")
    return array_remove(split(lower(letters), " "), "")
