"""Shared operator helpers: preserving input columns, and column expressions for text and spans."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    zip_with,
)

from forgepulse.functions.columns import ColumnOrName, let

# Matches a word delimited by ASCII whitespace, the only kind of whitespace that Java's \s matches.
WORD_PATTERN = r"\S+"

# Zero-based, half-open [start, end) ranges of words or lines.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def stash_columns(rows: DataFrame, **working_cols: ColumnOrName) -> DataFrame:
    """Add ``working_cols`` and give the existing columns temporary names to avoid name collisions."""
    stashed_names = [f"_own_{position}" for position in range(len(rows.columns))]
    return rows.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def restore_columns(
    rows: DataFrame, original_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Undo :func:`stash_columns` and append ``added_cols``, replacing any original columns with the same name."""
    renames = {
        f"_own_{position}": name
        for position, name in enumerate(original_df.columns)
        if name.lower() not in added_cols
    }
    return rows.select(*renames, *added_cols).toDF(*renames.values(), *added_cols)


def filter_preserving_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter on ``input_cols`` with ``filter_fn``, returning only the original columns even if it reuses their names."""
    temp_names = [
        name if name.lower() in input_cols else f"_kept_{position}"
        for position, name in enumerate(rows.columns)
    ]
    return filter_fn(rows.toDF(*temp_names)).select(*temp_names).toDF(*rows.columns)


def whole_text(name: str = "text") -> Column:
    """Return the text column as a string, with null replaced by the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def digest(text: ColumnOrName) -> Column:
    """Return a 16-byte hash of the text for use as a join key. Eight bytes would collide across billions of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def span(start: Column, end: Column) -> Column:
    """Build one element of a ``SPANS_TYPE`` array."""
    return struct(start.alias("start"), end.alias("end"))


def merged(spans: ColumnOrName) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order. A null array is treated as empty."""

    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
        )
        return zip_with(merged_starts, merged_ends, span)

    def sort_and_merge(span_array: Column) -> Column:
        endpoints = array(
            sort_array(span_array["start"]), sort_array(span_array["end"])
        )
        return let(endpoints, lambda arrays: merge_sorted(arrays[0], arrays[1]))

    return let(coalesce(spans, array().cast(SPANS_TYPE)), sort_and_merge)


def total_span_length(spans: ColumnOrName) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
