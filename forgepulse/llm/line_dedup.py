"""Corpus-wide passage deduplication using sliding windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forgepulse.functions.columns import let
from forgepulse.functions.strings import strip
from forgepulse.llm.rows import (
    total_span_length,
    digest,
    merged,
    restore_columns,
    stash_columns,
    span,
    whole_text,
)
from forgepulse.operators.joins import lookup
from forgepulse.session import stage


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate line windows from each ``text``, keeping the first occurrence within and across documents.

    Lines are split on ``\\n``. A window is ``window`` consecutive non-blank lines. Blank lines inside it and leading
    or trailing whitespace are ignored when matching, but are removed with it. A text with fewer lines has no windows.
    Documents are ordered by id, nulls last, with ties broken by a hash of the text. Rows with the same id and text
    count as one document.

    Adds the original line count ``n_lines``, the ``removed`` line spans, and the removed line count ``n_removed``.
    A text with nothing to remove is returned unchanged, including null. One with every line removed becomes empty.
    """
    # The document's sort key. Wrapping it in a struct also makes the join null-safe for null ids.
    doc_key = struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64(whole_text()).alias("version"),
    )
    windows = docs.select(
        doc_key.alias("owner"), inline(_hash_line_windows(whole_text(), window))
    )

    location = struct("owner", "start")
    first_seen = (
        windows.groupBy("digest")
        .agg(F.min(location).alias("first"), count("*").alias("count"))
        .filter("count > 1")
    )
    duplicates = lookup(
        windows, stage(first_seen.drop("count")), "digest", "inner"
    ).filter(location != col("first"))
    removed_spans = duplicates.groupBy("owner").agg(
        collect_set(span(col("start"), col("end"))).alias("removed")
    )

    rows = lookup(
        stash_columns(docs, owner=doc_key, text="text"), removed_spans, "owner"
    )
    rows = rows.withColumns(
        {"removed": merged("removed"), "lines": split(whole_text(), "\n")}
    )
    rows = rows.withColumns(
        {
            "text": when(
                F.size("removed") > 0, _remove_line_spans(col("lines"), col("removed"))
            ).otherwise(col("text")),
            "n_lines": when(whole_text() != "", F.size("lines"))
            .otherwise(0)
            .cast("long"),
            "n_removed": total_span_length("removed"),
        }
    )
    return restore_columns(rows, docs, "text", "n_lines", "removed", "n_removed")


def _hash_line_windows(text: Column, size: int) -> Column:
    """Return each window's ``digest`` and its line range, from ``start`` to ``end`` (exclusive)."""

    def hash_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, i: Column) -> Column:
            window_lines = [get(lines, i + offset) for offset in range(size)]
            content_hash = digest(
                concat_ws("\n", *[line["content"] for line in window_lines])
            )
            end = window_lines[-1]["number"] + 1
            return struct(
                content_hash.alias("digest"),
                first_line["number"].alias("start"),
                end.alias("end"),
            )

        return transform(
            F.slice(lines, 1, greatest(F.size(lines) - size + 1, lit(0))), hash_window
        )

    def index_line(line: Column, i: Column) -> Column:
        return struct(i.alias("number"), strip(line).alias("content"))

    return let(
        F.filter(
            transform(split(text, "\n"), index_line), lambda line: line["content"] != ""
        ),
        hash_windows,
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside ``spans``, which must already be merged."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.size(lines))
    retained_segments = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return concat_ws("\n", flatten(retained_segments))
