"""Count the added, removed and whitespace lines of each file in a commit's patch."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline_outer,
    lit,
    regexp_count,
    struct,
    when,
)

from forgepulse.git.headers import extract_header_field, extract_log_header
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import register_pickle_by_value
from forgepulse.sources.store import Source, open_store

register_pickle_by_value(__name__)

# Filename prefix for deleted files, and placeholder filename for merge commits with no changes.
DELETED_PREFIX = "(Deleted) "
MERGE_COMMIT_PLACEHOLDER = "(Merge commit)"

# Lines up to this length, such as a single brace, are too common to be recognised as moved or re-indented.
SHORT_LINE_LENGTH = 8

_FILES_SCHEMA = "array<struct<file_no: int, filename: string, added: bigint, removed: bigint, whitespace: bigint>>"
_ARROW_COUNT_FIELDS = [
    (name, pa.int64()) for name in ("added", "removed", "whitespace")
]
_ARROW_FILES_TYPE = pa.list_(
    pa.struct(
        [("file_no", pa.int32()), ("filename", pa.string()), *_ARROW_COUNT_FIELDS]
    )
)


def commit_patch_stats(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one row per commit and changed file in ``git_log``, with the file's line counts.

    Patches are parsed map-side and deduplicated afterwards, so only the counts are shuffled, never the
    patch text.
    """
    logs = (
        open_store(spark, source).read("git_log", scope).filter("log_text IS NOT NULL")
    )
    return logs.select(
        "repo_id", "commit_hash", inline_outer(parse_changed_files("log_text"))
    ).distinct()


def parse_changed_files(log_text: str) -> Column:
    """Return an array of a commit's files with line counts, or one placeholder with ``file_no`` 0 if it has none."""
    is_merge = (
        regexp_count(
            extract_header_field(extract_log_header(log_text), "parents:"), lit(r"\S+")
        )
        == 2
    )
    placeholder = struct(
        lit(0), when(is_merge, MERGE_COMMIT_PLACEHOLDER).otherwise(""), *[lit(0)] * 3
    )
    return coalesce(
        arrow_udf(_count_patch_lines_batch, _FILES_SCHEMA)(log_text),
        array(placeholder).cast(_FILES_SCHEMA),
    )


def count_diff_lines(file_diff: str) -> tuple[str, int, int, int]:
    """Return the filename and the added, removed and whitespace line counts for a single file's diff.

    An added line counts as whitespace if it is blank, or if it matches a line in the most recent block of
    removals, ignoring indentation. In that case the matching removal is not counted either.
    """
    filename = ""
    added = 0
    removed = 0
    blank = 0
    moved = 0
    recent_removals: Counter[str] = Counter()
    previous_sign = "+"
    for line in file_diff.split("\n")[1:]:
        sign = line[:1]
        if sign == " ":
            continue
        if line.startswith(("--- a/", "+++ b/", "rename to ", "deleted file ")):
            filename = _update_filename(filename, line)
        elif sign == "-":
            if previous_sign == "+":
                recent_removals.clear()
            recent_removals[line[1:].strip()] += 1
            removed += 1
            previous_sign = sign
        elif sign == "+":
            text = line[1:].strip()
            if len(text) > SHORT_LINE_LENGTH and recent_removals.get(text):
                recent_removals[text] -= 1
                moved += 1
            blank += not text
            added += 1
            previous_sign = sign
    return filename, added - blank - moved, removed - moved, blank + moved


def _update_filename(filename: str, line: str) -> str:
    """Return the filename updated from the next diff header line."""
    if line.startswith("deleted file "):
        return DELETED_PREFIX
    if line.startswith("rename to "):
        return line.removeprefix("rename to ")
    if line.startswith("--- a/"):
        return (
            filename + line.removeprefix("--- a/")
            if filename == DELETED_PREFIX
            else filename
        )
    return (
        filename if filename.startswith(DELETED_PREFIX) else line.removeprefix("+++ b/")
    )


def _count_patch_lines_batch(texts: pa.Array) -> pa.Array:
    def parse_patch(text: str | None) -> list[tuple] | None:
        file_diffs = f"\n{text or ''}".split("\ndiff --git")[1:]
        return [
            (file_no, *count_diff_lines(file_diff))
            for file_no, file_diff in enumerate(file_diffs, 1)
        ] or None

    return pa.array([parse_patch(text.as_py()) for text in texts], _ARROW_FILES_TYPE)
