"""Readers that convert plain files into rows for the raw input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    substring_index,
    try_validate_utf8,
    xxhash64,
)

from forgepulse.functions.dates import timestamp_literal, utc_time


def read_payload_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a file, directory or glob pattern into ``payloads`` rows of the given kind, one per file.

    ``repo_id`` comes from a ``repo_id=<n>`` directory in the path, ``subject`` is the file name without
    its extension, and ``fetched_at`` is the file's modification time.
    """
    return _read_whole_files(spark, path).select(
        _stable_id("path", "modificationTime").alias("payload_id"),
        lit(kind).alias("kind"),
        "repo_id",
        regexp_replace(substring_index("path", "/", -1), r"\.\w+\z", "").alias(
            "subject"
        ),
        utc_time("modificationTime").alias("fetched_at"),
        lit(200).alias("status"),
        col("text").alias("body"),
    )


def read_working_trees(
    spark: SparkSession, path: str, scanned_at: datetime
) -> DataFrame:
    """Read each file in the ``<path>/repo_id=<n>/`` checkouts into a ``repo_files`` row with its text content."""
    files_df = _read_whole_files(spark, path).filter("repo_id IS NOT NULL")
    return files_df.select(
        _stable_id("path", timestamp_literal(scanned_at)).alias("file_id"),
        "repo_id",
        timestamp_literal(scanned_at).alias("data_collection_date"),
        regexp_extract("path", r"/repo_id=\d+/(.*)", 1).alias("file_path"),
        col("text").alias("content"),
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file. ``text`` has the byte order mark stripped and is null for invalid UTF-8."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        "path",
        "modificationTime",
        regexp_extract("path", r"/repo_id=(\d+)/", 1)
        .try_cast("bigint")
        .alias("repo_id"),
        ltrim(try_validate_utf8(col("content").cast("string")), lit("\ufeff")).alias(
            "text"
        ),
    )


def _stable_id(*cols: str | Column) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 1)
