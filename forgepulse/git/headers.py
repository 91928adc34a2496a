"""Parse and repair the author and committer fields of raw commit headers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    substring_index,
    timestamp_add,
    when,
    zeroifnull,
)

from forgepulse.functions.columns import ColumnOrName
from forgepulse.functions.dates import timestamp_literal
from forgepulse.functions.strings import strip
from forgepulse.identity.addresses import (
    ROLES,
    aliases,
    get_canonical_addresses,
    with_canonical_address,
)
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.sources.store import Source, open_store

# Timestamp assigned to commits whose date cannot be parsed.
FALLBACK_TIMESTAMP = datetime(1970, 1, 1, 5, 0, 15)

# Patterns for a header date (capturing local time and UTC offset) and for a valid offset.
DATE_PATTERN = r"(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) (.+)"
VALID_OFFSET_PATTERN = r"^[+-](0\d|1[0-5])[0-5]\d\z"


def commit_headers(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one row per commit and role in ``git_log``, with the repaired identity and its canonical email."""
    store = open_store(spark, source)
    logs = store.read("git_log", scope).filter("log_text IS NOT NULL")
    headers = logs.select(
        "repo_id", "commit_hash", extract_log_header("log_text").alias("header")
    ).distinct()
    identities = (
        with_identities(headers, "header")
        .unpivot(["repo_id", "commit_hash"], list(ROLES), "role", "person")
        .select("repo_id", "commit_hash", "role", "person.*")
    )
    canonical_addresses = get_canonical_addresses(aliases(store.read("contributors")))
    return with_canonical_address(
        identities, canonical_addresses, "raw_email", "email"
    ).select(
        "repo_id",
        "commit_hash",
        "role",
        "name",
        "raw_email",
        "email",
        "local_day",
        "commit_time",
        "zone_repaired",
    )


def extract_log_header(log_text: ColumnOrName) -> Column:
    """Extract the lines of a raw commit that precede its patch, each prefixed with a newline."""
    return substring_index(concat(lit("\n"), log_text, lit("\n")), "\nEndPatch\n", 1)


def extract_header_field(header: ColumnOrName, label: str) -> Column:
    """Extract the value of the header line starting with ``label``, or an empty string if it is missing."""
    return regexp_extract(header, rf"\n{label}([^\n]*)", 1)


def with_identities(commits: DataFrame, header_col: str) -> DataFrame:
    """Add ``author`` and ``committer`` struct columns parsed from ``header_col``."""

    def parse_identity(role: str) -> Column:
        date = strip(extract_header_field(header_col, f"{role}_date:"))
        return struct(
            extract_header_field(header_col, f"{role}_name: ").alias("name"),
            extract_header_field(header_col, f"{role}_email: ").alias("address"),
            regexp_extract(date, DATE_PATTERN, 1)
            .try_cast("timestamp_ntz")
            .alias("local_time"),
            regexp_extract(date, DATE_PATTERN, 2).alias("offset"),
        )

    parsed_df = commits.withColumns({role: parse_identity(role) for role in ROLES})
    return parsed_df.withColumns({role: _repair_identity(col(role)) for role in ROLES})


def _repair_identity(identity: Column) -> Column:
    """Fix a swapped name and email, truncate the email at a second ``@``, and treat an invalid offset as UTC."""
    name, address, local_time, offset = (
        identity[field] for field in ("name", "address", "local_time", "offset")
    )
    is_swapped = name.contains("@") & ~address.contains("@")
    hhmm = when(offset.rlike(VALID_OFFSET_PATTERN), offset.try_cast("int"))
    offset_minutes = zeroifnull((hhmm / 100).cast("int") * 60 + hhmm % 100)
    utc_timestamp = timestamp_add("MINUTE", -offset_minutes, local_time)
    return struct(
        when(is_swapped, address).otherwise(name).alias("name"),
        substring_index(when(is_swapped, name).otherwise(address), "@", 2).alias(
            "raw_email"
        ),
        local_time.cast("date").alias("local_day"),
        coalesce(utc_timestamp, timestamp_literal(FALLBACK_TIMESTAMP)).alias(
            "commit_time"
        ),
        (local_time.isNotNull() & hhmm.isNull()).alias("zone_repaired"),
    )
