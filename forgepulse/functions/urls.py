"""Column expressions for parsing platform URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    encode,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from forgepulse.functions.columns import ColumnOrName
from forgepulse.functions.strings import null_if_empty
from forgepulse.settings import HUB, HUB_HOST, LAB, LAB_HOST

# Repository URL pattern for each platform, capturing owner and name. Lab owners may be nested groups.
REPO_URL_PATTERNS = {
    HUB: rf"^https?://{re.escape(HUB_HOST)}/([\w-]+)/([\w.-]+)\z",
    LAB: rf"^https?://{re.escape(LAB_HOST)}/([\w/-]+)/([\w-]+)\z",
}
ORGANISATION_URL_PATTERN = rf"^https?://{re.escape(HUB_HOST)}/([\w-]+)/?\z"


def repo_address(url: ColumnOrName) -> Column:
    """Parse a repository URL into a struct of ``platform_id``, ``owner`` and ``name``, or null if it does not match.

    Accepts both HTTP and HTTPS, and ignores a trailing slash or ``.git`` suffix.
    """
    normalised_url = regexp_replace(url, r"(\.git)?/?\z", "")
    platform_matches = [
        when(
            normalised_url.rlike(pattern),
            struct(
                lit(platform).alias("platform_id"),
                regexp_extract(normalised_url, pattern, 1).alias("owner"),
                regexp_extract(normalised_url, pattern, 2).alias("name"),
            ),
        )
        for platform, pattern in REPO_URL_PATTERNS.items()
    ]
    return coalesce(*platform_matches)


def organisation(url: ColumnOrName) -> Column:
    """Extract the organisation name from its profile URL, or return null for any other URL."""
    return null_if_empty(regexp_extract(url, ORGANISATION_URL_PATTERN, 1))


def trailing_number(url: ColumnOrName) -> Column:
    """Parse the last path segment of a URL as an integer, or return null if it is not one."""
    return substring_index(url, "/", -1).try_cast("bigint")


def without_scheme(url: ColumnOrName) -> Column:
    """Strip everything up to and including the first ``//``, if present."""
    return regexp_replace(url, r"(?s)^.*?//", "")


def base64_line(text: ColumnOrName) -> Column:
    """Base64-encode a string's UTF-8 bytes, removing the line breaks that Spark inserts into long values."""
    return translate(base64(encode(text, "UTF-8")), "\r\n", "")
