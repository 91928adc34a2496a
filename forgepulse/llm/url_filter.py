"""Classify URLs against large rule lists using built-in Spark functions.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by one token that
every matching URL must contain, choosing the least frequent among the URLs. Joining on a URL's tokens then yields
a few candidate rules, and only their regular expressions are evaluated.

A rules DataFrame has the columns ``rule``, ``verdict``, ``is_site``, ``regex`` and ``tokens``. Create one with
:func:`build_site_rules` or :func:`build_pattern_rules`, and combine several with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    desc,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    when,
)

from forgepulse.functions.columns import ColumnOrName
from forgepulse.functions.strings import ascii_lower
from forgepulse.llm.rows import restore_columns, stash_columns
from forgepulse.operators.joins import semi_join, lookup
from forgepulse.operators.ranking import first_per_key
from forgepulse.session import stage

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# A token is a maximal alphanumeric run. In a rule, a run at an unanchored end or next to a wildcard is skipped
# because it may be part of a longer token in the URL.
_TOKEN_PATTERN = "[a-z0-9]+"
_DELIMITED_TOKEN_PATTERN = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"

# Sentinel join key for rules without tokens. It is added to every URL's tokens.
_NO_TOKEN = ""

_START_OF_DOMAIN = r"\A(?:[^/?]*\.)?"
_END_OF_HOST = "(?![^/?])"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from a DataFrame of ``host``, ``path`` and ``verdict``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Only the path is
    case-sensitive. A null path matches every path. Rows without a host or verdict are dropped.
    """
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    return sites.filter("host <> '' AND verdict IS NOT NULL").select(
        concat(host, path).alias("rule"),
        "verdict",
        lit(True).alias("is_site"),
        concat(
            lit(_START_OF_DOMAIN),
            _escape_regex(host),
            lit(_END_OF_HOST),
            _escape_regex(path),
        ).alias("regex"),
        _extract_tokens(
            concat(lit("."), host, lit("/"), path), _DELIMITED_TOKEN_PATTERN
        ).alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from a DataFrame of ``pattern`` (in Adblock-style filter syntax) and ``verdict``.

    A pattern matches anywhere in the host, path and query, ignoring ASCII case. ``*`` is a wildcard, ``^``
    matches the start, the end or any character other than an ASCII letter or digit, and a leading ``||`` anchors
    to the start of the host or one of its labels. Rows without a pattern or verdict are dropped.
    """
    regex = _escape_regex(regexp_replace("pattern", r"\A\|\|", ""))
    for metachar, replacement in {r"\*": ".*", r"\^": _SEPARATOR}.items():
        regex = replace(regex, lit(metachar), lit(replacement))
    anchor = when(col("pattern").startswith("||"), _START_OF_DOMAIN).otherwise("")
    return patterns.filter("pattern <> '' AND verdict IS NOT NULL").select(
        col("pattern").alias("rule"),
        "verdict",
        lit(False).alias("is_site"),
        concat(lit("(?is)"), anchor, regex).alias("regex"),
        _extract_tokens("pattern", _DELIMITED_TOKEN_PATTERN).alias("tokens"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the ``rule``, ``is_site`` and ``verdict`` of its best match.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased. The path
    runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.

    When several rules match, site rules take precedence over patterns, then longer rules over shorter ones, then
    ``block`` over ``allow``. If no rule matches, the rule is null and the verdict is ``default``.
    """
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, i)
        for i in (1, 2, 3)
    )
    parsed = stash_columns(pages, host=ascii_lower(host), path=path, query=query)
    parsed = parsed.withColumn("address", concat("host", "path", "query"))
    tokens = array_append(_extract_tokens("address", _TOKEN_PATTERN), _NO_TOKEN)
    url_tokens = (
        parsed.select("address").distinct().withColumn("token", explode(tokens))
    )

    matches = lookup(
        url_tokens, index_rules(rules, url_tokens), "token", "inner"
    ).filter(rlike("address", "regex"))
    precedence = [desc("is_site"), length("rule").desc(), desc("verdict"), "rule"]
    best_matches = first_per_key(
        matches.select("address", "rule", "is_site", "verdict"), ["address"], precedence
    )
    classified = lookup(parsed, best_matches, "address").fillna({"verdict": default})
    return restore_columns(
        classified, pages, "host", "path", "rule", "is_site", "verdict"
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Assign each distinct rule a join key, ``token``: whichever of its tokens is least frequent in ``url_tokens``."""
    tokens = when(size("tokens") > 0, col("tokens")).otherwise(array(lit(_NO_TOKEN)))
    rule_tokens = rules.withColumn("token", explode(tokens)).drop("tokens")
    counts = semi_join(url_tokens, rule_tokens, "token").groupBy("token").count()
    rarest_first = [asc_nulls_first("count"), "token"]
    return stage(
        first_per_key(
            lookup(rule_tokens, counts, "token"),
            ["rule", "regex", "verdict"],
            rarest_first,
        ).drop("count")
    )


def _extract_tokens(text: ColumnOrName, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(ascii_lower(text), lit(pattern), 0))


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
