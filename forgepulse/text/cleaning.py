"""Text cleaning and normalisation for comments."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from forgepulse.functions.columns import once
from forgepulse.functions.stems import stem
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import register_pickle_by_value, ensure_parallelism
from forgepulse.sources.store import Source, Store, open_store

register_pickle_by_value(__name__)

STOP_WORDS = """
    a about after again all also am an and any are as at be because been before being both but by can could
    did do does doing down during each few for from had has have having he her here him his how i if in into
    is it its just me more most my no nor not now of off on once only or other our out over own same shall
    she should so some such than that the their them then there these they this those through to too under
    until up us very was we were what when where which while who why will with would you your
""".split()


class RewriteRule(NamedTuple):
    """A regex and its replacement. ``sign`` is a substring required for a match; texts without it skip the regex."""

    pattern: str
    replacement: str
    sign: str | None = None


# Strip line breaks, brackets, bold labels, tags and code spans. An unclosed bold label is preserved, and
# its match consumes the rest of the text so that the remainder is scanned only once.
_MARKUP_RULES = [
    RewriteRule(r"[\r\n(){}]", " "),
    RewriteRule(r"(?s)<strong>.*?</strong>|(<strong>.*)", "$1", sign="</strong>"),
    RewriteRule(r"<[^<>]*+>", "", sign="<"),
    RewriteRule(r"`[^`]*+`", "", sign="`"),
]

# Strip mentions, email addresses and words starting with "http".
_ADDRESS_RULES = [
    RewriteRule(r"(?:(?<!\w)\w++)?@\w*+", " ", sign="@"),
    RewriteRule(r"http(?<![^ ]http)[^ ]*+", "", sign="http"),
]

# Replace separators with spaces; remove other punctuation, words longer than 30 characters, and digits.
_WORD_RULES = [
    RewriteRule(r"[._/&\t-\r-]", " "),
    RewriteRule(r"\p{Punct}", ""),
    RewriteRule(r" [^ ]{31,}+", ""),
    RewriteRule(r"\d", ""),
    RewriteRule(r"lgtm", "look good", sign="lgtm"),
    RewriteRule(r"  +", " ", sign="  "),
]

_CONTRACTIONS = {
    "won't": "will not",
    "can't": "can not",
    "let's": "let us",
    "n't": " not",
    "'re": " are",
    "'ve": " have",
    "'ll": " will",
    "'d": " would",
    "'m": " am",
    "'s": " is",
}


def normalize_messages(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each message's ``clean_text``, stripped of markup, code, mentions, links, punctuation and digits.

    ``terms`` is the same text after contraction expansion, stop word removal and Porter2 stemming.
    """
    messages = (
        open_store(spark, source).read("messages", scope).select("msg_id", "msg_text")
    )
    cleaned = with_clean_text(ensure_parallelism(messages)).withColumn(
        "terms", expr('if(contains(prose, "\'"), prose, NULL)')
    )
    contraction_rules = [
        RewriteRule(rf"{contraction}\b", expansion)
        for contraction, expansion in _CONTRACTIONS.items()
    ]
    expanded = _normalize_words(
        apply_rewrite_rules(cleaned, "terms", contraction_rules), "terms"
    )
    content_words = F.filter(
        split(coalesce("terms", "clean_text"), " "), lambda word: ~word.isin(STOP_WORDS)
    )
    return expanded.select(
        "msg_id",
        "clean_text",
        array_join(transform(content_words, stem), " ").alias("terms"),
    )


def read_discussion_messages(store: Store, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Read issue and pull request conversation messages, excluding comments on code."""
    return store.read("messages", scope).filter("msg_kind IN ('issue', 'pull_request')")


def with_clean_text(messages: DataFrame) -> DataFrame:
    """Add ``prose`` (lowercase ASCII text without markup or addresses) and ``clean_text`` (its normalised words)."""
    stripped = apply_rewrite_rules(
        messages.withColumn("prose", coalesce("msg_text", lit(""))),
        "prose",
        _MARKUP_RULES,
    )
    # Spark has no built-in Unicode normalisation. Send only non-ASCII text to the Python UDF.
    non_ascii_text = when(octet_length("prose") > length("prose"), col("prose"))
    ascii_folded = stripped.withColumn(
        "prose", coalesce(arrow_udf(_fold_to_ascii, "string")(non_ascii_text), "prose")
    )
    prose = apply_rewrite_rules(ascii_folded, "prose", _ADDRESS_RULES).withColumn(
        "prose", lower("prose")
    )
    return _normalize_words(prose.withColumn("clean_text", col("prose")), "clean_text")


def apply_rewrite_rules(
    df: DataFrame, col_name: str, rules: Iterable[RewriteRule]
) -> DataFrame:
    """Apply rewrite rules to a text column in order."""
    text = col(col_name)
    for pattern, replacement, required_substring in rules:
        if required_substring:
            df = df.withColumn(col_name, text)
            text = col(col_name)
            text = when(
                text.contains(required_substring),
                regexp_replace(text, pattern, replacement),
            ).otherwise(text)
        else:
            text = regexp_replace(text, pattern, replacement)
    # A rule with a substring check references the text three times. Inlining a chain of them into a
    # downstream filter would grow the expression exponentially.
    return df.withColumn(col_name, once(text))


def _normalize_words(df: DataFrame, col_name: str) -> DataFrame:
    """Normalise text to single-space-separated words. A leading space is added so the rules match the first word."""
    padded = df.withColumn(col_name, concat(lit(" "), col_name))
    return apply_rewrite_rules(padded, col_name, _WORD_RULES).withColumn(
        col_name, trim(col_name)
    )


def _fold_to_ascii(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFKD"), r"[^\x00-\x7f]+", ""
    )
