"""The classic Porter2 English stemmer (Porter, 2001), implemented as a column expression.

Each step finds its longest matching suffix and applies only if that suffix is in the step's region. R1 starts after the
first consonant following a vowel, and R2 after the next such consonant. A consonant y is temporarily marked as Y.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    str_to_map,
    when,
)

from forgepulse.functions.columns import ColumnOrName, to_column, let

# Exceptions: words with irregular stems, invariant words, and words that are not stemmed further after step 1a.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT_WORDS = "sky news howe atlas cosmos bias andes".split()
_STEP_1A_EXCEPTIONS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)

# Space-separated suffixes for steps 2, 3 and 4, keyed by their replacement.
_STEP_2_SUFFIXES = {
    "tion": "tional",
    "ence": "enci",
    "ance": "anci",
    "able": "abli",
    "ent": "entli",
    "ize": "izer ization",
    "ate": "ational ation ator",
    "al": "alism aliti alli",
    "ful": "fulness fulli",
    "ous": "ousli ousness",
    "ive": "iveness iviti",
    "ble": "biliti bli",
    "og": "ogi",
    "less": "lessli",
    "": "li",
}
_STEP_3_SUFFIXES = {
    "tion": "tional",
    "ate": "ational",
    "al": "alize",
    "ic": "icate iciti ical",
    "": "ful ness ative",
}
_STEP_4_SUFFIXES = {
    "": "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion"
}

# Suffixes that match only when preceded by one of the given letters.
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# Fast path: every suffix of every step matches this pattern, so about half of all words can skip the steps.
_STEMMABLE_PATTERN = r"(?:[seiy']|ed|ng|[aul]l|[eo]r|on|sm|ic|nt)\z|^'"

_SYLLABLE_PATTERN = "[^aeiouy]*+[aeiouy]++[^aeiouy]"
_R1_PREFIX_PATTERN = f"^(?>gener|commun|arsen|{_SYLLABLE_PATTERN}|.*)"
_R2_PREFIX_PATTERN = f"{_R1_PREFIX_PATTERN}(?:{_SYLLABLE_PATTERN}|.*)"
_SHORT_SYLLABLE_PATTERN = "(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])"


def stem(word: ColumnOrName) -> Column:
    """Return the stem of a lowercase word. Nulls and words of one or two letters are returned unchanged."""
    word = to_column(word)

    def apply_rules(marked: Column) -> Column:
        region_starts = array(
            *[
                length(regexp_extract(marked, pattern, 0))
                for pattern in (_R1_PREFIX_PATTERN, _R2_PREFIX_PATTERN)
            ]
        )
        return let(
            region_starts,
            lambda regions: let(
                let(marked, _strip_possessive_and_plural),
                partial(_strip_suffixes, regions[0], regions[1]),
            ),
        )

    marked = regexp_replace(regexp_replace(word, "^'", ""), "(^|[aeiouy])y", "$1Y")
    return (
        when(
            (length(word) < 3)
            | ~word.rlike(_STEMMABLE_PATTERN)
            | word.isin(_INVARIANT_WORDS),
            word,
        )
        .when(word.isin(*_IRREGULAR_STEMS), _to_map_literal(_IRREGULAR_STEMS)[word])
        .otherwise(replace(let(marked, apply_rules), lit("Y"), lit("y")))
    )


def _strip_suffixes(r1: Column, r2: Column, word: Column) -> Column:
    steps: list[Callable[[Column], Column]] = [
        partial(_strip_verb_suffix, r1),
        lambda current: regexp_replace(current, r"(?<=.[^aeiouy])[yY]\z", "i"),
        partial(_replace_longest_suffix, _STEP_2_SUFFIXES, r1),
        lambda current: _replace_longest_suffix(
            _STEP_3_SUFFIXES, when(current.endswith("ative"), r2).otherwise(r1), current
        ),
        partial(_replace_longest_suffix, _STEP_4_SUFFIXES, r2),
        partial(_strip_final_e_or_l, r1, r2),
    ]
    return when(word.isin(_STEP_1A_EXCEPTIONS), word).otherwise(
        reduce(let, steps, word)
    )


def _strip_possessive_and_plural(marked: Column) -> Column:
    """Steps 0 and 1a: strip possessive and plural suffixes."""

    def strip_plural(word: Column) -> Column:
        return (
            when(word.endswith("sses"), _drop_last_chars(word, 2))
            .when(
                word.endswith("ies") | word.endswith("ied"),
                _drop_last_chars(word, when(length(word) > 4, 2).otherwise(1)),
            )
            .when(
                word.rlike(r"^[^aeiouy]*+[aeiouy].*[^su]s\z"), _drop_last_chars(word, 1)
            )
            .otherwise(word)
        )

    return let(regexp_replace(marked, r"'(?:s'?)?\z", ""), strip_plural)


def _strip_verb_suffix(r1: Column, word: Column) -> Column:
    """Step 1b: handle -eed, -ed and -ing, then restore a dropped e or collapse a double consonant."""

    def repair_stem(base: Column) -> Column:
        is_short = (length(base) == r1) & base.rlike(rf"{_SHORT_SYLLABLE_PATTERN}\z")
        return (
            when((base == word) | ~base.rlike("[aeiouy]"), word)
            .when(base.rlike(r"(?:at|bl|iz)\z") | is_short, concat(base, lit("e")))
            .otherwise(regexp_replace(base, r"([bdfgmnprt])\1\z", "$1"))
        )

    without_suffix = let(regexp_replace(word, r"(?:ed|ing)(?:ly)?\z", ""), repair_stem)
    return when(
        word.rlike(r"eed(?:ly)?\z"),
        _replace_longest_suffix({"ee": "eed eedly"}, r1, word),
    ).otherwise(without_suffix)


def _strip_final_e_or_l(r1: Column, r2: Column, word: Column) -> Column:
    """Step 5: strip a trailing e, or the second l of a trailing ll."""
    in_r1 = length(word) > r1
    in_r2 = length(word) > r2
    should_drop_e = word.endswith("e") & (
        in_r2 | in_r1 & ~word.rlike(rf"{_SHORT_SYLLABLE_PATTERN}e\z")
    )
    return when(
        should_drop_e | word.endswith("ll") & in_r2, _drop_last_chars(word, 1)
    ).otherwise(word)


def _replace_longest_suffix(
    table: Mapping[str, str], region: Column, word: Column
) -> Column:
    """Replace the longest matching suffix from ``table``, provided it starts within the region."""
    replacements = {
        suffix: replacement
        for replacement, suffixes in table.items()
        for suffix in suffixes.split()
    }
    patterns = [
        (
            f"(?<=[{_REQUIRED_PRECEDING_LETTERS[suffix]}]){suffix}"
            if suffix in _REQUIRED_PRECEDING_LETTERS
            else suffix
        )
        for suffix in replacements
    ]

    def replace_suffix(suffix: Column) -> Column:
        should_replace = (suffix != "") & (length(word) - length(suffix) >= region)
        return when(
            should_replace,
            concat(
                _drop_last_chars(word, length(suffix)),
                _to_map_literal(replacements)[suffix],
            ),
        ).otherwise(word)

    # The pattern is anchored at the end of the word, so the leftmost match is the longest.
    tail = right(word, lit(max(map(len, replacements))))
    return let(regexp_extract(tail, rf"(?:{'|'.join(patterns)})\z", 0), replace_suffix)


def _drop_last_chars(word: Column, num_chars: Column | int) -> Column:
    return left(word, length(word) - num_chars)


def _to_map_literal(mapping: Mapping[str, str]) -> Column:
    return str_to_map(lit(",".join(f"{key}:{value}" for key, value in mapping.items())))
