"""Quality filter that rejects text not resembling prose in its language, using built-in Spark functions.

Each text is summarized by two histograms: one over character classes and one over the language's most common
words. Both are compared with the language profile using Jensen-Shannon distance. The character histogram catches
all-caps text, markup and tables; the word histogram catches keyword lists and text in another language.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from forgepulse.functions.columns import let, once
from forgepulse.llm.rows import WORD_PATTERN, restore_columns, stash_columns, whole_text
from forgepulse.operators.joins import lookup
from forgepulse.operators.ranking import top_per_group
from forgepulse.session import stage

# Character classes, most frequent first: lowercase and caseless letters, whitespace, uppercase letters, sentence
# punctuation, and digits. All remaining characters form one additional class.
LOWERCASE_LETTER_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
CHARACTER_CLASSES = (
    LOWERCASE_LETTER_PATTERN,
    r"\s",
    r"[\p{Lu}\p{Lt}]",
    r"""[.,;:!?'"()\p{Pd}\p{Pi}\p{Pf}]""",
    r"\p{N}",
)

# Maximum length of a common word. The stop words that identify a language (articles, pronouns, particles) are short.
COMMON_WORD_LETTERS = 5

# A document's weight in the word distribution is its vocabulary size, not its length, capped at this value.
FULL_WEIGHT_WORDS = 200

SYMBOLS = "#*$%&|<>"

# A word counts as repeated if it is part of an n-gram of this size that occurs more than once in the text.
REPEAT_NGRAM_SIZE = 5


@dataclass(frozen=True)
class DistanceLimit:
    """Maximum allowed distance between a histogram of n samples and its profile.

    The check is skipped below ``min_count`` samples. Sampling noise adds a squared distance proportional to
    1 / n, so the effective limit is ``sqrt(distance**2 + noise / n)``.
    """

    distance: float
    noise: float
    min_count: int

    def is_exceeded(self, distance_col: str, sample_size: Column) -> Column:
        """Return whether ``distance_col`` exceeds the limit for ``sample_size``. A null distance gives false."""
        over_limit = F.pow(distance_col, 2) > self.distance**2 + try_divide(
            lit(self.noise), sample_size
        )
        return (sample_size >= self.min_count) & coalesce(over_limit, lit(False))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DistanceLimit = DistanceLimit(distance=0.15, noise=12.0, min_count=150)
    words: DistanceLimit = DistanceLimit(distance=0.22, noise=4.0, min_count=40)


def fit_language_profiles(
    docs: DataFrame, common_words: int = 16, min_documents: int = 10
) -> DataFrame:
    """Return one profile per ``lang`` with its ``character_shares``, ``common`` words and their ``word_shares``.

    ``docs`` can be the unfiltered corpus itself. Character shares are medians across documents. Word shares are
    means, weighted so that very long or repetitive texts do not dominate; the last entry covers all other words.
    Only short words of lowercase or caseless letters qualify as common, with ties broken by sort order. A language
    needs at least ``min_documents`` non-empty texts. The row with a null ``lang`` is the fallback for all other
    documents: it has corpus-wide character shares and no word statistics.
    """
    texts = docs.select(col("lang").cast("string"), whole_text().alias("text")).filter(
        "text <> ''"
    )

    # Rounding to three decimals keeps cardinality low, so exact medians need little memory.
    rounded = transform(_shares("character_counts"), lambda share: F.round(share, 3))
    shares = _with_character_counts(texts).select("lang", once(rounded).alias("shares"))
    medians = array(
        *[median(col("shares")[i]) for i in range(len(CHARACTER_CLASSES) + 1)]
    )
    char_profiles = shares.rollup("lang").agg(
        medians.alias("character_shares"), F.count("*").alias("documents")
    )
    char_profiles = char_profiles.filter(
        f"grouping(lang) = 1 OR lang IS NOT NULL AND documents >= {min_documents:d}"
    )

    words_df = texts.filter("lang IS NOT NULL").select(
        "lang", once(_extract_words()).alias("words")
    )
    words_df = words_df.withColumn(
        "weight", once(_weight_per_word("words"))
    ).withColumn("word", explode("words"))
    short_word = when(length("word") <= COMMON_WORD_LETTERS, col("word")).alias("word")
    counts = stage(
        words_df.groupBy("lang", short_word).agg(F.sum("weight").alias("count"))
    )
    candidates = counts.filter(col("word").rlike(rf"\A{LOWERCASE_LETTER_PATTERN}+\z"))
    top = top_per_group(candidates, ["lang"], [desc("count"), "word"], common_words)
    top = top.groupBy("lang").agg(
        sort_array(collect_list(struct("position", "word", "count"))).alias("top")
    )
    word_profiles = top.join(
        counts.groupBy("lang").agg(F.sum("count").alias("n_words")), "lang"
    ).select(
        "lang",
        col("top.word").alias("common"),
        _shares(_append_other_count(col("top.count"))).alias("word_shares"),
    )
    return stage(char_profiles.drop("documents").join(word_profiles, "lang", "left"))


def evaluate_quality(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a rejection ``reason`` (null if the text passes) and a ``kept`` flag to each document.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``; ``word_chars``, the code points in words;
    ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; ``n_repeat_words``; and
    ``character_distance`` and ``word_distance``, which range from 0 to 1 and are null if there is nothing to compare.
    The reason is the first failed check among ``short``, ``repetitive``, ``characters`` and ``words``.
    """
    metrics_df = _with_language_profile(
        stash_columns(docs, lang=col("lang").cast("string"), text=whole_text()),
        profiles,
    )
    metrics_df = _with_character_counts(metrics_df).withColumn(
        "words", _extract_words()
    )
    metrics_df = metrics_df.withColumn("n_words", size("words").cast("long"))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": col("n_words"),
        "word_chars": (col("n_chars") - col("character_counts")[1]).cast("long"),
        "n_symbols": length(regexp_replace("unclassed", f"[^{SYMBOLS}]+", "")).cast(
            "long"
        ),
        "n_dup_lines": let(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ).cast("long"),
        "n_repeat_words": _count_repeated_words(col("words")),
        "character_distance": _jensen_shannon_distance(
            col("character_counts"), col("character_shares")
        ),
        "word_distance": _jensen_shannon_distance(
            _append_other_count(_common_word_counts()), col("word_shares")
        ),
    }
    # Evaluate through a generator so that a downstream filter on the result does not recompute the metrics.
    metrics_struct = struct(*[value.alias(name) for name, value in metrics.items()])
    metrics_df = metrics_df.withColumn("measures", once(metrics_struct)).drop("n_words")

    reason = (
        when(col("n_words") < rules.min_words, "short")
        .when(
            100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words"),
            "repetitive",
        )
        .when(
            rules.characters.is_exceeded("character_distance", col("n_chars")),
            "characters",
        )
        .when(rules.words.is_exceeded("word_distance", col("n_words")), "words")
    )
    result_df = (
        metrics_df.select("*", "measures.*")
        .withColumn("reason", reason)
        .withColumn("kept", isnull("reason"))
    )
    return restore_columns(result_df, docs, *metrics, "reason", "kept")


def _extract_words() -> Column:
    return regexp_extract_all("text", lit(WORD_PATTERN), 0)


def _weight_per_word(words_col: str) -> Column:
    """Split a document's weight evenly across its words, scaled to an integer so that sums are order-independent."""
    return ceil(
        try_divide(
            least(size(array_distinct(words_col)), lit(FULL_WEIGHT_WORDS)) * 2**16,
            size(words_col),
        )
    )


def _with_language_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    fallback_shares = (
        profiles.filter("lang IS NULL").select("character_shares").scalar()
    )
    return lookup(df, profiles, "lang").withColumn(
        "character_shares", coalesce("character_shares", fallback_shares)
    )


def _with_character_counts(df: DataFrame) -> DataFrame:
    """Count characters per class by stripping each class from the text in turn, leaving the rest in ``unclassed``.

    Spaces and a-z are stripped first in one pass. They make up most of a text, so the costlier regexes get little input.
    """
    remainder_cols = [
        *[f"left_{step}" for step in range(len(CHARACTER_CLASSES))],
        "unclassed",
    ]
    space_count = octet_length("text") - octet_length(replace("text", lit(" ")))
    df = df.withColumns({"n_chars": length("text"), "spaces": space_count})
    df = df.withColumn(remainder_cols[0], regexp_replace("text", "[a-z ]+", ""))
    for pattern, (before, after) in zip(CHARACTER_CLASSES, pairwise(remainder_cols)):
        df = df.withColumn(after, regexp_replace(before, f"{pattern}+", ""))
    # Spaces belong to the second class, so add them back to the length remaining after the first.
    lengths = [
        col("n_chars"),
        length(remainder_cols[1]) + col("spaces"),
        *map(length, remainder_cols[2:]),
        lit(0),
    ]
    return df.withColumn(
        "character_counts",
        once(array(*[before - after for before, after in pairwise(lengths)])),
    )


def _common_word_counts() -> Column:
    def count_occurrences(matches: Column) -> Column:
        return transform(
            "common", lambda word: size(matches) - size(array_remove(matches, word))
        )

    def filter_common_words(max_bytes: Column) -> Column:
        return F.filter(
            "words",
            lambda word: (octet_length(word) <= max_bytes)
            & array_contains("common", word),
        )

    return let(
        let(array_max(transform("common", octet_length)), filter_common_words),
        count_occurrences,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, in O(n log n) time."""

    def find_duplicates(sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes, lambda ngram_hash, i: ngram_hash == get(sorted_hashes, i - 1)
        )

    def count_covered_words(hashes: Column, singletons: Column) -> Column:
        """Scan the n-grams in step with the identically ordered singletons, counting the words the others cover."""

        def accumulate(acc: Column, ngram_hash: Column) -> Column:
            singleton_idx = acc[0]
            overlap = acc[1]
            count = acc[2]
            if_singleton = array(
                singleton_idx + 1, greatest(overlap - 1, lit(0)), count
            )
            if_repeated = array(
                singleton_idx,
                lit(REPEAT_NGRAM_SIZE - 1),
                count + REPEAT_NGRAM_SIZE - overlap,
            )
            return when(
                ngram_hash == get(singletons, singleton_idx), if_singleton
            ).otherwise(if_repeated)

        return aggregate(hashes, lit([0, 0, 0]), accumulate)[2]

    def count_repeats(hashes: Column) -> Column:
        singletons = array_except(hashes, let(sort_array(hashes), find_duplicates))
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_repeats, let(singletons, lambda arr: count_covered_words(hashes, arr))
        )

    def extend_ngrams(ngram_hashes: Column, offset: int) -> Column:
        def hash_pairs(arr: Column) -> Column:
            count = size(arr) - offset
            return zip_with(
                F.slice(arr, 1, count),
                F.slice(arr, offset + 1, count),
                lambda a, b: xxhash64(a, b),
            )

        return let(ngram_hashes, hash_pairs)

    # Build n-gram hashes from those of shorter n-grams, so each word is hashed as a string only once.
    hashes, ngram_size = transform(words, lambda word: xxhash64(word)), 1
    while offset := min(ngram_size, REPEAT_NGRAM_SIZE - ngram_size):
        hashes, ngram_size = extend_ngrams(hashes, offset), ngram_size + offset
    return zeroifnull(
        when(size(words) > REPEAT_NGRAM_SIZE, let(hashes, count_repeats))
    ).cast("long")


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_other_count(counts: Column) -> Column:
    """Append the count of all other words, computed as ``n_words`` minus the sum of ``counts``."""
    return let(counts, lambda arr: concat(arr, array(col("n_words") - _array_sum(arr))))


def _shares(counts: Column | str) -> Column:
    return let(
        counts,
        lambda arr: let(
            _array_sum(arr),
            lambda total: transform(arr, lambda n: try_divide(n, total)),
        ),
    )


def _jensen_shannon_distance(counts: Column, profile: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two histograms."""

    def divergence(p: Column, q: Column) -> Column:
        return sum(
            when(prob == 0, 0.0).otherwise(prob / 2 * log2(2 * prob / (p + q)))
            for prob in (p, q)
        )

    return sqrt(
        F.abs(_array_sum(zip_with(_shares(counts), _shares(profile), divergence)))
    )
