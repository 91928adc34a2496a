"""Part-of-speech distribution of each repository's discussions, using Penn Treebank tags.

Uses a backoff tagger. A word gets its most frequent tag in the hand-tagged sentences, first by bigram context and
then by unigram. For out-of-vocabulary words, function words are looked up in a lexicon, others are tagged by rules
on their suffix and the preceding word, and the rest default to nouns.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from forgepulse.functions.columns import once
from forgepulse.operators.joins import lookup
from forgepulse.operators.ranking import first_per_key
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently, ensure_parallelism, stage
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.classifier import is_holdout
from forgepulse.text.cleaning import read_discussion_messages

TAGGER_PATH = "models/parts_of_speech"

# Contexts for which tags are learned, in backoff order (most informative first).
CONTEXT_EXPRS = ("before || ' > ' || word", "word || ' < ' || after", "word")

# Words that the suffix rules would miss, grouped by tag.
TAG_LEXICON = {
    "CC": "and but nor or yet",
    "DT": "a all an another any both each every no some that the these this those",
    "EX": "there",
    "IN": "about after as at because before by for from if in into of on over since than with without",
    "JJ": "bad big different empty few first good great last new next old other same small sure wrong",
    "JJR": "better bigger faster less more newer older slower worse",
    "MD": "'d 'll ca can could may might must shall should will wo would",
    "PRP": "he her him i it me she them they us we you",
    "PRP$": "his its my our their your",
    "RB": "again also always here just n't never not now so soon still then too very",
    "TO": "to",
    "VB": "be",
    "VBD": "came did got had made said took was went were",
    "VBN": "been broken done given gone known seen",
    "VBP": "'m 're 've am are do have",
    "VBZ": "'s does has is",
    "WDT": "which",
    "WP": "what who whom",
    "WRB": "how when where why",
}

# Fallback rules for any other ``word``. ``before`` is the preceding word and ``previous`` is that word's lexicon tag.
# The first matching rule applies.
TAG_RULES = [
    ("CD", "word RLIKE '^[0-9]'"),
    ("VB", "previous IN ('TO', 'MD')"),
    ("RB", "endswith(word, 'ly') AND length(word) > 4"),
    ("VBG", "endswith(word, 'ing') AND length(word) > 5"),
    ("VBN", "endswith(word, 'ed') AND length(word) > 3 AND startswith(previous, 'VB')"),
    ("VBD", "endswith(word, 'ed') AND length(word) > 3"),
    (
        "JJ",
        "length(word) > 5 AND right(word, 3) IN ('ble', 'cal', 'ful', 'ive', 'ous')",
    ),
    ("VB", 'before = "n\'t"'),
    ("VBZ", "endswith(word, 's') AND previous IN ('PRP', 'RB', 'WDT', 'WP')"),
    ("VBP", "previous = 'PRP'"),
    ("NNS", "endswith(word, 's') AND NOT endswith(word, 'ss')"),
    ("NN", "true"),
]

# Code, HTML tags, links and mentions are stripped. A token is a word, clitic, number or clause-ending punctuation.
_NON_PROSE_PATTERN = r"`[^`]*+`|<[^<>]*+>|https?://\S++|@\w++"
_TOKEN_PATTERN = (
    r"([a-z]+(?=n't)|n't|(?<=[a-z])'(?:s|m|d|re|ve|ll)\b|[a-z]++|[0-9]++|[.,;:!?])"
)


def part_of_speech_profile(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    lexicon: Mapping[str, str] = TAG_LEXICON,
) -> DataFrame:
    """Return the word count (``words``) and ``share`` of each ``tag`` in each repository's discussions."""
    store = open_store(spark, source)
    messages = ensure_parallelism(
        read_discussion_messages(store, scope).select("repo_id", "msg_text")
    )
    return compute_tag_shares(
        messages, "repo_id", train_tagger(store, lexicon), lexicon
    )


def train_tagger(store: Store, lexicon: Mapping[str, str] = TAG_LEXICON) -> DataFrame:
    """Train on ``tagged_sentences``, then save and return the most frequent ``tag`` for each ``context``.

    Writes the holdout accuracy and a rules-only baseline to ``model_quality/parts_of_speech``.
    """
    sentences = store.read("tagged_sentences").withColumn(
        "words", expr("filter(words, w -> w.word IS NOT NULL)")
    )
    sentences = sentences.withColumn(
        "tokens", transform("words.word", lambda word: lower(word))
    )
    examples = _explode_with_context(
        sentences.withColumn("withheld", is_holdout("tokens")),
        "withheld",
        label="words.tag",
    )
    examples = examples.filter("label IS NOT NULL")

    def evaluate_on_holdout() -> None:
        predictions = _with_tags(
            examples.filter("withheld"),
            stage(_fit_tagger(examples.filter("NOT withheld"))),
            lexicon,
        )
        metrics = [
            "count(*) AS withheld",
            "avg(int(tag = label)) AS accuracy",
            "avg(int(by_rules = label)) baseline",
        ]
        store.write("model_quality/parts_of_speech", predictions.selectExpr(*metrics))

    return run_concurrently(
        store.spark,
        lambda: store.write(TAGGER_PATH, _fit_tagger(examples)),
        evaluate_on_holdout,
    )[0]


def compute_tag_shares(
    messages: DataFrame,
    key: str,
    tagger: DataFrame,
    lexicon: Mapping[str, str] = TAG_LEXICON,
) -> DataFrame:
    """Count ``words`` per ``key`` and ``tag``, and compute each tag's ``share`` of the key's total."""
    counts = (
        _tag_message_words(messages, key, tagger, lexicon)
        .groupBy(key, "tag")
        .agg(count("*").alias("words"))
    )
    return counts.withColumn(
        "share", col("words") / F.sum("words").over(Window.partitionBy(key))
    )


def count_tags(
    messages: DataFrame, key: str, tagger: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return all possible tags and word counts per ``key``: ``words`` in total and ``words_<n>`` for the n-th tag."""
    learned_tags = [tag for (tag,) in tagger.select("tag").distinct().collect()]
    tags = sorted({*learned_tags, *TAG_LEXICON, *dict(TAG_RULES)})
    counts = [
        count_if(col("tag") == tag).alias(f"words_{index}")
        for index, tag in enumerate(tags)
    ]
    words = _tag_message_words(messages, key, tagger, TAG_LEXICON)
    return tags, words.groupBy(key).agg(count("*").alias("words"), *counts)


def _tag_message_words(
    messages: DataFrame, key: str, tagger: DataFrame, lexicon: Mapping[str, str]
) -> DataFrame:
    """Return one row of ``key`` and ``tag`` for each word in the messages' prose."""
    tokens = regexp_extract_all(
        lower(regexp_replace("msg_text", _NON_PROSE_PATTERN, " ")), lit(_TOKEN_PATTERN)
    )
    words = _explode_with_context(
        messages.select(key, once(tokens).alias("tokens")), key
    ).filter("NOT contains('.,;:!?', word)")
    return _with_tags(words, tagger, lexicon).select(key, "tag")


def _explode_with_context(
    texts: DataFrame, passthrough_col: str, **aligned_arrays: str
) -> DataFrame:
    """Explode ``tokens`` and any aligned arrays to one row per ``word``, with the words ``before`` and ``after`` it."""
    arrays = {
        "word": "tokens",
        "before": "array_prepend(tokens, '.')",
        "after": "slice(tokens, 2, size(tokens))",
    }
    arrays |= aligned_arrays
    words = texts.selectExpr(
        passthrough_col,
        f"inline(arrays_zip({', '.join(arrays.values())})) AS ({', '.join(arrays)})",
    )
    return words.filter("word IS NOT NULL").fillna(".", "after")


def _fit_tagger(examples: DataFrame) -> DataFrame:
    """Return the most frequent tag for each context.

    A unigram needs one example. A bigram needs two with the same tag to override it, since manual labels are noisy.
    """
    stack_args = ", ".join(
        f"{context}, {1 if context == 'word' else 2}" for context in CONTEXT_EXPRS
    )
    context_tags = examples.selectExpr(
        "label AS tag",
        f"stack({len(CONTEXT_EXPRS)}, {stack_args}) AS (context, needed)",
    )
    tag_counts = (
        context_tags.groupBy("context", "tag", "needed")
        .count()
        .filter("count >= needed")
    )
    return first_per_key(tag_counts, ["context"], [desc("count"), "tag"]).select(
        "context", "tag"
    )


def _with_tags(
    words: DataFrame, tagger: DataFrame, lexicon: Mapping[str, str]
) -> DataFrame:
    """Add the ``tag`` of each word's first matching context, falling back to the rule-based tag in ``by_rules``."""
    tag_by_word = {
        word: tag for tag, tag_words in lexicon.items() for word in tag_words.split()
    }
    lexicon_df = words.sparkSession.createDataFrame(
        pa.table({"word": list(tag_by_word), "listed": list(tag_by_word.values())})
    )
    words = words.join(lexicon_df, "word", "left").join(
        lexicon_df.toDF("before", "previous"), "before", "left"
    )
    learned_cols = [f"learned_{index}" for index in range(len(CONTEXT_EXPRS))]
    for context, col_name in zip(CONTEXT_EXPRS, learned_cols):
        words = lookup(
            words.withColumn("context", expr(context)),
            tagger.withColumnRenamed("tag", col_name),
            "context",
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{tag}'" for tag, condition in TAG_RULES
    )
    rule_tagged = words.withColumn(
        "by_rules", expr(f"coalesce(listed, CASE {when_clauses} END)")
    )
    return rule_tagged.withColumn("tag", coalesce(*learned_cols, "by_rules"))
