"""Per-comment discourse analysis: length features, emotion counts and discourse act classification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    transform,
    when,
)

from forgepulse.functions.columns import once
from forgepulse.functions.stems import stem
from forgepulse.functions.strings import ascii_words, strip
from forgepulse.operators.joins import left_join_all
from forgepulse.operators.ranking import with_running_values
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import ensure_parallelism, stage
from forgepulse.sources.store import Source, open_store
from forgepulse.text.classifier import TokenClassifier, is_holdout, train_classifier
from forgepulse.text.cleaning import (
    RewriteRule,
    read_discussion_messages,
    apply_rewrite_rules,
)
from forgepulse.text.parts_of_speech import TAGGER_PATH, count_tags, train_tagger
from forgepulse.text.phrases import tokenize_ascii_words

MODEL_NAME = "discourse"
THREAD_KEY = ("repo_id", "issue_id", "pull_request_id")

# Number of thread positions per window partition when looking up adjacent messages with lag/lead.
STRETCH = 1024

# Maps each emotion to its words. A word may belong to several emotions.
EMOTION_LEXICON = {
    "anger": ("angry", "hate", "awful"),
    "anticipation": ("hope", "soon"),
    "disgust": ("ugly", "messy", "awful"),
    "fear": ("afraid", "risky"),
    "joy": ("happy", "glad", "love"),
    "negative": ("awful", "broken", "hate", "terrible", "useless"),
    "positive": ("great", "helpful", "love", "excellent"),
    "sadness": ("sad", "painful"),
    "surprise": ("wow", "unexpected"),
    "trust": ("trust", "reliable", "solid"),
}

# Cleanup applied before measuring text length, and the SQL expression that counts each unit.
_MEASUREMENT_CLEANUP_RULES = [
    RewriteRule(r"[\n\t/]", ""),
    RewriteRule(r"<[^<]+?>", "", sign="<"),
    RewriteRule(r"[0-9]", ""),
]
_UNIT_COUNT_EXPRS = {
    "sentence": "regexp_count(text, '[^.]+')",
    "word": "octet_length(text) - octet_length(replace(text, ' ')) + 1",
    "character": "length(text)",
}

_TOKEN_PATTERN = r"r'(\p{L}++|[?!+])'"


def discourse_features(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each comment's position, its sentence, word and character counts, and its share of each thread total."""
    return compute_thread_features(
        read_discussion_messages(open_store(spark, source), scope)
    ).drop(*THREAD_KEY)


def emotion_counts(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    lexicon: Mapping[str, Sequence[str]] = EMOTION_LEXICON,
    stemmed: bool = False,
) -> DataFrame:
    """Count case-insensitive lexicon matches per message and emotion.

    If ``stemmed`` is true, words are matched by their stems.
    """
    return count_emotions(
        open_store(spark, source).read("messages", scope), lexicon, stemmed
    )


def discourse_acts(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE, retrain: bool = True
) -> DataFrame:
    """Train an act classifier on the labelled threads, classify the comments in scope, and write ``discourse_acts``.

    Also saves the model and its accuracy on a thread-level holdout split. If ``retrain`` is false, a saved model is
    reused, provided that it was trained on labelled data.
    """
    store = open_store(spark, source)
    classifier = (
        TokenClassifier(None) if retrain else TokenClassifier.load(store, MODEL_NAME)
    )
    tagger = store.read(TAGGER_PATH) if classifier.model else train_tagger(store)
    comments = stage(build_act_features(read_discussion_messages(store, scope), tagger))
    if not classifier.model:
        all_comments = (
            comments
            if scope == FULL_SCOPE
            else build_act_features(read_discussion_messages(store), tagger)
        )
        examples = all_comments.filter("label IS NOT NULL").withColumn("weight", lit(1))
        classifier = train_classifier(store, MODEL_NAME, examples)
    predictions = classifier.predict(comments).selectExpr(
        "msg_id", "repo_id", "position", "predicted AS discourse_act"
    )
    return store.replace_repos("discourse_acts", predictions, scope).drop("repo_id")


def count_emotions(
    messages: DataFrame,
    lexicon: Mapping[str, Sequence[str]] = EMOTION_LEXICON,
    stemmed: bool = False,
) -> DataFrame:
    """Return each ``msg_id`` with one count column per emotion."""
    lexicon, text = {
        name: [word.lower() for word in words] for name, words in lexicon.items()
    }, col("msg_text")
    if stemmed:
        stems = transform(
            lit([*lexicon.values()]), lambda words: transform(words, stem)
        )
        lexicon = dict(
            zip(lexicon, messages.sparkSession.range(1).select(stems).first()[0])
        )
        text = array_join(transform(ascii_words(text), stem), " ")
    vocabulary = sorted({word for words in lexicon.values() for word in words})
    emotion_matrix = np.array(
        [[word in words for words in lexicon.values()] for word in vocabulary], np.int64
    )

    @arrow_udf("array<bigint>")
    def count_matches(texts: pa.Array) -> pa.Array:
        words, row_indices = tokenize_ascii_words(texts)
        word_indices = (
            pc.index_in(words, pa.array(vocabulary, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.zeros((len(texts), len(lexicon)), np.int64)
        is_match = word_indices >= 0
        np.add.at(
            counts,
            row_indices[is_match],
            emotion_matrix.reshape(len(vocabulary), len(lexicon))[
                word_indices[is_match]
            ],
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(lexicon), counts.ravel()
        )

    message_texts = ensure_parallelism(messages.select("msg_id", "msg_text")).select(
        "msg_id", once(text).alias("text")
    )
    match_counts = message_texts.select(
        "msg_id", once(count_matches("text")).alias("counts")
    )
    return match_counts.select(
        "msg_id",
        *[col("counts")[i].alias(emotion) for i, emotion in enumerate(lexicon)],
    )


def compute_thread_features(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute each message's position and length features, retaining the thread key and ``passthrough_cols``."""
    trimmed = ensure_parallelism(messages).withColumn(
        "text", strip(coalesce("msg_text", lit("")))
    )
    lengths = apply_rewrite_rules(
        trimmed, "text", _MEASUREMENT_CLEANUP_RULES
    ).selectExpr(
        "msg_id",
        "msg_timestamp",
        *THREAD_KEY,
        *passthrough_cols,
        *[
            f"bigint({count_expr}) AS num_{unit}s"
            for unit, count_expr in _UNIT_COUNT_EXPRS.items()
        ],
    )
    ranked = with_running_values(
        stage(lengths),
        THREAD_KEY,
        ["msg_timestamp", "msg_id"],
        position="position",
        totals={f"all_{unit}s": col(f"num_{unit}s") for unit in _UNIT_COUNT_EXPRS},
    )
    return ranked.selectExpr(
        "msg_id",
        *THREAD_KEY,
        *passthrough_cols,
        "position",
        *[f"num_{unit}s" for unit in _UNIT_COUNT_EXPRS],
        *[
            f"coalesce(try_divide(num_{unit}s, all_{unit}s), 0) AS {unit}_share"
            for unit in _UNIT_COUNT_EXPRS
        ],
    )


def build_act_features(messages: DataFrame, tagger: DataFrame) -> DataFrame:
    """Build each message's feature ``tokens`` for discourse act classification.

    Features cover its words, emotions, parts of speech, position, length and first token, plus each adjacent message's
    first token and whether it contains a question mark. Windows are partitioned by overlapping chunks of a thread,
    so no task has to hold a whole thread. Labels are never included in the tokens.
    """
    with_cues = messages.selectExpr(
        "*",
        f"lower(regexp_extract(msg_text, {_TOKEN_PATTERN})) AS opening",
        "contains(msg_text, '?') AS asks",
    )
    message_exprs = """'opens ' || opening, 'position ' || least(position, 4),
        'sentences ' || least(num_sentences, 4), 'words ' || int(log2(num_words)), 'share ' || int(4 * word_share)"""
    neighbour_exprs = [
        f"'{side} {prefix} ' || {window_fn}({cue_col}) OVER (PARTITION BY {', '.join(THREAD_KEY)}, stretch ORDER BY position)"
        for side, window_fn in {"previous": "lag", "next": "lead"}.items()
        for prefix, cue_col in {"opens": "opening", "asks": "asks"}.items()
    ]
    context_features = (
        compute_thread_features(with_cues, "opening", "asks")
        .withColumn(
            "stretch",
            expr(
                f"explode(sequence((position - 1) DIV {STRETCH}, (position + 1) DIV {STRETCH}))"
            ),
        )
        .withColumn(
            "cues", expr(f"array({message_exprs}, {', '.join(neighbour_exprs)})")
        )
        .filter(f"stretch = position DIV {STRETCH}")
        .select(*THREAD_KEY, "position", "msg_id", "cues")
    )
    words_expr = f"regexp_extract_all(lower(coalesce(msg_text, '')), {_TOKEN_PATTERN})"
    emotion_exprs = ", ".join(
        f"'{emotion} ' || nullifzero(least({emotion}, 3))"
        for emotion in EMOTION_LEXICON
    )
    emotion_features = count_emotions(messages).selectExpr(
        "msg_id", f"array({emotion_exprs}) AS emotions"
    )
    tags, tag_counts = count_tags(
        ensure_parallelism(messages.select("msg_id", "msg_text")), "msg_id", tagger
    )
    tag_shares = [
        when(
            col(f"words_{i}") > 0,
            concat(lit(f"{tag} share "), expr(f"string(4 * words_{i} DIV words)")),
        )
        for i, tag in enumerate(tags)
    ]
    tag_features = tag_counts.select("msg_id", array(*tag_shares).alias("grammar"))
    with_context = context_features.join(
        messages.select("msg_id", "msg_text", "discourse_label"), "msg_id"
    )
    return left_join_all(with_context, "msg_id", emotion_features, tag_features).select(
        "msg_id",
        *THREAD_KEY,
        "position",
        expr(
            f"array_union({words_expr}, array_compact(cues || emotions || coalesce(grammar, array()))) AS tokens"
        ),
        col("discourse_label").alias("label"),
        is_holdout(*THREAD_KEY).alias("withheld"),
    )
