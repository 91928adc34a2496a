"""Word and n-gram counts, treating each repository's discussions as one document.

A repository's messages are never concatenated. Terms are counted per message and then aggregated,
so the cost of a single task does not grow with repository size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    transform,
    when,
)

from forgepulse.functions.columns import sums
from forgepulse.functions.stems import stem
from forgepulse.functions.vectors import with_ml_vector
from forgepulse.operators.descent import sum_over_batches
from forgepulse.operators.joins import semi_join
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import ensure_parallelism, stage
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text import phrases
from forgepulse.text.cleaning import read_discussion_messages
from forgepulse.text.phrases import (
    tokenize_ascii_words,
    iter_ngram_buckets,
    build_ngram_strings,
)

# Train on repositories with more than TRAINING_MESSAGES messages, provided at least MIN_TRAINING_DOCUMENTS qualify.
TRAINING_MESSAGES = 500
MIN_TRAINING_DOCUMENTS = 8

# The vocabulary holds the most frequent terms whose document frequency in the training set is within this range.
VOCABULARY_SIZE = 1000
DOCUMENT_FREQUENCY_PERCENT_RANGE = (10, 90)
MAX_NGRAM_LENGTH = 4

# Number of highest-count hash buckets searched in the first pass of vocabulary selection.
FIRST_BUCKETS = 8 * VOCABULARY_SIZE

_DOCUMENTS_PER_PARTITION = 2000
_MENTION_PATTERN = r"@\w+"


@dataclass(frozen=True)
class Terms:
    """N-grams of up to ``longest`` words from rows of ``repo_id`` and ``text``, excluding ``ignored`` terms."""

    texts: DataFrame
    longest: int
    shortest_word: int
    ignored: Sequence[str] = ()

    def bucket_totals(self) -> np.ndarray:
        """Return the total occurrences per hash bucket, an upper bound on the count of any term in that bucket."""
        longest = self.longest
        min_word_length = self.shortest_word
        size = 1 << phrases.BUCKET_BITS

        def count_by_bucket(batch: pa.RecordBatch) -> np.ndarray:
            bucket_ids = [
                buckets
                for *_, buckets in iter_ngram_buckets(
                    *tokenize_ascii_words(batch["text"], min_word_length), longest
                )
            ]
            return np.bincount(np.concatenate(bucket_ids), minlength=size)

        return sum_over_batches(
            self.texts.select("text"), count_by_bucket, size
        ).round()

    def buckets_of(self, terms: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the buckets that the given terms hash to."""
        words, row_indices = tokenize_ascii_words(pa.array(terms, pa.string()))
        bucket_mask = np.zeros(1 << phrases.BUCKET_BITS, bool)
        term_lengths = np.bincount(row_indices)
        for length, starts, buckets in iter_ngram_buckets(
            words, row_indices, self.longest
        ):
            bucket_mask[buckets[term_lengths[row_indices[starts]] == length]] = True
        return bucket_mask

    def counts(self, bucket_mask: np.ndarray) -> DataFrame:
        """Return partial ``occurrences`` counts by ``repo_id`` and ``term`` for the buckets in ``bucket_mask``."""
        longest = self.longest
        min_word_length = self.shortest_word

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, row_indices = tokenize_ascii_words(
                    batch["text"], min_word_length
                )
                for length, starts, buckets in iter_ngram_buckets(
                    words, row_indices, longest
                ):
                    matched_starts = starts[bucket_mask[buckets]]
                    columns = {
                        "repo_id": batch["repo_id"].take(row_indices[matched_starts]),
                        "term": build_ngram_strings(words, matched_starts, length),
                    }
                    batch_counts = (
                        pa.table(columns)
                        .group_by([*columns], use_threads=False)
                        .aggregate([([], "count_all")])
                    )
                    yield from batch_counts.select(
                        [*columns, "count_all"]
                    ).rename_columns([*columns, "occurrences"]).to_batches()

        partial_counts = self.texts.mapInArrow(
            count_ngrams, "repo_id bigint, term string, occurrences bigint"
        )
        return partial_counts.filter(~col("term").isin(list(self.ignored)))


@dataclass(frozen=True)
class Corpus:
    """Discussion messages, with one ``documents`` row per repository and the number of training documents."""

    messages: DataFrame
    documents: DataFrame
    training_count: int

    @classmethod
    def of(cls, store: Store, scope: Scope = FULL_SCOPE) -> Corpus:
        """Count messages per repository and select the training documents, then filter to the scope."""
        messages = read_discussion_messages(store, scope).select("repo_id", "msg_text")
        message_counts = stage(
            read_discussion_messages(store)
            .groupBy("repo_id")
            .agg(count("*").alias("message_count"))
        )
        is_large = col("message_count") > TRAINING_MESSAGES
        large_count, total_count = message_counts.agg(
            count_if(is_large), count("*")
        ).first()
        in_training, training_count = (
            (is_large, large_count)
            if large_count >= MIN_TRAINING_DOCUMENTS
            else (lit(True), total_count)
        )
        if scope != FULL_SCOPE:
            message_counts = semi_join(
                message_counts, messages.select("repo_id").distinct(), "repo_id"
            )
        return cls(
            ensure_parallelism(messages),
            message_counts.withColumn("in_training", in_training),
            training_count,
        )

    def terms(
        self,
        longest: int = MAX_NGRAM_LENGTH,
        stemmed: bool = False,
        ignored: Sequence[str] = (),
    ) -> Terms:
        """Return the messages' n-grams of up to ``longest`` words or stems, tokenized as in :func:`extract_words`."""
        text = col("msg_text")
        if stemmed:
            text = array_join(transform(extract_words("msg_text"), stem), " ")
        else:
            text = when(
                text.contains("@"), regexp_replace(text, _MENTION_PATTERN, "")
            ).otherwise(text)
        return Terms(
            self.messages.select("repo_id", text.alias("text")),
            longest,
            1 if stemmed else 2,
            ignored,
        )

    def vocabulary(self, terms: Terms) -> DataFrame:
        """Build the vocabulary: one row per ``term`` with its alphabetical ``index`` and its ``idf``.

        The first pass counts individual terms only in the highest-count buckets. If a pruned bucket could still hold
        a top term, a second pass counts every such bucket too, so the result is exact.
        """
        min_docs_x100, max_docs_x100 = (
            percent * self.training_count
            for percent in DOCUMENT_FREQUENCY_PERCENT_RANGE
        )
        training_texts = semi_join(
            terms.texts, self.documents.filter("in_training"), "repo_id"
        )
        bucket_totals = replace(terms, texts=training_texts).bucket_totals()
        # Clustering messages by repository makes each batch emit far fewer partial counts.
        clustered_terms = replace(
            terms,
            texts=training_texts.hint("rebalance", "repo_id").sortWithinPartitions(
                "repo_id"
            ),
        )

        def select_top_terms(min_bucket_total: float) -> DataFrame:
            return stage(
                clustered_terms.counts(bucket_totals >= min_bucket_total)
                .groupBy("term")
                .agg(*sums("occurrences"), count_distinct("repo_id").alias("documents"))
                .filter(f"100 * documents BETWEEN {min_docs_x100} AND {max_docs_x100}")
                .orderBy(desc("occurrences"), "term")
                .limit(VOCABULARY_SIZE)
            )

        min_docs = math.ceil(min_docs_x100 / 100)
        initial_threshold = max(np.sort(bucket_totals)[-FIRST_BUCKETS:][0], min_docs)
        top_terms = select_top_terms(initial_threshold)
        num_terms, min_occurrences = top_terms.agg(
            count("*"), F.min("occurrences")
        ).first()
        if (
            required_threshold := (
                min_occurrences if num_terms == VOCABULARY_SIZE else min_docs
            )
        ) < initial_threshold:
            top_terms = select_top_terms(required_threshold)
        indexed_terms = top_terms.selectExpr(
            "posexplode(sort_array(collect_list(struct(term, documents))))"
        )
        idf = f"1 + ln({1 + self.training_count} / (1 + col.documents))"
        return indexed_terms.selectExpr(
            "pos AS index", "col.term", "col.documents", f"{idf} AS idf"
        )

    def vectors(self, term_values: DataFrame, value: str) -> DataFrame:
        """Return the documents with their sparse term vectors in ``indices`` and ``values`` columns."""
        entries = term_values.groupBy("repo_id").agg(
            expr(
                f"sort_array(collect_list(struct(index, double({value}) AS value))) AS entries"
            )
        )
        return self.documents.join(entries, "repo_id", "left").selectExpr(
            *self.documents.columns,
            "coalesce(entries.index, array()) AS indices",
            "coalesce(entries.value, array()) AS values",
        )

    def training_set(self, vectors: DataFrame, size: int) -> DataFrame:
        """Return MLlib training vectors, partitioned and sorted only by key so that seeded runs are reproducible."""
        num_partitions = 1 + self.training_count // _DOCUMENTS_PER_PARTITION
        partitioned = (
            vectors.filter("in_training")
            .repartition(num_partitions, "repo_id")
            .sortWithinPartitions("repo_id")
        )
        return with_ml_vector(partitioned, size).select("features")


def repo_term_weights(
    spark: SparkSession, source: Source, stemmed: bool = False
) -> DataFrame:
    """Compute TF-IDF weights for each repository's n-grams and save the vocabulary as ``term_vocabulary``.

    If ``stemmed`` is true, words are stemmed before counting.
    """
    store = open_store(spark, source)
    corpus = Corpus.of(store)
    terms = corpus.terms(stemmed=stemmed)
    vocabulary = store.write("term_vocabulary", corpus.vocabulary(terms))
    return compute_term_weights(terms, vocabulary).select(
        "repo_id", "term", "occurrences", "weight"
    )


def extract_words(text: str) -> Column:
    """Tokenize a text column into lowercase words of two or more ASCII letters, excluding @mentions."""
    words = regexp_extract_all(
        regexp_replace(text, _MENTION_PATTERN, ""), lit("([A-Za-z]{2,}+)")
    )
    return array_remove(split(lower(array_join(words, " ")), " "), "")


def count_terms(terms: Terms, vocabulary: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each vocabulary term per repository."""
    vocabulary = vocabulary.limit(VOCABULARY_SIZE)
    bucket_mask = terms.buckets_of(
        [term for (term,) in vocabulary.select("term").collect()]
    )
    matched_counts = terms.counts(bucket_mask).join(broadcast(vocabulary), "term")
    return matched_counts.groupBy("repo_id", "index", "term", "idf").agg(
        *sums("occurrences")
    )


def compute_term_weights(terms: Terms, vocabulary: DataFrame) -> DataFrame:
    """Return term counts with a TF-IDF ``weight``, L2-normalised per repository."""
    tf_idf = col("occurrences") * col("idf")
    # Each window has at most one row per vocabulary term. A fixed summation order gives equal documents equal weights.
    repo_window = Window.partitionBy("repo_id").orderBy("index")
    unbounded_window = repo_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_terms(terms, vocabulary).withColumn(
        "weight", tf_idf / sqrt(F.sum(tf_idf * tf_idf).over(unbounded_window))
    )
