"""Word2Vec skip-gram with negative sampling (Mikolov et al., 2013), with the vocabulary stored as a DataFrame.

A word's vector should have a large dot product with the vectors of its observed contexts, and a small one with
random contexts. This objective depends on the corpus only through word-context co-occurrence counts (Levy and
Goldberg, 2014). Spark therefore computes the counts once, and training cost does not grow with corpus size.

Words are hash-partitioned into blocks. In each pass, a task updates its block's vectors and a local copy of the
context vectors, and Spark averages the copies. Only the contexts, whose number is bounded, are broadcast or collected.
Block assignment depends only on the words and averages are exact, so the same texts and seed give the same vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    nvl2,
    pmod,
    struct,
    when,
    xxhash64,
)

from forgepulse.functions.columns import once
from forgepulse.functions.vectors import to_dense_matrix, normalise_rows
from forgepulse.operators.descent import sum_stripes, to_stripes, quantize
from forgepulse.operators.joins import lookup
from forgepulse.session import register_pickle_by_value, stage

register_pickle_by_value(__name__)

# Out-of-vocabulary token whose vector is shared by all words below ``min_count``. It never occurs in a text.
RARE_TOKEN = ""

# Pads both ends of every text, so that even a word that only occurs on its own has a context.
_BOUNDARY_TOKEN = " "

BLOCK_WORDS = 512

_WORDS_SCHEMA = "block bigint, word string, indices array<int>, values array<bigint>, vector array<float>"


@dataclass(frozen=True)
class SkipGram:
    """Trains embeddings of dimension ``size`` for words that occur at least ``min_count`` times.

    A word's contexts are the words within ``window`` positions, with closer ones weighted higher. The ``own_contexts``
    most frequent words each get a dedicated context, and the rest are hashed into ``shared_contexts`` buckets, so no
    neighbour is dropped. Each co-occurrence has ``negatives`` negative samples. Training runs ``passes`` passes of
    ``steps`` gradient steps each.
    """

    size: int = 300
    min_count: int = 2
    window: int = 5
    negatives: int = 5
    own_contexts: int = 1792
    shared_contexts: int = 256
    passes: int = 3
    steps: int = 8
    seed: int = 0

    def fit(self, texts: DataFrame) -> DataFrame:
        """Fit on rows of ``words`` and return each ``word`` with its ``occurrences``, ``texts`` count and ``vector``.

        If any word is below ``min_count``, the result has an extra row for ``RARE_TOKEN``, with null counts.
        """
        tokens = texts.selectExpr("explode(array(true, false)) AS is_all", "words")
        tokens = tokens.selectExpr(
            "is_all", "explode(if(is_all, words, array_distinct(words))) AS word"
        )
        counts = [
            count_if("is_all").alias("occurrences"),
            count_if(~col("is_all")).alias("texts"),
        ]
        vocabulary = stage(
            tokens.groupBy("word")
            .agg(*counts)
            .filter(col("occurrences") >= self.min_count)
        )
        n_words = vocabulary.count()
        n_blocks = n_words // BLOCK_WORDS + 1
        n_contexts = 1 + self.shared_contexts + min(n_words, self.own_contexts)
        words = self._meetings(texts, vocabulary).withColumn(
            "block", pmod(xxhash64("word"), lit(n_blocks))
        )
        words = stage(
            words.selectExpr(
                "block",
                "word",
                "indices",
                "values",
                f"array_repeat(0F, {self.size:d}) vector",
            )
        )

        context_totals = (
            words.selectExpr("inline(arrays_zip(indices, values))")
            .groupBy("indices")
            .sum("values")
            .toArrow()
        )
        noise = (
            np.bincount(
                context_totals[0].to_numpy(), context_totals[1].to_numpy(), n_contexts
            )
            ** 0.75
        )
        noise *= self.negatives / max(noise.sum(), 1)
        contexts = normalise_rows(
            np.random.default_rng(self.seed).standard_normal((n_contexts, self.size))
        )
        for pass_index in range(self.passes):
            trained = self._pass(words, contexts, noise, pass_index)
            words = trained.filter("word IS NOT NULL").select(*words.columns)
            if pass_index + 1 < self.passes:
                context_deltas = sum_stripes(
                    trained.filter("word IS NULL"), contexts.size
                ).reshape(contexts.shape)
                contexts = contexts + context_deltas / n_blocks
        return words.join(vocabulary, "word", "left").select(
            "word", "occurrences", "texts", "vector"
        )

    def _meetings(self, texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Build a sparse co-occurrence vector per ``word``, with contexts in ``indices`` and weights in ``values``."""
        padding = array(lit(_BOUNDARY_TOKEN))
        distances = f"sequence(1, least({self.window:d}, size(words) - 1))"
        slices = ", ".join(
            f"slice(words, {start}, size(words) - distance)"
            for start in ("1", "1 + distance")
        )
        pairs = (
            texts.select(once(concat(padding, "words", padding)).alias("words"))
            .selectExpr("words", f"explode({distances}) AS distance")
            .selectExpr("distance", f"inline(arrays_zip({slices})) AS (earlier, later)")
            .groupBy("earlier", "later")
            .agg(F.sum(self.window + 1 - col("distance")).alias("weight"))
            .selectExpr(
                "stack(2, earlier, later, later, earlier) AS (word, neighbour)",
                "weight",
            )
            .filter(col("word") != _BOUNDARY_TOKEN)
        )
        top_words = vocabulary.orderBy(desc("occurrences"), "word").limit(
            self.own_contexts
        )
        context_lookup = top_words.selectExpr(
            "posexplode(sort_array(collect_list(word))) AS (place, neighbour)"
        )
        hash_bucket = pmod(F.hash("neighbour"), lit(self.shared_contexts))
        context_index = 1 + coalesce(self.shared_contexts + col("place"), hash_bucket)
        enriched_pairs = lookup(pairs, vocabulary, "word").join(
            broadcast(context_lookup), "neighbour", "left"
        )
        cooccurrences = enriched_pairs.groupBy(
            nvl2("occurrences", "word", lit(RARE_TOKEN)).alias("word"),
            when(col("neighbour") == _BOUNDARY_TOKEN, 0)
            .otherwise(context_index)
            .alias("context"),
        ).agg(F.sum("weight").alias("weight"))
        sparse_rows = cooccurrences.groupBy("word").agg(
            collect_list(struct("context", "weight")).alias("cells")
        )
        return sparse_rows.selectExpr(
            "word", "cells.context AS indices", "cells.weight AS values"
        )

    def _pass(
        self, words: DataFrame, contexts: np.ndarray, noise: np.ndarray, number: int
    ) -> DataFrame:
        """Run one training pass and return the updated word rows, plus each block's context deltas as stripes."""
        spark = words.sparkSession
        broadcast_state = spark.sparkContext.broadcast(
            (contexts.astype(np.float32), noise.astype(np.float32))
        )
        step_sizes = np.linspace(
            1, 0, self.passes * self.steps, endpoint=False, dtype=np.float32
        )
        step_sizes = step_sizes.reshape(self.passes, -1)[number]

        def train_block(block: pa.Table) -> pa.Table:
            (block,) = block.sort_by("word").combine_chunks().to_batches()
            vectors = block["vector"].flatten().to_numpy().reshape(len(block), -1)
            cooccurrences = to_dense_matrix(
                block["indices"], block["values"], len(broadcast_state.value[1])
            ).astype(np.float32)
            vectors, context_deltas = _run_gradient_ascent(
                cooccurrences, vectors, *broadcast_state.value, step_sizes
            )
            updated = block.drop_columns("vector").append_column(
                "vector", pa.array(list(vectors))
            )
            return pa.concat_tables(
                map(pa.table, [updated, to_stripes(quantize(context_deltas))]),
                promote_options="default",
            )

        # Blocks are small but compute-heavy, so set the partition count explicitly to stop AQE coalescing by size.
        blocks = words.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "block"
        ).groupBy("block")
        trained = stage(
            blocks.applyInArrow(
                train_block, f"{_WORDS_SCHEMA}, stripe bigint, sums array<double>"
            )
        )
        broadcast_state.unpersist()
        return trained


def _run_gradient_ascent(
    cooccurrences: np.ndarray,
    vectors: np.ndarray,
    contexts: np.ndarray,
    noise: np.ndarray,
    step_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run normalised gradient ascent and return the updated word vectors and the context deltas.

    Negative samples are represented by their expected counts. Every vector moves by the step size regardless of its
    gradient's magnitude, so rare and frequent words learn at the same rate for any corpus size.
    """
    total_counts = cooccurrences + np.outer(cooccurrences.sum(axis=1), noise)
    local_contexts = contexts
    for step_size in step_sizes:
        residuals = cooccurrences - total_counts * (
            0.5 + 0.5 * np.tanh(vectors @ local_contexts.T / 2)
        )
        vectors, local_contexts = vectors + step_size * normalise_rows(
            residuals @ local_contexts
        ), local_contexts + step_size / 2 * normalise_rows(residuals.T @ vectors)
    return vectors, local_contexts - contexts
