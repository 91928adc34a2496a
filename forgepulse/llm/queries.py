"""Queries that run each operator with production settings on the tables in a folder and return a flat report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    crc32,
    get,
    inline,
    lit,
    octet_length,
    struct,
)

from forgepulse.llm.decontamination import mark_contamination
from forgepulse.llm.language_id import fit_language_model, identify_languages
from forgepulse.llm.line_dedup import remove_repeated_lines
from forgepulse.llm.mixing import MixResult, mix_sources
from forgepulse.llm.near_dedup import with_duplicate_classes
from forgepulse.llm.quality import fit_language_profiles, evaluate_quality
from forgepulse.llm.rows import whole_text
from forgepulse.llm.sharding import assign_shards, locate_shard, build_uniform_tree
from forgepulse.llm.tables import read_table
from forgepulse.llm.token_counts import count_tokens
from forgepulse.llm.toxicity import fit_toxicity, score_toxicity
from forgepulse.llm.url_filter import (
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from forgepulse.operators.ranking import with_global_row_number

# Manually curated site rules, as (host, path, verdict).
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Blocklist for URLs that match no site rule: gambling, pornography, pharmacy spam, other spam and advertising.
BLOCKED_PATTERNS = """
    ^casino^ ^poker^ ^free-bets^ ^porn^ ^xxx^ ||adult- ||adult. ^cheap-pills^ ^viagra^ ||spam- ||ads- ||ads. /adserver/
""".split()

TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
NUM_SHARDS = 24

# Weights are assigned to sources round-robin. The mix is 1.5x the corpus size, with at most two epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Small enough that half a block is within 1% of the target, even for a source with only a few documents.
MIX_BLOCK_WORDS = 16


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path and verdict, with the matching site ``rule`` or, failing that, ``pattern``."""
    sites = _literal_dataframe(spark, SITE_RULES, "host", "path", "verdict")
    patterns = _literal_dataframe(
        spark,
        [(pattern, "block") for pattern in BLOCKED_PATTERNS],
        "pattern",
        "verdict",
    )
    classified = classify_urls(
        read_table(spark, folder, "pages"),
        build_site_rules(sites).unionByName(build_pattern_rules(patterns)),
    )
    return classified.selectExpr(
        "page_id",
        "host",
        "path",
        "if(is_site, rule, NULL) AS rule",
        "verdict",
        "if(is_site, NULL, rule) AS pattern",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    )
    scored = score_toxicity(docs, model).withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of words in benchmark passages, and the count and digest of matched item IDs."""
    marked = mark_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS array<string>))), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, using a model trained without the held-out documents."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using language profiles fitted on the same corpus."""
    docs = read_table(spark, folder, "documents")
    return evaluate_quality(docs, fit_language_profiles(docs)).selectExpr(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        "coalesce(reason IN ('short', 'repetitive'), false) AS base_failed",
        *"kept reason character_distance word_distance".split(),
    )


def shard_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard after scaling out by one shard.

    ``size`` is the text's byte length plus eight bytes for the ID. The placement policy (``law``) is ``key``: it
    depends only on the ID. The shards fill exactly two regions, so adding one moves rows only to the new shard.
    """
    text_bytes = whole_text().cast("binary")
    docs = read_table(spark, folder, "documents").withColumns(
        {
            "size": octet_length(text_bytes).cast("long") + 8,
            "text_crc32": crc32(text_bytes),
        }
    )
    grown_shard = locate_shard("doc_id", build_uniform_tree(NUM_SHARDS + 1))[
        "shard"
    ].alias("grown_shard")
    return assign_shards(docs, build_uniform_tree(NUM_SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
        "region",
        "rack",
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing three-line passages that appear earlier in the corpus."""
    deduplicated = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, folder, "documents").withColumn(
        "n_bytes", octet_length(whole_text()).cast("long")
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(docs, tokenizer_file).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words the production mix samples from each document, and its source's block quota per shard."""
    mixed = production_mix(read_table(spark, folder, "documents")).documents
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "quotas"
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its minimum document ID."""
    return with_duplicate_classes(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id"
    )


def production_mix(docs: DataFrame) -> MixResult:
    """Build the mix, assigning ``SOURCE_WEIGHTS`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = with_global_row_number(sources, [asc_nulls_last("source")], "position")
    weight = get(
        lit(list(SOURCE_WEIGHTS)),
        ((col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int"),
    )
    weights = sources.withColumn("weight", weight)
    return mix_sources(
        docs, weights, MIX_BUDGET, MAX_EPOCHS, NUM_SHARDS, block_size=MIX_BLOCK_WORDS
    )


def _is_held_out() -> Column:
    """Return true for the third of document IDs held out from model training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _literal_dataframe(
    spark: SparkSession, rows: list[tuple], *columns: str
) -> DataFrame:
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*[struct(*map(lit, row)) for row in rows])))
        .toDF(*columns)
    )
