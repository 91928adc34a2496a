"""Build shuffled training shards from raw documents: ``spark-submit corpus_pipeline.py <tables> <output>``.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages but
the last preserve the input columns exactly, whatever their names. See each stage's underlying operator for how
it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgepulse.llm.decontamination import drop_contaminated
from forgepulse.llm.near_dedup import drop_near_duplicates
from forgepulse.llm.quality import fit_language_profiles, evaluate_quality
from forgepulse.llm.queries import NUM_SHARDS, production_mix
from forgepulse.llm.rows import filter_preserving_columns
from forgepulse.llm.sharding import assign_shards, build_uniform_tree, write_shards
from forgepulse.llm.tables import read_table
from forgepulse.session import build_session, stage_sequentially


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    profiles = fit_language_profiles(docs)
    return filter_preserving_columns(
        docs, ["lang", "text"], lambda df: evaluate_quality(df, profiles).filter("kept")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID from each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the production mix, emitting each document 0, 1 or 2 times with its content and ID unchanged."""
    return filter_preserving_columns(
        docs, ["doc_id", "source", "text"], lambda df: production_mix(df).draws
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the region, rack, shard and slot columns. Duplicate rows are shuffled independently."""
    return assign_shards(docs, build_uniform_tree(NUM_SHARDS))


STAGES = [
    ("quality", keep_prose),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    steps = [partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES]
    return stage_sequentially(read_table(spark, sf_dir, "documents"), steps)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
