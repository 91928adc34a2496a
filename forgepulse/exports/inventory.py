"""Export each repository's bill of materials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, concat, floor, lit

from forgepulse.exports.records import write_records
from forgepulse.metrics.licenses import license_inventory
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.sources.store import Source, open_store

# Partition the export by repository ID ranges of this size to avoid creating one directory per repository.
REPOS_PER_SHARD = 10_000

_INVENTORY_SCHEMA = "repo_id bigint, file_path string, official array<string>, unofficial array<string>, shard bigint"


def export_license_inventory(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    license_name: str | None = None,
) -> DataFrame:
    """Write every scanned file with its licenses to ``exports/license_inventory``, and return the records.

    If ``license_name`` is set, export only files with that license, whether official or unofficial.
    """
    store = open_store(spark, source)
    files_df = license_inventory(spark, store, scope)
    if license_name is not None:
        files_df = files_df.filter(
            array_contains(concat("official", "unofficial"), license_name)
        )
    sharded_df = files_df.withColumn(
        "shard", floor(col("repo_id") / REPOS_PER_SHARD)
    ).hint("rebalance", "shard")
    return write_records(store, "license_inventory", sharded_df, "shard").drop("shard")


def exported_inventory(spark: SparkSession, source: Source, repo_id: int) -> DataFrame:
    """Read one repository's records from the latest export, using partition pruning to scan only its shard."""
    export_dir = open_store(spark, source).published("exports/license_inventory")
    shard = floor(lit(repo_id) / REPOS_PER_SHARD)
    records_df = spark.read.schema(_INVENTORY_SCHEMA).json(export_dir.path)
    return records_df.filter(
        (col("shard") == shard) & (col("repo_id") == repo_id)
    ).drop("shard")
