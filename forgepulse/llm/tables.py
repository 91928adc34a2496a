"""Read corpus tables, each stored as a ``<table>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources.folders import Folder

# Spark reads tables up to this size into very few partitions, which leaves cores idle during text processing.
SMALL_TABLE_BYTES = 64 << 20
_BYTES_PER_TASK = 512 << 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it for parallelism if it is small and has few files."""
    location = Folder(spark, folder) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = location.size()
    if (
        not _BYTES_PER_TASK < size_bytes <= SMALL_TABLE_BYTES
        or len(df.inputFiles()) >= parallelism
    ):
        return df
    return df.repartition(min(size_bytes // _BYTES_PER_TASK + 1, parallelism))
