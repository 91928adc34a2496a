"""Skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from forgepulse.functions.columns import ColumnOrName, to_column
from forgepulse.session import cached, stage

# A key with more rows than this is hot.
HOT_KEY_ROWS = 50_000

# Maximum number of hot keys to report. Any other key has less than 1 / MAX_HOT_KEYS of the rows
# and takes the regular code path, which gives the same result.
MAX_HOT_KEYS = 100_000

# Target number of rows per task when sorting or aggregating wide rows.
TASK_ROWS = 250_000


def hot_keys(rows: DataFrame, key: ColumnOrName) -> DataFrame | None:
    """Return each ``_hot_key`` with the number of tasks its rows need (``_shares``), or None if no key is hot.

    Rows are counted eagerly. The result is bounded in size, so it carries a broadcast hint.
    """
    counts = rows.select(to_column(key).alias("_hot_key")).groupBy("_hot_key").count()
    top_keys = (
        counts.filter(col("count") > HOT_KEY_ROWS)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    with cached(
        top_keys.selectExpr("_hot_key", f"ceil(count / {HOT_KEY_ROWS}) AS _shares")
    ) as hot_df:
        return None if hot_df.isEmpty() else broadcast(stage(hot_df))


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to stay within ``TASK_ROWS`` rows per task and use every core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
