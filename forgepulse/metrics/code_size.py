"""Code size, complexity and labor estimates per repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from forgepulse.functions.columns import sums
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.sources.store import Source, open_store
from forgepulse.views.latest import latest_scan

# Labor estimate parameters: fixed hours per language in a repository, and the hourly rate.
BASE_HOURS = 20
HOURLY_COST = 50

_SUM_COLUMNS = (
    "total_lines",
    "code_lines",
    "comment_lines",
    "blank_lines",
    "complexity",
)
_AVG_COLUMNS = ("total_lines", "comment_lines", "blank_lines", "complexity")


def code_size_and_labor(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    table: str = "repo_files",
) -> DataFrame:
    """Aggregate files, lines, complexity and labor from the latest scan at language and repository level.

    Labor hours per language are mean complexity times lines of code, plus ``BASE_HOURS``. Set ``table``
    to ``file_stats`` to report on ingested line counter output.
    """
    files = latest_scan(open_store(spark, source).read(table, scope))
    language_stats = (
        files.withColumnRenamed("code_complexity", "complexity")
        .groupBy("repo_id", expr("coalesce(programming_language, '(none)') AS name"))
        .agg(
            count("*").alias("files"),
            *sums(*_SUM_COLUMNS),
            *[count(name).alias(f"files_with_{name}") for name in _AVG_COLUMNS],
            (avg("complexity") * F.sum("code_lines") + BASE_HOURS).alias("labor_hours"),
        )
    )
    return (
        language_stats.selectExpr(
            "*", "stack(2, 'language', name, 'repo', '(all)') AS (level, language)"
        )
        .groupBy("repo_id", "level", "language")
        .agg(
            *sums("files", *_SUM_COLUMNS),
            *[
                expr(f"bigint(round(sum({c}) / sum(files_with_{c}))) AS avg_{c}")
                for c in _AVG_COLUMNS
            ],
            *sums("labor_hours"),
        )
        .withColumn("labor_cost", col("labor_hours") * HOURLY_COST)
    )
