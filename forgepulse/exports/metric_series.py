"""Export resampled time series of count metrics for repositories and repository groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from forgepulse.exports.records import write_records
from forgepulse.functions.dates import EPOCH, validate_period, period_start
from forgepulse.metrics.catalog import CountQuery, find_metric, metric_catalog
from forgepulse.metrics.series import with_repo_group
from forgepulse.operators.joins import union_all
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, open_store


def export_metric_series(
    spark: SparkSession,
    source: Source,
    metrics: Sequence[str] = ("issues_new", "pull_requests_new", "messages"),
    scope: Scope = FULL_SCOPE,
    period: str = "month",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Resample daily metric counts to ``period``, and write them to ``exports/metric_series``.

    The output has one row per metric, repository or group, and period, with ``total``, ``active_days`` and
    ``peak_day_count``. The time window runs from 1970 to ``as_of`` unless ``scope`` overrides it. The full
    metric catalog is also written to ``exports/metric_catalog``.
    """
    validate_period(period)
    queries = {name: find_metric(name).query for name in metrics}
    if unsupported_metrics := [
        name for name, query in queries.items() if not isinstance(query, CountQuery)
    ]:
        raise ValueError(
            f"only counts per period can be resampled, and {', '.join(unsupported_metrics)} is none"
        )
    store = open_store(spark, source)
    scope = replace(scope, begin=scope.begin or EPOCH, end=scope.end or as_of)

    events_df = union_all(
        query.days(store, scope).withColumn("metric", lit(name))
        for name, query in queries.items()
    )
    daily_counts_df = (
        with_repo_group(store, events_df)
        .selectExpr(
            "metric",
            "day",
            "stack(2, 'repo', repo_id, 'group', repo_group_id) AS (scope, scope_id)",
        )
        .groupBy("metric", "scope", "scope_id", "day")
        .count()
    )
    series_df = daily_counts_df.groupBy(
        "metric", "scope", "scope_id", period_start("day", period).alias(period)
    ).agg(
        F.sum("count").alias("total"),
        count("*").alias("active_days"),
        F.max("count").alias("peak_day_count"),
    )
    exported_df, _ = run_concurrently(
        spark,
        lambda: write_records(store, "metric_series", series_df),
        lambda: write_records(store, "metric_catalog", metric_catalog(spark)),
    )
    return exported_df.withColumn(period, col(period).cast("date"))
