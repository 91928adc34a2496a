"""Detect recent anomalies in repository activity using one isolation forest per time series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, sort_array

from forgepulse.insights.daily_metrics import (
    HISTORY_DAYS,
    RECENT_DAYS,
    HistoryWindow,
    get_nonzero_daily_values,
)
from forgepulse.insights.isolation import isolation_scores
from forgepulse.operators.joins import semi_join, anti_join, lookup
from forgepulse.operators.ranking import top_per_group
from forgepulse.operators.upsert import replace_rows
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently, stage
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, Store, open_store

SERIES_KEY = ("repo_id", "metric")

# Score quantiles per series: days below the first are outliers, and days up to the second are near misses.
OUTLIER_FRACTION = 0.10
NEAR_MISS_FRACTION = 0.24

# Values of the ``anomaly_class`` column.
ORDINARY, NEAR_MISS, ANOMALY = 0, 1, 2

REPOS_PER_GROUP = 6


def metric_anomalies(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Score and classify the last 14 days of every series with a value above 1 in that period.

    A negative ``score`` marks an outlier, and an outlier whose value is neither 0 nor 1 is an anomaly.
    Anomalies are written to ``insight_records`` and their full series to ``insight_points``, both with
    14-day retention. ``top_insights`` holds the points of the top repositories in each group.
    """
    store = open_store(spark, source)
    history = HistoryWindow(as_of)
    series = stage(
        classify_series(get_nonzero_daily_values(store, scope, history), history)
    )
    recent_days = series.select(*SERIES_KEY, inline("recent"))
    anomalies = recent_days.filter(col("anomaly_class") == ANOMALY).drop(
        "anomaly_class"
    )
    run_concurrently(
        spark,
        lambda: _write_insight_records(store, anomalies, history),
        lambda: _write_insight_points(store, series, history),
    )
    store.write("top_insights", top_insights(spark, store))
    return recent_days


def top_insights(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    repos_per_group: int = REPOS_PER_GROUP,
) -> DataFrame:
    """Return the insight points of each group's top repositories, ranked by anomaly recency, then severity."""
    store = open_store(spark, source)
    anomaly_summary = (
        store.read("insight_records", scope)
        .groupBy("repo_id")
        .agg(F.max("day").alias("newest"), F.min("score").alias("strongest"))
        .join(store.read("repos"), "repo_id")
    )
    top_repos = top_per_group(
        anomaly_summary,
        ["repo_group_id"],
        [desc("newest"), "strongest", "repo_id"],
        repos_per_group,
    )
    repos = top_repos.select("repo_id", "repo_group_id", "rg_name", "repo_git")
    # Avoid an inner join, which could broadcast the points: they are mostly zeros and compress well, so their
    # on-disk size greatly understates their in-memory size.
    return lookup(
        semi_join(store.read("insight_points"), repos, "repo_id"), repos, "repo_id"
    )


def classify_series(daily_values: DataFrame, history: HistoryWindow) -> DataFrame:
    """Return one row per eligible series, with its daily ``values`` and its scored, classified ``recent`` days.

    A series is eligible if it has a recent value above 1. Each series has one value per day of the history
    window, so row size does not depend on data volume.
    """
    is_recent = f"day >= DATE '{history.first_recent}'"
    entries_expr = f"collect_list(struct(datediff(day, DATE '{history.first}'), value))"
    dense_series = (
        daily_values.groupBy(*SERIES_KEY)
        .agg(
            expr(f"map_from_entries({entries_expr}) AS active"),
            expr(f"bool_or({is_recent} AND value > 1) rose"),
        )
        .filter("rose")
        .selectExpr(
            *SERIES_KEY,
            f"transform(sequence(0, {HISTORY_DAYS - 1}), i -> coalesce(active[i], 0)) AS values",
        )
    )
    is_anomaly = "scores[i] < outlier_limit AND values[i] NOT IN (0, 1)"
    scored_series = (
        dense_series.withColumn("scores", isolation_scores("values"))
        .withColumn("sorted", sort_array("scores"))
        .selectExpr(
            "*",
            f"{_quantile_sql(OUTLIER_FRACTION)} outlier_limit",
            f"{_quantile_sql(NEAR_MISS_FRACTION)} near_limit",
        )
        .selectExpr(
            "*",
            f"array_max(transform(scores, (score, i) -> if({is_anomaly}, score, NULL))) AS mildest",
        )
    )
    day_struct_expr = f"""struct(
        DATE '{history.first}' + i AS day,
        values[i] AS value,
        try_divide(100D * (values[i] - values[i - 1]), values[i]) AS pct_change,
        scores[i] - outlier_limit AS score,
        CASE WHEN {is_anomaly} THEN {ANOMALY}
            WHEN scores[i] > mildest AND scores[i] <= near_limit THEN {NEAR_MISS}
            ELSE {ORDINARY} END AS anomaly_class)"""
    recent_indices_expr = f"sequence({HISTORY_DAYS - RECENT_DAYS}, {HISTORY_DAYS - 1})"
    return scored_series.selectExpr(
        *SERIES_KEY,
        "values",
        f"transform({recent_indices_expr}, i -> {day_struct_expr}) AS recent",
    )


def _quantile_sql(quantile: float) -> str:
    """Build a SQL expression for the linearly interpolated quantile of the ``sorted`` array column."""
    index, fraction = divmod(quantile * (HISTORY_DAYS - 1), 1)
    low = f"sorted[{index:.0f}]"
    high = f"sorted[{index + 1:.0f}]"
    return f"{low} + ({high} - {low}) * {fraction}D"


def _write_insight_records(
    store: Store, anomalies: DataFrame, history: HistoryWindow
) -> None:
    unexpired = store.read("insight_records").filter(col("day") >= history.first_recent)
    store.write(
        "insight_records",
        unexpired.unionByName(anti_join(anomalies, unexpired, [*SERIES_KEY, "day"])),
    )


def _write_insight_points(
    store: Store, series: DataFrame, history: HistoryWindow
) -> None:
    latest_anomaly_day = expr(
        f"array_max(filter(recent, x -> x.anomaly_class = {ANOMALY}).day)"
    )
    anomalous_series = series.withColumn("newest", latest_anomaly_day).filter(
        "newest IS NOT NULL"
    )
    points = anomalous_series.selectExpr(
        *SERIES_KEY, "newest", "posexplode(values)"
    ).selectExpr(
        *SERIES_KEY,
        f"DATE '{history.first}' + pos AS day",
        "col AS value",
        "day >= newest AS fresh",
    )
    existing = store.read("insight_points")
    expired = existing.filter(col("fresh") & (col("day") < history.first_recent))
    stale_keys = anomalous_series.select(*SERIES_KEY).union(expired.select(*SERIES_KEY))
    store.write("insight_points", replace_rows(existing, points, stale_keys))
