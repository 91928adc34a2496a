"""Detect recent daily values that fall outside the confidence band around their metric's mean."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from forgepulse.insights.daily_metrics import (
    HISTORY_DAYS,
    HistoryWindow,
    get_nonzero_daily_values,
)
from forgepulse.operators.ranking import first_per_key, top_per_group
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import stage
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, open_store

# The 97.5% quantile of Student's t with 999 degrees of freedom, for a 95% band around a mean of 1000 days.
T_QUANTILE = 1.962341461

INSIGHTS_PER_REPO = 2


def confidence_band_insights(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return each repository's two highest-scoring band breaches of the last 14 days, at most one per metric.

    ``score`` is the absolute deviation from the mean as a percentage of the mean. ``band_insights`` retains
    each repository's top two insights across all runs, with higher scores replacing lower ones.
    """
    store = open_store(spark, source)
    history = HistoryWindow(as_of)
    new_insights = stage(
        _select_top_insights(
            find_largest_breaches(
                get_nonzero_daily_values(store, scope, history), history
            )
        )
    )
    all_insights = store.read("band_insights").unionByName(new_insights)
    store.write(
        "band_insights",
        _select_top_insights(
            first_per_key(all_insights, ["repo_id", "metric"], [desc("score"), "day"])
        ),
    )
    return new_insights


def find_largest_breaches(daily_values: DataFrame, history: HistoryWindow) -> DataFrame:
    """For each series with a positive mean, return the recent day that deviates most, if it is outside the band.

    Zero-valued days do not affect the sums, so the moments are computed from active days only. They remain
    integers until the last step, which keeps ties between days and between metrics exact.
    """
    num_days = HISTORY_DAYS
    recent_entries_expr = f"collect_list(struct(day, value)) FILTER (WHERE day >= DATE '{history.first_recent}')"
    moments = daily_values.groupBy("repo_id", "metric").agg(
        F.sum("value").alias("total"),
        expr(
            "sum(CAST(value AS decimal(18, 0)) * CAST(value AS decimal(18, 0))) AS squares"
        ),
        expr(f"map_from_entries({recent_entries_expr}) AS recent"),
    )
    max_deviation_expr = f"""array_min(transform(
        sequence(DATE '{history.first_recent}', DATE '{history.last}'),
        day -> struct(-abs({num_days} * coalesce(recent[day], 0) - total) AS nearness, day AS day)))"""
    variance_of_mean = f"double({num_days} * squares - CAST(total AS decimal(18, 0)) * total) / {num_days**2 * (num_days - 1)}"
    return (
        moments.filter("total > 0")
        .withColumn("farthest", expr(max_deviation_expr))
        .selectExpr(
            "repo_id",
            "metric",
            "farthest.day",
            "coalesce(recent[farthest.day], 0) AS value",
            f"total / {num_days} AS mean",
            f"{T_QUANTILE}D * sqrt({variance_of_mean}) AS half_width",
            "-100D * farthest.nearness / total AS score",
        )
        .filter("abs(value - mean) > half_width")
    )


def _select_top_insights(insights: DataFrame) -> DataFrame:
    top_ranked = top_per_group(
        insights, ["repo_id"], [desc("score"), "metric"], INSIGHTS_PER_REPO
    )
    return top_ranked.select(
        "repo_id", "position", "metric", "day", "value", "mean", "half_width", "score"
    )
