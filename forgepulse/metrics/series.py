"""Helpers for aggregating repository activity by calendar period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from forgepulse.functions.columns import sums
from forgepulse.functions.dates import explode_periods
from forgepulse.operators.joins import lookup, union_all
from forgepulse.scope import Scope
from forgepulse.sources.store import Store

PERIOD_KEY = ("repo_id", "grain", "period_start")


def with_repo_group(store: Store, df: DataFrame) -> DataFrame:
    """Add ``repo_group_id``, dropping rows from untracked repositories."""
    return lookup(
        df, store.read("repos").select("repo_id", "repo_group_id"), "repo_id", "inner"
    )


def select_repo_days(
    df: DataFrame, time_col: str, scope: Scope, *extra_cols: str
) -> DataFrame:
    """Select ``repo_id``, ``day`` and ``extra_cols`` for rows with a non-null timestamp in the scope's time window."""
    return scope.during(df.filter(f"{time_col} IS NOT NULL"), time_col).selectExpr(
        "repo_id", f"date({time_col}) AS day", *extra_cols
    )


def first_activity_days(
    df: DataFrame, contributor_col: str, time_col: str, scope: Scope
) -> DataFrame:
    """Return ``repo_id`` and ``day`` of each known contributor's first-ever activity per repository, if in the window."""
    valid_df = df.filter(f"{contributor_col} IS NOT NULL AND {time_col} IS NOT NULL")
    return select_repo_days(
        valid_df.groupBy("repo_id", contributor_col).agg(
            F.min(time_col).alias(time_col)
        ),
        time_col,
        scope,
    )


def count_per_period(
    measures: Mapping[str, DataFrame], periods: Sequence[str]
) -> DataFrame:
    """Count the rows of each named measure per repository, ``grain`` and ``period_start``.

    Rows are pre-aggregated by day, so each additional grain needs only a pass over the daily counts.
    """
    tagged = union_all(
        days.withColumn("measure", lit(index))
        for index, days in enumerate(measures.values())
    )
    return count_if_per_period(
        tagged,
        {name: f"measure = {index}" for index, name in enumerate(measures)},
        periods,
    )


def count_if_per_period(
    df: DataFrame, conditions: Mapping[str, str], periods: Sequence[str]
) -> DataFrame:
    """Count the rows matching each named SQL condition per repository and period, in a single pass."""
    count_exprs = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    by_period = (
        df.groupBy("repo_id", "day")
        .agg(*count_exprs)
        .select("*", explode_periods("day", periods))
    )
    return by_period.groupBy(*PERIOD_KEY).agg(*sums(*conditions))
