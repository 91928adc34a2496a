from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from forgepulse import Scope
from forgepulse.insights.daily_metrics import METRICS, daily_metric_matrix
from forgepulse.metrics import catalog, series_models
from forgepulse.metrics.series_models import weekday_trend
from tests.support import (
    assert_same_rows,
    commit,
    get_physical_plan,
    repo,
    rows,
    settings,
)


@pytest.fixture(autouse=True)
def own_catalogue(monkeypatch):
    monkeypatch.setitem(catalog.FAMILIES, "models", dict(catalog.FAMILIES["models"]))


def test_trends_match_numpy_least_squares_fit(spark, tiny):
    days = pd.date_range("2022-04-07", "2025-01-14")
    design_matrix = np.c_[np.eye(7)[days.dayofweek], np.arange(len(days))]
    expected = []
    for repo_id, repo_pdf in (
        daily_metric_matrix(spark, tiny)
        .toPandas()
        .sort_values("day")
        .groupby("repo_id")
    ):
        for metric in (metric for metric in METRICS if repo_pdf[metric].any()):
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix[:1000], repo_pdf[metric].to_numpy(float)
            )
            trend_stats = (
                coefficients[-1],
                np.sqrt(rss / 1000),
                (design_matrix[1000:] @ coefficients).sum(),
            )
            expected.append((repo_id, metric, repo_pdf[metric].sum(), *trend_stats))
    assert_same_rows(catalog.registered_metric_trends(spark, tiny), expected)
    assert_same_rows(
        catalog.registered_metric_trends(spark, tiny, Scope([2])),
        [r for r in expected if r[0] == 2],
    )


def test_pure_weekly_seasonality_has_zero_slope_and_rmse():
    days = pd.date_range(end="2024-12-31", periods=1000)
    monday_series = pd.Series(3 * (days.dayofweek == 0), days)
    assert weekday_trend(monday_series) == {
        "total": monday_series.sum(),
        "slope": 0,
        "rmse": 0,
        "forecast": 6,
    }


def test_custom_model_is_listed_and_served(spark, store_of):
    def find_busy_days(series):
        busy_days = series[series > 1]
        return pd.DataFrame(
            {"value": busy_days.to_numpy(), "day": busy_days.index.date}
        )

    catalog.register_series_model(
        "busy_days", find_busy_days, "day date, value bigint", "Days with several"
    )
    model_entries = catalog.metric_catalog(spark).where("family = 'models'")
    assert rows(model_entries, "metric", "parameters[2]") == [
        ("busy_days", "measures"),
        ("weekday_trend", "measures"),
    ]
    commits = [
        commit(1),
        commit(2),
        commit(3, day="2024-03-06"),
        commit(4, repo_id=2),
        commit(5, repo_id=3),
    ]
    store = store_of(repos=[repo(1), repo(2), repo(3, group=2)], commits=commits)
    result = catalog.serve_metric(spark, store, "busy_days", measures=["commits"])
    assert rows(result) == [(1, "commits", date(2024, 3, 5), 2)]
    group_result = catalog.serve_metric(
        spark, store, "busy_days", Scope(repo_group_id=2)
    )
    assert rows(group_result) == [(3, "lines_added", date(2024, 3, 5), 10)]


def test_model_receives_complete_series_from_shared_arrow_batches(
    spark, store_of, monkeypatch
):
    def find_active_days(series):
        return pd.DataFrame(
            {"value": series[series > 0].to_numpy(), "total": series.sum()}
        )

    monkeypatch.setattr(series_models, "_RESULT_ROWS", 2)
    catalog.register_series_model(
        "active_days", find_active_days, "value bigint, total bigint", ""
    )
    commits = [commit(n, day=f"2024-03-0{n}", cmt_added=n) for n in (1, 2, 3, 3)] + [
        commit(4, repo_id=2)
    ]
    commits += [
        commit(5, repo_id=None),
        commit(6, day=None),
        commit(7, repo_id=3, cmt_added=None),
    ]
    store = store_of(
        repos=[repo(1), repo(1), repo(2), repo(3), repo(None)], commits=commits
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        },
    ):
        result = catalog.serve_metric(
            spark, store, "active_days", measures=["lines_added"]
        )
        assert "FlatMapGroups" not in get_physical_plan(result)
        assert rows(result, "repo_id", "value", "total") == [
            (1, 1, 9),
            (1, 2, 9),
            (1, 6, 9),
            (2, 10, 10),
        ]
        assert catalog.serve_metric(
            spark, store, "active_days", measures=["issues_new"]
        ).isEmpty()


def test_model_with_conflicting_or_mismatched_schema_raises(spark, store_of):
    store = store_of(repos=[repo(1)], commits=[commit(1)])
    catalog.register_series_model("clashing", lambda series: {}, "Metric string", "")
    with pytest.raises(ValueError, match="must differ"):
        catalog.serve_metric(spark, store, "clashing")
    catalog.register_series_model(
        "misnamed", lambda series: {"sum": series.sum()}, "total bigint", ""
    )
    with pytest.raises(
        PythonException, match="(?s)declares total, but returns sum.*of repository 1"
    ):
        catalog.serve_metric(spark, store, "misnamed").collect()
