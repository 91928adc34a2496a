from datetime import date, timedelta

import numpy as np
import pytest

from forgepulse import Store
from forgepulse.insights import merge_outlook
from forgepulse.insights.anomalies import metric_anomalies
from forgepulse.insights.bands import confidence_band_insights
from forgepulse.insights.daily_metrics import METRICS, daily_metric_matrix
from forgepulse.insights.isolation import compute_isolation_forest_scores
from tests.support import assert_same_rows, at, commit, append_source_rows, repo, rows


def make_issue_burst(day, count, repo_id=1):
    return [
        {"issue_id": n, "repo_id": repo_id, "created_at": at(day)} for n in range(count)
    ]


@pytest.mark.parametrize(
    "usual",
    [
        np.zeros(999),
        np.repeat([0, 1, 2, 3, 4, 5], [30] * 5 + [849]),
        np.random.default_rng(6).geometric(0.01, 999),
    ],
)
def test_extreme_outlier_scores_lowest_across_distributions(usual):
    series = np.append(usual, 10 * usual.max() + 2).astype(int)
    scores = compute_isolation_forest_scores(series)
    assert scores[-1] < scores[:-1].min()
    assert len(set(zip(series, scores))) == len(set(series))
    assert (compute_isolation_forest_scores(series[::-1]) == scores[::-1]).all()


def test_value_between_two_clusters_scores_lowest():
    rng = np.random.default_rng(7)
    scores = compute_isolation_forest_scores(
        np.r_[50, rng.integers(0, 5, 500), rng.integers(95, 100, 499)]
    )
    assert scores.argmin() == 0


def test_anomaly_classes_match_per_series_reference(spark, small, store_of):
    daily_counts = np.random.default_rng(9).poisson(6, 1000)
    issues = [
        issue
        for n, count in enumerate(daily_counts)
        for issue in make_issue_burst(str(date(2022, 4, 7) + timedelta(n)), count)
    ]
    store = Store(
        spark, small, tables={"issues": store_of(issues=issues).read("issues")}
    )
    expected = []
    for repo_id, daily_pdf in (
        daily_metric_matrix(spark, store).orderBy("day").toPandas().groupby("repo_id")
    ):
        for metric in METRICS:
            values = daily_pdf[metric].to_numpy()
            if values[-14:].max() > 1:
                scores = compute_isolation_forest_scores(values)
                scores -= np.percentile(scores, 10)
                is_anomaly = (scores < 0) & (values > 1)
                is_borderline = (scores > scores[is_anomaly].max(initial=-1)) & (
                    scores <= np.percentile(scores, 24)
                )
                classes = np.where(is_anomaly, 2, is_borderline & is_anomaly.any())
                for i in range(986, 1000):
                    pct_change = (
                        100 * (values[i] - values[i - 1]) / values[i]
                        if values[i]
                        else None
                    )
                    day = date(2022, 4, 7) + timedelta(i)
                    expected.append(
                        (
                            repo_id,
                            metric,
                            day,
                            values[i],
                            pct_change,
                            scores[i],
                            classes[i],
                        )
                    )
    assert {row[-1] for row in expected} == {0, 1, 2}
    assert_same_rows(metric_anomalies(spark, store), expected)


def test_insights_are_recorded_listed_and_expire(spark, store_of):
    issues = [
        issue for n in range(8) for issue in make_issue_burst(f"2024-12-2{n}", 3, n)
    ]
    store = store_of(repos=[repo(n) for n in range(8)], issues=issues)
    metric_anomalies(spark, store)
    assert rows(store.read("insight_records"), "repo_id", "day(day)") == [
        (n, 20 + n) for n in range(8)
    ]
    repo_points_df = store.read("insight_points").where("repo_id = 7")
    assert rows(repo_points_df, "count(*)", "count_if(fresh)", "sum(value)") == [
        (1000, 5, 3)
    ]
    assert rows(store.read("top_insights").select("repo_id").distinct()) == [
        (n,) for n in range(2, 8)
    ]

    metric_anomalies(spark, store, as_of=at("2025-01-10"))
    assert rows(store.read("insight_records"), "repo_id") == [(7,)]
    assert rows(store.read("insight_points").groupBy("repo_id").count()) == [(7, 1000)]


def test_higher_ranked_band_insight_replaces_lowest_ranked(spark, store_of):
    daily_commits = [commit(n, day=f"2024-12-{n:02d}") for n in range(1, 32)]
    store = store_of(repos=[repo(1)], commits=daily_commits)
    confidence_band_insights(spark, store)
    assert rows(store.read("band_insights"), "position", "metric") == [
        (1, "commits"),
        (2, "lines_added"),
    ]
    append_source_rows(store.source.path, "issues", make_issue_burst("2025-02-20", 5))
    second_run_df = confidence_band_insights(spark, store, as_of=at("2025-03-01"))
    assert rows(second_run_df, "position", "metric", "value") == [
        (1, "issues_new", 5),
        (2, "commits", 0),
    ]
    assert rows(store.read("band_insights"), "position", "metric", "value") == [
        (1, "issues_new", 5),
        (2, "commits", 1),
    ]


def test_merge_probabilities(spark, small):
    store = Store(spark, small)
    predictions = rows(merge_outlook.merge_probability(spark, store))
    features_df = merge_outlook.pull_request_features(spark, store)
    assert [row[:2] for row in predictions] == rows(
        features_df, "pull_request_id", "repo_id"
    )
    assert all(0 < probability < 1 for *_, probability in predictions)
    assert store.read("model_quality/merge_probability").first().area_under_roc > 0.7
    assert (
        rows(merge_outlook.merge_probability(spark, store, retrain=False))
        == predictions
    )
    assert store.superseded("models/merge_probability") == []


@pytest.mark.parametrize(
    ("merged", "expected"), [([], 0.5), ([None], 0.0), ([at("2024-01-02")], 1.0)]
)
def test_merge_probability_with_insufficient_training_data(
    spark, store_of, merged, expected
):
    base_pr = {"repo_id": 1, "pr_created_at": at("2024-12-01"), "commit_shas": ["a"]}
    closed_prs = [
        {
            **base_pr,
            "pull_request_id": 2,
            "pr_closed_at": at("2024-12-02"),
            "pr_merged_at": t,
        }
        for t in merged
    ]
    store = store_of(
        pull_requests=[
            {**base_pr, "pull_request_id": 1, "pr_src_state": "open"},
            *closed_prs,
        ],
        messages=[{"msg_id": 1, "msg_kind": "pull_request", "pull_request_id": 1}],
    )
    assert rows(merge_outlook.merge_probability(spark, store)) == [(1, 1, expected)]
