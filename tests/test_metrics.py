from datetime import date

import pytest
from pyspark.sql.functions import col

from forgepulse import Scope, Store
from forgepulse.dependencies.imports import scan_source_imports
from forgepulse.dependencies.libyear import dependency_libyear
from forgepulse.ingest import repo_facts
from forgepulse.metrics import (
    catalog,
    commits,
    contributors,
    issues,
    listings,
    pull_requests,
    repositories,
)
from forgepulse.metrics.code_size import code_size_and_labor
from forgepulse.metrics.licenses import license_coverage
from forgepulse.plain_sql import plain_sql
from tests.support import assert_same_rows, at, commit, connect_duckdb, repo, rows

METRICS = [name for family in catalog.FAMILIES.values() for name in family]


@pytest.fixture(scope="module")
def loaded(spark, small):
    store = Store(spark, small)
    loaders = [
        repo_facts.load_releases,
        repo_facts.load_clones,
        repo_facts.load_badges,
        repo_facts.load_code_stats,
    ]
    for job in (*loaders, scan_source_imports, dependency_libyear):
        job(spark, store)
    return store


@pytest.mark.parametrize("name", METRICS)
def test_group_scoped_metric_matches_filtered_unscoped_result(
    spark, small, loaded, together, name
):
    def check_metric(metric):
        unscoped_df = catalog.serve_metric(spark, loaded, metric)
        repo_ids = [
            n
            for (n,) in connect_duckdb(small)
            .sql("SELECT repo_id FROM repos WHERE repo_group_id = 1")
            .fetchall()
        ]
        group_filter = (
            col("repo_id").isin(repo_ids)
            if "repo_id" in unscoped_df.columns
            else "repo_group_id = 1"
        )
        expected = rows(unscoped_df.filter(group_filter))
        assert expected
        assert_same_rows(
            catalog.serve_metric(spark, loaded, metric, Scope(repo_group_id=1)),
            expected,
        )

    together(check_metric)


def test_time_window_bounds_are_inclusive(spark, store_of):
    timestamps = [
        "2023-09-30 23:59:59",
        "2023-10-01",
        "2023-11-01",
        "2023-11-01 00:00:01",
    ]
    store = store_of(
        issues=[
            {"issue_id": n, "repo_id": 1, "created_at": at(ts)}
            for n, ts in enumerate(timestamps)
        ]
    )
    scope = Scope([1], begin="2023-10", end="2023-11")
    new_issues_df = catalog.serve_metric(
        spark, store, "issues_new", scope, period="month"
    )
    assert rows(new_issues_df) == [(1, date(2023, 10, 1), 1), (1, date(2023, 11, 1), 1)]


def test_rejects_unknown_metrics_options_and_periods(spark, tiny):
    with pytest.raises(ValueError, match="unknown metric"):
        catalog.serve_metric(spark, tiny, "happiness")
    with pytest.raises(ValueError, match="but not period"):
        catalog.serve_metric(spark, tiny, "issue_backlog", period="week")
    with pytest.raises(ValueError, match="unknown period"):
        catalog.serve_metric(spark, tiny, "code_changes", period="decade")
    with pytest.raises(ValueError, match="unknown period"):
        issues.issue_comment_stats(spark, tiny, period="day")


def test_custom_metric_is_served_and_listed(spark, tiny, monkeypatch):
    monkeypatch.setattr(catalog, "FAMILIES", dict(catalog.FAMILIES))
    custom_metric = catalog.Metric(
        "Issues without events", issues.issue_lifetimes, "issue_id", "event_count = 0"
    )
    catalog.register_metric("quiet_issues", custom_metric)
    assert catalog.serve_metric(spark, tiny, "quiet_issues").columns == ["issue_id"]
    catalog_df = catalog.metric_catalog(spark).filter("family = 'custom'")
    assert rows(catalog_df, "metric", "parameters") == [
        ("quiet_issues", ["scope", "as_of"])
    ]
    with pytest.raises(ValueError, match="already"):
        catalog.register_metric("issues_new", custom_metric)


def test_top_committers_cover_requested_share(spark, store_of):
    authors = "aaaaabbbcd"
    store = store_of(
        repos=[repo(1), repo(2)],
        commits=[commit(n, name, repo_id=1 + n % 2) for n, name in enumerate(authors)],
    )

    def get_top_committers(share):
        top_df = commits.top_committers(
            spark, store, year=2024, share=share, per_group=True
        )
        return [row[1:] for row in rows(top_df, "position", "email", "commits")]

    assert get_top_committers(0) == [("a", 5), ("other_contributors", 5)]
    assert get_top_committers(0.8) == [("a", 5), ("b", 3), ("other_contributors", 2)]
    assert get_top_committers(1)[-2:] == [("d", 1), ("other_contributors", 0)]
    with pytest.raises(ValueError, match="between 0 and 1"):
        get_top_committers(1.1)


def test_group_counts_shared_commit_and_author_once(spark, store_of):
    store = store_of(
        repos=[repo(1, 7), repo(2, 7)],
        commits=[commit(1), commit(2, repo_id=2, cmt_commit_hash="h1")],
    )
    group_totals_df = commits.code_change_series(
        spark, store, periods=["year"], per_group=True
    )
    assert rows(
        group_totals_df,
        "repo_group_id",
        "commits",
        "added",
        "committers",
        "new_authors",
    ) == [(7, 1, 20, 1, 1)]
    assert rows(catalog.serve_metric(spark, store, "committers", per_group=True)) == [
        (7, date(2024, 3, 5), 1)
    ]


def test_top_repos_include_only_repos_added_in_time_window(spark, store_of):
    store = store_of(
        repos=[repo(1), repo(2, repo_added=at("2024-12-05"))],
        commits=[commit(1), commit(2, repo_id=2)],
    )
    top_df = commits.top_repos_by_net_lines(spark, store, Scope(begin="2024-12"))
    assert rows(top_df, "timeframe", "repo_id") == [("all", 2), ("new", 2)]


def test_avg_days_to_close_deduplicates_durations_with_same_close_time(spark, store_of):
    base_pr = {"repo_id": 1, "pr_closed_at": at("2024-01-09")}
    created_at = [at("2024-01-08"), at("2024-01-08"), at("2024-01-04")]
    store = store_of(
        pull_requests=[
            {"pull_request_id": n, "pr_created_at": ts, **base_pr}
            for n, ts in enumerate(created_at)
        ],
        messages=[
            {
                "pull_request_id": n,
                "msg_kind": "pull_request",
                "msg_timestamp": created_at[0],
            }
            for n in range(3)
        ],
    )
    durations_df = pull_requests.pull_request_monthly_times(
        spark, store, period="year", unit="days"
    )
    assert rows(durations_df, "year", "pull_requests", "avg_days_to_close") == [
        (date(2024, 1, 1), 3, 3.0)
    ]


def test_annual_totals_include_periods_overlapping_time_window(spark, store_of):
    days = ["2023-10-31", "2023-11-01", "2024-02-29", "2024-03-01"]
    store = store_of(
        repos=[repo(1)], commits=[commit(n, day=day) for n, day in enumerate(days)]
    )
    totals_df = commits.annual_commit_totals(
        spark, store, Scope(begin="2023-11-15", end="2024-02-01")
    )
    assert rows(totals_df) == [(1, 2023, 6, 1), (1, 2024, 6, 1)]


def test_equal_response_times_are_not_outliers(spark, store_of):
    base_pr = {"pr_created_at": at("2024-01-01"), "pr_closed_at": at("2024-06-01")}
    responded_at = {n: at("2024-01-01 02:24:00.1") for n in range(40)} | {
        39: at("2024-05-01")
    }
    store = store_of(
        pull_requests=[
            {"pull_request_id": n, "repo_id": n // 20, **base_pr} for n in responded_at
        ],
        messages=[
            {"pull_request_id": n, "msg_kind": "pull_request", "msg_timestamp": t}
            for n, t in responded_at.items()
        ],
    )
    report_df = pull_requests.pull_request_first_response_report(spark, store)
    assert rows(report_df.filter("is_outlier"), "pull_request_id") == [(39,)]


def test_license_coverage_is_rounded_from_exact_fraction(spark, store_of):
    base_file = {"repo_id": 1, "data_collection_date": at("2024-01-01")}
    files = [
        {**base_file, "licenses": [{"short_name": "MIT" if n < 201 else None}]}
        for n in range(400)
    ]
    assert rows(license_coverage(spark, store_of(repo_files=files)), "coverage") == [
        (0.503,)
    ]


def test_code_size_file_totals_match_across_levels(spark, loaded):
    file_counts_df = (
        code_size_and_labor(spark, loaded, table="file_stats")
        .groupBy("level")
        .sum("files")
    )
    assert len({total for _, total in rows(file_counts_df)}) == 1


def test_approx_contributor_counts_are_within_tolerance(spark, small):
    exact = (
        connect_duckdb(small)
        .sql(plain_sql("active_contributors"))
        .order("repo_group_id, grain, period_start")
    )
    for actual, expected in zip(
        rows(contributors.approx_active_contributors(spark, small)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:4] == expected[:4] and abs(actual[4] - expected[4]) <= max(
            2, 0.05 * expected[4]
        )


def test_precomputed_pages_match_cursor_pagination(spark, store_of):
    issue_rows = [
        {"issue_id": issue_id, "repo_id": repo_id}
        for issue_id, repo_id in [(9, 1), (10, 7), (11, 1), (100, 1)]
    ]
    store = store_of(
        issues=issue_rows, contributors=[{"cntrb_id": "10"}, {"cntrb_id": "9"}]
    )
    pages = rows(listings.page_by_key(spark, store, size=2))
    assert pages == [
        ("contributors", "all", None, 0, None, ["10", "9"], "9", False),
        ("issues", "all", None, 0, None, ["9", "10"], "10", True),
        ("issues", "all", None, 1, "10", ["11", "100"], "100", False),
        ("issues", "repo", 1, 0, None, ["9", "11"], "11", True),
        ("issues", "repo", 1, 1, "11", ["100"], "100", False),
        ("issues", "repo", 7, 0, None, ["10"], "10", False),
    ]
    for entity, _, repo_id, _, cursor, keys, *page_info in pages:
        actual = listings.browse(
            spark, store, entity, Scope(repo_id and [repo_id]), cursor, size=2
        ).collect()
        assert [[str(row[0]), *row[-2:]] for row in actual] == [
            [key, *page_info] for key in keys
        ]


def test_pagination_handles_hot_groups(spark, tiny, small_groups_are_hot):
    pages = rows(
        listings.page_by_key(spark, tiny).filter("entity = 'commits'"),
        "page",
        "after_cursor",
        "item_keys",
    )
    keys = [
        str(key)
        for (key,) in connect_duckdb(tiny)
        .sql("SELECT cmt_id FROM commits ORDER BY 1")
        .fetchall()
    ]
    assert pages == [
        (n // 10, keys[n - 1] if n else None, keys[n : n + 10])
        for n in range(0, len(keys), 10)
    ]


def test_repo_scoped_overview_covers_entire_group(spark, store_of):
    store = store_of(repos=[repo(n, group=n % 2) for n in range(1, 6)])
    assert rows(
        repositories.repo_group_overview(spark, store, Scope([2])), "sub_projects"
    ) == [(2,)]
