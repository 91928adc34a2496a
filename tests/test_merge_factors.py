import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import count_distinct

from forgepulse import Store
from forgepulse.insights import merge_factors, merge_outlook
from forgepulse.text.classifier import is_holdout
from tests.support import at, connect_duckdb, rows


def make_closed_pull_requests(spark, label_expr):
    """Build closed pull requests whose only varying features are commit count (nullable) and association level."""
    varying_exprs = {
        "commit_count": "nullif(pmod(hash(id, 1), 8), 7)",
        "association_level": "pmod(hash(id, 2), 4)",
    }
    features = [
        f"{varying_exprs.get(name, 1)} AS {name}"
        for name in merge_outlook.FEATURE_EXPRESSIONS
    ]
    return spark.range(3000).selectExpr(
        "id AS pull_request_id",
        "1 AS repo_id",
        *features,
        f"double({label_expr}) AS label",
    )


def compute_holdout_auc(closed_df, scored_df):
    holdout_df = closed_df.filter(is_holdout("pull_request_id")).select(
        "pull_request_id", "label"
    )
    evaluation_df = holdout_df.join(
        scored_df.select("pull_request_id", "merge_probability"), "pull_request_id"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="merge_probability").evaluate(
        evaluation_df
    )


def test_gbt_learns_feature_interaction_that_regression_cannot(spark, monkeypatch):
    monkeypatch.setattr(merge_factors, "MAX_TREES", 10)
    closed_df = make_closed_pull_requests(
        spark, "coalesce(commit_count < 3, true) = (association_level < 2)"
    )
    model = merge_factors.fit_gbt_model(closed_df)
    assert (
        compute_holdout_auc(
            closed_df, merge_factors.with_merge_probability(closed_df, model)
        )
        > 0.99
    )
    assert (
        compute_holdout_auc(
            closed_df,
            merge_outlook.predict_merge_probability(
                merge_outlook._fit_model(closed_df), closed_df
            ),
        )
        < 0.6
    )
    used_features = [
        name
        for name, importance in zip(
            merge_outlook.FEATURE_EXPRESSIONS, model.featureImportances
        )
        if importance > 0
    ]
    assert used_features == ["commit_count", "association_level"]


def test_training_stops_early_on_noise_and_is_independent_of_partitioning(spark):
    closed_df = make_closed_pull_requests(spark, "pmod(hash(id, 3), 2)")
    model, repartitioned_model = (
        merge_factors.fit_gbt_model(df) for df in (closed_df, closed_df.repartition(5))
    )
    assert (
        model.getNumTrees < 15
        and repartitioned_model.featureImportances == model.featureImportances
    )


def test_feature_report_and_scoring_with_saved_model(spark, small):
    store = Store(spark, small)
    report = {
        row.feature: row for row in merge_factors.merge_factors(spark, store).collect()
    }
    assert list(report) == list(merge_outlook.FEATURE_EXPRESSIONS)
    assert sum(row.importance for row in report.values()) == pytest.approx(1, abs=1e-6)
    (auc,) = {row.withheld_auc for row in report.values()}
    assert auc > 0.68
    has_comments = "pull_request_id IN (SELECT pull_request_id FROM messages WHERE msg_kind = 'pull_request')"
    for feature, is_known in {
        "commit_count": "true",
        "age_days": "true",
        "sentiment": has_comments,
    }.items():
        counts_sql = f"SELECT count(*), count(pr_merged_at) FROM pull_requests WHERE pr_closed_at NOTNULL AND {is_known}"
        assert [report[feature][1:3]] == connect_duckdb(small).sql(
            counts_sql
        ).fetchall()

    scored_df = merge_factors.boosted_merge_probability(spark, store)
    assert rows(scored_df, "pull_request_id") == rows(
        merge_outlook.pull_request_features(spark, store), "pull_request_id"
    )
    assert scored_df.agg(count_distinct("merge_probability")).first()[0] > 1
    assert store.superseded("models/merge_factors") == []


@pytest.mark.parametrize("closed", [0, 1, 12])
def test_empty_or_single_class_data_reports_zero_importance_for_all_features(
    spark, store_of, closed
):
    timestamps = {"pr_created_at": at("2024-01-01"), "pr_closed_at": at("2024-01-02")}
    store = store_of(
        pull_requests=[
            {"pull_request_id": n, "repo_id": 1, **timestamps} for n in range(closed)
        ]
    )
    report_df = merge_factors.merge_factors(spark, store)
    assert (
        rows(report_df, "known_merged", "importance", "withheld_auc")
        == [(0, 0, None)] * 7
    )
    assert rows(report_df, "known") == [(0,)] * 4 + [(closed,)] * 3
