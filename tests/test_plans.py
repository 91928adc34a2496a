import pytest
from pyspark.sql.functions import expr, raise_error

from forgepulse import Scope, Store
from forgepulse.metrics.issues import issue_participants
from forgepulse.plans import collection, refresh
from forgepulse.plans.analysis import ml_collection_run
from forgepulse.plans.message_insights import message_insights_run
from forgepulse.text.embeddings import embedding_novelty
from forgepulse.text.novelty import message_novelty
from forgepulse.text.sentiment import message_sentiment
from tests.support import (
    Stopped,
    FaultInjectingStore,
    assert_matches_sql,
    assert_same_rows,
    at,
    append_source_rows,
    page,
    repo,
    rows,
    collect_written_tables,
)


@pytest.fixture(scope="module")
def collected(spark, tiny):
    store = Store(spark, tiny)
    collection.core_collection_run(spark, store)
    return store


@pytest.mark.parametrize(
    "name", ["pull_requests", "contributors", "thread_events", "repos"]
)
def test_restarted_core_run_matches_uninterrupted_run(
    spark, tiny, collected, together, name
):
    def assert_recovers(table):
        store = Store(spark, tiny)
        with pytest.raises(Stopped):
            collection.core_collection_run(spark, FaultInjectingStore(store, table))
        assert_matches_sql(
            collection.core_collection_run(spark, store), "core_collection_run", tiny
        )
        assert collect_written_tables(store) == collect_written_tables(collected)

    together(assert_recovers)


def test_core_run_writes_closer_ids_thread_counts_and_provenance(spark, collected):
    issues = collected.read("issues").where("pull_request IS NULL")
    assert rows(issues, "issue_id", "closer_id") == rows(
        issue_participants(spark, collected), "issue_id", "closer_id"
    )
    threads = issues.select("repo_id").union(
        collected.read("pull_requests").select("repo_id")
    )
    assert (
        collected.read("repos", Scope([1])).first().issue_pr_sum
        == threads.where("repo_id = 1").count()
    )
    assert ("messages loader", "comments") in rows(
        collected.read("messages"), "tool_source", "data_source"
    )


def test_incremental_core_run_loads_only_recent_pages_of_scoped_repos(spark, store_of):
    pages = [page(hour, "issues", [{"id": hour}]) for hour in (23, 24)] + [
        page(99, "issues", [{"id": 9}], repo_id=2)
    ]
    store = store_of(
        repos=[repo(1, core_last_collected=at("2025-01-04")), repo(2)], payloads=pages
    )
    report = collection.core_collection_run(spark, store, Scope([1]), full=False)
    assert rows(report, "repo_id", "issues", "core_status") == [(1, 1, "Success")]
    assert rows(store.read("issues"), "issue_src_id") == [(24,)]


def test_secondary_run_report_matches_stored_tables(spark, tiny, collected):
    store = Store(
        spark, tiny, tables={"pull_requests": collected.read("pull_requests")}
    )
    report = collection.secondary_collection_run(spark, store)
    tables = ["pull_request_reviews", "pull_request_commits", "pull_request_files"]
    assert rows(report, "sum(reviews)", "sum(commits)", "sum(files)") == [
        tuple(store.read(t).count() for t in tables)
    ]
    assert rows(report, "repo_id", "last_collected") == rows(
        store.read("repos"), "repo_id", "secondary_last_collected"
    )


def test_ml_run_reports_stored_results_and_reuses_models(spark, tiny):
    store = Store(spark, tiny)
    report = ml_collection_run(spark, store)
    clusters = rows(store.read("repo_clusters"), "repo_id", "cluster")
    assert rows(report.where("messages > 0"), "repo_id", "cluster") == clusters
    scores = store.read("message_scores")
    acts = store.read("discourse_acts")
    message_dfs = [
        scores,
        scores.where("sentiment = 1"),
        acts.where("discourse_act = 'question'"),
    ]
    totals = tuple(df.count() for df in [*message_dfs, store.read("insight_records")])
    assert rows(
        report, "sum(messages)", "sum(positive)", "sum(questions)", "sum(anomalies)"
    ) == [totals]
    assert store.read("repos").where("ml_status NOT IN ('Success', 'Ignore')").isEmpty()

    def get_model_versions():
        return [
            store.published(f"models/{name}").name
            for name in ("repo_topics", "sentiment", "discourse")
        ]

    initial_tables = collect_written_tables(store)
    initial_versions = get_model_versions()
    assert rows(ml_collection_run(spark, store, Scope([1]))) == rows(
        report.where("repo_id = 1")
    )
    assert (
        collect_written_tables(store) == initial_tables
        and get_model_versions() == initial_versions
    )

    with pytest.raises(Stopped):
        ml_collection_run(
            spark,
            FaultInjectingStore(store, "message_shifts"),
            Scope([1]),
            as_of=at("2025-01-25"),
        )
    assert (
        get_model_versions()[0] != initial_versions[0]
        and get_model_versions()[1:] == initial_versions[1:]
    )
    assert rows(store.read("repos")) == initial_tables["repos"]


def test_ml_run_with_whole_threads_and_learned_vectors_matches_standalone_jobs(
    spark, tiny_store
):
    store = tiny_store
    # Reconstruction errors from an earlier feature-hashing run must not affect the embedding novelty threshold.
    hashed_scores = spark.range(-50, 0).selectExpr(
        "id AS msg_id", "1 AS repo_id", "9.0 AS reconstruction_error"
    )
    store.append(
        "message_scores",
        hashed_scores.withColumn("msg_timestamp", expr("TIMESTAMP_NTZ '2024-01-01'")),
    )
    report = ml_collection_run(spark, store, whole_threads=True, learned_vectors=True)
    assert not store.has_written("models/discourse") and not store.has_written(
        "models/novelty"
    )

    sequences = store.read("thread_act_sequences")
    standalone = embedding_novelty(spark, store)
    assert rows(store.read("discourse_acts"), "msg_id", "discourse_act") == rows(
        sequences, "msg_id", "act"
    )
    assert_same_rows(
        store.read("message_scores")
        .where("learned_vectors")
        .select(*standalone.columns),
        standalone,
    )
    num_questions = sequences.where("act = 'question'").count()
    num_novel = standalone.where("is_novel").count()
    assert (
        num_questions
        and num_novel
        and rows(report, "sum(questions)", "sum(novel)") == [(num_questions, num_novel)]
    )

    initial_scores = rows(store.read("message_scores"))
    message_insights_run(spark, store, Scope([1]), learned_vectors=True)
    assert (
        rows(store.read("message_scores")) == initial_scores
        and store.superseded("models/embeddings") == []
    )


def test_failed_view_refresh_preserves_rows_and_does_not_block_other_views(
    spark, tiny, tiny_store
):
    refresh.refresh_views(spark, tiny_store)
    for name in refresh.VIEWS.keys() - {"libyear_by_month"}:
        assert_matches_sql(tiny_store.read(f"views/{name}"), name, tiny)

    views = {
        "daily_commit_counts": lambda spark, store: spark.range(1).select(
            raise_error("broken").cast("int")
        ),
        "answer": lambda spark, store: spark.range(42),
    }
    refresh.refresh_views(spark, tiny_store, views)
    report = rows(
        tiny_store.read("view_refresh_report"), "view", "contains(error, 'broken')"
    )
    assert report == [("answer", None), ("daily_commit_counts", True)]
    assert_matches_sql(
        tiny_store.read("views/daily_commit_counts"), "daily_commit_counts", tiny
    )
    assert tiny_store.read("views/answer").count() == 42


def test_message_insights_match_standalone_models(spark, tiny, tiny_store):
    summary = message_insights_run(spark, tiny_store)
    scores = tiny_store.read("message_scores")
    standalone = message_sentiment(spark, tiny).join(
        message_novelty(spark, tiny), ["msg_id", "repo_id"]
    )
    assert_same_rows(scores.select(*standalone.columns), standalone)

    scores_pdf = scores.toPandas().assign(
        day=lambda pdf: pdf.msg_timestamp.dt.normalize()
    )
    first_day = scores_pdf.groupby("repo_id").day.transform("min")
    scores_pdf["start"] = (
        first_day + (scores_pdf.day - first_day).dt.floor("15D")
    ).dt.date
    expected = [
        (
            *key,
            len(period),
            (period.sentiment == 1).mean(),
            (period.sentiment == -1).mean(),
            period.is_novel.sum(),
        )
        for key, period in scores_pdf.groupby(["repo_id", "start"])
    ]
    assert_same_rows(summary, expected)


def test_incremental_run_scores_only_new_messages_with_saved_models(spark, store_of):
    def make_messages(first_id, day, *sentiments):
        # Synthetic one-word comments.
        common_fields = {"repo_id": 1, "msg_kind": "issue", "msg_timestamp": at(day)}
        return [
            {
                **common_fields,
                "msg_id": n,
                "msg_text": ["good", "bad"][sentiment < 0],
                "sentiment_label": sentiment,
            }
            for n, sentiment in enumerate(sentiments, first_id)
        ]

    store = store_of(messages=make_messages(0, "2024-01-01", 1, 1, 1, -1, -1, -1))
    message_insights_run(spark, store)
    initial_scores = rows(store.read("message_scores"))
    append_source_rows(
        store.source.path, "messages", make_messages(10, "2024-03-01", 1, 1, 1, -1)
    )
    message_insights_run(spark, store)
    assert rows(store.read("message_scores"))[:-4] == initial_scores
    assert (
        store.superseded("models/sentiment") == store.superseded("models/novelty") == []
    )
    assert rows(
        store.read("message_shifts"), "positive_ratio_shift", "negative_ratio_shift"
    ) == [(50, -50)]
    assert rows(
        store.read("message_daily_counts"), "month(day)", "positive", "negative"
    ) == [(3, 3, 1)]
