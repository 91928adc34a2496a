"""The final collection phase: run the models on the data stored by earlier phases.

Every stage is an idempotent write and the status is written last, so an interrupted run is resumed by rerunning it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from forgepulse.functions.dates import timestamp_literal
from forgepulse.insights.anomalies import ANOMALY, metric_anomalies
from forgepulse.operators.joins import left_join_all
from forgepulse.operators.upsert import update
from forgepulse.plans.message_insights import message_insights_run
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.settings import AS_OF
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.text.act_sequences import thread_act_sequences
from forgepulse.text.clusters import cluster_repos
from forgepulse.text.discourse import discourse_acts
from forgepulse.text.topics import repo_topics

# Discussion content drifts over time, so the cluster and topic models are retrained after about 23 days.
MAX_MODEL_AGE = timedelta(seconds=2_000_000)

_COUNT_COLUMNS = (
    "questions",
    "positive",
    "negative",
    "novel",
    "watched_metrics",
    "anomalies",
)


def ml_collection_run(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = AS_OF,
    whole_threads: bool = False,
    learned_vectors: bool = False,
) -> DataFrame:
    """Run the cluster, topic, discourse, anomaly and message jobs for repositories in scope, then mark the phase done.

    The first run trains the models on all repositories, and later runs reuse them. Stale cluster and topic models
    are retrained for all repositories, because retraining changes their ids. Returns one summary row per
    repository. Repositories with status ``Ignore`` are also analysed, but keep their status and timestamp.

    With ``whole_threads``, ``discourse_acts`` is populated from each thread's best label sequence. With
    ``learned_vectors``, novelty is scored using learned word vectors. Both take longer to train than the defaults.
    """
    store = open_store(spark, source)
    scope = scope.all_time()
    retrain = (
        store.read("corpus_trainings")
        .filter(col("trained_at") >= timestamp_literal(as_of - MAX_MODEL_AGE))
        .isEmpty()
    )
    clusters = cluster_repos(spark, store, scope=scope, retrain=retrain)
    topics = repo_topics(spark, store, scope=scope, retrain=retrain)
    _label_discourse_acts(store, scope, whole_threads)
    daily_metrics = metric_anomalies(spark, store, scope, as_of)
    message_insights_run(spark, store, scope, learned_vectors)
    if retrain:
        store.append(
            "corpus_trainings",
            spark.range(1).select(timestamp_literal(as_of).alias("trained_at")),
        )
    completed = store.read("repos", scope).filter("ml_status IS DISTINCT FROM 'Ignore'")
    status = completed.select(
        "repo_id",
        lit("Success").alias("ml_status"),
        timestamp_literal(as_of).alias("ml_last_collected"),
    )
    store.write("repos", update(store.read("repos"), status, ["repo_id"]))

    def agg_by_repo(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy("repo_id").agg(*map(expr, agg_exprs))

    score_aggs = [
        "count_if(sentiment = 1) AS positive",
        "count_if(sentiment = -1) AS negative",
        "count_if(is_novel) novel",
    ]
    report = left_join_all(
        store.read("repos", scope),
        "repo_id",
        clusters.selectExpr("repo_id", "message_count AS messages", "cluster"),
        agg_by_repo(
            topics, "max_by(topic_id, struct(probability, -topic_id)) AS top_topic"
        ),
        agg_by_repo(
            store.read("discourse_acts", scope),
            "count_if(discourse_act = 'question') AS questions",
        ),
        agg_by_repo(store.read("message_scores", scope), *score_aggs),
        agg_by_repo(
            daily_metrics,
            "count(DISTINCT metric) AS watched_metrics",
            f"count_if(anomaly_class = {ANOMALY}) anomalies",
        ),
    )
    columns = [
        "repo_id",
        "messages",
        "cluster",
        "top_topic",
        *_COUNT_COLUMNS,
        "ml_status",
        "ml_last_collected",
    ]
    return report.select(*columns).fillna(0, ["messages", *_COUNT_COLUMNS])


def _label_discourse_acts(store: Store, scope: Scope, whole_threads: bool) -> None:
    if whole_threads:
        thread_act_sequences(store.spark, store, scope, retrain=False)
        acts = store.read("thread_act_sequences", scope).withColumnRenamed(
            "act", "discourse_act"
        )
        store.replace_repos(
            "discourse_acts",
            acts.select("msg_id", "repo_id", "position", "discourse_act"),
            scope,
        )
    else:
        discourse_acts(store.spark, store, scope, retrain=False)
