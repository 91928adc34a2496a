"""Tests that joins avoid shuffling rows that cannot match, without changing their results."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit, transform

from forgepulse.functions.strings import packed_hash
from forgepulse.identity.exclusions import drop_excluded_addresses
from forgepulse.ingest.threads import load_issues
from forgepulse.operators import hot_keys, joins
from forgepulse.operators.upsert import upsert
from forgepulse.views.actions import contributor_actions
from forgepulse.views.commit_summaries import daily_commit_counts
from tests.support import (
    commit,
    make_contributor_key,
    append_source_rows,
    page,
    repo,
    rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total row count across its shuffle stages."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)))


def test_upsert_shuffles_only_existing_rows_that_may_match(spark):
    existing = spark.range(5000).selectExpr("id AS key", "'old' AS value")
    batch = spark.range(4990, 5010).selectExpr("int(id) AS key", "'new' AS value")
    with settings(spark, NO_BROADCAST_CONF):
        merged = upsert(existing, batch, ["key"])
        assert 0 < count_shuffled_rows(merged) < 500
    changes = rows(merged.groupBy("change", "value").count())
    assert changes == [
        ("inserted", "new", 10),
        ("kept", "old", 4990),
        ("updated", "new", 10),
    ]


def test_exclusions_shuffle_only_rows_that_may_match(spark):
    activity = spark.range(5000).selectExpr(
        "string(id DIV 2) AS email", "id % 2 + 1 AS repo_group_id"
    )
    exclusions = spark.sql("VALUES ('0', 0L), ('1', 2L) AS t(email, holds_for)")
    with settings(spark, NO_BROADCAST_CONF):
        filtered = drop_excluded_addresses(activity, exclusions)
        assert 0 < count_shuffled_rows(filtered) < 500
    assert rows(activity.exceptAll(filtered.select(*activity.columns))) == [
        ("0", 1),
        ("0", 2),
        ("1", 2),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_with_saturated_filter_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    facts = spark.range(400).selectExpr("int(nullif(id % 200, 3)) AS key", "id")
    lookup = spark.range(60).selectExpr("nullif(id % 50 * 3, 6) AS key", "-id AS value")
    actual = joins.sparse_lookup(facts, lookup, "key", how)
    expected = facts.join(lookup, "key", how)
    assert rows(actual, *expected.columns) == rows(expected)


@pytest.mark.parametrize("loaded, layout", [(1, "full"), (10**9, "partitions")])
def test_only_narrow_batch_converts_table_to_partitioned_layout(
    spark, store_of, loaded, layout
):
    existing = [
        {"issue_id": n, "repo_id": 1, "issue_src_id": n, "issue_title": "old"}
        for n in (1, 2, 10**9)
    ]
    store = store_of(issues=existing)
    store.write("issues", store.read("issues"))
    append_source_rows(
        store.source.path,
        "payloads",
        [page(1, "issues", [{"id": loaded, "title": "new"}])],
    )
    load_issues(spark, store)
    expected_titles = [(n, "new" if n == loaded else "old") for n in (1, 2, 10**9)]
    assert rows(store.read("issues"), "issue_id", "issue_title") == expected_titles
    assert Path(store.published("issues").path).name == f"00000002-{layout}"


def test_packed_hash_halves_hash_size_without_collisions(spark):
    texts = ["ab" * 20, "AB" * 20, "0abc", "abc", "41", "A", "", "\0", "\1", "no hash"]
    packed = [
        value
        for (value,) in spark.range(1)
        .select(explode(transform(lit(texts), packed_hash)))
        .collect()
    ]
    assert len(packed[0]) == 21 and len(set(map(bytes, packed))) == len(texts)
    assert (
        spark.range(1).select(packed_hash(lit(None).cast("string"))).first()[0] is None
    )


@pytest.mark.parametrize("view", [contributor_actions, daily_commit_counts])
def test_hot_key_handling_does_not_change_results(spark, store_of, monkeypatch, view):
    skewed_commits = [
        commit(n, email, cmt_commit_hash=f"h{n // 2}")
        for n, email in enumerate(["a@x.test", "b@x.test"] * 4)
    ]
    accounts = [
        {
            "cntrb_id": make_contributor_key(n),
            "cntrb_login": c,
            "cntrb_canonical": f"{c}@x.test",
        }
        for n, c in enumerate("ac")
    ]
    store = store_of(
        repos=[repo(1)],
        commits=[*skewed_commits, commit(9, "c@x.test", "2024-04-01")],
        contributors=accounts,
    )
    expected = rows(view(spark, store))
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 3)
    assert len(expected) > 1 and rows(view(spark, store)) == expected
