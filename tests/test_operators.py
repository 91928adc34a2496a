import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from forgepulse.operators import components, hot_keys, ranking
from forgepulse.operators.components import connected_components
from forgepulse.operators.joins import lookup, salted_lookup, left_join_children
from forgepulse.operators.paging import get_page_after
from forgepulse.operators.principal_axes import PrincipalAxes
from forgepulse.operators.thresholds import otsu_thresholds
from forgepulse.operators.upsert import get_latest_values, update, upsert, with_new_ids
from tests.support import assert_same_rows, rows, settings


def make_df(spark, column_names, records):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*records)))))
    )


@pytest.mark.parametrize(
    "join",
    [
        lookup,
        lambda facts_df, lookup_df, key: left_join_children(lookup_df, facts_df, key),
    ],
)
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, join):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    with settings(spark, skew_join_conf):
        joined_df = join(
            facts_df, facts_df.groupBy("key").agg(F.max("id").alias("top")), "key"
        )
        totals_df = joined_df.groupBy("key").agg(count("*"), expr("min(top - id)"))
        actual = totals_df.collect()
    assert sum(row[1] for row in actual) == 90_000 and {row[2] for row in actual} == {0}
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_salting_distributes_hot_key_without_changing_results(
    spark, small_groups_are_hot
):
    facts_df = spark.range(0, 2400, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        joined_df = salted_lookup(
            facts_df, lookup_df, "key", hot_keys.hot_keys(facts_df, "key")
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in rows(joined_df, "spark_partition_id()", "value")
        )
    assert rows(joined_df) == rows(lookup(facts_df, lookup_df, "key"))
    assert max(partition_sizes.values()) < 400


def test_lookup_matches_int_and_long_keys_but_not_nulls(spark):
    facts_df = spark.sql("VALUES (1), (2), (NULL) AS t(key)")
    lookup_df = spark.sql("VALUES (1L, 'one'), (NULL, 'none') AS t(key, name)")
    assert rows(lookup(facts_df, lookup_df, "key")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]


@pytest.mark.usefixtures("small_groups_are_hot")
@pytest.mark.parametrize(("hot_rows", "hot_groups"), [(10**6, 100), (20, 100), (20, 1)])
def test_running_values_are_independent_of_hot_group_splitting(
    spark, monkeypatch, hot_rows, hot_groups
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", hot_groups)
    rng = random.Random(1)
    groups = ["hot"] * 20 + [None] * 10 + list("abcdefghij")
    records = [
        (rng.choice(groups), seq, rng.choice([None, -4, 1, 7])) for seq in range(300)
    ]
    actual_df = ranking.with_running_values(
        make_df(spark, "g at v", records),
        ["g"],
        ["at"],
        position="n",
        before={"most": (F.max, col("v"))},
        totals={"total": col("v")},
    )

    def compute_expected(group, seq):
        group_rows = [(row_seq, v) for g, row_seq, v in records if g == group]
        preceding = [v for row_seq, v in group_rows if row_seq < seq]
        non_null = [v for _, v in group_rows if v is not None]
        return (
            len(preceding) + 1,
            max(filter(None, preceding), default=None),
            sum(non_null) if non_null else None,
        )

    assert_same_rows(
        actual_df.select("at", "n", "most", "total"),
        [(seq, *compute_expected(g, seq)) for g, seq, _ in records],
    )


def test_duplicate_rows_in_hot_group_are_spread_across_partitions(
    spark, small_groups_are_hot
):
    duplicates_df = spark.range(0, 800, 1, 8).selectExpr(
        "id DIV 1000 AS g", "id DIV 1000 AS at"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        numbered_df = ranking.with_running_values(
            duplicates_df, ["g"], ["at"], position="n"
        )
        actual = rows(numbered_df, "n", "spark_partition_id()")
    assert [n for n, _ in actual] == list(range(1, 801))
    assert max(Counter(partition_id for _, partition_id in actual).values()) <= 300


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ranking.with_global_row_number(
            spark.range(1000), [desc("id")], "position"
        )
        assert rows(numbered_df) == [(n, 1000 - n) for n in range(1000)]


def test_latest_values_skip_nulls_field_by_field(spark):
    updates_df = spark.sql(
        """VALUES (1, 1, 'old', named_struct('a', 1, 'b', 1), 5), (1, 2, NULL, named_struct('a', 2, 'b', NULL), NULL)
        AS t(key, turn, text, pair, link)"""
    )
    assert rows(get_latest_values(updates_df, ["key"], ["turn"], whole=["link"])) == [
        (1, 2, "old", (2, 1), None)
    ]


def test_upsert_preserves_values_missing_from_batch_and_is_idempotent(spark):
    existing_df = make_df(
        spark, "id key a b", [(7, "kept", "a", "b"), (9, "met", "a", "b")]
    )
    batch_df = make_df(spark, "key a b", [("met", None, "new"), ("fresh", "new", None)])
    merged_df = upsert(existing_df, batch_df, ["key"], id_column="id")
    assert rows(merged_df, "key", "a", "b", "change", "least(id, 10)") == [
        ("fresh", "new", None, "inserted", 10),
        ("kept", "a", "b", "kept", 7),
        ("met", "a", "new", "updated", 9),
    ]
    target_df = merged_df.drop("change")
    assert_same_rows(
        upsert(target_df, batch_df, ["key"], id_column="id").drop("change"), target_df
    )


def test_update_overwrites_with_nulls_and_does_not_insert(spark):
    updated_df = update(
        make_df(spark, "k v", [(1, "a"), (2, "b")]),
        make_df(spark, "k v", [(2, None), (3, "c")]),
        ["k"],
    )
    assert rows(updated_df) == [(1, "a"), (2, None)]


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(30_000).toDF("key")
    existing_df = spark.range(500)
    actual = rows(with_new_ids(keys_df, ["key"], "id", existing_df))
    assert (
        len({new_id for _, new_id in actual}) == 30_000
        and min(new_id for _, new_id in actual) >= 500
    )
    assert (
        rows(with_new_ids(keys_df.repartition(3), ["key"], "id", existing_df)) == actual
    )


@pytest.mark.parametrize("task_edges", [1, 200, components.TASK_EDGES])
def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    chain = random.Random(2).sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *[(1000, leaf) for leaf in range(1001, 1400)]]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    labelled_nodes = rows(
        connected_components(make_df(spark, "a b", edges)), "component", "node"
    )
    actual = sorted(
        [node for _, node in members]
        for _, members in groupby(labelled_nodes, lambda row: row[0])
    )
    assert actual == [list(range(600)), list(range(1000, 1400)), [2000, 2001, 2002]]


def test_otsu_threshold_maximizes_between_class_variance(spark):
    rng = np.random.default_rng(3)
    groups = {
        1: np.r_[rng.normal(1, 0.2, 400), rng.normal(3, 0.5, 60)],
        2: np.array([0.0, 1.0]),
    }

    def find_best_threshold(values):
        counts, edges = np.histogram(values, 256)
        centres = np.repeat((edges[:-1] + edges[1:]) / 2, counts)
        splits = [
            (cutoff, centres[centres <= cutoff], centres[centres > cutoff])
            for cutoff in np.unique(centres)[:-1]
        ]
        return max(
            splits,
            key=lambda s: len(s[1]) * len(s[2]) * (s[1].mean() - s[2].mean()) ** 2,
        )[0]

    records = [
        (group, float(value)) for group, sample in groups.items() for value in sample
    ] + [(3, 0.5)] * 4
    expected = [
        (group, float(find_best_threshold(sample))) for group, sample in groups.items()
    ] + [(3, 0.5)]
    assert_same_rows(
        otsu_thresholds(make_df(spark, "g v", records), "g", "v"), expected
    )


def test_principal_axes_match_svd(spark):
    points = np.random.default_rng(4).normal(size=(200, 5)) * [5, 3, 1, 0.5, 0] + 2
    vectors_df = make_df(
        spark,
        "n indices values",
        [(n, [*range(5)], [*p]) for n, p in enumerate(points)],
    ).repartition(3)
    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred)[2][:2]
    model = PrincipalAxes.fit(vectors_df, 5, 2)
    actual = rows(
        vectors_df.select("n", model.coordinates(), model.reconstruction_error())
    )
    assert np.allclose(np.abs([row[1] for row in actual]), np.abs(centred @ axes.T))
    assert np.allclose(
        [row[2] for row in actual],
        np.linalg.norm(centred - centred @ axes.T @ axes, axis=1),
    )
    assert not PrincipalAxes.fit(vectors_df, 5, 5).axes[4].any()


def test_keyset_pagination(spark):
    df = spark.range(10).repartition(3)
    assert rows(get_page_after(df, "id", None, 2)) == [(0, "1", True), (1, "1", True)]
    assert rows(get_page_after(df, "id", 7, 2)) == [(8, "9", False), (9, "9", False)]
