from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from forgepulse import Scope, Store
from forgepulse.session import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    create_shared_folder,
    short_lived_stages,
    stage,
    stage_sequentially,
    stage_with_cleanup,
)
from tests.support import repo, rows


def groups(spark, *pairs):
    return spark.sql(
        f"VALUES {', '.join(map(repr, pairs))} AS t(repo_group_id, rg_name)"
    )


def test_declared_table_starts_empty_and_unknown_table_raises(store_of):
    store = store_of()
    assert store.read("releases").isEmpty()
    with pytest.raises(LookupError, match="views/nothing"):
        store.read("views/nothing")


def test_missing_source_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "typo"))


def test_overwriting_table_from_itself_preserves_source(spark, store_of):
    store = store_of(repos=[repo(1), repo(2)])
    store.write("repos", store.read("repos").filter("repo_id = 2"))
    assert rows(
        Store(spark, store.source.path, store.root.path).read("repos"), "repo_id"
    ) == [(2,)]
    assert Store(spark, store.source.path).read("repos").count() == 2


def test_failed_write_preserves_previous_version(spark, store_of):
    store = store_of()
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write(
            "numbers", spark.range(0, 8, 1, 8).selectExpr("1 DIV (id - 5) AS id")
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(4))
    assert store.read("numbers").count() == 4
    assert [Path(path).name for path in store.superseded("numbers")] == [
        "00000001-full",
        "00000002-full",
    ]


def test_labelled_append_is_idempotent(spark, store_of):
    store = store_of(repo_groups=[{"repo_group_id": 1, "rg_name": "a"}])
    for name in ("b", "again"):
        assert rows(
            store.append("repo_groups", groups(spark, (2, name)), "batch-0")
        ) == [(2, "b")]
    assert rows(store.read("repo_groups")) == [(1, "a"), (2, "b")]


def actions(spark, *pairs):
    return spark.sql(
        f"SELECT *, 'ann' AS cntrb_id FROM VALUES {', '.join(map(repr, pairs))} AS t(repo_id, actions)"
    )


def test_only_affected_partitions_are_rewritten_and_cleared_partitions_stay_empty(
    spark, store_of
):
    store = store_of(
        first_actions=[
            {"repo_id": n, "cntrb_id": "ann", "actions": 0} for n in (1, 2, 300, 600)
        ]
    )
    store.replace_keys("first_actions", actions(spark, (1, 1)))
    unaffected_df = store.read_near("first_actions", actions(spark, (601, 0)))
    assert rows(unaffected_df, "repo_id") == [(600,)]
    for count in (2, 3):
        store.replace_keys(
            "first_actions",
            actions(spark, (1, count), (900, count)),
            "once",
            actions(spark, (300, 0)),
        )
    assert rows(store.read("first_actions"), "repo_id", "actions") == [
        (1, 2),
        (2, 0),
        (600, 0),
        (900, 2),
    ]
    assert set(unaffected_df.inputFiles()) < set(
        store.read("first_actions").inputFiles()
    )
    assert rows(
        store.read_near("first_actions", actions(spark, (300, 0)), onward=True),
        "repo_id",
    ) == [(600,), (900,)]

    assert store.superseded("first_actions") == []
    store.replace_keys("first_actions", actions(spark, (600, 4)))
    assert [Path(path).name for path in store.superseded("first_actions")] == [
        "00000001-partitions"
    ]
    with pytest.raises(ValueError, match="partitions"):
        store.append("first_actions", actions(spark, (5, 5)))
    store.write("first_actions", actions(spark, (5, 5)))
    store.replace_keys("first_actions", actions(spark, (700, 7)))
    assert rows(store.read("first_actions"), "repo_id") == [(5,), (700,)]


def test_sequential_staging_deletes_intermediate_files_and_preserves_session_config(
    spark,
):
    intermediate_files = []
    original_conf = spark.conf.getAll

    def double_ids(df):
        intermediate_files.extend(df.inputFiles())
        assert (
            df.sparkSession.conf.get("spark.sql.session.timeZone")
            == original_conf["spark.sql.session.timeZone"]
        )
        return df.selectExpr("2 * id AS id")

    result_df = stage_sequentially(
        spark.range(2),
        [double_ids, double_ids, lambda df: stage_with_cleanup(df, double_ids)],
    )
    assert (
        rows(result_df) == [(0,), (8,)]
        and result_df.sparkSession is spark
        and spark.conf.getAll == original_conf
    )
    assert intermediate_files and not any(
        Path(file.removeprefix("file://")).exists() for file in intermediate_files
    )


def test_short_lived_stages_deletes_only_files_staged_in_its_context(spark):
    outer_df = stage(spark.range(3))
    with short_lived_stages():
        [[file]] = run_concurrently(
            spark, lambda: stage(spark.range(0, 3, 1, 1)).inputFiles()
        )
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists() and outer_df.count() == 3


def test_store_accepts_dataframes_as_tables(spark):
    repos_df = spark.sql("VALUES (1, 5), (2, 6), (3, 6) AS t(repo_id, repo_group_id)")
    issues_df = spark.sql("VALUES (10, 1), (20, 2), (30, 3) AS t(issue_id, repo_id)")
    store = Store(spark, tables={"repos": repos_df, "issues": issues_df})
    assert rows(
        store.read("issues", Scope(repo_group_id=6)), "issue_id", "closed_at"
    ) == [(20, None), (30, None)]
    assert rows(store.read("issues", Scope([1, 3], 6)), "issue_id") == [(30,)]


def test_staged_data_and_temporary_stores_use_shared_folder(spark):
    staged_df = stage(spark.range(3))
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_folder.removeprefix("file:") in path
        for path in [*staged_df.inputFiles(), Store(spark).root.path]
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_shared_folder(cluster_session, "stage")


def test_concurrent_steps_all_finish_before_an_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
