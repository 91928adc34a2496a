from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from forgepulse import Store
from forgepulse.operators import hot_keys
from forgepulse.session import build_session
from tests.support import (
    THREE_PARTITIONS_CONF,
    append_source_rows,
    get_physical_plan,
    settings,
)


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a DST time zone. Results must not depend on the session time zone."""
    test_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = build_session("local[*]", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def store_of(spark, tmp_path_factory):
    """Return a factory that builds a Store whose source contains only the given rows for each table."""

    def make_store(**tables: list[dict]) -> Store:
        source = tmp_path_factory.mktemp("source")
        for name, rows in tables.items():
            append_source_rows(source, name, rows)
        return Store(spark, str(source), str(tmp_path_factory.mktemp("store")))

    return make_store


@pytest.fixture
def tiny_store(spark, tiny, tmp_path) -> Store:
    return Store(spark, tiny, str(tmp_path / "store"))


@pytest.fixture
def small_groups_are_hot(spark, monkeypatch):
    """Force small groups through the hot-key code path and prevent their partitions from being coalesced."""
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 3)
    with settings(spark, THREE_PARTITIONS_CONF):
        yield


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def recording_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(recording_write))
    return plans


@pytest.fixture(scope="session")
def finished_cases() -> dict:
    return {}


@pytest.fixture
def together(request, finished_cases):
    """Run all selected cases of a test parametrized by ``name`` concurrently to improve Spark utilization.

    The first case submits every check and waits for completion; each case then reports its own result.
    """

    def run_concurrently(check) -> None:
        if request.function not in finished_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                names = [case.callspec.params["name"] for case in cases]
                finished_cases[request.function] = {
                    name: pool.submit(check, name) for name in names
                }
        finished_cases[request.function][request.node.callspec.params["name"]].result()

    return run_concurrently
