"""SparkSession setup and helpers for staging, caching and concurrent execution."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forgepulse.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Unlike Spark's default codec, zstd also compresses hashes and other non-repeating text.
COMPACT_CODEC = "zstd"

# Limit the Arrow batch size: Python tasks hold several copies of a batch, plus working arrays many times its size.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming aggregations never evict keys, so store their state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs run many similar queries; these settings improve codegen cache reuse and reduce planning time.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **_SMALL_BATCH_SETTINGS,
}

_staged_in_block: ContextVar[list[Folder]] = ContextVar("staged_in_block")
_stage_once_in_block: ContextVar[Callable[[DataFrame], DataFrame]] = ContextVar(
    "stage_once_in_block"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults, overridden by ``settings``.

    Jobs also work with any other session. If ``master`` is omitted, it is taken from spark-submit.
    """
    builder = SparkSession.builder.appName("forgepulse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_shared_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the checkpoint directory shared by all executors.

    ``spark.checkpoint.dir`` is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgepulse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"{prefix}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame, read_session: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back, using ``read_session`` if given.

    This truncates lineage in a way that survives executor loss and gives the optimizer accurate size
    statistics. Each call gets its own staging directory, which is deleted when the application exits.
    ``compact`` uses stronger compression, trading a little time for less disk space.
    """
    staged_df, folder = _written(rows, read_session, COMPACT_CODEC if compact else None)
    _staged_in_block.get([]).append(folder)
    return staged_df


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Track the staging directories that :func:`stage` creates in this context and delete them on exit."""
    folders: list[Folder] = []
    token = _staged_in_block.set(folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def sharing() -> Iterator[None]:
    """Stage each distinct query passed to :func:`shared` only once in this context, even across concurrent steps."""
    cache: list[tuple[DataFrame, DataFrame]] = []
    lock = threading.Lock()

    def stage_once(rows: DataFrame) -> DataFrame:
        with lock:
            for source_df, staged_df in cache:
                if source_df.sameSemantics(rows):
                    return staged_df
            cache.append((rows, staged_df := stage(rows, compact=True)))
            return staged_df

    token = _stage_once_in_block.set(stage_once)
    try:
        yield
    finally:
        _stage_once_in_block.reset(token)


def shared(rows: DataFrame, alone: DataFrame | None = None) -> DataFrame:
    """Stage ``rows`` on first use in a :func:`sharing` context and reuse the result for equivalent query plans.

    Outside that context, skip staging and return ``alone`` if given, otherwise ``rows``.
    """
    if stage_once := _stage_once_in_block.get(None):
        return stage_once(rows)
    return rows if alone is None else alone


def stage_with_cleanup(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage the result of ``transform(rows)`` and clean up intermediate shuffle and staging files.

    The transform runs in a separate session that deletes shuffle files after each query, leaving the caller's
    configuration unchanged. Intermediate staging directories are deleted once the result is written.
    """
    spark = rows.sparkSession
    isolated_session = spark.newSession()
    for key, value in (
        _SMALL_BATCH_SETTINGS | spark.conf.getAll | _SHUFFLE_CLEANUP_SETTINGS
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        input_df = isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        with short_lived_stages():
            result_df, folder = _written(transform(input_df), spark)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    _staged_in_block.get([]).append(folder)
    return result_df


def stage_sequentially(
    rows: DataFrame, transforms: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``transforms`` in order, staging each result. At most two results are on disk at a time."""
    result_folders: list[Folder] = []
    for transform in transforms:
        with short_lived_stages():
            rows, folder = _written(transform(rows))
        if result_folders:
            result_folders.pop().remove()
        result_folders.append(folder)
    _staged_in_block.get([]).extend(result_folders)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to use all cores for expensive per-row work, unless there are already enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. Errors are raised only after all steps finish."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _written(
    rows: DataFrame, read_session: SparkSession | None = None, codec: str | None = None
) -> tuple[DataFrame, Folder]:
    folder = create_shared_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder.path, compression=codec)
    folder.remove_at_exit()
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(
        folder.path
    ), folder
