"""Write streaming micro-batches to the store with exactly-once semantics.

A stream reads the files that land in one table of the source folder, not data that other jobs write to the store.
Each call processes the files added since the previous run and then returns. Offsets and keyed state are
checkpointed in the store, so scheduled runs keep the tables up to date. Rows that arrive months late are still
processed. A batch rewrites only the table partitions that it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from forgepulse.session import short_lived_stages, stage
from forgepulse.sources.store import Store


def run_micro_batches(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> list[StreamingQueryProgress]:
    """Call ``handler`` with each new micro-batch and a label for its writes; return the query's recent progress.

    After a restart, Spark replays the unfinished batch with the same label, and the store skips the labelled
    writes that were already committed. The batch is staged first: keyed state advances only if a batch is
    fully evaluated, and must not advance twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages():
            handler(stage(batch_df, store.spark), f"{name}-{batch_id}")

    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", (store.root / "streams" / name).path)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query.recentProgress


def upsert_streaming_aggregate(
    store: Store, table: str, aggregate_df: DataFrame
) -> DataFrame:
    """Upsert a streaming aggregate into a table, and return the table.

    Each batch contains the full new value of every updated key, so the write is idempotent.
    """
    run_micro_batches(
        store,
        table,
        aggregate_df,
        lambda updates_df, _: store.replace_keys(table, updates_df),
        mode="update",
    )
    return store.read(table)


def merge_batch_into_table(
    store: Store,
    table: str,
    batch_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Union a batch with the existing rows of the affected partitions, apply ``combine``, and write the result."""
    store.rewrite(
        table,
        batch_df,
        lambda existing_df: combine(existing_df.unionByName(batch_df)),
        label,
    )
