"""Deduplicate events from overlapping fetches using bounded state.

Nearly all duplicates come from the overlap between successive fetches. Keyed state catches those, and evicts an event
once the watermark, which trails the latest fetch by that overlap, has passed it. Two cases remain, and both are
reconciled against the output table: a duplicate fetched much later, and a page that arrives behind the watermark, whose
events Spark drops.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    timestamp_diff,
    timestamp_micros,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from forgepulse.functions.dates import EPOCH, timestamp_literal
from forgepulse.ingest.activity import hub_events
from forgepulse.scope import parse_time
from forgepulse.settings import OVERLAP_DAYS
from forgepulse.sources.pages import accepted
from forgepulse.sources.schemas import TABLES
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.streaming.batches import run_micro_batches

_TABLE = "distinct_events"
_EVENT_COLUMNS = list(TABLES[_TABLE].columns)


def stream_event_dedupe(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Append each distinct event to ``distinct_events`` exactly once, despite duplicate or late deliveries.

    ``dedupe_batches`` records each batch's total and backfilled delivery counts. ``dedupe_progress`` records
    Spark's metrics for the last 100 batches of each run: the watermark, state row count, and dropped row counts.
    """
    store = open_store(spark, source)
    events = accepted(hub_events(store.stream("payloads", files_per_batch))).filter(
        "created_at IS NOT NULL"
    )
    deliveries = events.select(*_EVENT_COLUMNS, "fetched_at")
    # A watermark needs an absolute timestamp. A cast would use the session time zone, where DST may skip or repeat an hour.
    fetch_timestamp = timestamp_micros(
        timestamp_diff("MICROSECOND", timestamp_literal(EPOCH), "fetched_at")
    )
    watermarked_df = deliveries.withColumn("instant", fetch_timestamp).withWatermark(
        "instant", f"{OVERLAP_DAYS} days"
    )
    deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(
        _EVENT_COLUMNS
    ).select(*_EVENT_COLUMNS)

    def append_new_events(batch_df: DataFrame, label: str) -> None:
        is_late = col("fetched_at") < timestamp_literal(
            _get_time_after_watermark(store)
        )
        store.append(
            _TABLE,
            _filter_new_events(store, batch_df.filter(isnull("fetched_at") | is_late)),
            label,
        )
        count_exprs = [
            count("fetched_at").alias("deliveries"),
            count_if(is_late).alias("backfilled"),
        ]
        store.append(
            "dedupe_batches",
            batch_df.agg(F.max("fetched_at").alias("newest_fetch"), *count_exprs),
            label,
        )

    # Union in the raw deliveries, bypassing the stateful operator, since Spark counts dropped rows but does not emit them.
    _record_progress(
        store,
        run_micro_batches(
            store,
            _TABLE,
            deliveries.unionByName(deduplicated_df, allowMissingColumns=True),
            append_new_events,
        ),
    )
    return store.read(_TABLE)


def _get_time_after_watermark(store: Store) -> datetime:
    """Return a time just after the watermark set by previous batches, which Spark tracks at millisecond precision."""
    latest_fetch = (
        store.read("dedupe_batches").agg(F.max("newest_fetch")).first()[0] or EPOCH
    )
    return max(latest_fetch - timedelta(days=OVERLAP_DAYS), EPOCH) + timedelta(
        milliseconds=1
    )


def _filter_new_events(store: Store, events: DataFrame) -> DataFrame:
    """Return distinct events not yet in the table. IDs increase over time, so the range filter skips most files."""
    id_range = events.agg(F.min("event_src_id"), F.max("event_src_id")).first()
    return events.select(*_EVENT_COLUMNS).subtract(
        store.read(_TABLE).filter(col("event_src_id").between(*id_range))
    )


def _record_progress(store: Store, reports: list[StreamingQueryProgress]) -> None:
    rows = [
        {
            "batch": report.batchId,
            "watermark": parse_time(report.eventTime["watermark"]).isoformat(),
            "state_rows": state.numRowsTotal,
            "forgotten": state.numRowsRemoved,
            "dropped_as_late": state.numRowsDroppedByWatermark,
        }
        for report in reports
        if "addBatch" in report.durationMs
        for state in report.stateOperators
    ]
    if rows:
        store.append(
            "dedupe_progress",
            store.spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1),
        )
