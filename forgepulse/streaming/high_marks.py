"""Streaming jobs that compare each row with its key's high-water mark, the latest event time in earlier fetches.

Fetches are ordered by recorded fetch time, not by arrival. A late-arriving fetch can therefore reclassify
rows that were already processed, so each batch also reprocesses the stored rows of any later fetches of its keys.
When fetches arrive in order there are none, and each month before the batch is read as one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forgepulse.functions.columns import sums
from forgepulse.ingest.contributors import parse_feed_events
from forgepulse.ingest.merging import deduplicate_within_page, with_provenance
from forgepulse.operators.joins import semi_join, anti_join, lookup, union_all
from forgepulse.operators.ranking import with_running_values
from forgepulse.operators.upsert import get_latest_values
from forgepulse.session import run_concurrently, stage
from forgepulse.settings import OVERLAP_DAYS
from forgepulse.sources.pages import PAGE_ORDER, accepted
from forgepulse.sources.schemas import TABLES
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.streaming.batches import run_micro_batches, merge_batch_into_table


def stream_contributor_feed(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest contributor feeds, skipping events older than the latest one fetched on an earlier day.

    Ingested events are upserted into ``feed_activity``. An event is deleted if a late-arriving earlier fetch causes
    all its deliveries to be skipped. Returns the ingested and skipped counts and the latest event time per contributor;
    ``feed_days`` stores the same metrics per fetch day.
    """
    store = open_store(spark, source)
    should_ingest = "(created_at < high_mark) IS NOT TRUE"

    def upsert_events(items: DataFrame, label: str) -> None:
        valid_items = deduplicate_within_page(
            items.filter(f"{should_ingest} AND repo_git <> ''").drop("high_mark"),
            ["event_id"],
        )
        store.replace_keys("taken_feed_items", valid_items, label, removing=items)
        event_ids = items.select("event_id").distinct()
        deliveries = semi_join(
            store.read_near("taken_feed_items", event_ids), event_ids, "event_id"
        ).drop("fetch_day")
        events = with_provenance(
            get_latest_values(deliveries, ["event_id"], PAGE_ORDER), "feed_activity"
        ).drop("payload_id")
        store.replace_keys("feed_activity", stage(events), label, removing=event_ids)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        store.replace_keys("feed_items", batch_df, label)
        history_df = store.read_near("feed_items", batch_df, onward=True)
        affected_items = _with_high_water_marks(
            batch_df,
            history_df,
            _update_fetch_history(store, "feed_days", batch_df, label),
            "cntrb_id",
            "fetch_day",
        )
        daily_stats = affected_items.groupBy("cntrb_id", "fetch_day").agg(
            F.max("created_at").alias("newest"),
            expr(f"count_if({should_ingest}) AS taken"),
            expr(f"count_if(NOT {should_ingest}) AS passed_over"),
        )
        run_concurrently(
            spark,
            lambda: store.replace_keys("feed_days", daily_stats, label),
            lambda: upsert_events(affected_items.filter("event_id IS NOT NULL"), label),
        )

    items = accepted(
        parse_feed_events(store.stream("payloads", files_per_batch))
    ).filter("created_at IS NOT NULL")
    run_micro_batches(
        store,
        "feed_items",
        items.selectExpr("*", "CAST(date(fetched_at) AS timestamp_ntz) fetch_day"),
        process_batch,
    )
    agg_exprs = [*sums("taken", "passed_over"), F.max("newest").alias("newest_event")]
    return store.read("feed_days").groupBy("cntrb_id").agg(*agg_exprs)


def stream_late_events(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Detect late events that a two-day fetch overlap would miss, and return the counts per repository and fetch.

    Late events are recorded in ``late_events``. They are also backfilled into ``arrived_events`` together with
    the batch's on-time events, so that table contains every event exactly once.
    """
    store = open_store(spark, source)
    fetch_key = ("repo_id", "data_collection_date")

    def classify_events(batch_df: DataFrame, label: str) -> None:
        # A retried batch may already be partially written, so exclude its events from the stored rows first.
        existing_df = anti_join(
            store.read_near("arrived_events", batch_df, onward=True),
            batch_df,
            "event_id",
        )
        fetches = _update_fetch_history(store, "event_arrivals", batch_df, label)
        events = _with_high_water_marks(
            batch_df, union_all([batch_df, existing_df]), fetches, *fetch_key
        )
        is_late = f"(created_at < high_mark - INTERVAL {OVERLAP_DAYS} DAYS) IS TRUE"
        arrival_stats = events.groupBy(*fetch_key, "high_mark").agg(
            F.max("created_at").alias("newest"),
            expr(f"count_if(NOT {is_late}) AS on_time"),
            expr(f"count_if({is_late}) AS late"),
        )
        run_concurrently(
            spark,
            lambda: store.replace_keys("event_arrivals", arrival_stats, label),
            lambda: store.replace_keys("late_events", events.filter(is_late), label),
            lambda: store.replace_keys("arrived_events", batch_df, label),
        )

    run_micro_batches(
        store,
        "arrived_events",
        store.stream("thread_events", files_per_batch),
        classify_events,
    )
    return store.read("event_arrivals").drop("newest")


def _update_fetch_history(
    store: Store, table: str, batch_df: DataFrame, label: str
) -> DataFrame:
    """Merge the batch into the monthly rollup table, and return the ``newest`` event time per key and stored fetch.

    Fetches from months before the batch are rolled up to one row per key and month.
    """
    (key_col, fetch_col), monthly_table = TABLES[table].key, f"{table}_by_month"
    updates_df = batch_df.selectExpr(
        key_col,
        f"CAST(trunc(date({fetch_col}), 'month') AS timestamp_ntz) {fetch_col}",
        "created_at newest",
    )
    merge_batch_into_table(
        store,
        monthly_table,
        updates_df,
        lambda df: df.groupBy(key_col, fetch_col).agg(F.max("newest").alias("newest")),
        label,
    )
    prior_months = store.read(monthly_table).filter(
        col(fetch_col) < updates_df.agg(F.min(fetch_col)).scalar()
    )
    return prior_months.union(
        store.read_near(table, batch_df, onward=True).select(*prior_months.columns)
    )


def _with_high_water_marks(
    batch_df: DataFrame,
    history_df: DataFrame,
    fetches: DataFrame,
    key_col: str,
    fetch_col: str,
) -> DataFrame:
    """Stage the rows that a batch may reclassify, each with the ``high_mark`` of its key's earlier fetches.

    ``history_df`` contains all rows, including the batch, and ``fetches`` the ``newest`` time of each stored fetch.
    Fetches before a key's first fetch in the batch are unaffected, and are aggregated into a single row.
    """
    first_fetches = batch_df.groupBy(key_col).agg(F.min(fetch_col).alias("start"))
    affected_df = (
        lookup(history_df, first_fetches, key_col, "inner")
        .filter(f"{fetch_col} >= start")
        .drop("start")
    )
    prior_fetches = lookup(fetches, first_fetches, key_col, "inner").filter(
        f"{fetch_col} < start"
    )
    fetch_aggregates = [
        affected_df.groupBy(key_col, fetch_col).agg(
            F.max("created_at").alias("newest")
        ),
        prior_fetches.groupBy(key_col).agg(
            F.max(fetch_col).alias(fetch_col), F.max("newest").alias("newest")
        ),
    ]
    high_water_marks = with_running_values(
        stage(union_all(fetch_aggregates)),
        [key_col],
        [fetch_col],
        before={"high_mark": (F.max, col("newest"))},
    )
    return stage(
        lookup(affected_df, high_water_marks.drop("newest"), [key_col, fetch_col])
    )
