"""Shared loader logic: quarantine invalid records and upsert the valid ones into a table.

Loaders pass in *items*: rows with the target table's columns plus their page's ``LINEAGE_COLUMNS``. Pages are
applied in fetch order. Within a page, only the first item per key is kept. Each column takes its latest
non-null value, with the stored row treated as the oldest. Replaying pages is therefore idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from forgepulse.operators.joins import anti_join, split_by_likely_match, union_all
from forgepulse.operators.ranking import first_per_key
from forgepulse.operators.upsert import get_latest_values, replace_rows, upsert
from forgepulse.session import run_concurrently, stage
from forgepulse.settings import VERSION
from forgepulse.sources.pages import LINEAGE_COLUMNS, PAGE_ORDER, accepted
from forgepulse.sources.schemas import TABLES
from forgepulse.sources.store import Store

IS_NEW_EXPR = "change = 'inserted' AS is_new"


def select_rejected_items(items: DataFrame) -> DataFrame:
    """Return the lineage and rejection reason of each invalid page or skipped item."""
    return items.filter("problem IS NOT NULL").select(*LINEAGE_COLUMNS)


def quarantine_rejects(store: Store, table: str, items: DataFrame) -> DataFrame:
    """Write rejected items to ``rejected/<table>``, replacing earlier rejections for the same pages."""
    quarantine_table = f"rejected/{table}"
    return store.write(
        quarantine_table,
        replace_rows(
            store.read(quarantine_table),
            select_rejected_items(items),
            items.select("payload_id"),
        ),
    )


def load_valid_items(
    store: Store,
    table: str,
    items: DataFrame,
    load: Callable[[DataFrame], DataFrame],
    staged: bool = False,
) -> DataFrame:
    """Quarantine the invalid items, pass the valid ones to ``load``, and return its result.

    The items are staged unless their pages already were, so pages are parsed only once and the load is planned
    with the actual batch size.
    """
    items = items if staged else stage(items)
    return run_concurrently(
        store.spark,
        lambda: load(accepted(items)),
        lambda: quarantine_rejects(store, table, items),
    )[0]


def deduplicate_within_page(items: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first item per key within each page."""
    return first_per_key(items, ["payload_id", *key_cols], ["position"]).drop(
        "position"
    )


def with_provenance(df: DataFrame, table: str) -> DataFrame:
    """Replace the page's ``kind`` and ``fetched_at`` columns with the provenance columns."""
    provenance = {
        "tool_source": lit(f"{table} loader"),
        "tool_version": lit(VERSION),
        "data_source": col("kind"),
        "data_collection_date": col("fetched_at"),
    }
    return df.withColumns(provenance).drop("kind", "fetched_at")


def apply_upserts(
    stored: DataFrame,
    table: str,
    updates: DataFrame,
    whole: Sequence[str] = (),
    ids_above: int = 0,
) -> DataFrame:
    """Upsert ``updates`` into the stored rows. ``updates`` must have at most one row per key and page."""
    table_spec = TABLES[table]
    batch = with_provenance(
        get_latest_values(updates, table_spec.key, PAGE_ORDER, whole), table
    ).drop("payload_id")
    return upsert(
        stored,
        batch,
        table_spec.key,
        id_column=table_spec.id_column,
        ids_above=ids_above,
        whole=whole,
    )


def merge_items(
    store: Store,
    table: str,
    items: DataFrame,
    *,
    whole: Sequence[str] = (),
    stored: DataFrame | None = None,
    staged: bool = False,
) -> DataFrame:
    """Quarantine the invalid items, upsert the valid ones into a table, and return the written table.

    The result includes the ``change`` column from :func:`upsert`. If given, ``stored`` is used instead of reading the table.
    """
    merge = partial(merge_sound_items, store, table, whole=whole, stored=stored)
    return load_valid_items(store, table, items, merge, staged)


def merge_sound_items(
    store: Store,
    table: str,
    items: DataFrame,
    *,
    whole: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Upsert already validated items into a table. This is the step of :func:`merge_items` after the quarantine.

    The initial load writes the full table. If it is partitioned, later loads rewrite only the partitions with their keys.
    """
    table_spec = TABLES[table]
    # Repartition by key so that deduplication within pages, deduplication across pages and the join share one shuffle.
    updates = deduplicate_within_page(
        items.repartition(*table_spec.key), table_spec.key
    )
    if stored is not None or not (
        table_spec.partitioned_by and store.has_written(table)
    ):
        stored = store.read(table) if stored is None else stored
        return store.write(table, apply_upserts(stored, table, updates, whole))
    ids_above = get_max_id(store.read(table), table_spec.id_column)
    # The upsert scans the stored rows several times, so prefilter them to those that may match the batch.
    candidates, _ = split_by_likely_match(
        store.read_near(table, items), items, table_spec.key
    )
    upserted = stage(
        filter_upserted_rows(
            apply_upserts(
                stage(candidates, compact=True), table, updates, whole, ids_above
            )
        )
    )
    store.merge_keys(table, upserted)
    unchanged = anti_join(store.read(table), upserted, table_spec.key).withColumn(
        "change", lit("kept")
    )
    return union_all([upserted, unchanged])


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum value of ``id_column``, or 0 if there is none."""
    return df.agg(zeroifnull(F.max(id_column))).first()[0]


def filter_upserted_rows(merged: DataFrame) -> DataFrame:
    """Return the rows of a merged table that were inserted or matched."""
    return merged.filter("change <> 'kept'")
