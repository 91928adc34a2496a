"""Upsert incoming rows into a stored table by natural key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, struct, xxhash64
from pyspark.sql.types import StructField, StructType

from forgepulse.operators.joins import (
    anti_join,
    lookup,
    split_by_likely_match,
    union_all,
)

# Number of hash buckets used to generate new ids, each with an independent counter.
ID_BUCKETS = 8192


def get_latest_values(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    whole: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to one row per key, taking each other column's latest non-null value by ``order_by``.

    Struct fields are resolved individually. The columns in ``whole`` are treated as a unit and taken
    unchanged from the latest record, including nulls.
    """
    recency = f"struct({', '.join(order_by)})"

    def build_latest_expr(field: StructField) -> str:
        if field.name in whole:
            return f"max_by({field.name}, {recency})"
        return _map_leaf_fields(
            field, lambda path: f"max_by({path}, if({path} IS NULL, NULL, {recency}))"
        )

    value_fields = [field for field in df.schema if field.name not in key]
    return df.groupBy(*key).agg(
        *[
            F.expr(f"{build_latest_expr(field)} AS {field.name}")
            for field in value_fields
        ]
    )


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    *,
    id_column: str | None = None,
    ids_above: int = 0,
    whole: Sequence[str] = (),
) -> DataFrame:
    """Return ``stored`` with ``batch`` merged in. Batch keys must be unique and non-null.

    A null in the batch keeps the stored value, except in the ``whole`` columns. Existing rows keep their
    ``id_column`` and inserted rows get unused ids. The ``change`` column records each row's outcome:
    ``kept``, ``updated`` or ``inserted``. The merge is idempotent. If ``stored`` is only a subset of
    its table, ``ids_above`` must be the maximum id of the full table.

    Stored rows that cannot match the batch skip the shuffle. The rest are merged using two left joins. Unlike
    a full outer join, these let Spark broadcast a small batch, and unlike an anti join, both reuse the shuffles
    that produced the batch.
    """
    value_fields = [field for field in batch.schema if field.name not in key]
    stored_columns = stored.columns

    def build_merge_expr(field: StructField) -> str:
        if field.name not in stored_columns:
            return f"_batch.{field.name}"
        if field.name in whole:
            expr = f"_batch.{field.name}"
        else:
            expr = _map_leaf_fields(
                field, lambda path: f"coalesce(_batch.{path}, {path})"
            )
        return f"if(_batch IS NULL, {field.name}, {expr})"

    exprs = {name: name for name in stored_columns} | {
        field.name: build_merge_expr(field) for field in value_fields
    }
    batch = batch.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    packed = batch.select(
        *key, struct(*[field.name for field in value_fields]).alias("_batch")
    )
    candidates, unmatched = split_by_likely_match(stored, batch, key)
    existing = candidates.join(packed, list(key), "left").selectExpr(
        *[f"{expr} AS {name}" for name, expr in exprs.items()],
        "if(_batch IS NULL, 'kept', 'updated') AS change",
    )
    flagged = batch.join(
        candidates.selectExpr(*key, "true AS _is_stored"), list(key), "left"
    )
    inserted = flagged.filter("_is_stored IS NULL").drop("_is_stored")
    if id_column:
        inserted = with_new_ids(inserted, key, id_column, stored, ids_above)
    return union_all(
        [
            existing,
            unmatched.withColumn("change", lit("kept")),
            inserted.withColumn("change", lit("inserted")),
        ]
    )


def update(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``stored`` with matching rows updated from ``changes``, which must be unique per key."""
    update_cols = [name for name in changes.columns if name not in key]
    packed = changes.select(*key, struct(*update_cols).alias("_changes"))
    exprs = {
        name: F.expr(f"if(_changes IS NULL, {name}, _changes.{name})")
        for name in update_cols
    }
    return lookup(stored, packed, key).withColumns(exprs).select(*stored.columns)


def replace_rows(
    stored: DataFrame, replacements: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return ``stored`` with the rows matching ``keys`` removed and ``replacements`` appended."""
    return (
        anti_join(stored, keys, keys.columns)
        .select(*stored.columns)
        .unionByName(replacements)
    )


def with_new_ids(
    df: DataFrame,
    key: Sequence[str],
    id_column: str,
    stored: DataFrame,
    ids_above: int = 0,
) -> DataFrame:
    """Assign surrogate ids greater than ``ids_above`` and every id in ``stored``. Rows must be unique per key.

    Keys are hashed into buckets, and each bucket generates ids with its own offset and a stride of ``ID_BUCKETS``.
    No task processes all rows, and ids are deterministic given the keys, so a retried task assigns the same ones.
    """
    max_id = stored.selectExpr(f"greatest(max({id_column}), {ids_above:d})").scalar()
    index_in_bucket = (
        row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("bigint") - 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*key), lit(ID_BUCKETS)))
        .withColumn(id_column, index_in_bucket * ID_BUCKETS + col("_lane") + 1)
        .withColumn(id_column, col(id_column) + max_id)
        .drop("_lane")
    )


def _map_leaf_fields(field: StructField, build_expr: Callable[[str], str]) -> str:
    """Return SQL that applies ``build_expr`` to a column, or to each of its fields if it is a struct."""
    if not isinstance(field.dataType, StructType):
        return build_expr(field.name)
    field_exprs = [
        build_expr(f"{field.name}.{name}") + f" AS {name}"
        for name in field.dataType.names
    ]
    return f"struct({', '.join(field_exprs)})"
