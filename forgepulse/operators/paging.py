"""Keyset pagination: page through a table by key rather than by offset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from forgepulse.operators.ranking import with_running_values


def get_page_after(
    df: DataFrame, key: str, cursor: int | str | None, page_size: int
) -> DataFrame:
    """Return up to ``page_size`` rows after ``cursor`` by unique ``key``, with ``next_cursor`` and ``has_next_page``.

    The key filter is pushed down to the scan and each task keeps only its top rows, so later pages cost no
    more than earlier ones.
    """
    _validate_page_size(page_size)
    remaining = (
        df
        if cursor is None
        else df.filter(col(key) > lit(cursor).cast(df.schema[key].dataType))
    )
    page = remaining.orderBy(key).limit(page_size)
    has_next = remaining.limit(page_size + 1).select(count("*") > page_size).scalar()
    return page.withColumns(
        {
            "next_cursor": page.select(F.max(key).cast("string")).scalar(),
            "has_next_page": has_next,
        }
    )


def paginate(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], page_size: int
) -> DataFrame:
    """Split each group, regardless of size, into pages. The last column of ``order_by`` is the item key."""
    _validate_page_size(page_size)
    sort_key, key = struct(*order_by), order_by[-1]
    ranked = with_running_values(
        df,
        group_by,
        order_by,
        position="position",
        before={"previous": (F.max, sort_key)},
        totals={"total": lit(1)},
    )
    return ranked.groupBy(
        *group_by, expr(f"(position - 1) DIV {page_size:d} AS page")
    ).agg(
        min_by(col("previous")[key], "position").alias("after_cursor"),
        sort_array(collect_list(sort_key))[key].alias("item_keys"),
        max_by(key, "position").alias("next_cursor"),
        expr("max(position) < max(total) AS has_next_page"),
    )


def _validate_page_size(page_size: int) -> None:
    if page_size < 1:
        raise ValueError("a page holds at least one row")
