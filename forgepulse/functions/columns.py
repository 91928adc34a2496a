"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    sort_array,
    transform,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def once(value: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that references it, but
    the optimizer never pushes such a filter past a generator.
    """
    return explode(array(value))


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body or its lambdas reference it."""
    return transform(array(value), lambda x: body(x))[0]


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def sorted_distinct_values(values: ColumnOrName) -> Column:
    """Deduplicate and sort a string array in ascending order, dropping nulls. A null array becomes empty."""
    non_null_values = coalesce(
        array_compact(values), expr("CAST(array() AS array<string>)")
    )
    return sort_array(array_distinct(non_null_values))
