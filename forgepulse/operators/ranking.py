"""Ranks and running values within groups of any size.

A plain window sorts a whole group in one task. The operators here avoid that for large groups: top-k rows
are limited before the shuffle, and running values split skewed groups into slices processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from forgepulse.functions.columns import ColumnOrName, sums
from forgepulse.operators.hot_keys import hot_keys
from forgepulse.operators.joins import union_all
from forgepulse.session import stage

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each map task before the shuffle, so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit:d}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order``."""
    return top_per_group(df, key, order, 1, "_rank").drop("_rank")


def with_running_values(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    position: str | None = None,
    before: Mapping[str, RunningAggregate] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add row numbers, running aggregates and totals per group. Null keys are treated as equal.

    ``position`` names a column for the 1-based row number within the group. ``before`` maps column names
    to aggregates over the preceding rows (null for the first row), and ``totals`` maps column names to
    expressions summed over the whole group.

    Groups are counted eagerly to detect hot keys, so stage ``df`` first if it is expensive to compute.
    """
    windows = _RunningWindows(group, order, position, before or {}, totals or {})
    hot_df = hot_keys(df, struct(*group))
    if hot_df is None:
        return windows.over(df, sliced=None)
    is_hot = struct(*group) == col("_hot_key")
    return windows.over(
        df.join(hot_df, is_hot, "left_anti"),
        windows.slice(df.join(hot_df, is_hot, "left_semi")),
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], position: str
) -> DataFrame:
    """Add a global 1-based row number by ``order``, treating all rows as one group that is always sliced."""
    windows = _RunningWindows(["_all"], order, position, {}, {})
    sliced = windows.slice(df.withColumn("_all", lit(0)))
    return windows.over(None, sliced).drop("_all")


@dataclass(frozen=True)
class _RunningWindows:
    """Computes the window aggregates for :func:`with_running_values` and propagates them across slices."""

    group: Sequence[str]
    order: Sequence[ColumnOrName]
    position: str | None
    before: Mapping[str, RunningAggregate]
    totals: Mapping[str, Column]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition groups into slices of roughly equal size, numbered in order by ``_slice``.

        The source partition ID is a tiebreaker, so even identical rows can be split across slices.
        The result is staged because the sampled range boundaries could change on recomputation.
        """
        tagged_df = df.withColumn("_origin", spark_partition_id())
        partitioned_df = tagged_df.repartitionByRange(
            *self.group, *self.order, "_origin"
        ).drop("_origin")
        return stage(partitioned_df.withColumn("_slice", spark_partition_id()))

    def over(self, whole: DataFrame | None, sliced: DataFrame | None) -> DataFrame:
        """Apply the windows to whole groups and slices, seeding each slice with a summary row of the others."""
        input_exprs = {
            name: value for name, (_, value) in self._running.items()
        } | dict(self.totals)
        dfs = [df.withColumns(input_exprs) for df in (whole, sliced) if df is not None]
        group, order = self.group, self.order
        if sliced is not None:
            dfs.append(self._leads(dfs[-1]))
            group = [*group, "_slice"]
            order = [desc("_is_lead"), *order]

        window_exprs = self._folds(group, order)
        if self.position:
            window_exprs[self.position] = (
                coalesce(window_exprs[self.position], lit(0)) + 1
            )
        result_df = union_all(dfs).withColumns(window_exprs)
        return (
            result_df
            if sliced is None
            else result_df.filter("_is_lead IS NULL").drop("_is_lead", "_slice")
        )

    @property
    def _running(self) -> Mapping[str, RunningAggregate]:
        return (
            {**self.before, self.position: (F.sum, lit(1))}
            if self.position
            else self.before
        )

    def _folds(
        self, group: Sequence[str], order: Sequence[ColumnOrName]
    ) -> dict[str, Column]:
        group_window = Window.partitionBy(*group)
        preceding_window = group_window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_exprs = {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in self._running.items()
        }
        return running_exprs | {
            name: F.sum(name).over(group_window) for name in self.totals
        }

    def _leads(self, sliced: DataFrame) -> DataFrame:
        """Build one seed row per slice, with running aggregates of preceding slices and totals of all others."""
        slice_aggs_df = sliced.groupBy(*self.group, "_slice").agg(
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in self._running.items()],
            *sums(*self.totals),
        )
        seed_exprs = self._folds(self.group, ["_slice"])
        seed_exprs |= {
            name: seed_exprs[name] - zeroifnull(name) for name in self.totals
        }
        return slice_aggs_df.withColumns({**seed_exprs, "_is_lead": lit(True)})
