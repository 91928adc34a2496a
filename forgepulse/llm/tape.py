"""Compute cumulative row offsets per group in pseudo-random order, without sorting a whole group in one task."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, zeroifnull

from forgepulse.functions.columns import sums
from forgepulse.operators.ranking import with_running_values
from forgepulse.session import stage

# Each group is split into at least 2^8 buckets, or more if a bucket could otherwise exceed this many rows.
ROWS_PER_BUCKET = 4096
_MIN_BUCKET_BITS = 8


class GroupOffsets(NamedTuple):
    """The ``rows`` with their ``start`` offset within the group, and the per-group ``totals`` of ``size``."""

    rows: DataFrame
    totals: DataFrame


def compute_group_offsets(df: DataFrame, group_col: str) -> GroupOffsets:
    """Compute the exclusive prefix sum of ``size`` within each group, ordered by ``turn``, then ``tie``.

    ``turn`` must be a 64-bit hash, and ``group_col`` must be non-null. The hash's leading bits split each group
    into evenly sized buckets, so a row's offset is its bucket's offset plus a running sum within the bucket. Full
    rows are shuffled once. The order of rows with equal ``turn`` and ``tie`` is nondeterministic.
    """
    bucket_bits = max((df.count() // ROWS_PER_BUCKET).bit_length(), _MIN_BUCKET_BITS)
    df = df.withColumn("piece", shiftright("turn", 64 - bucket_bits))
    size_agg = F.sum, col("size")
    bucket_sizes = stage(df.groupBy(group_col, "piece").agg(*sums("size")))
    offsets = with_running_values(
        bucket_sizes, [group_col], ["piece"], before={"piece_start": size_agg}
    ).drop("size")
    result = with_running_values(
        df, [group_col, "piece"], ["turn", "tie"], before={"start": size_agg}
    )
    start = zeroifnull("piece_start") + zeroifnull("start")
    result = result.join(offsets, [group_col, "piece"]).withColumn("start", start)
    return GroupOffsets(
        result.drop("piece", "piece_start"),
        bucket_sizes.groupBy(group_col).agg(*sums("size")),
    )
