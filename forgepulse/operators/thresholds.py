"""Otsu's method: find the threshold that best separates a group's values into a low and a high class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from forgepulse.operators.joins import lookup

NUM_BINS = 256


def otsu_thresholds(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return one ``threshold`` per group: the centre of the low class's last bin, or the value itself if all are equal.

    Rows are aggregated into a histogram first, so the search covers at most ``NUM_BINS`` rows per group.
    """
    ranges = df.groupBy(group_col).agg(
        F.min(value_col).alias("low"),
        (F.max(value_col) - F.min(value_col)).alias("span"),
    )
    bin_index = f"least(coalesce(floor(try_divide({value_col} - low, span) * {NUM_BINS}), 0), {NUM_BINS - 1})"
    histogram = (
        lookup(df, ranges, group_col, "inner")
        .groupBy(group_col, "low", "span", expr(f"{bin_index} AS bin"))
        .agg(F.count("*").cast("double").alias("count"))
    )
    per_group = Window.partitionBy(group_col)
    cumulative = per_group.orderBy("bin")
    count = F.sum("count")
    moment = F.sum(col("count") * col("bin"))
    separation = moment.over(cumulative) * count.over(per_group) - moment.over(
        per_group
    ) * count.over(cumulative)
    variance = try_divide(
        separation**2,
        count.over(cumulative) * (count.over(per_group) - count.over(cumulative)),
    )
    return (
        histogram.withColumn("variance", variance)
        .groupBy(group_col)
        .agg(
            expr(
                f"max_by(low + (bin + 0.5D) * span / {NUM_BINS}, struct(variance, -bin)) AS threshold"
            )
        )
    )
