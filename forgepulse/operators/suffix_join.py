"""Join strings to their matching suffixes without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, length, right

from forgepulse.operators.joins import lookup


def join_by_suffix(
    df: DataFrame,
    text_col: str,
    suffixes: DataFrame,
    suffix_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Inner join ``df`` to ``suffixes`` where ``text_col`` ends with ``suffix_col`` and the ``on`` columns are equal.

    Suffixes match literally and may span the whole string. The empty suffix matches any string; nulls never match.

    A string has only one suffix of each length, so one candidate is extracted per distinct suffix length and
    matched with an equi-join. Cost scales with the number of lengths and matches, not the number of suffixes.
    The lengths are sent to every task, but are always few: n distinct lengths require n^2 / 2 suffix characters.
    """
    lengths = suffixes.select(collect_set(length(suffix_col))).scalar()
    exploded = df.withColumn("_lengths", lengths).withColumn(
        "_length", explode("_lengths")
    )
    candidates = exploded.filter(col("_length") <= length(text_col)).withColumn(
        suffix_col, right(text_col, "_length")
    )
    return lookup(
        candidates.drop("_lengths", "_length"), suffixes, [suffix_col, *on], "inner"
    )
