"""Joins that keep tasks balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    struct,
    zeroifnull,
)

from forgepulse.operators import hot_keys
from forgepulse.session import stage

# Maximum Bloom filter size in 64-bit words. At six keys per word, the false positive rate is about 2%.
FILTER_WORDS = 1 << 19


def lookup(
    facts: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, letting Spark split hot keys across tasks.

    Spark broadcasts ``table`` if its runtime size allows. Otherwise, adaptive query execution (AQE) splits
    skewed partitions of ``facts`` and replicates the matching partition of ``table``. AQE only does this
    if the join has its own shuffles, not if it shares them with an upstream or downstream aggregate on the
    same key, which is exactly where hot keys occur. An extra join key that is always zero, but cannot be
    constant-folded by the optimizer, forces separate shuffles without changing the result.

    ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``; other join types cannot be split.
    """
    key = _key_columns(key)
    zero = expr(f"pmod(hash({key[0]}), 1)")
    return (
        facts.withColumn("_zero", zero)
        .join(table.withColumn("_zero", zero), [*key, "_zero"], how)
        .drop("_zero")
    )


def with_likely_match(
    rows: DataFrame, other: DataFrame, key: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if the row's key may occur in ``other``, without shuffling ``rows``.

    The keys of ``other``, including nulls, are broadcast as a bounded-size Bloom filter. The false positive
    rate grows with the number of keys, but there are no false negatives.
    """
    key = _key_columns(key)
    # Cast to common types, because equal numbers of different widths hash differently.
    common_types = rows.select(key).union(other.select(key)).dtypes
    digest = f"xxhash64({', '.join(f'CAST({name} AS {dtype})' for name, dtype in common_types)})"
    word_index = expr(f"{digest} & {FILTER_WORDS - 1}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(
        flag_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def split_by_likely_match(
    rows: DataFrame, other: DataFrame, key: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``other`` and definite non-matches.

    Only the possible matches need to be shuffled for a join. Each result scans ``rows`` separately.
    """
    flagged = with_likely_match(rows, other, key, "_likely")
    return flagged.filter("_likely").drop("_likely"), flagged.filter(
        "NOT _likely"
    ).drop("_likely")


def sparse_lookup(
    facts: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup` where few rows match. Definite non-matches skip the shuffle, however large ``table`` is."""
    candidates, unmatched = split_by_likely_match(facts, table, key)
    joined = lookup(candidates, table, key, how)
    return joined if how in ("inner", "left_semi") else union_all([joined, unmatched])


def salted_lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    hot: DataFrame | None,
    how: str = "left",
) -> DataFrame:
    """Run a :func:`lookup` that salts the ``hot`` keys, as returned by ``hot_keys``, up front.

    AQE only splits very large partitions, which is not enough when expensive per-row work follows
    the join. Here a hot key's rows are salted by input partition id, and its rows in ``table``
    are replicated once per salt value.
    """
    if hot is None:
        return lookup(facts, table, key, how)
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    # Staging the few replicated rows keeps the size estimate accurate, so a small table is still broadcast.
    replicas = stage(
        table.join(hot, is_hot).selectExpr(
            *table.columns, "explode(sequence(1, _shares - 1)) AS _salt"
        )
    )
    salt = expr("coalesce(spark_partition_id() % _shares, 0)")
    salted = (
        facts.join(hot, is_hot, "left").withColumn("_salt", salt).drop(*hot.columns)
    )
    return salted.join(
        table.withColumn("_salt", lit(0)).unionByName(replicas), [key, "_salt"], how
    ).drop("_salt")


def bounded_lookup(
    facts: DataFrame,
    key: Sequence[str],
    enrich_keys: Callable[[DataFrame], DataFrame],
    row_id_col: str,
) -> DataFrame:
    """Enrich wide rows with the columns that ``enrich_keys`` adds to their distinct keys. The join is null-safe.

    However many joins the enrichment needs, the rows are shuffled once and never sorted. Spark sizes tasks by
    compressed bytes, a poor estimate of the memory repetitive rows need, so partitions are sized by row count.
    Rows with a hot key are salted by ``row_id_col``.
    """
    keys = stage(
        enrich_keys(facts.groupBy(*key).agg(count("*").alias("_rows"))), compact=True
    )
    num_tasks = hot_keys.task_count(
        facts.sparkSession, keys.agg(zeroifnull(F.sum("_rows"))).first()[0]
    )
    num_salts = ceil(col("_rows") / hot_keys.HOT_KEY_ROWS)
    keys = keys.withColumns({"_key": struct(*key), "_shares": num_salts}).drop(
        *key, "_rows"
    )
    hot_df = broadcast(keys.filter("_shares > 1").select("_key", "_shares"))
    salted = (
        facts.withColumn("_key", struct(*key)).drop(*key).join(hot_df, "_key", "left")
    )
    salted = salted.withColumn(
        "_salt", expr(f"coalesce(pmod(xxhash64({row_id_col}), _shares), 0)")
    )
    replicas = keys.withColumn("_salt", expr("explode(sequence(0, _shares - 1))"))
    salted, replicas = (
        side.drop("_shares").repartition(num_tasks, "_key", "_salt")
        for side in (salted, replicas)
    )
    joined = salted.join(replicas.hint("shuffle_hash"), ["_key", "_salt"], "left")
    return joined.select("_key.*", "*").drop("_key", "_salt")


def semi_join(rows: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``."""
    return lookup(rows, other.select(_key_columns(key)), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return lookup(rows, other.select(_key_columns(key)), key, "left_anti")


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children, returning each parent once per child, or once with nulls if it has none.

    Spark never splits skewed partitions on the right side of a left join, which is where the hot keys are
    here. The join is therefore rewritten as the union of an inner join and an anti join.
    """
    unmatched_parents = anti_join(parents, children.select(key).distinct(), key).select(
        *parents.columns
    )
    return union_all([unmatched_parents, lookup(children, parents, key, "inner")])


def left_join_all(rows: DataFrame, key: str, *tables: DataFrame) -> DataFrame:
    """Left join each table to ``rows``. All inputs must be unique per key, and the joins share one partitioning."""
    return reduce(lambda acc, table: acc.join(table, key, "left"), tables, rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _key_columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
