"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks of words.

The mix has a fixed number of blocks (the seats, in apportionment terms), spread evenly over the shards. A source's
k-th block, counted from 0, has the quotient target / (2k + 1). Blocks are allocated in descending quotient order, one
shard at a time. Every shard therefore gets a whole number of blocks from each source, and any prefix of the shards is
itself apportioned to the targets, so training can stop after any shard.

The quotas are then filled by seeded sampling. Each source's documents are shuffled, concatenated once per epoch and
split into blocks, and the first blocks are taken. This is as random as sampling from fixed blocks, but it truncates
only one document per source instead of one per block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from forgepulse.llm.rows import WORD_PATTERN, restore_columns, stash_columns, whole_text
from forgepulse.llm.tape import compute_group_offsets
from forgepulse.operators.joins import lookup
from forgepulse.operators.ranking import with_running_values
from forgepulse.session import stage


class MixResult(NamedTuple):
    """The output of :func:`mix_sources`.

    ``documents`` has every input row once, with its ``size``, its source's ``source_size``, ``target`` and per-shard
    block ``quotas``, and the number of words ``taken`` from it, including repeats. ``draws`` has one row per document
    and ``epoch`` in which at least half of it is sampled, with the ``mix_shard`` that contains its midpoint.
    ``quotas`` has the number of ``blocks`` per ``mix_shard`` and ``source``, omitting zero counts.
    """

    documents: DataFrame
    draws: DataFrame
    quotas: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    shards: int = 24,
    seed: int = 0,
    block_size: int = 1024,
) -> MixResult:
    """Sample ``budget`` times the corpus word count, in proportion to ``weights`` (``source``, ``weight``).

    Words are delimited by ASCII whitespace. Null is treated as a regular source. Duplicate weights for a source are
    summed, and sources without a positive weight are not sampled. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed among the other sources by weight.

    A source contributes its allocated blocks of ``block_size`` words, as far as its epochs can fill them. Ties between
    quotients go to the source that sorts first, nulls first. A source with a positive target but no allocated block
    gets an extra one in the last shard. Smaller blocks match the targets more closely at no extra cost. A source is
    exhausted before any of its documents is repeated, and at most one of them is truncated. Texts without words are
    never sampled.
    """
    if budget < 0 or min(max_epochs, shards, block_size) < 1:
        raise ValueError(
            "the budget may not be negative, and there must be an epoch, a shard and a word in a block"
        )
    offsets = compute_group_offsets(
        stash_columns(
            docs,
            origin=_origin(),
            size=regexp_count(whole_text(), lit(WORD_PATTERN)).cast("long"),
            turn=xxhash64(lit(seed), "doc_id"),
            tie=xxhash64("text"),
        ),
        "origin",
    )
    targets = stage(
        _compute_source_targets(offsets.totals, weights, budget, max_epochs)
    )
    sources = targets.join(
        _apportion_blocks(targets, shards, block_size), "origin", "left"
    )
    sources = sources.withColumn(
        "seats", expr(f"coalesce(seats, array_repeat(0L, {shards:d}))")
    )
    shard_quotas = expr(
        "transform(seats, (so_far, shard) -> so_far - zeroifnull(get(seats, shard - 1)))"
    )
    sources = stage(
        sources.withColumns(
            {"quotas": shard_quotas, "won": array_max("seats") * block_size}
        )
    )

    rows = lookup(offsets.rows, sources, "origin")
    starts = expr(
        f"transform(sequence(0, {max_epochs - 1:d}), epoch -> start + epoch * source_size)"
    )
    words_per_epoch = transform(
        starts, lambda start: least(greatest(col("won") - start, lit(0)), "size")
    )
    documents = rows.withColumn(
        "taken", aggregate(words_per_epoch, lit(0).cast("long"), lambda acc, x: acc + x)
    )

    midpoints = transform(starts, lambda start: start + expr("(size - 1) DIV 2"))
    draws = rows.select("*", posexplode(midpoints).alias("epoch", "middle")).filter(
        "size > 0 AND middle < won"
    )
    draws = draws.withColumn(
        "mix_shard",
        expr(f"size(filter(seats, so_far -> so_far * {block_size:d} <= middle))"),
    )
    return MixResult(
        restore_columns(
            documents, docs, "size", "source_size", "target", "quotas", "taken"
        ),
        restore_columns(draws, docs, "epoch", "mix_shard"),
        sources.selectExpr(
            "origin.source", "posexplode(quotas) AS (mix_shard, blocks)"
        ).filter("blocks > 0"),
    )


def _origin() -> Column:
    """Return the row's source wrapped in a struct, for use as a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``: its weight times a common scale factor, up to its cap.

    This is water-filling: sources reach their caps in order of cap / weight. Assuming that exactly the sources before
    a given one are capped yields a lower bound on the scale factor. The bound is exact for one source, so the maximum
    over all sources is the scale factor.
    """
    weight = F.sum(col("weight").cast("double")).alias("weight")
    valid_weights = (
        weights.groupBy(_origin().alias("origin"))
        .agg(weight)
        .filter("weight > 0 AND NOT isnan(weight)")
    )
    sources = sizes.join(valid_weights, "origin", "left").withColumn(
        "cap", expr(f"nvl2(weight, size * {max_epochs:d}, 0)")
    )
    sources = with_running_values(
        stage(sources.withColumn("everyone", lit(0))),
        ["everyone"],
        [col("cap") / col("weight"), "origin"],
        before={
            "caps_before": (F.sum, col("cap")),
            "weight_before": (F.sum, col("weight")),
        },
        totals={"all_sizes": col("size"), "all_weight": col("weight")},
    )
    remaining = budget * col("all_sizes") - zeroifnull("caps_before")
    scale = sources.agg(
        F.max(try_divide(remaining, col("all_weight") - zeroifnull("weight_before")))
    ).first()[0]
    target = least(col("weight") * (scale or 0.0), "cap")
    return sources.select(
        "origin", col("size").alias("source_size"), target.alias("target")
    )


def _apportion_blocks(targets: DataFrame, shards: int, block_size: int) -> DataFrame:
    """Return the cumulative block count at the end of each shard (``seats``) for each source with a positive target.

    A source's number of quotients above any cutoff equals its rounded share of some total, and the rounding error
    across n sources is at most n / 2. Only about 2n quotients near each shard boundary are therefore undecided, and
    only those are materialized and ranked, regardless of how many blocks the mix has.
    """
    active_sources = targets.filter("target > 0")
    n_sources, total = active_sources.agg(
        count("*"), F.sum(col("target").cast("decimal(28, 6)"))
    ).first()
    n_blocks = int(float(total or 0) / block_size + 0.5)

    def rounded_share(margin: float) -> Column:
        return greatest(
            floor((col("filled") + margin) * col("target") / float(total or 1) + 0.5),
            lit(0),
        )

    shard_ends = active_sources.withColumn(
        "shard", expr(f"explode(sequence(1, {shards:d}))")
    )
    shard_ends = shard_ends.withColumn(
        "filled", expr(f"shard * {n_blocks}L DIV {shards:d}")
    )
    candidates = shard_ends.withColumn("certain", rounded_share(-n_sources / 2 - 1))
    candidates = candidates.withColumn(
        "block", explode(sequence("certain", rounded_share(n_sources / 2 + 1)))
    )
    ranked = with_running_values(
        candidates.withColumn("quotient", expr("target / (2 * block + 1)")),
        ["shard"],
        [desc("quotient"), "origin"],
        position="place",
        totals={"all_certain": expr("if(block = certain, certain, 0)")},
    )
    allocated_sql = f"greatest(min(certain) + count_if(all_certain + place <= filled), int(shard = {shards:d})) AS held"
    by_shard = sort_array(collect_list(struct("shard", "held")))["held"]
    return (
        ranked.groupBy("origin", "shard")
        .agg(expr(allocated_sql))
        .groupBy("origin")
        .agg(by_shard.alias("seats"))
    )
