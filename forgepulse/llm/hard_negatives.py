"""Mine (anchor, positive, hard negative) triplets for contrastive training.

Negatives that score above the positive are often mislabelled positives, and those far below it provide no training
signal, so negatives are selected from a score window just below the positive's score. All searches are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    sort_array,
    struct,
    transform,
    when,
)

from forgepulse.functions.columns import ColumnOrName
from forgepulse.llm.vector_index import GREATEST_SCORE, LEAST_SCORE, VectorIndex
from forgepulse.session import stage


def mine_hard_negatives(
    embeddings_df: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    **index_options: int,
) -> DataFrame:
    """Find the hardest negatives for each anchor-positive pair in rows of ``vec_id``, ``label`` and ``embedding``.

    A row's score is the inner product of its quantised vector (see :func:`quantise_vector`) with the anchor's. Rows
    are ranked by descending score, then ascending id. An anchor's positives are the top rows with the same label and
    a different id. For each positive, the negatives are the top rows with a different label whose score is within
    ``window_percent`` of the positive's (inclusive), so a positive with a score below zero has none. Fewer positives
    or negatives than requested may be returned.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    A row is excluded if its id, label or vector is null, if a component is null or non-finite, or if its scores
    could overflow a long. Short vectors are zero-padded. Duplicate rows count separately in every role. Other
    columns are ignored. ``index_options`` are passed to :meth:`VectorIndex.build` and affect only performance.
    """
    low, high = window_percent
    if min(n_positives, n_negatives) < 1 or not 0 <= low < high < 200:
        raise ValueError(
            "ask for a positive and a negative, in a window that lies between 0 and 200 percent"
        )
    vectors_df = embeddings_df.select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        quantise_vector("embedding", scale),
        is_anchor,
    ).toDF("id", "label", "vector", "is_anchor")
    index = VectorIndex.build(
        vectors_df, max(n_positives, n_negatives), **index_options
    )
    anchors_df = index.rows.filter("is_anchor").withColumnRenamed("number", "query")

    ranked_positives = sort_array(collect_list(struct("rank", "id", "score"))).alias(
        "positives"
    )
    anchors_df = stage(
        anchors_df.join(
            _find_top_positives(index, anchors_df, n_positives)
            .groupBy("query")
            .agg(ranked_positives),
            "query",
        )
    )
    # Use decimal arithmetic to keep the window bounds exact.
    score_windows_df = anchors_df.selectExpr(
        "*",
        f"transform(positives.score, score -> bigint(ceil(score * {low / 100:.2f}BD))) AS lows",
        f"transform(positives.score, score -> bigint(floor(score * {high / 100:.2f}BD))) AS highs",
    )
    negatives_df = index.search(
        index.route(score_windows_df), n_negatives, same_label=False
    )
    return negatives_df.join(
        anchors_df.selectExpr("query", "id AS anchor_id", "positives"), "query"
    ).selectExpr(
        "anchor_id",
        "positives[int(window)].id AS positive_id",
        "rank",
        "id AS negative_id",
        "positives[int(window)].score AS positive_score",
        "score AS negative_score",
    )


def quantise_vector(vector: ColumnOrName, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to a long, or null if out of range, for exact scores and ties."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def _find_top_positives(index: VectorIndex, anchors_df: DataFrame, k: int) -> DataFrame:
    """Return each anchor's top ``k`` same-label rows, using its own leaf's k-th score, if any, as a lower bound."""
    unbounded_df = anchors_df.selectExpr(
        "*", f"array({LEAST_SCORE}) AS lows", f"array({GREATEST_SCORE}) AS highs"
    )
    leaf_neighbours_df = index.search(
        index.route_home(unbounded_df), k, same_label=True
    )
    bounded_df = unbounded_df.join(
        leaf_neighbours_df.filter(col("rank") == k).select("query", "score"),
        "query",
        "left",
    )
    bounded_df = bounded_df.withColumn("lows", expr("nvl2(score, array(score), lows)"))
    return index.search(index.route(bounded_df), k, same_label=True)
