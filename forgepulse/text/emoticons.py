"""A user-supplied lookup table of emoticons and their meanings, used by the sentiment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    explode,
    expr,
    get,
    lit,
    ltrim,
    md5,
    octet_length,
    split,
    transform,
    try_element_at,
)

from forgepulse.functions.strings import null_if_empty, strip
from forgepulse.operators.joins import lookup
from forgepulse.sources.store import Source, open_store

# A table within both limits is sent to every task as a single map. Larger tables are joined instead.
MAX_SHARED_EMOTICONS = 1000
MAX_BROADCAST_BYTES = 1 << 20

_MEANINGS_MAP_EXPR = (
    "map_from_entries(collect_list(struct(emoticon, meaning))) AS _meanings"
)


def load_emoticons(spark: SparkSession, source: Source, path: str) -> DataFrame:
    """Overwrite the ``emoticons`` table from TSV files of emoticon and meaning, ignoring any extra columns.

    The files have no header and no quoting, since emoticons often contain quotes. Lines missing either field are
    skipped, and duplicate emoticons keep the lexicographically smallest meaning.
    """
    fields = split(ltrim("value", lit("\ufeff")), "\t")
    parsed = spark.read.text(path).select(
        *[null_if_empty(strip(get(fields, index))) for index in (0, 1)]
    )
    return open_store(spark, source).write(
        "emoticons", _deduplicate_emoticons(parsed.toDF("emoticon", "meaning"))
    )


def replace_emoticons(rows: DataFrame, text: str, emoticons: DataFrame) -> DataFrame:
    """Replace whitespace-delimited emoticons with their meanings. The ``text`` column must not contain nulls."""
    total_bytes = F.sum(octet_length("emoticon") + octet_length("meaning"))
    count, total_bytes = emoticons.agg(F.count("*"), total_bytes).first()
    if total_bytes is None:
        return rows
    meanings = _deduplicate_emoticons(emoticons)
    tokens = split(text, r"(?<=\s)|(?=\s)")
    if count <= MAX_SHARED_EMOTICONS and total_bytes <= MAX_BROADCAST_BYTES:
        rows = rows.withColumn(
            "_meanings", meanings.selectExpr(_MEANINGS_MAP_EXPR).scalar()
        )
    else:
        rows = rows.withColumn("_digest", md5(text))
        matches = lookup(
            rows.select("_digest", explode(array_distinct(tokens)).alias("emoticon")),
            meanings,
            "emoticon",
        )
        rows = lookup(
            rows,
            matches.dropna()
            .distinct()
            .groupBy("_digest")
            .agg(expr(_MEANINGS_MAP_EXPR)),
            "_digest",
        )
    replaced = transform(
        tokens, lambda token: coalesce(try_element_at("_meanings", token), token)
    )
    return rows.withColumn(text, array_join(replaced, "")).drop("_meanings", "_digest")


def _deduplicate_emoticons(emoticons: DataFrame) -> DataFrame:
    return emoticons.dropna().groupBy("emoticon").agg(F.min("meaning").alias("meaning"))
