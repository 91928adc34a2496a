"""Parse uploaded two-column CSV files with an optional header and columns in either order."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from forgepulse.functions.columns import once
from forgepulse.functions.strings import strip
from forgepulse.sources.pages import LINEAGE_COLUMNS

# Without a header, a column maps to a field if at least this percentage of the first records passes its validator.
DETECTION_RECORDS = 10
DETECTION_PERCENT = 80

# Match one cell with its leading comma, and the parts of a quoted cell inside and after its quotes.
_CELL_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*)?|[^,]*)'
_QUOTED_CELL_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'

Validator = Callable[[Column], Column]


def is_positive_integer(cell: Column) -> Column:
    """Return whether a cell contains a positive integer."""
    return cell.rlike(r"^\+?0*+\d+\z")


def cells(line: Column) -> Column:
    """Split a CSV line into cells, then unquote and trim each one."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(
            regexp_replace(cell, _QUOTED_CELL_PATTERN, "$1$2"), lit('""'), lit('"')
        )
        return strip(when(cell.startswith('"'), unescaped).otherwise(cell))

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN)), unquote
    )


def parse_csv_records(uploads: DataFrame, fields: Mapping[str, Validator]) -> DataFrame:
    """Parse uploads into one row per data record, with its line number as ``position`` and the two ``fields``.

    Each file's layout is inferred before its lines are exploded, which avoids a shuffle. A file with an unknown
    layout yields one row with a ``problem``, as does a record with the wrong number of columns.
    """
    (first_field, first_validator), (second_field, second_validator) = fields.items()

    def column_matches(validator: Validator, index: int) -> Column:
        valid_count = size(
            F.filter("sample", lambda record: validator(get(record, index)))
        )
        return valid_count * 100 >= size("sample") * DETECTION_PERCENT

    header = transform(get("sample", 0), lambda cell: lower(cell))
    has_header = array_contains(header, first_field) & array_contains(
        header, second_field
    )
    layout = (
        when(
            has_header,
            array(*[array_position(header, name).cast("int") - 1 for name in fields]),
        )
        .when(size(header) != len(fields), None)
        .when(
            column_matches(first_validator, 0),
            when(column_matches(second_validator, 1), lit([0, 1])),
        )
        .when(
            column_matches(first_validator, 1),
            when(column_matches(second_validator, 0), lit([1, 0])),
        )
    )
    sample = transform(
        expr(f"slice(array_remove(lines, ''), 1, {DETECTION_RECORDS})"), cells
    )
    page_cols = ["payload_id", "kind", "fetched_at"]
    files = (
        uploads.select(*page_cols, split("body", r"\r?\n|\r\z").alias("lines"))
        .select("*", once(sample).alias("sample"))
        .select(
            *page_cols,
            "lines",
            when(
                has_header, expr("array_position(transform(lines, x -> x <> ''), true)")
            ).alias("skip"),
            once(when(size("sample") > 0, layout)).alias("layout"),
        )
    )
    lines = files.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(if(layout IS NULL, NULL, lines))"
    )
    records = lines.filter(
        "layout IS NULL OR (col <> '' AND NOT pos + 1 <=> skip)"
    ).select(
        *page_cols,
        "layout",
        expr("pos + 1 AS position"),
        once(cells(col("col"))).alias("cells"),
    )
    problem = when(isnull("layout"), "unknown_layout").when(
        size("cells") != len(fields), "wrong_width"
    )
    return records.withColumn("problem", problem).select(
        *LINEAGE_COLUMNS,
        *[
            expr(f"get(cells, layout[{index}]) AS {name}")
            for index, name in enumerate(fields)
        ],
    )
