"""Export matrices of contributions by employer and repository group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, expr, lit

from forgepulse.metrics.commits import employer_contributions
from forgepulse.operators.joins import lookup, union_all
from forgepulse.operators.ranking import with_global_row_number
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import stage
from forgepulse.sources.store import Source, open_store

MEASURES = ("added", "net", "emails")


def affiliation_year_matrix(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    measure: str = "added",
) -> DataFrame:
    """Write one CSV matrix per year to ``exports/affiliation_matrix``, and return its cells as rows.

    Employers are the rows and groups the columns, and the cells hold ``measure``. A large year is written by
    several tasks: its files, joined in the order of their names, are the matrix with one header line.
    """
    if measure not in MEASURES:
        raise ValueError(
            f"unknown measure {measure!r}; choose one of {', '.join(MEASURES)}"
        )
    store = open_store(spark, source)
    cells_df = stage(employer_contributions(spark, store, scope))
    with store.publishing("exports/affiliation_matrix") as export_dir:
        _build_csv_lines(cells_df, measure).write.partitionBy("year").text(
            export_dir.path
        )
    return cells_df


def _build_csv_lines(cells_df: DataFrame, measure: str) -> DataFrame:
    """Build the sorted CSV lines for each ``year``. Rows stay sparse through the shuffle and are zero-filled last."""
    groups_df = stage(
        with_global_row_number(
            cells_df.select("repo_group_id").distinct(), ["repo_group_id"], "place"
        )
    )
    group_header = groups_df.selectExpr(
        "array_join(sort_array(collect_list(repo_group_id)), ',')"
    ).scalar()
    grouped_cells = lookup(cells_df, groups_df, "repo_group_id").groupBy(
        "year", "affiliation"
    )
    sparse_rows_df = grouped_cells.agg(
        expr(
            f"sort_array(collect_list(struct(int(place) AS place, {measure} AS value))) AS filled"
        )
    )
    headers_df = cells_df.select("year").distinct()
    sort_cols = ("year", "affiliation")
    sorted_df = (
        union_all([headers_df, sparse_rows_df])
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )

    gap_size_sql = "cell.place - zeroifnull(get(filled, i - 1).place) - 1"
    values_sql = f"transform(filled, (cell, i) -> repeat(',0', {gap_size_sql}) || ',' || cell.value)"
    csv_line = expr(
        f"""concat('"', replace(affiliation, '"', '""'), '"', array_join({values_sql}, ''),
        repeat(',0', {groups_df.count()} - element_at(filled, -1).place))"""
    )
    return sorted_df.select(
        "year", coalesce(csv_line, concat(lit("affiliation,"), group_header))
    )
