"""License metrics, based on the files in each repository's latest scan that the license scanner has processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, inline, inline_outer

from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views.latest import latest_scan

# Label used to group all licenses that are not on the official list.
NO_ASSERTION = "No Assertion"


def license_files(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one row per distinct repository, license and file path."""
    return (
        read_scanned_files(open_store(spark, source), scope)
        .select("repo_id", "file_path", inline("licenses"))
        .dropna(subset=["short_name", "is_official"])
        .selectExpr(
            "repo_id",
            f"if(is_official, short_name, '{NO_ASSERTION}') AS license",
            "file_path",
        )
        .distinct()
    )


def license_declared(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count files per repository and license."""
    return (
        license_files(spark, source, scope)
        .groupBy("repo_id", "license")
        .agg(count("*").alias("files"))
    )


def license_coverage(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the fraction of files that declare a license and the distinct license count per repository."""
    file_licenses = read_scanned_files(open_store(spark, source), scope).selectExpr(
        "repo_id",
        "posexplode_outer(array_compact(licenses.short_name)) AS (place, name)",
    )
    counts = file_licenses.groupBy("repo_id").agg(
        expr("count_if(coalesce(place, 0) = 0) AS total_files"),
        expr("count_if(place = 0) AS licensed_files"),
        count_distinct("name").alias("license_count"),
    )
    # Round half up with integer arithmetic, because floating-point error could round an exact half down.
    per_mille = "(2000 * licensed_files + total_files) DIV (2 * total_files)"
    return counts.selectExpr(
        "repo_id",
        "total_files",
        "licensed_files",
        f"({per_mille}) / 1000 AS coverage",
        "license_count",
        "licensed_files < total_files AS has_unlicensed",
    )


def license_inventory(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Build each repository's bill of materials: every file with its official and unofficial licenses."""
    return (
        read_scanned_files(open_store(spark, source), scope)
        .select("repo_id", "file_path", inline_outer("licenses"))
        .groupBy("repo_id", "file_path")
        .agg(
            expr(
                "sort_array(collect_set(short_name) FILTER (WHERE is_official)) AS official"
            ),
            expr(
                "sort_array(collect_set(short_name) FILTER (WHERE NOT is_official)) AS unofficial"
            ),
        )
    )


def read_scanned_files(store: Store, scope: Scope) -> DataFrame:
    """Read the files in the latest scan that the license scanner has processed."""
    return latest_scan(store.read("repo_files", scope)).filter("licenses IS NOT NULL")
