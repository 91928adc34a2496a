"""Measure how far dependencies lag behind their latest release, in years ("libyears")."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    floor,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from forgepulse.dependencies.manifests import (
    extract_declared_dependencies,
    filter_manifest_files,
    quarantine_unreadable_manifests,
)
from forgepulse.functions.columns import once
from forgepulse.functions.dates import days_between, period_start, utc_time
from forgepulse.operators.joins import anti_join, lookup
from forgepulse.operators.ranking import first_per_key
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import stage
from forgepulse.sources.pages import PAGE_ORDER, good_pages
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views.latest import latest_scan

REQUIREMENT_KEY = ("ecosystem", "name", "requirement")
DAYS_PER_YEAR = 365

_PLAIN_VERSION_PATTERN = r"^\d+\.\d+\.\d+\z"


def resolve_versions(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the current and latest published version for each distinct declared requirement."""
    store = open_store(spark, source)
    declared_df = extract_declared_dependencies(
        filter_manifest_files(store.read("repo_files", scope))
    ).filter("problem IS NULL")
    resolved_df = resolve_requirements(declared_df, store.read("payloads"))
    return resolved_df.select(*REQUIREMENT_KEY, "current_version", "latest_version")


def dependency_libyear(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute libyears for each repository's current dependencies, and upsert them into ``libyears``.

    Unreadable manifests are reported in ``unreadable_manifests/current``. Dependencies with no release
    timestamp in the registry are reported in ``undated_dependencies``.
    """
    store = open_store(spark, source)
    declared_df = quarantine_unreadable_manifests(
        store, "current", _get_current_dependencies(store, scope)
    )
    libyears_df = store.replace_keys(
        "libyears",
        stage(_deduplicate_by_name(with_libyear(declared_df, store.read("payloads")))),
    )
    undated_df = anti_join(declared_df, libyears_df, ["repo_id", "name"])
    store.write(
        "undated_dependencies",
        undated_df.select("repo_id", "file_path", *REQUIREMENT_KEY),
    )
    return libyears_df.drop("scan_date")


def libyear_by_month(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate dependency counts, outdated counts and libyears by repository and scan month.

    Only dependencies with known release timestamps are included.
    """
    store = open_store(spark, source)
    manifests_df = filter_manifest_files(
        scope.during(store.read("repo_files", scope), "data_collection_date")
    )
    monthly_df = manifests_df.withColumn(
        "month", period_start("data_collection_date", "month")
    )
    declared_df = extract_declared_dependencies(monthly_df, "month").select(
        "repo_id", "month", *REQUIREMENT_KEY
    )
    return (
        with_libyear(stage(declared_df.distinct()), store.read("payloads"))
        .groupBy("repo_id", "month")
        .agg(
            count("*").alias("dependencies"),
            count_if(col("libyear") > 0).alias("outdated"),
            avg("libyear").alias("avg_libyear"),
            F.max("libyear").alias("max_libyear"),
        )
    )


def compute_current_libyears(store: Store, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Compute the same rows as :func:`dependency_libyear` without writing to any table."""
    return _deduplicate_by_name(
        with_libyear(
            stage(_get_current_dependencies(store, scope)), store.read("payloads")
        )
    )


def with_libyear(dependencies_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Add ``libyear``, dropping dependencies whose current or latest version has no release timestamp."""
    releases_df = resolve_requirements(dependencies_df, payloads_df).select(
        *REQUIREMENT_KEY,
        "current_version",
        "latest_version",
        utc_time(try_element_at("released", "current_version")).alias(
            "current_release"
        ),
        utc_time(try_element_at("released", "latest_version")).alias("latest_release"),
    )
    lag_years = floor(days_between("current_release", "latest_release")) / DAYS_PER_YEAR
    return lookup(
        dependencies_df,
        releases_df.withColumn("libyear", lag_years).dropna(subset="libyear"),
        REQUIREMENT_KEY,
        "inner",
    )


def resolve_requirements(
    dependencies_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Join the distinct requirements to their registry metadata and resolve ``current_version``.

    A popular package appears in many repositories but has few distinct version specifiers, so deduplicating
    first joins its version list only once per specifier.
    """
    requirements_df = (
        dependencies_df.select(*REQUIREMENT_KEY).fillna("", "requirement").distinct()
    )
    enriched_df = lookup(
        requirements_df, parse_registry_documents(payloads_df), ["ecosystem", "name"]
    )
    current_version = when(col("ecosystem") == "NPM", _resolve_npm_version()).otherwise(
        _resolve_pypi_version()
    )
    return enriched_df.withColumn(
        "current_version", once(when(isnotnull("versions"), current_version))
    )


def parse_registry_documents(payloads_df: DataFrame) -> DataFrame:
    """Parse each package's latest registry document into ``versions`` (document order) and ``released`` timestamps."""
    pypi_df = good_pages(payloads_df, "pypi").selectExpr(
        *PAGE_ORDER,
        "'PYPI' AS ecosystem",
        "subject AS name",
        "doc.info.version AS latest_version",
        "coalesce(map_keys(doc.releases), array()) AS versions",
        "transform_values(doc.releases, (_, x) -> try_element_at(x, -1).upload_time_iso_8601) AS released",
    )
    npm_df = good_pages(payloads_df, "npm").selectExpr(
        *PAGE_ORDER,
        "'NPM' AS ecosystem",
        "subject AS name",
        "doc.`dist-tags`.latest AS latest_version",
        "coalesce(map_keys(doc.versions), array()) AS versions",
        "doc.time AS released",
    )
    latest_df = first_per_key(
        pypi_df.unionByName(npm_df),
        ["ecosystem", "name"],
        [desc(c) for c in PAGE_ORDER],
    )
    return latest_df.drop(*PAGE_ORDER)


def _strip_non_version_chars(text: Column) -> Column:
    return regexp_replace(text, "[^0-9.]", "")


def _resolve_pypi_version() -> Column:
    """Resolve a PyPI specifier: an upper bound gives the version listed before it, an open-ended one gives null."""
    requirement = col("requirement")
    upper_bound = _strip_non_version_chars(substring_index(requirement, ",", 1))
    normalized_bound = when(
        array_contains("versions", upper_bound), upper_bound
    ).otherwise(concat(upper_bound, lit(".0")))
    previous_version = get(
        "versions", array_position("versions", normalized_bound).cast("int") - 2
    )
    is_open_ended = requirement.isin("", "*") | requirement.contains(">=")
    return when(requirement.contains("<"), previous_version).when(
        ~is_open_ended, _strip_non_version_chars(requirement)
    )


def _resolve_npm_version() -> Column:
    """Resolve an npm specifier: a range gives the highest x.y.z with the same major (``^``) or major.minor (``~``)."""

    def parse_version(version: Column) -> Column:
        return split(version, r"\.").try_cast("array<decimal(38,0)>")

    requirement = col("requirement")
    base_version = _strip_non_version_chars(requirement)
    prefix_length = when(requirement.startswith("~"), 2).otherwise(1)
    matching_versions = F.filter(
        "versions",
        lambda version: version.rlike(_PLAIN_VERSION_PATTERN)
        & (
            F.slice(parse_version(version), 1, prefix_length)
            == F.slice(parse_version(base_version), 1, prefix_length)
        ),
    )
    max_version = array_max(
        transform(
            matching_versions, lambda v: struct(parse_version(v), v.alias("text"))
        )
    )["text"]
    is_published = base_version.rlike(_PLAIN_VERSION_PATTERN) & array_contains(
        "versions", base_version
    )
    range_version = when(is_published, max_version).otherwise(base_version)
    return when(requirement.rlike(r"^[~^]"), range_version).when(
        requirement != "", requirement
    )


def _get_current_dependencies(store: Store, scope: Scope) -> DataFrame:
    """Return the latest scan's dependencies, using the manifest closest to the repository root for each file name."""
    manifests_df = filter_manifest_files(latest_scan(store.read("repo_files", scope)))
    path_depth = size(split("file_path", "/"))
    shallowest_df = first_per_key(
        manifests_df, ["repo_id", "file_name"], [path_depth, "file_id"]
    )
    return extract_declared_dependencies(shallowest_df, "scan_date")


def _deduplicate_by_name(libyears_df: DataFrame) -> DataFrame:
    return first_per_key(
        libyears_df, ["repo_id", "name"], ["file_id", "requirement", "dep_type"]
    ).select(
        "repo_id",
        "name",
        "scan_date",
        "ecosystem",
        "dep_type",
        "requirement",
        "current_version",
        "latest_version",
        "current_release",
        "latest_release",
        "libyear",
    )
