"""Loaders for repository-level data: releases, statistics, clone traffic, badges and scanner reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    desc,
    expr,
    from_json,
    get,
    isnull,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from forgepulse.functions.dates import utc_time
from forgepulse.functions.strings import null_if_empty, strip_nul_chars
from forgepulse.ingest.merging import (
    load_valid_items,
    merge_items,
    quarantine_rejects,
    with_provenance,
)
from forgepulse.operators.joins import anti_join, lookup, union_all
from forgepulse.operators.ranking import first_per_key, with_running_values
from forgepulse.operators.upsert import update, with_new_ids
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently, stage
from forgepulse.sources.pages import (
    LINEAGE_COLUMNS,
    PAGE_KINDS,
    PAGE_ORDER,
    accepted,
    read_items_requiring_id,
    parse_pages,
    read_items,
    flag_invalid_rows,
)
from forgepulse.sources.store import Source, open_store

# Check name used to store a scorecard's overall score alongside its individual checks.
OVERALL_SCORE_NAME = "OSSF_SCORECARD_AGGREGATE_SCORE"

# Maps each snapshot column to its field path in the payload.
SNAPSHOT_FIELDS = {
    "fork_count": "forkCount",
    "stars_count": "stargazers.totalCount",
    "watchers_count": "watchers.totalCount",
    "issues_count": "issue_count.totalCount",
    "pull_request_count": "pr_count.totalCount",
    "pull_requests_merged": "pr_merged.totalCount",
    "commit_count": "defaultBranchRef.target.history.totalCount",
    "license": "licenseInfo.name",
    "forked_from": "parent.nameWithOwner",
    "is_archived": "isArchived",
}

# Maps each ``file_stats`` column to its field name in the line counter's output.
FILE_STAT_FIELDS = {
    "file_path": "Location",
    "file_name": "Filename",
    "programming_language": "Language",
    "total_lines": "Lines",
    "code_lines": "Code",
    "comment_lines": "Comment",
    "blank_lines": "Blank",
    "code_complexity": "Complexity",
}


def load_releases(spark: SparkSession, source: Source) -> DataFrame:
    """Append new releases and tag-only releases to ``releases``, and return all of them ranked newest first.

    Releases are insert-only: the first record received is kept unchanged and later duplicates are ignored.
    """
    store = open_store(spark, source)

    def append_new_releases(items: DataFrame) -> DataFrame:
        deduplicated = first_per_key(items, ["release_id"], [*PAGE_ORDER, "position"])
        new_releases = anti_join(deduplicated, store.read("releases"), "release_id")
        return store.append(
            "releases",
            with_provenance(new_releases, "releases").drop("payload_id", "position"),
        )

    load_valid_items(
        store,
        "releases",
        parse_release_items(store.read("payloads")),
        append_new_releases,
    )
    releases = store.read("releases").select(
        "release_id",
        "repo_id",
        "tag_only",
        "tag_name",
        "author",
        "created_at",
        "published_at",
    )
    newest_first = [
        expr("if(tag_only, created_at, published_at)").desc_nulls_last(),
        "release_id",
    ]
    return with_running_values(
        releases, ["repo_id", "tag_only"], newest_first, position="recency"
    )


def parse_release_items(payloads: DataFrame) -> DataFrame:
    """Parse release and tag pages into the ``releases`` schema."""

    def format_author(
        author_col: str, suffix_field: str, default_suffix: str, default_author: str
    ) -> Column:
        name = coalesce(null_if_empty(f"{author_col}.name"), lit("nobody"))
        label = concat(
            name,
            lit("_"),
            coalesce(
                null_if_empty(f"{author_col}.{suffix_field}"), lit(default_suffix)
            ),
        )
        return (
            when(isnull(author_col), default_author)
            .otherwise(strip_nul_chars(label))
            .alias("author")
        )

    common_columns = [
        *LINEAGE_COLUMNS,
        "repo_id",
        strip_nul_chars(trim("item.id")).alias("release_id"),
        strip_nul_chars("item.name").alias("name"),
    ]
    releases = read_items_requiring_id(payloads, "releases").select(
        *common_columns,
        lit(False).alias("tag_only"),
        strip_nul_chars("item.description").alias("description"),
        strip_nul_chars("item.tagName").alias("tag_name"),
        format_author("item.author", "company", "nocompany", "No Author Available."),
        expr("item.isDraft AS is_draft"),
        utc_time("item.createdAt").alias("created_at"),
        utc_time("item.publishedAt").alias("published_at"),
    )
    tags = read_items_requiring_id(payloads, "tags").select(
        *common_columns,
        lit(True).alias("tag_only"),
        strip_nul_chars("item.name").alias("tag_name"),
        format_author("item.target.tagger", "email", "noemail", "nobody"),
        utc_time("item.target.tagger.date").alias("created_at"),
    )
    return union_all([releases, tags])


def load_repo_info(spark: SparkSession, source: Source) -> DataFrame:
    """Append one snapshot per new statistics page to ``repo_info``, and return the snapshots of all valid pages.

    Missing counts are null, never 0. The fork parent and archived flag in ``repos`` are updated from each
    repository's latest page. A page with none of the expected fields, such as an error message returned
    with HTTP 200, is quarantined.
    """
    store = open_store(spark, source)
    parsed = _parse_single_item_pages(store.read("payloads"), "repo_info")
    all_fields_null = " AND ".join(
        f"doc.{field} IS NULL" for field in parsed.schema["doc"].dataType.names
    )
    pages = stage(
        flag_invalid_rows(parsed, no_known_field=all_fields_null).select(
            *LINEAGE_COLUMNS,
            "repo_id",
            utc_time("doc.updatedAt").alias("last_updated"),
            expr("doc.defaultBranchRef.name AS default_branch"),
            *[
                expr(f"doc.{field} AS {name}")
                for name, field in SNAPSHOT_FIELDS.items()
            ],
        )
    )
    snapshots = with_provenance(accepted(pages), "repo_info").drop("position")
    latest_snapshots = first_per_key(
        snapshots, ["repo_id"], [desc("data_collection_date"), desc("payload_id")]
    )
    existing = store.read("repo_info")
    new_snapshots = anti_join(snapshots, existing, "payload_id").drop(
        "forked_from", "is_archived"
    )
    repo_updates = latest_snapshots.select("repo_id", "forked_from", "is_archived")
    run_concurrently(
        spark,
        lambda: quarantine_rejects(store, "repo_info", pages),
        lambda: store.append(
            "repo_info",
            with_new_ids(new_snapshots, ["payload_id"], "repo_info_id", existing),
        ),
        lambda: store.write(
            "repos", update(store.read("repos"), repo_updates, ["repo_id"])
        ),
    )

    latest_stored_dates = existing.groupBy("repo_id").agg(
        F.max("data_collection_date").alias("newest_stored")
    )
    latest_payload_ids = (
        latest_snapshots.join(latest_stored_dates, "repo_id", "left")
        .filter("(newest_stored > data_collection_date) IS NOT TRUE")
        .selectExpr("repo_id", "payload_id AS latest_page")
    )
    return lookup(snapshots, latest_payload_ids, "repo_id").selectExpr(
        "payload_id",
        "repo_id",
        "data_collection_date",
        "last_updated",
        *SNAPSHOT_FIELDS,
        "payload_id <=> latest_page AS is_latest",
    )


def load_clones(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert two-week clone reports into the daily ``clones`` table. Overlapping days are replaced, not summed."""
    store = open_store(spark, source)
    daily_clones = read_items(store.read("payloads"), "clones", "doc.clones").select(
        *LINEAGE_COLUMNS,
        "repo_id",
        utc_time("item.timestamp").alias("clone_time"),
        expr("item.count AS count_clones"),
        expr("item.uniques AS unique_clones"),
    )
    merged = merge_items(
        store,
        "clones",
        flag_invalid_rows(daily_clones, missing_timestamp="clone_time IS NULL"),
    )
    return merged.select("repo_id", "clone_time", "count_clones", "unique_clones")


def load_badges(spark: SparkSession, source: Source) -> DataFrame:
    """Append raw best-practice badge documents to ``badges`` and return each repository's latest badge."""
    store = open_store(spark, source)
    pages = _parse_single_item_pages(store.read("payloads"), "badge").selectExpr(
        *LINEAGE_COLUMNS, "repo_id", "if(size(doc) > 0, body, NULL) AS document"
    )

    def append_new_documents(valid_pages: DataFrame) -> DataFrame:
        documents = with_provenance(
            valid_pages.filter("document IS NOT NULL"), "badges"
        ).drop("position")
        return store.append(
            "badges", anti_join(documents, store.read("badges"), "payload_id")
        )

    load_valid_items(store, "badges", pages, append_new_documents)
    return current_badges(spark, store)


def current_badges(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the first badge in each repository's latest stored document, with the repository's document count."""
    latest_documents = (
        open_store(spark, source)
        .read("badges", scope)
        .groupBy("repo_id")
        .agg(
            F.max("data_collection_date").alias("collected_at"),
            max_by("document", struct("data_collection_date", "payload_id")).alias(
                "document"
            ),
            count("*").alias("documents"),
        )
    )
    parsed = latest_documents.withColumn(
        "badge", get(from_json("document", PAGE_KINDS["badge"].shape), 0)
    )
    report = parsed.select("repo_id", "collected_at", "badge.*", "documents")
    return report.withColumnsRenamed({"id": "badge_id", "name": "repo_name"})


def load_scorecards(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each security scorecard into ``scorecards``: one row per check, plus one for the overall score."""
    store = open_store(spark, source)
    overall_score_expr = (
        f"to_json(struct('{OVERALL_SCORE_NAME}' AS name, doc.score AS score))"
    )
    checks_expr = f"if(size(doc.checks) > 0, array_prepend(doc.checks, {overall_score_expr}), NULL)"
    items = read_items(store.read("payloads"), "scorecard", checks_expr).selectExpr(
        *LINEAGE_COLUMNS,
        "repo_id",
        "fetched_at AS data_collection_date",
        "item AS details",
        "inline(array(from_json(item, 'name string, score double, reason string')))",
    )
    merged = merge_items(
        store, "scorecards", flag_invalid_rows(items, missing_name="name IS NULL")
    )
    return merged.select("repo_id", "data_collection_date", "name", "score", "reason")


def load_code_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten line counter output into ``file_stats``, one row per file and scan."""
    store = open_store(spark, source)
    files = read_items(
        store.read("payloads"), "code_stats", "flatten(array_compact(doc.Files))"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "repo_id",
        "fetched_at AS analysis_date",
        *[f"item.{field} AS {name}" for name, field in FILE_STAT_FIELDS.items()],
    )
    flagged = flag_invalid_rows(
        files, missing_path="file_path IS NULL OR file_name IS NULL"
    )
    return merge_items(store, "file_stats", flagged).select(
        "repo_id", "analysis_date", *FILE_STAT_FIELDS
    )


def _parse_single_item_pages(payloads: DataFrame, kind: str) -> DataFrame:
    """Parse pages that contain a single item, setting ``position`` to null."""
    return parse_pages(payloads, kind).withColumn("position", lit(None).cast("int"))
