"""Resolve unmatched commit addresses to contributor accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    count_distinct,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
)

from forgepulse.functions.dates import timestamp_literal
from forgepulse.functions.keys import contributor_key
from forgepulse.identity.addresses import get_address_owners
from forgepulse.identity.affiliation import alias_mark
from forgepulse.operators.joins import semi_join, lookup, split_by_likely_match
from forgepulse.operators.upsert import upsert
from forgepulse.session import run_concurrently, stage
from forgepulse.settings import AS_OF, HUB
from forgepulse.sources.pages import PAGE_ORDER, good_pages
from forgepulse.sources.store import Source, Store, open_store


def resolve_commit_authors(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Resolve unmatched author addresses using the landed user search results, and return each address's status.

    Matched accounts are upserted into ``contributors`` with an active alias for the address. Addresses
    that still have no account are written to ``unresolved_addresses`` as input for the next searches.
    """
    store = open_store(spark, source)
    return resolve_authors(store, store.read("commits"), as_of)


def resolve_authors(store: Store, commits: DataFrame, as_of: datetime) -> DataFrame:
    """Run :func:`resolve_commit_authors` on the given commit rows, which need not be stored."""
    contributors = store.read("contributors")
    # An alias timestamped before the watermark would be treated as already applied to the commits.
    alias_modified_at = max(as_of, alias_mark(store))
    authors = commits.selectExpr(
        "cmt_author_raw_email AS email", "cmt_author_name", "repo_id", "cmt_commit_hash"
    )
    # Most addresses already have an owner, so filtering them out first leaves few commits to aggregate.
    owners = get_address_owners(contributors).withColumnRenamed("address", "email")
    unmatched_emails = stage(
        authors.select("email").distinct().join(owners, "email", "left_anti")
    )
    unmatched_authors = (
        semi_join(authors, unmatched_emails, "email")
        .unionByName(authors.filter("email IS NULL"))
        .groupBy("email")
        .agg(
            F.min("cmt_author_name").alias("author_name"),
            count_distinct("repo_id", "cmt_commit_hash").alias("commits"),
        )
    )
    search_results = unmatched_authors.join(
        get_best_search_matches(store.read("payloads")), "email", "left"
    )
    addresses = stage(
        lookup(
            search_results,
            contributors.selectExpr("cntrb_id", "true AS is_stored"),
            "cntrb_id",
        ).selectExpr(
            "email",
            "author_name",
            "commits",
            "if(cntrb_id IS NULL, 'unresolved', 'resolved') AS status",
            "login",
            "cntrb_id",
            "if(cntrb_id IS NULL, NULL, is_stored IS NULL) AS new_contributor",
        )
    )
    resolved = addresses.filter("status = 'resolved'")
    unresolved = addresses.filter("status = 'unresolved'").select(
        "email", "author_name", "commits"
    )
    run_concurrently(
        store.spark,
        lambda: store.write(
            "contributors",
            merge_resolved_addresses(contributors, resolved, alias_modified_at),
        ),
        lambda: store.write("unresolved_addresses", unresolved),
    )
    return addresses


def get_best_search_matches(payloads: DataFrame) -> DataFrame:
    """Return the highest-scoring account in the latest search for each ``email``. Ties go to the first result.

    Pages without an item list, such as error responses with HTTP status 200, are ignored.
    """
    candidates_expr = """filter(
        transform(doc.items, (x, i) -> struct(x.score AS score, -i AS earliness, x.id AS id, x.login AS login)),
        x -> x.score IS NOT NULL AND x.id IS NOT NULL AND x.login IS NOT NULL)"""
    latest_searches = (
        good_pages(payloads, "user_search")
        .filter("doc.items IS NOT NULL")
        .selectExpr(
            "subject AS email", *PAGE_ORDER, f"array_max({candidates_expr}) AS best"
        )
        .groupBy("email")
        .agg(max_by("best", struct(*PAGE_ORDER)).alias("best"))
    )
    matches = latest_searches.select(
        "email", "best.login", contributor_key(HUB, "best.id").alias("cntrb_id")
    )
    return matches.filter("cntrb_id IS NOT NULL")


def merge_resolved_addresses(
    contributors: DataFrame, resolved: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert resolved addresses as contributor aliases. Commit data only fills in a null name or address."""
    resolved_accounts = resolved.groupBy("cntrb_id").agg(
        F.min(struct("email", "author_name", "login")).alias("first"),
        sort_array(collect_list("email")).alias("addresses"),
    )
    canonical_email = coalesce("cntrb_canonical", "cntrb_email", "first.email")
    new_aliases = transform(
        "addresses",
        lambda address: struct(
            address.alias("alias_email"),
            canonical_email.alias("canonical_email"),
            lit(1).alias("cntrb_active"),
            timestamp_literal(as_of).alias("cntrb_last_modified"),
        ),
    )
    candidates, _ = split_by_likely_match(contributors, resolved, "cntrb_id")
    account_updates = resolved_accounts.join(candidates, "cntrb_id", "left").select(
        "cntrb_id",
        expr("first.login AS cntrb_login"),
        coalesce("cntrb_full_name", "first.author_name").alias("cntrb_full_name"),
        coalesce("cntrb_email", "first.email").alias("cntrb_email"),
        canonical_email.alias("cntrb_canonical"),
        concat(coalesce("aliases", array()), new_aliases).alias("aliases"),
    )
    return upsert(contributors, account_updates, ["cntrb_id"])
