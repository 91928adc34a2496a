"""Rules that exclude addresses, such as those of bots, from the commit summaries.

A rule applies to one repository group, or to all groups if its group is 0. An ``exclude_email`` rule is an exact match,
and an ``exclude_domain`` rule is a suffix match that ignores label boundaries. Matching is case-sensitive and
``is_active`` is ignored. Only equi-joins are used, so matching scales to any number of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from forgepulse.functions.columns import sums
from forgepulse.functions.dates import leading_day
from forgepulse.identity.addresses import (
    aliases,
    get_canonical_addresses,
    with_canonical_address,
)
from forgepulse.operators.joins import anti_join, lookup, with_likely_match
from forgepulse.operators.suffix_join import join_by_suffix
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import stage
from forgepulse.sources.store import Source, Store, open_store

ALL_GROUPS = 0


def excluded_addresses(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report the canonical author addresses excluded from each group's summaries, with the rule and commit totals.

    Duplicate and overlapping rules each produce a row, with the address's ``file_rows``, ``commits`` and lines ``added``
    in the group. Commits without a committer date are omitted, as they are from the summaries.
    """
    store = open_store(spark, source)
    dated_commits = (
        store.read("commits", scope)
        .withColumn("day", leading_day("cmt_committer_date"))
        .filter("day IS NOT NULL")
    )
    commits = scope.during(dated_commits, "day").groupBy(
        "repo_id", "cmt_commit_hash", "cmt_author_raw_email"
    )
    commits = commits.agg(
        count("*").alias("file_rows"), F.sum("cmt_added").alias("added")
    )
    canonical_addresses = get_canonical_addresses(aliases(store.read("contributors")))
    commits_with_email = with_canonical_address(
        commits, canonical_addresses, "cmt_author_raw_email", "email"
    )
    author_totals = (
        lookup(
            commits_with_email,
            store.read("repos", scope).select("repo_id", "repo_group_id"),
            "repo_id",
            "inner",
        )
        .groupBy("repo_group_id", "email")
        .agg(
            *sums("file_rows", "added"),
            count_distinct("repo_id", "cmt_commit_hash").alias("commits"),
        )
        .withColumn(
            "holds_for",
            explode(array_distinct(array(lit(ALL_GROUPS), "repo_group_id"))),
        )
    )
    columns = "repo_group_id email rule_id rule_kind match_text file_rows commits added".split()
    return _match_exclusion_rules(store, stage(author_totals), "holds_for").select(
        *columns
    )


def exclusions(store: Store, commits: DataFrame, role: str) -> DataFrame:
    """Stage each excluded ``email`` that commits can be attributed to in ``role``, with the rule's group as ``holds_for``."""
    commit_emails = commits.selectExpr(
        f"explode(array(cmt_{role}_raw_email, {role}_email)) AS email"
    )
    candidates = commit_emails.union(
        aliases(store.read("contributors")).select("canonical_email")
    ).distinct()
    return stage(
        _match_exclusion_rules(store, candidates)
        .select("email", "holds_for")
        .distinct()
    )


def drop_excluded_addresses(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``email`` is in :func:`exclusions`, either globally or for the row's repository group."""
    global_exclusions = excluded.filter(col("holds_for") == ALL_GROUPS)
    group_keys = ["email", "repo_group_id"]
    group_exclusions = excluded.withColumnRenamed("holds_for", "repo_group_id")
    flagged = with_likely_match(
        with_likely_match(df, global_exclusions, "email", "_all"),
        group_exclusions,
        group_keys,
        "_own",
    )
    false_positives = anti_join(
        anti_join(flagged.filter("_all OR _own"), global_exclusions, "email"),
        group_exclusions,
        group_keys,
    )
    return false_positives.unionByName(flagged.filter("NOT (_all OR _own)")).drop(
        "_all", "_own"
    )


def _match_exclusion_rules(
    store: Store, addresses: DataFrame, *join_keys: str
) -> DataFrame:
    rules = store.read("email_rules").filter(
        "rule_kind IN ('exclude_email', 'exclude_domain')"
    )
    rules = rules.selectExpr(
        "rule_id", "rule_kind", "match_text", "repo_group_id AS holds_for"
    )
    suffix_matches = join_by_suffix(addresses, "email", rules, "match_text", join_keys)
    return suffix_matches.filter("rule_kind = 'exclude_domain' OR match_text = email")
