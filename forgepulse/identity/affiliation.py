"""Resolve the employer of each commit's author and committer as of the commit date.

A rule maps an address or domain to an employer from a start date. Addresses are matched at three levels, in order:
the full address, its domain, and the domain's last two labels. Only the first level with any rule is used, and
within it the latest rule starting on or before the commit date applies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, isnull, lead, lit, when

from forgepulse.functions.dates import EPOCH, leading_day, timestamp_literal
from forgepulse.identity.addresses import (
    ROLES,
    aliases,
    get_canonical_addresses,
    backfill_column,
    build_address_lookup,
    with_author_account_id,
    join_address_lookup,
    with_canonical_address,
)
from forgepulse.operators.joins import lookup, split_by_likely_match, union_all
from forgepulse.operators.upsert import update
from forgepulse.session import stage
from forgepulse.sources.store import Source, Store, open_store

UNKNOWN_AFFILIATION = "(Unknown)"
ACADEMIC_AFFILIATION = "(Academic)"

# Default watermark until the store records one. Aliases modified at or after this time count as changed.
INITIAL_ALIAS_WATERMARK = datetime(2024, 12, 1)

_AFFILIATION_COLUMNS = [
    f"{role}_{name}" for role in ROLES for name in ("email", "affiliation")
]


def affiliate_commits(
    spark: SparkSession, source: Source, clear: bool = False
) -> DataFrame:
    """Backfill canonical addresses and employers in ``commits``, or recompute them for all rows if ``clear`` is set.

    Use ``clear`` after editing the rules. The repository groups of the affected rows are marked stale.
    """
    store = open_store(spark, source)
    null_columns = dict.fromkeys(
        _AFFILIATION_COLUMNS if clear else [], lit(None).cast("string")
    )

    def backfill_affiliations(stored: DataFrame) -> DataFrame:
        canonical_addresses = get_canonical_addresses(
            aliases(store.read("contributors"))
        )
        return _recompute_affiliations(
            store,
            join_address_lookup(stored.withColumns(null_columns), canonical_addresses),
        )

    pending_repo_ids = (
        store.read("commits")
        .withColumns(null_columns)
        .filter("author_affiliation IS NULL")
        .select("repo_id")
    )
    # Mark summaries stale first: once the commits are written, a restarted job cannot tell which rows were new.
    mark_summaries_stale(store, pending_repo_ids)
    store.write_near("commits", pending_repo_ids, backfill_affiliations)
    return store.read("commits").select("cmt_id", *_AFFILIATION_COLUMNS)


def reapply_changed_aliases(
    spark: SparkSession, source: Source, since: datetime | None = None
) -> DataFrame:
    """Recompute the address and employer of commit rows whose alias changed, and return the old and new values.

    Aliases modified at or after ``since`` count as changed; the default is the previous run's watermark. Rows
    with no affiliation yet are backfilled in the same write. Unaffected partitions are not rewritten.
    """
    store = open_store(spark, source)
    commits = store.read("commits")
    rules = store.read("email_rules")
    since = since or alias_mark(store)
    all_aliases = aliases(store.read("contributors"))
    unchanged_aliases = all_aliases.filter(~_is_modified_since(since))

    stack_args = [f"'{role}', cmt_{role}_raw_email, cmt_{role}_date" for role in ROLES]
    commit_roles = commits.selectExpr(
        "cmt_id", "repo_id", f"stack(2, {', '.join(stack_args)}) AS (role, raw, date)"
    )
    changed_addresses = _get_changed_addresses(all_aliases, since).toDF("raw")
    for version, alias_rows in {"old": unchanged_aliases, "new": all_aliases}.items():
        changed_addresses = with_canonical_address(
            changed_addresses,
            get_canonical_addresses(alias_rows),
            "raw",
            f"{version}_email",
        )
    changes, intervals = lookup(
        commit_roles, stage(changed_addresses), "raw", "inner"
    ), build_employment_intervals(rules)
    for version in ("old", "new"):
        changes = with_employer(
            changes, intervals, f"{version}_email", "date", f"{version}_affiliation"
        )
    changes = stage(changes)

    def apply_changes(stored: DataFrame) -> DataFrame:
        # All rows of an address get the same update, so join on address and share the shuffle with the backfill.
        address_updates = changes.selectExpr(
            "raw AS address", "new_email", "true AS changed"
        ).distinct()
        address_lookup = get_canonical_addresses(unchanged_aliases).join(
            address_updates, "address", "full"
        )
        address_lookup = address_lookup.selectExpr(
            "address", "coalesce(new_email, canonical) AS canonical", "changed"
        )
        return _recompute_affiliations(
            store,
            join_address_lookup(stored, address_lookup),
            lambda role: col(f"_{role}.changed"),
        )

    mark_summaries_stale(store, changes)
    affected_repo_ids = union_all(
        df.select("repo_id")
        for df in (changes, commits.filter("author_affiliation IS NULL"))
    )
    store.write_near("commits", affected_repo_ids, apply_changes)
    _advance_alias_watermark(store, all_aliases, since)
    return changes.select(
        "cmt_id", "role", "old_email", "old_affiliation", "new_email", "new_affiliation"
    )


def refresh_identities(
    store: Store,
    sync_commits: Callable[[DataFrame], DataFrame] = lambda stored: stored,
    *extra_changes: DataFrame,
) -> None:
    """Run the account linking, affiliation and alias update jobs in a single write of ``commits``.

    ``sync_commits`` is applied to the stored rows first. Rows it adds must have null employers, and rows it removes
    must belong to repositories in ``extra_changes``. These and all other affected repositories are marked stale.
    Affected repositories are detected from the addresses alone, and full rows are read only from their partitions.
    """
    since = alias_mark(store)
    contributors = store.read("contributors")
    all_aliases = aliases(contributors)
    changed_addresses = stage(_get_changed_addresses(all_aliases, since))

    def recompute_identities(stored: DataFrame) -> DataFrame:
        change_flags = changed_addresses.selectExpr(
            "alias_email AS address", "true AS changed"
        )
        commits = join_address_lookup(
            sync_commits(stored),
            build_address_lookup(contributors).join(change_flags, "address", "left"),
        )
        commits = commits.withColumn("cntrb_id", col("_author.cntrb_id"))
        return _recompute_affiliations(
            store, commits, lambda _: expr("_author.changed OR _committer.changed")
        )

    raw_email_cols = [f"cmt_{role}_raw_email" for role in ROLES]
    state_exprs = "cntrb_id AS former", "author_affiliation IS NULL AS outdated"
    identities = (
        sync_commits(store.read("commits"))
        .selectExpr("repo_id", *raw_email_cols, *state_exprs)
        .distinct()
    )
    for raw_email_col in raw_email_cols:
        outdated_flags = changed_addresses.selectExpr(
            f"alias_email AS {raw_email_col}", "true AS outdated"
        )
        candidates, unmatched = split_by_likely_match(
            identities, outdated_flags, raw_email_col
        )
        identities = update(candidates, outdated_flags, [raw_email_col]).unionByName(
            unmatched
        )
    author_links = stage(identities.drop("cmt_committer_raw_email"), compact=True)
    affected_dfs = [author_links.filter("outdated"), *extra_changes]
    mark_summaries_stale(store, *affected_dfs)
    affected_dfs.append(
        with_author_account_id(author_links, contributors).filter(
            "cntrb_id IS DISTINCT FROM former"
        )
    )
    store.write_near(
        "commits",
        union_all(df.select("repo_id") for df in affected_dfs),
        recompute_identities,
    )
    _advance_alias_watermark(store, all_aliases, since)


def ensure_affiliations(
    store: Store,
    commits: DataFrame,
    roles: Sequence[str] = ROLES,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Backfill ``<role>_email`` and ``<role>_affiliation`` in commit rows read from the store."""
    alias_rows = aliases(store.read("contributors"))
    rules = store.read("email_rules")
    backfill = partial(
        with_employers, alias_rows=alias_rows, rules=rules, roles=roles, hot=hot
    )
    return backfill_column(store, commits, "author_affiliation", backfill)


def with_employers(
    commits: DataFrame,
    alias_rows: DataFrame,
    rules: DataFrame,
    roles: Sequence[str] = ROLES,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Set ``<role>_email`` and ``<role>_affiliation`` on commit rows. The joins never duplicate rows."""
    canonical_addresses = get_canonical_addresses(alias_rows)
    intervals = build_employment_intervals(rules)
    for role in roles:
        commits = with_canonical_address(
            commits, canonical_addresses, f"cmt_{role}_raw_email", f"{role}_email", hot
        )
        commits = with_employer(
            commits,
            intervals,
            f"{role}_email",
            f"cmt_{role}_date",
            f"{role}_affiliation",
        )
    return commits


def build_employment_intervals(rules: DataFrame) -> DataFrame:
    """Convert the active rules into non-overlapping date intervals that cover all dates for each ``match_text``.

    The interval before the first start date has a null ``starts`` and an unknown employer; the last has a null ``ends``.
    """
    is_dated_rule = "affiliation IS NOT NULL AND start_date IS NOT NULL"
    interval_starts = (
        rules.filter("rule_kind = 'affiliation' AND is_active = 1")
        .selectExpr(
            "*",
            f"explode(if({is_dated_rule}, array(NULL, start_date), array(NULL))) AS starts",
        )
        .groupBy("match_text", "starts")
        .agg(
            expr(
                f"if(starts IS NULL, '{UNKNOWN_AFFILIATION}', min(affiliation)) AS employer"
            )
        )
    )
    return interval_starts.withColumn(
        "ends", lead("starts").over(Window.partitionBy("match_text").orderBy("starts"))
    )


def with_employer(
    df: DataFrame, intervals: DataFrame, email_col: str, date_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the employer of ``email_col`` as of the date in the string column ``date_col``.

    This is an as-of join. The intervals do not overlap, so each level is an equi-join on ``match_text`` that
    matches at most one interval and needs neither ranking nor a nested loop join. The rules are maintained
    manually and are small enough for Spark to auto-broadcast, so ``df`` is not shuffled.
    """
    domain_expr = f"if(contains({email_col}, '@'), substr({email_col}, instr({email_col}, '@') + 1), NULL)"
    df = df.withColumns(
        {
            "_day": leading_day(date_col),
            "_domain": expr(domain_expr),
            output_col: lit(None).cast("string"),
        }
    )
    for join_key in (email_col, "_domain", "substring_index(_domain, '.', -2)"):
        join_condition = f"""match_text = {join_key} AND _day IS NOT NULL
            AND (starts IS NULL OR starts <= _day) AND (ends IS NULL OR _day < ends)"""
        joined = df.join(intervals, expr(join_condition), "left")
        df = joined.withColumn(output_col, coalesce(output_col, "employer")).drop(
            *intervals.columns
        )
    is_academic = f"endswith(_domain, '.edu') AND _day >= DATE '{EPOCH.date()}'"
    employer_expr = f"coalesce({output_col}, if({is_academic}, '{ACADEMIC_AFFILIATION}', '{UNKNOWN_AFFILIATION}'))"
    return df.withColumn(output_col, expr(employer_expr)).drop("_day", "_domain")


def mark_summaries_stale(store: Store, *changed_dfs: DataFrame) -> None:
    """Flag the repositories in ``changed_dfs``, and their groups, so that their summaries are rebuilt."""
    repos = store.read("repos")
    repo_ids = union_all(df.select("repo_id") for df in changed_dfs).distinct()
    group_flags = (
        repos.join(repo_ids, "repo_id", "left_semi")
        .selectExpr("repo_group_id", "1 AS rg_recache")
        .distinct()
    )
    flagged_repos = update(
        repos, repo_ids.withColumn("repo_recache", lit(1)), ["repo_id"]
    )
    store.write("repos", update(flagged_repos, group_flags, ["repo_group_id"]))


def alias_mark(store: Store) -> datetime:
    """Return the alias watermark. Aliases modified at or after it have not been applied to the commits yet."""
    if not store.has_written("alias_mark"):
        return INITIAL_ALIAS_WATERMARK
    return store.read("alias_mark").first().unprocessed_from


def _recompute_affiliations(
    store: Store,
    commits: DataFrame,
    is_outdated: Callable[[str], Column] = lambda _: lit(False),
) -> DataFrame:
    """Set the address and employer in rows that lack them, and for each role where ``is_outdated`` is true.

    ``commits`` must come from :func:`join_address_lookup`. Its structs supply the ``canonical`` addresses and are dropped.
    """
    intervals = build_employment_intervals(store.read("email_rules"))
    column_updates = {}
    is_incomplete = (
        isnull("author_affiliation") if store.has_written("commits") else lit(True)
    )
    for role in ROLES:
        commits = commits.withColumn(
            f"new_{role}_email", coalesce(f"_{role}.canonical", f"cmt_{role}_raw_email")
        )
        commits = with_employer(
            commits,
            intervals,
            f"new_{role}_email",
            f"cmt_{role}_date",
            f"new_{role}_affiliation",
        )
        for name in (f"{role}_email", f"{role}_affiliation"):
            column_updates[name] = when(
                is_incomplete | is_outdated(role), col(f"new_{name}")
            ).otherwise(col(name))
    return commits.withColumns(column_updates).drop(
        *[f"new_{name}" for name in column_updates], *[f"_{role}" for role in ROLES]
    )


def _is_modified_since(since: datetime) -> Column:
    return coalesce(col("cntrb_last_modified") >= timestamp_literal(since), lit(False))


def _get_changed_addresses(alias_rows: DataFrame, since: datetime) -> DataFrame:
    return alias_rows.filter(_is_modified_since(since)).select("alias_email").distinct()


def _advance_alias_watermark(
    store: Store, alias_rows: DataFrame, since: datetime
) -> None:
    next_watermark = F.max("cntrb_last_modified") + expr("INTERVAL 1 MICROSECOND")
    store.write(
        "alias_mark",
        alias_rows.agg(
            greatest(next_watermark, timestamp_literal(since)).alias("unprocessed_from")
        ),
    )
