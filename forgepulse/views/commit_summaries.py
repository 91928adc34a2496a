"""Commit totals per author, affiliation and calendar period, at repository and group level.

Commit metrics read these summaries instead of the much larger ``commits`` table. By default, commits are grouped by
committer date and attributed to the author. Other role combinations go to separate tables, which no metric reads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, size, xxhash64

from forgepulse.functions.columns import ColumnOrName, sums
from forgepulse.functions.dates import validate_period, leading_day
from forgepulse.functions.strings import packed_hash
from forgepulse.identity.addresses import ROLES, hot_addresses
from forgepulse.identity.affiliation import UNKNOWN_AFFILIATION, ensure_affiliations
from forgepulse.identity.exclusions import exclusions, drop_excluded_addresses
from forgepulse.operators.hot_keys import hot_keys, task_count
from forgepulse.operators.joins import semi_join, lookup, salted_lookup, union_all
from forgepulse.operators.upsert import replace_rows, update
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import run_concurrently, ensure_parallelism, stage
from forgepulse.sources.store import Source, Store, open_store

# SQL expression for a day's period within its calendar year, per grain. Weeks use ISO numbering, so early January
# can fall into period 52 or 53, and late December into period 1.
GRAINS = {"week": "weekofyear(day)", "month": "month(day)", "year": "0"}

# Maximum number of repository IDs pushed down to a scan for page skipping. A longer list would match most pages.
MAX_LISTED_REPOS = 1000

_DEFAULT_ROLES = ("committer", "author")
_LINE_COUNT_COLUMNS = ("cmt_added", "cmt_removed", "cmt_whitespace")
_DISTINCT_COUNT_ALIASES = {"cmt_filename": "files", "cmt_commit_hash": "patches"}
_MEMBERSHIP_COLUMNS = ("repo_id", "repo_group_id", "rg_recache")


class StagedCommits(NamedTuple):
    """Staged commit ``rows`` for ``repos``, ready to be summarised with the default roles."""

    repos: DataFrame
    rows: DataFrame


def repo_commit_summaries(
    spark: SparkSession,
    source: Source,
    date_role: str = "committer",
    attribution: str = "author",
    rows: DataFrame | None = None,
) -> DataFrame:
    """Write ``repo_summaries/<grain>`` for the week, month and year grains, and return their union.

    ``date_role`` selects which date determines a commit's period, and ``attribution`` which role is credited.
    Callers that have already staged all repositories' commits for these roles can pass them as ``rows``.
    """
    store = open_store(spark, source)
    if rows is None:
        rows = _stage_reportable_commits(
            store, store.read("commits"), store.read("repos"), date_role, attribution
        )
    summaries = _summarise_all_grains(rows, "repo_id")

    def write_grain(grain: str) -> DataFrame:
        return store.write(
            _table("repo", grain, date_role, attribution), summaries[grain]
        )

    return union_all(
        run_concurrently(spark, *[partial(write_grain, grain) for grain in GRAINS])
    )


def rebuild_stale_repo_summaries(store: Store) -> StagedCommits | None:
    """Rebuild summaries for stale repositories, or for all if a summary table is missing, and clear the stale flags.

    Returns the staged commits, if any, for reuse by a group summary rebuild that runs immediately afterwards.
    """
    repos, staged = store.read("repos"), None
    if not all(
        store.has_written(_table("repo", grain, *_DEFAULT_ROLES)) for grain in GRAINS
    ):
        staged = StagedCommits(
            repos,
            _stage_reportable_commits(
                store, store.read("commits"), repos, *_DEFAULT_ROLES
            ),
        )
        repo_commit_summaries(store.spark, store, rows=staged.rows)
    elif not (stale_repos := repos.filter("repo_recache = 1")).isEmpty():
        staged = StagedCommits(
            stale_repos,
            _stage_reportable_commits(
                store,
                _read_commit_partitions(store, stale_repos),
                stale_repos,
                *_DEFAULT_ROLES,
            ),
        )
        _replace_summaries(
            store, "repo", "repo_id", stale_repos, staged.rows, *_DEFAULT_ROLES
        )
    store.write("repos", repos.withColumn("repo_recache", lit(0)))
    return staged


def rebuild_stale_group_summaries(
    spark: SparkSession,
    source: Source,
    all_groups: bool = False,
    date_role: str = "committer",
    attribution: str = "author",
    staged: StagedCommits | None = None,
) -> DataFrame:
    """Rebuild ``group_summaries/<grain>`` for stale groups, clear the stale flags and return the new rows.

    ``all_groups`` marks every group stale first. Totals are computed from commits rather than from the repository
    summaries, because a file name or hash shared by two repositories must count once for their group. The flags
    track the default-role summaries, so a rebuild with other roles leaves them set. Commits just ``staged`` by
    :func:`rebuild_stale_repo_summaries` are reused without repeating the scan and lookups.
    """
    store = open_store(spark, source)
    roles = (date_role, attribution)
    repos = store.read("repos")
    if all_groups:
        repos = store.write("repos", repos.withColumn("rg_recache", lit(1)))
    stale_groups = repos.filter("rg_recache = 1").select("repo_group_id").distinct()
    member_repos = semi_join(repos, stale_groups, "repo_group_id")
    if member_repos.isEmpty():
        new_summaries = store.read(_table("group", "year", *roles)).limit(0)
    else:
        rows = _stage_member_commits(store, member_repos, staged, *roles)
        new_summaries = _replace_summaries(
            store, "group", "repo_group_id", member_repos, rows, *roles
        )
    if roles == _DEFAULT_ROLES:
        store.write(
            "repos",
            update(
                repos, stale_groups.withColumn("rg_recache", lit(0)), ["repo_group_id"]
            ),
        )
    return new_summaries


def unknown_affiliation_cache(spark: SparkSession, source: Source) -> DataFrame:
    """List email addresses with an unknown affiliation in stale repositories, with their total lines added.

    The result replaces the affected groups' rows in ``unknown_affiliations``, which curators use to prioritise
    missing rules. Run this before rebuilding the group summaries, which clears the stale flags.
    """
    store = open_store(spark, source)
    stale_repos = (
        store.read("repos").filter("rg_recache = 1").select("repo_id", "repo_group_id")
    )
    roles = ", ".join(f"'{role}', {role}_email, {role}_affiliation" for role in ROLES)
    unknown_affiliations = (
        ensure_affiliations(
            store,
            lookup(
                _read_commit_partitions(store, stale_repos),
                stale_repos,
                "repo_id",
                "inner",
            ),
        )
        .selectExpr(
            "repo_group_id",
            "cmt_added",
            f"stack(2, {roles}) AS (role, email, affiliation)",
        )
        .filter(col("affiliation") == UNKNOWN_AFFILIATION)
        .groupBy("role", "repo_group_id", "email")
        .agg(
            expr("split_part(email, '@', 2) AS domain"),
            F.sum("cmt_added").alias("added"),
        )
    )
    stale_groups = stale_repos.select("repo_group_id").distinct()
    cache = store.write(
        "unknown_affiliations",
        replace_rows(
            store.read("unknown_affiliations"), unknown_affiliations, stale_groups
        ),
    )
    return semi_join(cache, stale_groups, "repo_group_id").select(*cache.columns)


def daily_commit_counts(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count commit rows, distinct commits and distinct raw committer emails per repository and day.

    Each day's hashes and emails are shuffled once, as sets. Only hot keys shuffle individual values, to avoid skew.
    """
    commits = (
        open_store(spark, source)
        .read("commits", scope)
        .withColumn("day", leading_day("cmt_committer_date"))
    )
    dated_commits = scope.during(commits.filter("day IS NOT NULL"), "day")
    repo_day_key = F.hash("repo_id", "day")

    def aggregate_daily(
        rows: DataFrame, count_distinct: Callable[[ColumnOrName], Column]
    ) -> DataFrame:
        return rows.groupBy("repo_id", "day").agg(
            count("*").alias("commit_rows"),
            count_distinct(packed_hash("cmt_commit_hash")).alias("commits"),
            count_distinct("cmt_committer_raw_email").alias("committers"),
        )

    if (hot_repo_days := hot_keys(dated_commits, repo_day_key)) is None:
        return aggregate_daily(dated_commits, _count_distinct_via_set)
    skewed_commits, unskewed_commits = (
        dated_commits.join(hot_repo_days, repo_day_key == col("_hot_key"), how)
        for how in ("left_semi", "left_anti")
    )
    return aggregate_daily(unskewed_commits, _count_distinct_via_set).unionByName(
        aggregate_daily(skewed_commits, F.count_distinct)
    )


def repo_summaries(
    store: Store, grains: str | Sequence[str], scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Read the repository summaries for ``grains``, or compute them if any table is missing. Omits ``files``."""
    grains = [grains] if isinstance(grains, str) else grains
    for grain in grains:
        validate_period(grain, tuple(GRAINS))
    tables = [_table("repo", grain, *_DEFAULT_ROLES) for grain in grains]
    if all(map(store.has_written, tables)):
        return union_all(store.read(table, scope) for table in tables).drop("files")
    return summarise_date_range(store, grains, scope.all_time())


def summarise_date_range(
    store: Store, grains: Sequence[str], scope: Scope
) -> DataFrame:
    """Compute repository summaries for commits in the scope's date range. Omits ``files``.

    No metric counts files, so rows can be pre-aggregated per commit before the affiliation lookup.
    """
    group_columns = [
        "cmt_committer_date",
        "cmt_author_date",
        "cmt_author_raw_email",
        "author_email",
        "author_affiliation",
    ]
    commits = aggregate_per_commit(store.read("commits", scope), *group_columns)
    rows = scope.during(
        _select_reportable_commits(
            ensure_affiliations(store, commits, ["author"]), *_DEFAULT_ROLES
        ),
        "day",
    )
    rows_with_group = lookup(
        rows,
        store.read("repos", scope).select("repo_id", "repo_group_id"),
        "repo_id",
        "inner",
    )
    excluded_addresses = exclusions(store, store.read("commits", scope), "author")
    return summarise(
        drop_excluded_addresses(rows_with_group, excluded_addresses), "repo_id", *grains
    )


def aggregate_per_commit(commits: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate file-level rows by commit and ``group_columns`` to reduce the data read downstream."""
    per_commit = commits.groupBy("repo_id", "cmt_commit_hash", *group_columns)
    return per_commit.agg(*sums(*_LINE_COUNT_COLUMNS), count("*").alias("file_rows"))


def summarise(
    rows: DataFrame,
    key_column: str,
    *grains: str,
    count_distinct: Callable[[str], Column] = F.count_distinct,
) -> DataFrame:
    """Aggregate reportable commit rows by grain, ``key_column``, email, affiliation and period.

    The distinct counts ``files`` and ``patches`` are each included only if their source column is present.
    """
    stack_args = ", ".join(f"'{grain}', {GRAINS[grain]}" for grain in grains)
    rows_with_period = rows.selectExpr(
        "*",
        "year(day) AS year",
        f"stack({len(grains)}, {stack_args}) AS (grain, period)",
    )
    return rows_with_period.groupBy(
        "grain", key_column, "email", "affiliation", "year", "period"
    ).agg(
        *[F.sum(name).alias(name.removeprefix("cmt_")) for name in _LINE_COUNT_COLUMNS],
        *[
            count_distinct(name).alias(alias)
            for name, alias in _DISTINCT_COUNT_ALIASES.items()
            if name in rows.columns
        ],
    )


def _read_commit_partitions(store: Store, repos: DataFrame) -> DataFrame:
    """Read the commits for ``repos``. The result may include other repositories in the same partitions."""
    commits = store.read_near("commits", repos)
    repo_ids = [
        repo_id for (repo_id,) in repos.select("repo_id").take(MAX_LISTED_REPOS + 1)
    ]
    return (
        store.within(commits, Scope(repo_ids))
        if len(repo_ids) <= MAX_LISTED_REPOS
        else commits
    )


def _table(level: str, grain: str, date_role: str, attribution: str) -> str:
    roles = (
        ""
        if (date_role, attribution) == _DEFAULT_ROLES
        else f"_of_{attribution}s_by_{date_role}_date"
    )
    return f"{level}_summaries/{grain}{roles}"


def _stage_member_commits(
    store: Store, member_repos: DataFrame, staged: StagedCommits | None, *roles: str
) -> DataFrame:
    """Return staged commit rows for the repositories in stale groups, reading only those not already ``staged``."""
    if staged is None or roles != _DEFAULT_ROLES:
        return _stage_reportable_commits(
            store, _read_commit_partitions(store, member_repos), member_repos, *roles
        )
    staged_repos, rows = (
        df.filter("rg_recache = 1 AND repo_group_id IS NOT NULL") for df in staged
    )
    missing_repos = stage(
        member_repos.select(*_MEMBERSHIP_COLUMNS).exceptAll(
            staged_repos.select(*_MEMBERSHIP_COLUMNS)
        )
    )
    if missing_repos.isEmpty():
        return rows
    return rows.unionByName(
        _stage_reportable_commits(
            store, _read_commit_partitions(store, missing_repos), missing_repos, *roles
        )
    )


def _replace_summaries(
    store: Store,
    level: str,
    key_column: str,
    repos: DataFrame,
    rows: DataFrame,
    *roles: str,
) -> DataFrame:
    """Rebuild the summaries for each ``key_column`` value in ``repos`` from the staged ``rows``, and return them.

    Summaries are deleted for keys that have no rows. Only the affected partitions are rewritten.
    """
    keys = repos.select(key_column).distinct()
    summaries = _summarise_all_grains(rows, key_column)

    def replace_grain(grain: str) -> DataFrame:
        table = _table(level, grain, *roles)
        new_rows = summaries[grain]
        store.rewrite(
            table,
            keys,
            lambda existing_rows: replace_rows(existing_rows, new_rows, keys),
        )
        return semi_join(store.read_near(table, keys), keys, key_column).select(
            *new_rows.columns
        )

    return union_all(
        run_concurrently(
            store.spark, *[partial(replace_grain, grain) for grain in GRAINS]
        )
    )


def _summarise_all_grains(rows: DataFrame, key_column: str) -> dict[str, DataFrame]:
    """Run :func:`summarise` on staged rows for every grain, with a single shuffle on ``key_column`` and email.

    Distinct file names and hashes can then be counted within each partition. Only hot keys are shuffled by value instead.
    """
    partition_key = xxhash64(key_column, "email")
    results = []
    num_partitions = task_count(rows.sparkSession, len(GRAINS) * rows.count())
    if (skewed_keys := hot_keys(rows, partition_key)) is not None:
        results.append(
            summarise(
                rows.join(skewed_keys, partition_key == col("_hot_key"), "left_semi"),
                key_column,
                *GRAINS,
            )
        )
        rows = rows.join(skewed_keys, partition_key == col("_hot_key"), "left_anti")
    partitioned = rows.repartition(num_partitions, key_column, "email")
    results.append(
        summarise(
            partitioned, key_column, *GRAINS, count_distinct=_count_distinct_via_set
        )
    )
    summaries = stage(union_all(results), compact=True)
    return {grain: summaries.filter(col("grain") == grain) for grain in GRAINS}


def _count_distinct_via_set(values: ColumnOrName) -> Column:
    return size(collect_set(values)).cast("bigint")


def _stage_reportable_commits(
    store: Store, commits: DataFrame, repos: DataFrame, date_role: str, attribution: str
) -> DataFrame:
    """Stage the non-excluded commit rows for ``repos`` so that the lookups run once for all grains."""
    if not {date_role, attribution} <= set(ROLES):
        raise ValueError(
            f"date_role and attribution must each be one of {', '.join(ROLES)}"
        )
    hot_key_jobs = partial(hot_addresses, commits), partial(
        hot_keys, commits, "repo_id"
    )
    hot_emails, hot_repo_ids, excluded_addresses = run_concurrently(
        store.spark, *hot_key_jobs, partial(exclusions, store, commits, attribution)
    )
    repo_commits = semi_join(ensure_parallelism(commits), repos, "repo_id")
    rows = _select_reportable_commits(
        ensure_affiliations(store, repo_commits, [attribution], hot_emails),
        date_role,
        attribution,
    )
    rows_with_group = salted_lookup(
        rows, repos.select(*_MEMBERSHIP_COLUMNS), "repo_id", hot_repo_ids, "inner"
    )
    filtered_rows = drop_excluded_addresses(rows_with_group, excluded_addresses)
    return stage(
        filtered_rows.withColumn("cmt_commit_hash", packed_hash("cmt_commit_hash")),
        compact=True,
    )


def _select_reportable_commits(
    commits: DataFrame, date_role: str, attribution: str
) -> DataFrame:
    """Select the summary input columns from commits with resolved affiliations, dropping rows without a date."""
    return commits.select(
        "repo_id",
        col(f"{attribution}_email").alias("email"),
        col(f"{attribution}_affiliation").alias("affiliation"),
        leading_day(f"cmt_{date_role}_date").alias("day"),
        *[name for name in _DISTINCT_COUNT_ALIASES if name in commits.columns],
        *_LINE_COUNT_COLUMNS,
    ).filter("day IS NOT NULL")
