"""Map commit email addresses to canonical addresses and contributor accounts.

Addresses are matched exactly and aliases are resolved by one hop only; see ``people`` for transitive resolution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    struct,
)

from forgepulse.operators.hot_keys import hot_keys
from forgepulse.operators.joins import bounded_lookup, lookup, salted_lookup
from forgepulse.sources.store import Source, Store, open_store

ROLES = ("author", "committer")


def link_commits_to_contributors(spark: SparkSession, source: Source) -> DataFrame:
    """Write each commit row's author account (``cntrb_id``) and canonical address to ``commits``."""
    store = open_store(spark, source)
    commits = join_address_lookup(
        store.read("commits"),
        build_address_lookup(store.read("contributors")),
        ["author"],
    )
    email = coalesce("_author.canonical", "cmt_author_raw_email")
    author_columns = {"cntrb_id": col("_author.cntrb_id"), "author_email": email}
    written = store.write(
        "commits", commits.withColumns(author_columns).drop("_author")
    )
    return written.select("cmt_id", "repo_id", "cntrb_id", "author_email")


def aliases(contributors: DataFrame) -> DataFrame:
    """Explode the contributors' aliases into one row each, including inactive aliases."""
    return contributors.select(inline("aliases")).filter("alias_email IS NOT NULL")


def get_canonical_addresses(alias_rows: DataFrame) -> DataFrame:
    """Return one row per ``address`` with an active alias, mapped to its minimum ``canonical`` address."""
    active_aliases = alias_rows.filter(
        "cntrb_active = 1 AND canonical_email IS NOT NULL"
    )
    return active_aliases.groupBy(expr("alias_email AS address")).agg(
        F.min("canonical_email").alias("canonical")
    )


def get_address_owners(contributors: DataFrame) -> DataFrame:
    """Map each canonical or alias ``address`` to the minimum ``cntrb_id`` among the accounts that have it."""
    account_addresses = contributors.selectExpr(
        "cntrb_id",
        "explode(array_append(coalesce(aliases.alias_email, array()), cntrb_canonical)) AS address",
    )
    return (
        account_addresses.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("cntrb_id").alias("cntrb_id"))
    )


def build_address_lookup(contributors: DataFrame) -> DataFrame:
    """Return :func:`get_address_owners` with the ``canonical`` address added where an active alias exists."""
    return get_address_owners(contributors).join(
        get_canonical_addresses(aliases(contributors)), "address", "left"
    )


def join_address_lookup(
    commits: DataFrame, address_lookup: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Add a ``_<role>`` struct to full commit rows, containing the ``address_lookup`` row for that role's address.

    ``address_lookup`` must be unique on ``address``. Rows are shuffled once for all roles, into tasks of bounded size.
    """
    raw_email_cols = {role: f"cmt_{role}_raw_email" for role in roles}

    def add_role_structs(df: DataFrame) -> DataFrame:
        struct_lookup = address_lookup.select(
            "address", struct(*address_lookup.drop("address").columns)
        )
        for role in roles:
            df = lookup(
                df,
                struct_lookup.toDF(raw_email_cols[role], f"_{role}"),
                raw_email_cols[role],
            )
        return df

    return bounded_lookup(
        commits, list(raw_email_cols.values()), add_role_structs, "cmt_id"
    )


def hot_addresses(commits: DataFrame) -> DataFrame | None:
    """Return the raw addresses that are skewed join keys. Jobs that look up every row pass them as ``hot``."""
    return hot_keys(
        commits, explode(array(*[f"cmt_{role}_raw_email" for role in ROLES]))
    )


def with_canonical_address(
    df: DataFrame,
    canonical_addresses: DataFrame,
    raw_email_col: str,
    output_col: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with the canonical address of ``raw_email_col``, or the raw address if it has no alias."""
    joined = salted_lookup(
        df.withColumn("address", col(raw_email_col)),
        canonical_addresses,
        "address",
        hot,
    )
    return joined.withColumn(output_col, coalesce("canonical", "address")).drop(
        "address", "canonical"
    )


def with_author_account_id(commits: DataFrame, contributors: DataFrame) -> DataFrame:
    """Set ``cntrb_id`` to the account that owns the author's address, or to null if there is no match."""
    owners = get_address_owners(contributors).withColumnRenamed(
        "address", "cmt_author_raw_email"
    )
    return lookup(commits.drop("cntrb_id"), owners, "cmt_author_raw_email")


def ensure_author_account_ids(store: Store, commits: DataFrame) -> DataFrame:
    """Backfill the author's ``cntrb_id`` in commit rows read from the store."""
    return backfill_column(
        store,
        commits,
        "cntrb_id",
        lambda df: with_author_account_id(df, store.read("contributors")),
    )


def backfill_column(
    store: Store,
    commits: DataFrame,
    column: str,
    backfill: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return commit rows read from the store, applying ``backfill`` to those where no job has populated ``column``."""
    if not store.has_written("commits"):
        return backfill(commits)
    return commits.filter(isnotnull(column)).unionByName(
        backfill(commits.filter(isnull(column)))
    )
