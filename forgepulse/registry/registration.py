"""Registration of repositories and repository groups from uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, struct, when

from forgepulse.functions.columns import once
from forgepulse.functions.urls import repo_address
from forgepulse.ingest.merging import quarantine_rejects
from forgepulse.operators.joins import anti_join, lookup, union_all
from forgepulse.operators.upsert import with_new_ids
from forgepulse.registry.collection import PHASES
from forgepulse.session import cached, run_concurrently, stage
from forgepulse.settings import HUB, HUB_HOST, LAB_HOST
from forgepulse.sources.files import read_payload_files
from forgepulse.sources.pages import accepted, filter_pages_by_kind
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.sources.uploads import parse_csv_records, is_positive_integer

_LINE_NO_SQL = "CAST(position AS bigint) AS line_no"


def register_repos(
    spark: SparkSession, source: Source, files: str | None = None
) -> DataFrame:
    """Add the repositories listed in CSV ``files`` (default: the landed uploads) to ``repos``.

    Returns each record's ``outcome``: ``bad_url``, ``bad_group``, ``known`` or ``added``. New
    repositories start in status Pending. Rejected files and records are quarantined in ``rejected/repos``.
    """
    store = open_store(spark, source)
    repos = store.read("repos")
    validators = {
        "repo_url": lambda col: repo_address(col).isNotNull(),
        "repo_group_id": is_positive_integer,
    }
    records = (
        parse_csv_records(_read_uploads(store, "repo_csv", files), validators)
        .withColumn("repo_group_id", F.col("repo_group_id").try_cast("bigint"))
        .withColumn("address", once(repo_address("repo_url")))
    )
    validated = lookup(records, read_all_groups(store), "repo_group_id").withColumn(
        "fault", when(isnull("address"), "bad_url").when(isnull("rg_name"), "bad_group")
    )
    outcomes = _stage_with_outcomes(
        validated,
        "address",
        repos.select(once(repo_address("repo_git")).alias("address")),
    )

    host = f"if(address.platform_id = {HUB}, '{HUB_HOST}', '{LAB_HOST}')"
    new_repos = outcomes.filter("outcome = 'added'").selectExpr(
        "repo_group_id",
        "rg_name",
        "0 AS rg_recache",
        "address.platform_id",
        f"concat('https://', {host}, '/', address.owner, '/', address.name) AS repo_git",
        "address.name AS repo_name",
        "fetched_at AS repo_added",
        *[f"'Pending' AS {phase.status}" for phase in PHASES],
    )
    _write_and_quarantine(
        store,
        "repos",
        union_all([repos, with_new_ids(new_repos, ["repo_git"], "repo_id", repos)]),
        outcomes,
    )
    return accepted(outcomes).selectExpr(
        "payload_id", _LINE_NO_SQL, "address.owner", "address.name", "outcome"
    )


def register_repo_groups(
    spark: SparkSession, source: Source, files: str | None = None
) -> DataFrame:
    """Add the groups listed in CSV ``files`` (default: the landed uploads) to ``repo_groups``.

    Returns each record's ``outcome``: ``bad_id``, ``known`` or ``added``. Existing groups keep their name.
    Rejected files and records are quarantined in ``rejected/repo_groups``.
    """
    store = open_store(spark, source)
    groups = read_all_groups(store)
    validators = {
        "repo_group_id": is_positive_integer,
        "repo_group_name": lambda col: col != "",
    }
    group_id = F.col("repo_group_id").try_cast("bigint")
    records = (
        parse_csv_records(_read_uploads(store, "group_csv", files), validators)
        .withColumn("repo_group_id", when(group_id > 0, group_id))
        .withColumn("fault", when(isnull("repo_group_id"), "bad_id"))
        .withColumnRenamed("repo_group_name", "rg_name")
    )
    outcomes = _stage_with_outcomes(records, "repo_group_id", groups)
    new_groups = outcomes.filter("outcome = 'added'").select(*groups.columns)
    _write_and_quarantine(
        store, "repo_groups", groups.unionByName(new_groups), outcomes
    )
    return accepted(outcomes).selectExpr(
        "payload_id", _LINE_NO_SQL, "repo_group_id", "rg_name", "outcome"
    )


def read_all_groups(store: Store) -> DataFrame:
    """Return one row per repository group, including unregistered groups referenced in ``repos``."""
    registered = store.read("repo_groups")
    referenced = (
        store.read("repos")
        .groupBy("repo_group_id")
        .agg(F.min("rg_name").alias("rg_name"))
    )
    return registered.unionByName(anti_join(referenced, registered, "repo_group_id"))


def _read_uploads(store: Store, kind: str, files: str | None) -> DataFrame:
    return (
        read_payload_files(store.spark, files, kind)
        if files
        else filter_pages_by_kind(store.read("payloads"), kind)
    )


def _stage_with_outcomes(records: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """Stage records with an outcome: their ``fault``, ``added`` for a new key's first valid record, else ``known``."""
    with cached(records):
        first_seen = (
            records.filter("problem IS NULL AND fault IS NULL")
            .groupBy(key)
            .agg(F.min(struct("payload_id", "position")).alias("first_claim"))
        )
        outcome = "coalesce(fault, if(first_claim = struct(payload_id, position), 'added', 'known'))"
        classified = lookup(
            records, anti_join(first_seen, stored, key), key
        ).withColumn("outcome", expr(outcome))
        return stage(classified.drop("first_claim"))


def _write_and_quarantine(
    store: Store, table: str, df: DataFrame, outcomes: DataFrame
) -> None:
    reject_reasons = outcomes.withColumn("problem", coalesce("problem", "fault"))
    run_concurrently(
        store.spark,
        lambda: store.write(table, df),
        lambda: quarantine_rejects(store, table, reject_reasons),
    )
