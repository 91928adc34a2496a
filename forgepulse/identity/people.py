"""Cluster the accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from forgepulse.operators.components import connected_components
from forgepulse.operators.joins import lookup
from forgepulse.session import stage
from forgepulse.sources.store import Source, open_store


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each account to a person, defined as a connected component of accounts linked by shared addresses.

    ``person_id`` is the cluster's minimum account key; ``accounts`` and ``addresses`` are counts per cluster.
    Each account is linked only to the minimum account key for each of its addresses, so the number of edges
    for a widely shared address is linear in its accounts rather than quadratic.
    """
    contributors = open_store(spark, source).read("contributors")
    account_addresses = get_account_addresses(contributors)
    address_owners = account_addresses.groupBy("address").agg(
        F.min("cntrb_id").alias("first_holder")
    )
    edges = lookup(account_addresses, address_owners, "address", "inner").selectExpr(
        "cntrb_id AS a", "first_holder AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "cntrb_id")

    address_counts = address_owners.groupBy(expr("first_holder AS cntrb_id")).count()
    accounts = stage(
        contributors.join(components, "cntrb_id", "left")
        .join(address_counts, "cntrb_id", "left")
        .selectExpr(
            "cntrb_id",
            "coalesce(component, cntrb_id) AS component",
            "coalesce(count, 0) AS count",
        )
    )
    clusters = accounts.groupBy("component").agg(
        F.min("cntrb_id").alias("person_id"),
        count("*").alias("accounts"),
        F.sum("count").alias("addresses"),
    )
    return lookup(accounts, clusters, "component").select(
        "cntrb_id", "person_id", "accounts", "addresses"
    )


def get_account_addresses(contributors: DataFrame) -> DataFrame:
    """Return one row per account and non-empty address, including both addresses of each active alias."""
    active_aliases_expr = "coalesce(filter(aliases, x -> x.cntrb_active = 1), array())"
    addresses_expr = "concat(array(cntrb_email, cntrb_canonical), active.alias_email, active.canonical_email)"
    return (
        contributors.withColumn("active", expr(active_aliases_expr))
        .selectExpr("cntrb_id", f"explode(array_distinct({addresses_expr})) AS address")
        .filter("address <> ''")
    )
