"""Repository and group lookups by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, regexp_replace, translate

from forgepulse.functions.strings import ascii_lower
from forgepulse.operators.joins import semi_join, lookup, union_all
from forgepulse.sources.store import Source, open_store

REQUEST_COLUMNS = ("lookup", "asked_scope", "asked_name")


def find_repos(
    spark: SparkSession,
    source: Source,
    name: str | None = None,
    owner: str | None = None,
    group: str | None = None,
    storage_folder: str = "repos",
) -> DataFrame:
    """Look up repositories by ``owner`` and ``name`` or by ``group`` and ``name``, or a ``group`` by its name.

    If none of these is given, resolves the requests for every tracked repository, producing the lookup table
    that a front end uses to resolve links. See :func:`resolve_lookups` for the output rows.
    """
    repos = open_store(spark, source).read("repos")
    provided = (owner is not None, group is not None, name is not None)
    kinds = {
        (True, False, True): "owner",
        (False, True, True): "name",
        (False, True, False): "group",
    }
    if not any(provided):
        requests = _build_requests(
            repos.withColumn("owner", expr("split_part(repo_git, '/', 4)"))
        )
    elif provided in kinds:
        keys = spark.range(1).select(
            *[lit(value).cast("string") for value in (owner, group, name)]
        )
        requests = _build_requests(keys.toDF("owner", "rg_name", "repo_name")).filter(
            col("lookup") == kinds[provided]
        )
    else:
        raise ValueError("ask by owner and name, by group and name, or by group alone")
    return resolve_lookups(repos, requests, storage_folder)


def resolve_lookups(
    repos: DataFrame, requests: DataFrame, storage_folder: str = "repos"
) -> DataFrame:
    """Return one row per distinct request and match: ``hit_id``, its group, and a repository's URL and storage path.

    An ``owner`` lookup matches repositories with that exact name whose path contains the owner; the path is the
    URL without scheme and ``.git``, with dashes for slashes. A ``name`` lookup matches on group and repository name,
    and a ``group`` lookup matches groups by name; both take lowercase requests and are ASCII case-insensitive.
    """
    url = regexp_replace("repo_git", r"(?s)\A.*?//", "")
    path = translate(regexp_replace(url, r"\.git\z", ""), "/", "-")
    storage_path = concat(
        lit(f"{storage_folder.rstrip('/')}/"),
        "repo_group_id",
        lit("/"),
        path,
        "repo_name",
    )
    result_cols = ["hit_id", "repo_group_id", "url", "storage_path"]
    named_repos = repos.filter("repo_name IS NOT NULL").withColumns(
        {
            "hit_id": col("repo_id"),
            "url": url,
            "path": path,
            "storage_path": storage_path,
        }
    )

    # Many owners share a repository name such as "docs". To avoid comparing a repository with each of them, use
    # its path substrings as join keys, limited to the lengths of the owners requested for that name.
    lengths = requests.filter("lookup = 'owner'").selectExpr(
        "asked_name AS repo_name", "length(asked_scope) AS n"
    )
    substrings = "array_distinct(transform(sequence(1, length(path) - n + 1), start -> substr(path, start, n)))"
    by_owner = lookup(named_repos, lengths.distinct(), "repo_name", "inner").filter(
        "n <= length(path)"
    )
    candidates = [
        by_owner.select(
            lit("owner"), expr(f"explode({substrings})"), "repo_name", *result_cols
        ),
        named_repos.select(
            lit("name"), ascii_lower("rg_name"), ascii_lower("repo_name"), *result_cols
        ),
    ]
    groups = repos.select(
        lit("group"), ascii_lower("rg_name"), lit(""), "repo_group_id"
    ).distinct()
    groups = groups.toDF(*REQUEST_COLUMNS, "repo_group_id").withColumn(
        "hit_id", col("repo_group_id")
    )
    return semi_join(
        union_all(
            [*[df.toDF(*REQUEST_COLUMNS, *result_cols) for df in candidates], groups]
        ),
        requests,
        REQUEST_COLUMNS,
    )


def _build_requests(keys: DataFrame) -> DataFrame:
    """Build the owner, name and group requests for each row of ``owner``, ``rg_name`` and ``repo_name``."""
    lowercased = keys.withColumns(
        {"group": ascii_lower("rg_name"), "name": ascii_lower("repo_name")}
    )
    stack_expr = (
        "stack(3, 'owner', owner, repo_name, 'name', group, name, 'group', group, '')"
    )
    return lowercased.selectExpr(stack_expr).toDF(*REQUEST_COLUMNS).distinct()
