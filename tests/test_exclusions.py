import random

from pyspark.sql.functions import expr, lit

from forgepulse import Store
from forgepulse.identity.exclusions import excluded_addresses
from forgepulse.operators.suffix_join import join_by_suffix
from forgepulse.views.commit_summaries import repo_commit_summaries
from tests.support import commit, get_physical_plan, repo, rows


def test_suffix_join_matches_nested_loop_reference(spark):
    rng = random.Random(0)

    def generate_rows(count, max_length):
        texts = [
            "".join(rng.choices("a.é%\U0001f600", k=rng.randint(0, max_length)))
            for _ in range(count)
        ]
        return [
            (n, rng.choice([1, 2, None]), text) for n, text in enumerate([*texts, None])
        ]

    text_rows = generate_rows(300, 7)
    suffix_rows = generate_rows(80, 3)
    joined_df = join_by_suffix(
        spark.createDataFrame(text_rows, "n int, kind int, text string"),
        "text",
        spark.createDataFrame(suffix_rows, "rule int, kind int, ending string"),
        "ending",
        on=["kind"],
    )
    pairs = [(a, b) for a in text_rows for b in suffix_rows if None not in (*a, *b)]
    assert rows(joined_df, "n", "rule") == [
        (a[0], b[0]) for a, b in pairs if a[1] == b[1] and a[2].endswith(b[2])
    ]
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_reports_addresses_excluded_from_summaries_per_rule(spark, store_of):
    rules = [
        ("exclude_email", "bot@corp.test", 0),
        ("exclude_email", "corp.test", 0),
        ("exclude_domain", "rp.test", 1),
        ("exclude_domain", "rp.test", 1),
        ("exclude_domain", "", 3),
        ("exclude_domain", "CORP.test", 0),
        ("exclude_domain", None, 0),
        ("exclude_domain", ".test", None),
        ("affiliation", "corp.test", 0),
    ]
    columns = "rule_id", "rule_kind", "match_text", "repo_group_id"
    alias = {
        "alias_email": "old@home.test",
        "canonical_email": "bot@corp.test",
        "cntrb_active": 1,
    }
    authors = [
        (1, "ann@corp.test"),
        (1, "ann@corp.test"),
        (2, "ann@corp.test"),
        (2, "old@home.test"),
        (3, ""),
    ]
    store = store_of(
        repos=[repo(n, group=n) for n in (1, 2, 3)],
        email_rules=[dict(zip(columns, (n, *rule))) for n, rule in enumerate(rules)],
        contributors=[{"cntrb_id": "bot", "aliases": [alias]}],
        commits=[
            commit(n, email, repo_id=repo_id, cmt_commit_hash="same")
            for n, (repo_id, email) in enumerate(authors)
        ]
        + [commit(8, "bot@corp.test", day=""), commit(9, "bot@corp.test", repo_id=4)],
    )
    assert rows(excluded_addresses(spark, store).drop("rule_kind", "match_text")) == [
        (1, "ann@corp.test", 2, 2, 1, 20),
        (1, "ann@corp.test", 3, 2, 1, 20),
        (2, "bot@corp.test", 0, 1, 1, 10),
        (3, "", 4, 1, 1, 10),
    ]
    assert set(rows(repo_commit_summaries(spark, store), "repo_id", "email")) == {
        (2, "ann@corp.test")
    }


def test_exclusions_scale_to_100k_rules_and_addresses(spark):
    rules = spark.range(100_000).selectExpr(
        "id AS rule_id",
        "'exclude_domain' AS rule_kind",
        "'@host' || 2 * id || '.test' match_text",
        "0 repo_group_id",
    )
    commits = spark.range(100_000).select(
        "id", *[lit(value).alias(name) for name, value in commit(1).items()]
    )
    commits = commits.withColumn(
        "cmt_author_raw_email", expr("'dev@host' || id || '.test'")
    )
    repos = spark.sql("SELECT 1 AS repo_id, 1 AS repo_group_id")
    store = Store(
        spark, tables={"email_rules": rules, "commits": commits, "repos": repos}
    )
    assert rows(excluded_addresses(spark, store), "count(*)", "max(rule_id)") == [
        (50_000, 49_999)
    ]
    assert (
        repo_commit_summaries(spark, store).filter("grain = 'year'").count() == 50_000
    )
