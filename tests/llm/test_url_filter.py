import re

from pyspark.sql.functions import explode, lit, split

from forgepulse.llm.queries import BLOCKED_PATTERNS, SITE_RULES, url_verdicts
from forgepulse.llm.url_filter import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from tests.llm.support import collect_by_id, table
from tests.support import rows


def make_rules(spark, sites=(), patterns=()):
    sites = spark.createDataFrame(
        list(sites), "host string, path string, verdict string"
    )
    patterns = spark.createDataFrame(list(patterns), "pattern string, verdict string")
    return build_site_rules(sites).unionByName(build_pattern_rules(patterns))


def collect_verdicts(spark, urls, rules, *columns):
    results = classify_urls(
        spark.createDataFrame([(url,) for url in urls], "url string"), rules
    ).collect()
    return {row.url: tuple(row[name] for name in columns) for row in results}


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = {
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "https://exampleXorg/es/": ("examplexorg", "/es/", None, "allow"),
        "http://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://É.net/a.com/de/?u=http://b.com/de/": (
            "É.net",
            "/a.com/de/",
            None,
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        collect_verdicts(
            spark,
            expected,
            make_rules(spark, SITE_RULES),
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_pattern_matching_and_precedence(spark):
    patterns = [
        ("^casino^", "block"),
        ("||ads.", "block"),
        ("/img/*.gif^", "block"),
        ("ban*er", "block"),
    ]
    edge_cases = [
        ("^tie^", "allow"),
        ("^tie^", "block"),
        ("^tie^", "block"),
        (None, "block"),
        ("net", None),
    ]
    rules = make_rules(
        spark,
        [("casino.test", None, "allow"), (None, "/", "block")],
        patterns + edge_cases,
    )
    expected = {
        "http://my-CASINO.net/": ("^casino^", "block"),
        "http://casinos.net/": (None, "allow"),
        "http://a.net/?q=casino": ("^casino^", "block"),
        "http://a.net/#casino": (None, "allow"),
        "http://casino.test": ("casino.test", "allow"),
        "http://x.ads.net/": ("||ads.", "block"),
        "http://roads.net/ads.html": (None, "allow"),
        "http://a.net/img/1/b.gif?x": ("/img/*.gif^", "block"),
        "http://a.net/img/b.gifs": (None, "allow"),
        "http://a.net/urbanrunners": ("ban*er", "block"),
        "http://a.net/tie": ("^tie^", "block"),
        "http://a.net/" + "long/" * 50_000 + "casino": ("^casino^", "block"),
    }
    assert collect_verdicts(spark, expected, rules, "rule", "verdict") == expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.range(1).select(
        explode(split(lit("org org org example example es en en en"), " "))
    )
    index_df = index_rules(
        make_rules(spark, SITE_RULES[:3], [("ban*er", "block")]),
        tokens_df.toDF("token"),
    )
    expected = {
        "org/": "org",
        "example.org/es/": "es",
        "example.org/en/1": "example",
        "ban*er": "",
    }
    assert dict(rows(index_df, "rule", "token")) == expected


def test_url_verdicts_match_brute_force(spark, small):
    def pattern_to_regex(pattern):
        regex = re.escape(pattern).replace(r"\|\|", r"^([^/?]*\.)?")
        return regex.replace(r"\^", "([^a-z0-9]|^|$)").replace(r"\*", ".*")

    results = collect_by_id(url_verdicts(spark, small), "page_id")
    for page in table(small, "pages"):
        host, path, query = re.search(
            "://([^/?#]*)([^?#]*)([^#]*)", page["url"]
        ).groups()
        matches = [
            (h + p, verdict)
            for h, p, verdict in SITE_RULES
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        is_blocked = any(
            re.search(pattern_to_regex(pattern), host + path + query)
            for pattern in BLOCKED_PATTERNS
        )
        expected = max(
            matches,
            key=lambda match: len(match[0]),
            default=(None, "block" if is_blocked else "allow"),
        )
        assert results.pop(page["page_id"])[1:5] == (host, path, *expected)
    assert not results
