import ast
import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from forgepulse import Store
from forgepulse.dependencies import libyear, manifests
from forgepulse.dependencies.imports import scan_python_imports, scan_source_imports
from forgepulse.plain_sql import plain_sql
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    append_source_rows,
    page,
    rows,
)


def files(contents, scan_date="2024-12-01"):
    return [
        {
            "file_id": n,
            "repo_id": 1,
            "data_collection_date": at(scan_date),
            "file_path": path,
            "content": content,
        }
        for n, (path, content) in enumerate(contents.items(), 1)
    ]


def test_parses_python_imports_with_regex_fallback(spark, store_of):
    source = "import a.b as c, d\nfrom .m import x\nfrom . import y\n'import text'\ntry: pass\nexcept E:\n  import d, e"
    store = store_of(
        repo_files=files(
            {
                "ok.py": source,
                "old.py": "print 'x'\nimport d\nimport d.f",
                "py": "import z",
            }
        )
    )
    actual = rows(scan_python_imports(spark, store), "dep_name", "dep_count")
    assert actual == [("a.b", 1), ("d", 3), ("e", 1), ("m", 1)]


def test_python_imports_match_reference(spark, small):
    expected = Counter()
    py_files = (
        connect_duckdb(small)
        .sql(plain_sql("latest_scan"))
        .filter("file_path LIKE '%.py' AND content IS NOT NULL")
    )
    for repo_id, code in py_files.select("repo_id, content").fetchall():
        try:
            nodes = list(ast.walk(ast.parse(code)))
            names = {
                name.name
                for node in nodes
                if isinstance(node, ast.Import)
                for name in node.names
            }
            names |= {node.module for node in nodes if isinstance(node, ast.ImportFrom)}
        except SyntaxError:
            names = re.findall(r"import\s*(\w*)", code, re.ASCII)
        expected.update((repo_id, name) for name in names if name)
    assert_same_rows(
        scan_python_imports(spark, small),
        [(*key, count) for key, count in expected.items()],
    )


def test_each_scan_appends_to_import_history(spark, store_of):
    store = store_of(
        repo_files=files(
            {"a.go": 'import "os"\nimport (\n "net/http"\n)', "b.vb": "Imports A.B\r\n"}
        )
    )
    assert rows(scan_source_imports(spark, store), "dep_name") == [
        ("A.B\r",),
        ("http",),
        ("net",),
    ]
    append_source_rows(
        store.source.path, "repo_files", files({"a.go": 'import "os"'}, "2024-12-09")
    )
    scan_source_imports(spark, store)
    assert rows(
        store.read("imports").groupBy("scan_date").count(), "day(scan_date)", "count"
    ) == [(1, 3), (9, 1)]


def test_parses_requirement_lists(spark, store_of):
    contents = {
        "requirements.txt": "Flask>=1.0,<2\r\n\n# note\nx\n'six'==1.2\nsix == 3",
        "sub/setup.py": "setup(install_requires = ['aa==1', 'bb',\n#cc\n  'dd<2'], tests_require=['ee'])",
        "environment.yml.lock": "dependencies:\n- numpy\n- pip: [old]\n- pip: [new==1, 5]",
        "environment.yaml": "dependencies: [unclosed",
    }
    store = store_of(repo_files=files(contents))
    assert rows(
        manifests.parse_requirement_lists(spark, store),
        "file_id",
        "entry_no",
        "name",
        "requirement",
    ) == [
        (1, 1, "Flask", ">=1.0,<2"),
        (1, 2, "note", None),
        (1, 3, "six", "==1.2"),
        (1, 4, "six", None),
        (2, 1, "aa", "==1"),
        (2, 2, "bb", None),
        (2, 3, "dd", "<2"),
        (3, 1, "new", "==1"),
    ]
    assert rows(store.read("unreadable_manifests/lists"), "file_path") == [
        ("environment.yaml",)
    ]


def test_parses_structured_manifests(spark, store_of):
    packages = [
        ("aa", "1", 'category = "dev"'),
        ("bb", "1", ""),
        ("bb", "2", ""),
        ("cc", "1", 'category = "main"'),
    ]
    contents = {
        "package.json": '{"dependencies": {"a": "^1", "a": "^2", "n": 5}, "devDependencies": ["no table"]}',
        "Pipfile": '[dev-packages]\ng = {git = "u", ref = "r"}\nh = {git = "u"}\nv = {version = "==1"}',
        "poetry.lock": "".join(
            f'[[package]]\nname = "{n}"\nversion = "{v}"\n{c}\n' for n, v, c in packages
        ),
        "pyproject.toml": "[tool.poetry\n",
        "odd/package.json": '{"dependencies": {"\\ud800": "1"}}',
        "Pipfile.lock": "[]",
    }
    store = store_of(repo_files=files(contents))
    assert rows(
        manifests.parse_structured_manifests(spark, store),
        "file_id",
        "name",
        "dep_type",
        "requirement",
    ) == [
        (1, "a", "runtime", "^2"),
        (1, "n", "runtime", None),
        (2, "g", "develop", "u#r"),
        (2, "h", "develop", None),
        (2, "v", "develop", "==1"),
        (3, "aa", "develop", "1"),
        (3, "bb", "develop", "2"),
        (3, "cc", "runtime", "1"),
    ]
    assert rows(store.read("unreadable_manifests/structured"), "file_id") == [
        (4,),
        (5,),
    ]


def test_versions_compare_numerically_and_upper_bounds_use_registry_order(
    spark, store_of
):
    npm = {
        "^1.2.0": "1.10.0",
        "~1.2.0": "1.2.10",
        "^1.3.0": "1.3.0",
        "^1": "1",
        "latest": "latest",
        "": None,
    }
    pypi = {
        "<2.0": "3.0",
        "<3.0,>=1": "1.0",
        "<1.0": None,
        "<9": None,
        ">=1": None,
        "*": None,
        "~=1.0": "1.0",
    }
    contents = {
        f"{n}/package.json": json.dumps({"dependencies": {"pkg": spec}})
        for n, spec in enumerate(npm)
    }
    contents |= {
        f"{n}/Pipfile": f'[packages]\npkg = "{spec}"\nunlisted = "==1"'
        for n, spec in enumerate(pypi)
    }
    published_versions = [
        "1.2.0",
        "1.2.9",
        "1.2.10",
        "1.10.0",
        "1.9.0",
        "1.11.0-rc.1",
        "2.0.0",
    ]
    pages = [
        page(
            1, "npm", {"versions": dict.fromkeys(published_versions, {})}, subject="pkg"
        ),
        page(
            2, "pypi", {"releases": {"1.0": [], "3.0": [], "2.0.0": []}}, subject="pkg"
        ),
    ]
    resolved_df = libyear.resolve_versions(
        spark, store_of(repo_files=files(contents), payloads=pages)
    )
    assert dict(rows(resolved_df, "requirement", "current_version")) == npm | pypi | {
        "==1": None
    }


@pytest.fixture(scope="module")
def dated_dependencies(spark, small):
    """Resolve every declared dependency of the test repositories in plain Python, as a reference."""
    connection = connect_duckdb(small)
    pages = (
        connection.sql(plain_sql("good_pages"))
        .order("fetched_at, payload_id")
        .select("upper(kind), subject, body")
    )
    registry = {(kind, name): json.loads(body) for kind, name, body in pages.fetchall()}
    scan_dates = dict(
        connection.sql(
            "SELECT file_id, data_collection_date FROM repo_files"
        ).fetchall()
    )
    declared_df = manifests.extract_declared_dependencies(
        manifests.filter_manifest_files(Store(spark, small).read("repo_files"))
    )
    dependencies = []
    for row in declared_df.filter("problem IS NULL").collect():
        entry = {
            **row.asDict(),
            "requirement": row.requirement or "",
            "scanned": scan_dates[row.file_id],
        }
        document = registry.get((row.ecosystem, row.name))
        resolve = resolve_npm if row.ecosystem == "NPM" else resolve_pypi
        current, latest, times = (
            (None, None, {})
            if document is None
            else resolve(entry["requirement"], document)
        )
        entry["versions"] = (current, latest)
        if times.get(current) and times.get(latest):
            released_at = [
                datetime.fromisoformat(times[version]).replace(tzinfo=None)
                for version in (current, latest)
            ]
            entry["lag"] = (*released_at, (released_at[1] - released_at[0]).days / 365)
        dependencies.append(entry)
    return dependencies


def resolve_pypi(requirement, document):
    releases = document.get("releases") or {}
    versions = list(releases)
    current = re.sub(r"[^0-9.]", "", requirement)
    if "<" in requirement:
        upper_bound = re.sub(r"[^0-9.]", "", requirement.split(",")[0])
        current = dict(zip(versions[1:], versions)).get(
            upper_bound if upper_bound in versions else f"{upper_bound}.0"
        )
    elif requirement in ("", "*") or ">=" in requirement:
        current = None
    release_times = {
        version: uploads[-1]["upload_time_iso_8601"]
        for version, uploads in releases.items()
        if uploads
    }
    return current, (document.get("info") or {}).get("version"), release_times


def resolve_npm(requirement, document):
    versions = document.get("versions") or {}
    parsed = {
        text: tuple(map(int, text.split(".")))
        for text in versions
        if re.fullmatch(r"\d+\.\d+\.\d+", text)
    }
    current = requirement or None
    if prefix_len := {"^": 1, "~": 2}.get(requirement[:1]):
        current = re.sub(r"[^0-9.]", "", requirement)
        if current in parsed:
            current = max(
                [
                    v
                    for v in parsed
                    if parsed[v][:prefix_len] == parsed[current][:prefix_len]
                ],
                key=parsed.get,
            )
    return (
        current,
        (document.get("dist-tags") or {}).get("latest"),
        document.get("time") or {},
    )


def test_resolved_versions_match_reference(spark, small, dated_dependencies):
    expected = {
        (d["ecosystem"], d["name"], d["requirement"], *d["versions"])
        for d in dated_dependencies
    }
    assert_same_rows(libyear.resolve_versions(spark, small), expected)


def test_libyears_match_reference(spark, small, dated_dependencies):
    shallowest_files = connect_duckdb(small).sql(
        f"""SELECT first(file_id ORDER BY len(split(file_path, '/')), file_id) FROM ({plain_sql("latest_scan")})
        GROUP BY repo_id, split(file_path, '/')[-1]"""
    )
    current_file_ids = {file_id for (file_id,) in shallowest_files.fetchall()}
    expected = {}
    for d in sorted(
        dated_dependencies,
        key=lambda d: (d["file_id"], d["requirement"], d["dep_type"]),
    ):
        if d["file_id"] in current_file_ids and "lag" in d:
            values = (
                d["ecosystem"],
                d["dep_type"],
                d["requirement"],
                *d["versions"],
                *d["lag"],
            )
            expected.setdefault((d["repo_id"], d["name"]), values)
    store = Store(spark, small)
    assert_same_rows(
        libyear.dependency_libyear(spark, store),
        [key + values for key, values in expected.items()],
    )
    assert store.read("libyears").count() == len(expected) > 0
    assert not store.read("undated_dependencies").isEmpty()


def test_monthly_libyears_match_reference(spark, small, dated_dependencies):
    months = defaultdict(dict)
    for d in dated_dependencies:
        if "lag" in d:
            month = months[d["repo_id"], d["scanned"].date().replace(day=1)]
            month[d["ecosystem"], d["name"], d["requirement"]] = d["lag"][2]
    lags = {key: list(month.values()) for key, month in months.items()}
    expected = [
        (*key, len(v), sum(lag > 0 for lag in v), math.fsum(v) / len(v), max(v))
        for key, v in lags.items()
    ]
    assert_same_rows(libyear.libyear_by_month(spark, small), expected)
