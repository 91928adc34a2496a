import json

from forgepulse import Store
from forgepulse.dependencies.imports import scan_python_imports
from forgepulse.ingest.repo_facts import load_clones
from forgepulse.sources.files import read_payload_files, read_working_trees
from forgepulse.sources.pages import parse_pages, read_items
from forgepulse.sources.uploads import parse_csv_records, is_positive_integer
from tests.support import at, page, rows


def test_body_truncated_at_any_offset_is_invalid_json(store_of):
    # Synthetic JSON documents, deliberately truncated at every offset.
    bodies = {
        "issues": json.dumps(
            [
                {"id": 1, "title": 'a "b" }]', "labels": [{"id": 2}, None]},
                None,
                {"id": 3},
            ]
        ),
        "repo_info": json.dumps({"forkCount": 1, "parent": {"nameWithOwner": "a/b"}}),
    }
    pages = [
        page(end, kind, body[:end])
        for kind, body in bodies.items()
        for end in range(len(body) + 1)
    ]
    payloads = store_of(payloads=pages).read("payloads")
    for kind, body in bodies.items():
        errors = [
            error
            for _, error in rows(parse_pages(payloads, kind), "payload_id", "problem")
        ]
        assert errors == ["invalid_json"] * len(body) + [None]


def test_read_items_reports_rejection_reasons_and_skips_null_elements(store_of):
    pages = [
        page(1, "issues", [None, {"id": 5, "unknown": {"x": 1}}]),
        page(2, "issues", []),
        page(3, "issues", [{"id": 5}], status=502),
        page(4, "issues", [{"id": 5}], repo_id=None),
        page(5, "issues", {"message": "try later"}),
        page(6, "issues", '[{"id": 5}] and more'),
        page(7, "issues", "[{'id': 5}]"),
        page(8, "issues", None),
        page(9, "issues", '[{"id": 5}], "x": 1'),
        page(10, "issues", '[{"id": 5}], "complete": true}'),
    ]
    items = read_items(store_of(payloads=pages).read("payloads"), "issues")
    assert rows(items, "payload_id", "position", "problem") == [
        (1, 1, None),
        (3, None, "status_502"),
        (4, None, "missing_repo_id"),
        (5, None, "wrong_shape"),
        *[(payload_id, None, "invalid_json") for payload_id in range(6, 11)],
    ]


def test_csv_parser_infers_layout_and_parses_cells(store_of):
    uploads = [
        page(1, "group_csv", '\r\n NAME ,Id\r\n"a, ""b""" , 7\r\n\r\nonly one\r\n'),
        page(2, "group_csv", "a,1\nb,2\nc,3\nd,4\ne,x"),
        page(3, "group_csv", "a,1\nb,2\nc,3\nd,x\ne,x"),
        page(4, "group_csv", "1,a,spare\n2,b"),
        page(5, "group_csv", "\n"),
        page(6, "group_csv", None),
    ]
    field_validators = {"id": is_positive_integer, "name": lambda cell: cell != ""}
    records = parse_csv_records(
        store_of(payloads=uploads).read("payloads"), field_validators
    )
    assert rows(
        records.filter("problem IS NULL"), "payload_id", "position", "id", "name"
    ) == [
        (1, 3, "7", 'a, "b"'),
        *[
            (2, line, number, name)
            for line, (number, name) in enumerate(zip("1234x", "abcde"), 1)
        ],
    ]
    assert rows(
        records.filter("problem IS NOT NULL"), "payload_id", "position", "problem"
    ) == [
        (1, 5, "wrong_width"),
        *[(payload_id, None, "unknown_layout") for payload_id in (3, 4, 5, 6)],
    ]


def test_loads_clones_from_json_payload_files(spark, tmp_path):
    (tmp_path / "repo_id=7").mkdir()
    report = {
        "clones": [{"timestamp": "2024-12-01T00:00:00Z", "count": 3, "uniques": 2}]
    }
    (tmp_path / "repo_id=7" / "week.json").write_text(
        json.dumps(report), encoding="utf-8-sig"
    )
    store = Store(
        spark, tables={"payloads": read_payload_files(spark, str(tmp_path), "clones")}
    )
    assert rows(load_clones(spark, store)) == [(7, at("2024-12-01"), 3, 2)]


def test_scans_python_imports_from_working_trees(spark, tmp_path):
    (tmp_path / "repo_id=7" / "my src").mkdir(parents=True)
    (tmp_path / "repo_id=7" / "my src" / "main.py").write_text("import os\n")
    (tmp_path / "repo_id=7" / "logo.py").write_bytes(b"\xff\xfe")
    files = read_working_trees(spark, str(tmp_path), at("2024-12-01"))
    assert rows(files, "file_path", "content") == [
        ("logo.py", None),
        ("my src/main.py", "import os\n"),
    ]
    assert rows(
        scan_python_imports(spark, Store(spark, tables={"repo_files": files}))
    ) == [(7, "os", 1)]
