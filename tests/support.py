"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse import Store
from forgepulse.plain_sql import plain_sql
from forgepulse.sources.schemas import TABLES

at = datetime.fromisoformat

THREE_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_contributor_key(user_id: int, platform_id: int = 1) -> str:
    """Build the contributor key for a user on a platform."""
    return f"{platform_id:02x}{user_id >> 8:06x}-{user_id & 255:02x}00-0000-0000-000000000000"


def page(payload_id: int, kind: str, body: object, **columns: object) -> dict:
    """Build an HTTP 200 payload row for repository 1, fetched ``payload_id`` hours into 2025.

    The body is serialized as JSON unless it is a string or ``None``.
    """
    return {
        "payload_id": payload_id,
        "kind": kind,
        "repo_id": 1,
        "fetched_at": at("2025-01-01") + timedelta(hours=payload_id),
        "status": 200,
        "body": body if isinstance(body, str | None) else json.dumps(body),
        **columns,
    }


def commit(
    cmt_id: int,
    email: str = "ann@corp.test",
    day: str = "2024-03-05",
    **columns: object,
) -> dict:
    """Build a commit row for repository 1 with a hash derived from its ID and the same author and committer."""
    role_fields = {
        f"cmt_{role}_{field}": value
        for role in ("author", "committer")
        for field, value in {"name": "Ann", "raw_email": email, "date": day}.items()
    }
    line_counts = {"cmt_added": 10, "cmt_removed": 3, "cmt_whitespace": 1}
    row = {
        "cmt_id": cmt_id,
        "repo_id": 1,
        "cmt_commit_hash": f"h{cmt_id}",
        "cmt_filename": "a.py",
    }
    return {**row, **role_fields, **line_counts, **columns}


def log_text(
    patch="",
    parents="a1",
    name="Ann",
    email="ann@corp.test",
    date="2024-03-05 10:00:00 +0130",
) -> str:
    """Build the git log header and patch for a commit with the same author and committer."""
    role_headers = "".join(
        f"{role}_name: {name}\n{role}_email: {email}\n{role}_date:{date}\n"
        for role in ("author", "committer")
    )
    return f"{role_headers}parents: {parents}\nEndPatch\n{patch}"


def repo(repo_id: int, group: int = 1, **columns: object) -> dict:
    """Build a row for a repository hosted on the hub platform."""
    return {
        "repo_id": repo_id,
        "repo_group_id": group,
        "rg_name": f"group {group}",
        "rg_recache": 0,
        "platform_id": 1,
        "repo_git": f"https://hub.example/owner/repo{repo_id}",
        "repo_name": f"repo{repo_id}",
        "repo_added": at("2022-01-01"),
        **columns,
    }


def append_source_rows(
    source_dir: Path | str, table: str, rows: list[dict] | pa.Table
) -> None:
    """Append rows to a source table as a new Parquet file. Omitted columns are null."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLES[table].ddl))
        )
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting the SQL expressions in ``columns``."""
    return _sort_rows(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().sparkPlan().toString()


def collect_written_tables(store: Store) -> dict[str, list[tuple]]:
    """Collect the current rows of every table written to the store, keyed by table name."""
    root = Path(store.root.path)
    table_names = {
        str(file.parents[1].relative_to(root))
        for file in root.rglob("[0-9]*-*/part[-=]*")
    }
    return {name: rows(store.read(name)) for name in sorted(table_names)}


class Stopped(Exception):
    """Raised to simulate a process crash in the middle of a job."""


class FaultInjectingStore(Store):
    """Store that simulates a crash on a write to ``table``, once ``after`` writes to it have succeeded.

    The crash occurs just before the write, or just after it if ``written`` is true.
    """

    def __init__(
        self, base_store: Store, table: str, after: int = 0, written: bool = False
    ) -> None:
        super().__init__(base_store.spark, base_store.source.path, base_store.root.path)
        self._table = table
        self._passes = after
        self._written = written

    @contextmanager
    def publishing(self, name, *args):
        self._passes -= name == self._table
        should_fail = name == self._table and self._passes < 0
        if self._written or not should_fail:
            with super().publishing(name, *args) as output_dir:
                yield output_dir
        if should_fail:
            raise Stopped(name)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual, expected = (
        rows(side) if isinstance(side, DataFrame) else _sort_rows(side)
        for side in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, name: str, source_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the named reference SQL query run in DuckDB."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(plain_sql(name))
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        return value is not None, round(value, 6) if isinstance(value, float) else value

    def row_sort_key(row: tuple) -> list:
        return [
            value_sort_key(repr(value) if isinstance(value, list | tuple) else value)
            for value in row
        ]

    return sorted(records, key=row_sort_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
