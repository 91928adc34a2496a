"""Reference implementations of the queries in plain DuckDB SQL.

The statements live next to the code, in each package's ``sql`` folder. They favour clarity over
scalability, and the tests compare the Spark queries against them. A ``-- uses: a, b`` header on the
first line includes other statements as named CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def plain_sql(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if header := re.match(r"-- uses: (.+)", sql):
            for dependency in header[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def has_plain_sql(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _SQL_FILES
