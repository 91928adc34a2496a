"""Count imports in the source files of each repository's latest scan. Files are never executed."""

from __future__ import annotations

import ast
import warnings

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    split,
    substring_index,
    when,
)

from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import register_pickle_by_value, stage
from forgepulse.sources.schemas import TABLES
from forgepulse.sources.store import Source, Store, open_store
from forgepulse.views.latest import latest_scan

register_pickle_by_value(__name__)

# Map each file extension to its language and the regexes that capture imported names.
_C_INCLUDE_PATTERNS = (r"#include\s*<(\w*)>", r'#include\s*"(\w*)"')
IMPORT_PATTERNS = {
    "c": ("C", _C_INCLUDE_PATTERNS),
    "cpp": ("C++", _C_INCLUDE_PATTERNS),
    "cs": ("C#", (r"using\s*(\w*)\s*;",)),
    "go": ("go", (r'import\s+"(\w+)"',)),
    "java": ("java", (r"import\s*(\w*)\s*;",)),
    "js": ("javascript", (r"import\s*(\w*)",)),
    "kt": ("kotlin", (r"import\s+([\w.]+)",)),
    "php": ("php", (r"include\s*'(.*)';", r'include\s*"(.*)";')),
    "rb": ("ruby", (r'require(?:_relative)?\s*"(.*)"',)),
    "rs": ("rust", (r"use\s+([\w:]+)(?:\s+as\s+[\w:]+)?(?:\s*\*\s*)?[;\n]",)),
    "vb": ("visual basic", (r"Imports\s*(.*)",)),
}

# If a Go file has import blocks, every word in them counts as an import and standalone imports are ignored.
GO_IMPORT_BLOCK_PATTERN = r"import\s+\(([^)]*)\)"

# Fallback regex for Python files that fail to parse.
PYTHON_FALLBACK_PATTERN = r"import\s*(\w*)"


def scan_python_imports(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count the Python files that import each module, and upsert the counts into ``imports``.

    Imports are read from the AST, so strings and comments are ignored. Unparseable files fall back to a regex.
    """
    store = open_store(spark, source)
    ast_imports = arrow_udf(_extract_imports_batch, "array<string>")("content")
    import_names = coalesce(ast_imports, _extract_matches(PYTHON_FALLBACK_PATTERN))
    return _upsert_import_counts(
        store, _read_source_files(store, scope, "py"), lit("python"), import_names
    ).drop("language")


def scan_source_imports(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count imports in eleven non-Python languages using regexes, and upsert the counts into ``imports``."""
    store = open_store(spark, source)
    language_exprs, import_exprs = [], []
    for extension, (language, patterns) in IMPORT_PATTERNS.items():
        matches = concat(*map(_extract_matches, patterns))
        if extension == "go":
            block_imports = split(
                array_join(_extract_matches(GO_IMPORT_BLOCK_PATTERN), " "), r"\W+"
            )
            matches = when(
                col("content").rlike(GO_IMPORT_BLOCK_PATTERN), block_imports
            ).otherwise(matches)
        has_extension = expr(f"ending = '{extension}'")
        language_exprs.append(when(has_extension, language))
        import_exprs.append(when(has_extension, matches))
    files_df = _read_source_files(store, scope, *IMPORT_PATTERNS)
    return _upsert_import_counts(
        store, files_df, coalesce(*language_exprs), coalesce(*import_exprs)
    )


def extract_imported_modules(code: str) -> list[str] | None:
    """Return the distinct dotted module names imported at any nesting level, or None if parsing fails."""
    try:
        with warnings.catch_warnings(action="ignore"):
            stack = list(ast.parse(code.removeprefix("\ufeff")).body)
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None
    modules = set()
    while stack:
        node = stack.pop()
        if isinstance(node, ast.Import):
            modules.update(alias.name for alias in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            modules.add(node.module)
        # Imports are statements, so traverse only statement blocks and skip expressions.
        for block in ("body", "orelse", "finalbody", "handlers", "cases"):
            stack.extend(getattr(node, block, ()))
    return sorted(modules)


def _extract_imports_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        [extract_imported_modules(code.as_py() or "") for code in contents],
        pa.list_(pa.string()),
    )


def _extract_matches(pattern: str) -> Column:
    """Extract all regex captures from ``content``. The ``(?d)`` flag makes LF the only line terminator."""
    return regexp_extract_all("content", lit(f"(?d){pattern}"))


def _read_source_files(store: Store, scope: Scope, *extensions: str) -> DataFrame:
    files_df = latest_scan(store.read("repo_files", scope)).filter(
        "content IS NOT NULL AND file_path LIKE '%.%'"
    )
    return files_df.withColumn("ending", substring_index("file_path", ".", -1)).filter(
        col("ending").isin(*extensions)
    )


def _upsert_import_counts(
    store: Store, files_df: DataFrame, language: Column, import_names: Column
) -> DataFrame:
    key_cols = TABLES["imports"].key
    imports_df = files_df.select(
        "repo_id",
        "scan_date",
        language.alias("language"),
        explode(import_names).alias("dep_name"),
    )
    counts_df = (
        imports_df.filter("dep_name <> ''")
        .groupBy(*key_cols)
        .agg(count("*").alias("dep_count"))
    )
    return store.replace_keys("imports", stage(counts_df)).drop("scan_date")
