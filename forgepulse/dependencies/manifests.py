"""Parse declared dependencies from package manifests and lock files.

Plain-text lists are parsed with built-in Spark functions. TOML, YAML and JSON documents are decoded in a Python
UDF, one small file at a time. An unreadable file is reported in the ``problem`` column and never fails the job.
"""

from __future__ import annotations

import json
import tomllib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    replace,
    split,
    substring_index,
    when,
)

from forgepulse.operators.joins import union_all
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import register_pickle_by_value, stage
from forgepulse.sources.store import Source, Store, open_store

register_pickle_by_value(__name__)

REQUIREMENT_FILES = ("requirements.txt", "Requirement.txt")
SETUP_SCRIPT = "setup.py"
CONDA_FILES = (
    "environment.yml",
    "environment.yaml",
    "environment.yml.lock",
    "environment.yaml.lock",
)
POETRY_LOCK = "poetry.lock"

# Map each file name to its dependency sections and their dependency types.
DEPENDENCY_SECTIONS = {
    "package.json": {"dependencies": "runtime", "devDependencies": "development"},
    "Pipfile": {"packages": "runtime", "dev-packages": "develop"},
    "Pipfile.lock": {"default": "runtime", "develop": "develop"},
    "pyproject.toml": {
        "tool.poetry.dependencies": "runtime",
        "tool.poetry.dev-dependencies": "develop",
    },
}
JSON_FILES = ("package.json", "Pipfile.lock")
POETRY_CATEGORIES = {"main": "runtime", "dev": "develop"}

STRUCTURED_FILES = (*DEPENDENCY_SECTIONS, POETRY_LOCK)
MANIFEST_FILES = (*REQUIREMENT_FILES, SETUP_SCRIPT, *CONDA_FILES, *STRUCTURED_FILES)

# Regexes for a requirement (capturing name and specifier), the install_requires list, and that list's delimiter.
REQUIREMENT_PATTERN = r"([a-zA-Z0-9]+[a-zA-Z0-9_.-]+)([><=\w.,]+)?"
INSTALL_REQUIRES_PATTERN = r"install_requires\s*=\s*\[([^\]]*)\]"
SETUP_SEPARATOR_PATTERN = r"\n|',\s?'"

_DECODED_SCHEMA = "struct<problem: string, entries: array<struct<dep_type: string, name: string, requirement: string>>>"
_ARROW_ENTRY_TYPE = pa.struct(
    [(field, pa.string()) for field in ("dep_type", "name", "requirement")]
)
_ARROW_DECODED_TYPE = pa.struct(
    [("problem", pa.string()), ("entries", pa.list_(_ARROW_ENTRY_TYPE))]
)

DependencyEntry = tuple[str, str, str | None]


def parse_requirement_lists(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the numbered entries of all requirements files, setup scripts and Conda environment files.

    Unreadable files are reported in ``unreadable_manifests/lists``.
    """
    store = open_store(spark, source)
    entries_df = quarantine_unreadable_manifests(
        store,
        "lists",
        extract_list_dependencies(
            filter_manifest_files(store.read("repo_files", scope))
        ),
    )
    return entries_df.select(
        "file_id", "entry_no", "repo_id", "ecosystem", "dep_type", "name", "requirement"
    )


def parse_structured_manifests(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the dependencies in all JSON and TOML manifests and lock files, one row per file, type and name.

    Unreadable files are reported in ``unreadable_manifests/structured``.
    """
    store = open_store(spark, source)
    manifests_df = filter_manifest_files(store.read("repo_files", scope))
    entries_df = quarantine_unreadable_manifests(
        store, "structured", extract_structured_dependencies(manifests_df)
    )
    return entries_df.select(
        "file_id", "dep_type", "name", "repo_id", "ecosystem", "requirement"
    )


def filter_manifest_files(files_df: DataFrame) -> DataFrame:
    """Filter ``repo_files`` rows to manifests and add a ``file_name`` column."""
    named_files_df = files_df.withColumn(
        "file_name", substring_index("file_path", "/", -1)
    )
    return named_files_df.filter(col("file_name").isin(*MANIFEST_FILES))


def extract_declared_dependencies(
    manifests_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Extract dependencies and parse errors from all manifest formats, passing ``extra_cols`` through."""
    return union_all(
        [
            extract_list_dependencies(manifests_df, *extra_cols),
            extract_structured_dependencies(manifests_df, *extra_cols),
        ]
    )


def quarantine_unreadable_manifests(
    store: Store, report_name: str, dependencies_df: DataFrame
) -> DataFrame:
    """Stage the dependencies, write error rows to ``unreadable_manifests/<report_name>``, and return valid rows."""
    staged_df = stage(dependencies_df)
    errors_df = staged_df.filter("problem IS NOT NULL").select(
        "file_id", "repo_id", "file_path", "problem"
    )
    store.write(f"unreadable_manifests/{report_name}", errors_df)
    return staged_df.filter("problem IS NULL")


def extract_list_dependencies(manifests_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per package entry in a requirements list, plus one per unreadable file."""
    file_cols = ["file_id", "repo_id", "file_path", *extra_cols]
    lines = split(replace("content", lit("'")), "\n")
    setup_tokens = split(
        regexp_extract("content", INSTALL_REQUIRES_PATTERN, 1), SETUP_SEPARATOR_PATTERN
    )
    setup_entries = F.filter(setup_tokens, lambda token: ~token.startswith("#"))
    plain_text_df = manifests_df.filter(
        col("file_name").isin(*REQUIREMENT_FILES, SETUP_SCRIPT)
    ).select(
        *file_cols,
        when(col("file_name") == SETUP_SCRIPT, setup_entries)
        .otherwise(lines)
        .alias("entries"),
    )
    conda_df = _decode_manifests(manifests_df, CONDA_FILES).selectExpr(
        *file_cols, "decoded.problem", "decoded.entries.name AS entries"
    )
    valid_entries = F.filter("entries", lambda entry: entry.rlike(REQUIREMENT_PATTERN))
    entries_df = union_all([plain_text_df, conda_df]).select(
        *file_cols, "problem", posexplode_outer(valid_entries)
    )
    return entries_df.filter("col IS NOT NULL OR problem IS NOT NULL").select(
        *file_cols,
        "problem",
        expr("pos + 1 AS entry_no"),
        lit("PYPI").alias("ecosystem"),
        lit("runtime").alias("dep_type"),
        regexp_extract("col", REQUIREMENT_PATTERN, 1).alias("name"),
        nullif(regexp_extract("col", REQUIREMENT_PATTERN, 2), lit("")).alias(
            "requirement"
        ),
    )


def extract_structured_dependencies(
    manifests_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per dependency in a JSON or TOML manifest, plus one per unreadable file."""
    entries_df = _decode_manifests(manifests_df, STRUCTURED_FILES).selectExpr(
        "file_id",
        "repo_id",
        "file_path",
        *extra_cols,
        "decoded.problem",
        "if(file_name = 'package.json', 'NPM', 'PYPI') AS ecosystem",
        "inline_outer(decoded.entries)",
    )
    return entries_df.filter("name IS NOT NULL OR problem IS NOT NULL")


def decode_manifest(file_name: str, content: str) -> list[DependencyEntry]:
    """Parse a manifest into (type, name, requirement) tuples. For Conda files, the name holds the unparsed entry."""
    if file_name in CONDA_FILES:
        return [("runtime", entry, None) for entry in _parse_conda_pip_entries(content)]
    document = (
        json.loads(content) if file_name in JSON_FILES else tomllib.loads(content)
    )
    if file_name == POETRY_LOCK:
        last_version_by_key = {
            (dep_type, name): version
            for dep_type, name, version in _parse_poetry_packages(document)
        }
        return [(*key, version) for key, version in last_version_by_key.items()]
    return [
        (dep_type, name, _parse_requirement(value))
        for section, dep_type in DEPENDENCY_SECTIONS[file_name].items()
        for name, value in (_get_typed_field(document, section, dict) or {}).items()
    ]


def _get_typed_field(document: Any, path: str, expected_type: type) -> Any:
    """Return the value at a dotted path, or None if it is missing or has the wrong type."""
    for key in path.split("."):
        document = document.get(key) if isinstance(document, dict) else None
    return document if isinstance(document, expected_type) else None


def _parse_requirement(value: Any) -> str | None:
    if isinstance(value, str):
        return value
    version, git, ref = (
        _get_typed_field(value, name, str) for name in ("version", "git", "ref")
    )
    return version if version is not None or None in (git, ref) else f"{git}#{ref}"


def _parse_poetry_packages(document: dict) -> Iterator[DependencyEntry]:
    dep_type = "runtime"
    for package in _get_typed_field(document, "package", list) or []:
        dep_type = POETRY_CATEGORIES.get(
            _get_typed_field(package, "category", str), dep_type
        )
        if (name := _get_typed_field(package, "name", str)) is not None:
            yield dep_type, name, _get_typed_field(package, "version", str)


def _parse_conda_pip_entries(content: str) -> list[str]:
    """Return the last pip list in a Conda file. PyYAML is optional; without it the file is reported as unreadable."""
    import yaml

    try:
        document = yaml.safe_load(content)
    except yaml.YAMLError as error:
        raise ValueError(str(error)) from error
    pip_lists = [
        _get_typed_field(entry, "pip", list)
        for entry in _get_typed_field(document, "dependencies", list) or []
    ]
    last_pip_list = next(
        (entries for entries in reversed(pip_lists) if entries is not None), []
    )
    return [entry for entry in last_pip_list if isinstance(entry, str)]


def _decode_manifests_batch(file_names: pa.Array, contents: pa.Array) -> pa.Array:
    def try_decode(file_name: str, content: str) -> tuple:
        try:
            entries = decode_manifest(file_name, content)
            # Escape sequences can produce lone surrogates, so check that the text is encodable as UTF-8.
            "".join(text or "" for entry in entries for text in entry).encode()
        except (ValueError, RecursionError, ImportError) as error:
            return f"{type(error).__name__}: {str(error)!a}", None
        return None, entries

    return pa.array(
        map(try_decode, file_names.to_pylist(), contents.to_pylist()),
        _ARROW_DECODED_TYPE,
    )


def _decode_manifests(
    manifests_df: DataFrame, file_names: tuple[str, ...]
) -> DataFrame:
    decoded = arrow_udf(_decode_manifests_batch, _DECODED_SCHEMA)(
        "file_name", "content"
    )
    return manifests_df.filter(
        col("file_name").isin(*file_names) & isnotnull("content")
    ).withColumn("decoded", decoded)
