"""Versioned Parquet storage for the tables that jobs read and write.

A store is backed by a read-only source folder with one ``<table>.parquet`` file or folder per table.
Every write creates a new version folder under ``<root>/<table>/`` and is committed only once its
``_SUCCESS`` marker exists. A job can therefore read the table it is overwriting, readers never see a partial
write, and an interrupted job leaves the previous state in place.

A version holds plain Parquet: a full snapshot, appended rows, or a set of overwritten partitions. The last suits
incrementally updated tables, since a job then reads and writes only the affected partitions.

Nothing is ever deleted here; cleaning up the folders listed by :meth:`Store.superseded` is left to the
operator. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import copy
import math
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from forgepulse.operators.joins import semi_join, sparse_lookup
from forgepulse.operators.upsert import replace_rows
from forgepulse.scope import FULL_SCOPE, Scope
from forgepulse.session import COMPACT_CODEC, create_shared_folder, stage
from forgepulse.sources.folders import Folder
from forgepulse.sources.schemas import TABLES, TableSpec, get_table_definition

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-(full|append|partitions)(?:-(.+))?")
_PARTITION_COLUMN = "part"


class _TableVersion(NamedTuple):
    folder: Folder
    number: int
    kind: str
    label: str | None

    def is_complete(self) -> bool:
        return (self.folder / _SUCCESS_MARKER).exists()

    def partitions(self) -> dict[int, Folder]:
        entries = [
            (child.name.partition("=")[2], child) for child in self.folder.children()
        ]
        return {int(part_id): folder for part_id, folder in entries if part_id}


class Store:
    """A table store that reads from ``source`` and writes new versions under ``root``.

    Without ``root``, writes go to a new folder inside ``spark.checkpoint.dir``, which suits trial runs.
    ``tables`` overrides source files with arbitrary DataFrames, such as catalog or JDBC tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None = None,
        root: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.source = Folder(spark, source) if source else None
        self._root = root
        self._tables = dict(tables or {})
        if self.source and not self.source.exists():
            raise FileNotFoundError(f"no source folder at {source}")

    @cached_property
    def root(self) -> Folder:
        """The folder that holds everything written to this store."""
        return (
            Folder(self.spark, self._root)
            if self._root
            else create_shared_folder(self.spark, "store")
        )

    def read(self, name: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read a table's current rows for the repositories in scope. A declared table with no data is empty."""
        return self.within(self._current(name), scope)

    def within(self, df: DataFrame, scope: Scope) -> DataFrame:
        """Filter rows to the repositories in scope."""
        if scope.repo_ids is not None:
            df = df.filter(col("repo_id").isin(list(scope.repo_ids)))
        if scope.repo_group_id is not None:
            group_repos = self._current("repos").filter(
                col("repo_group_id") == scope.repo_group_id
            )
            df = semi_join(df, group_repos, "repo_id").select(*df.columns)
        return df

    def read_near(
        self, name: str, batch_df: DataFrame, onward: bool = False
    ) -> DataFrame:
        """Read at least the partitions affected by a batch, plus all later partitions if ``onward`` is set."""
        if (partitions := self._partitions(name)) is None:
            return self.read(name)
        affected_ids = _get_affected_partitions(name, batch_df)
        min_id = min(affected_ids) if onward and affected_ids else math.inf
        return self._scan(
            name,
            [
                folder
                for part_id, folder in partitions.items()
                if part_id in affected_ids or part_id > min_id
            ],
        )

    def with_tables(self, **tables: DataFrame) -> Store:
        """Return a copy of this store that shares its root and overrides source tables with the given DataFrames."""
        new_store = copy.copy(self)
        new_store.root, new_store._tables = self.root, self._tables | tables
        return new_store

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a file stream, including files that arrive later."""
        if not self.source:
            raise ValueError("streams read files, so the store needs a source folder")
        reader = self.spark.readStream.schema(TABLES[name].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.source.path}/{{{name}.parquet}}")

    def write(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite a table and return the written rows.

        Columns outside the table's declared schema are returned too, but later reads omit them.
        """
        return self._write(name, df, "full", label)

    def write_near(
        self,
        name: str,
        batch_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply a ``transform`` that modifies a table only in the partitions affected by a batch.

        Only those partitions are read and written, unless the table is not partitioned yet.
        """
        if self._partitions(name) is not None:
            batch_df = stage(batch_df.distinct())
            is_affected = expr(get_table_definition(name).partitioned_by).isin(
                _get_affected_partitions(name, batch_df)
            )
            self.rewrite(
                name, batch_df, lambda stored: transform(stored).filter(is_affected)
            )
        elif self.has_written(name):
            self.rewrite(name, batch_df, transform)
        else:
            self.write(name, transform(self.read(name)))

    def replace_repos(self, name: str, df: DataFrame, scope: Scope) -> DataFrame:
        """Overwrite a table's rows for the repositories in scope, and return the new rows."""
        if scope.all_time() == FULL_SCOPE or not self.has_written(name):
            return self.write(name, df)
        self.write(
            name,
            replace_rows(
                self.read(name), df, self.read(name, scope).select("repo_id").distinct()
            ),
        )
        return self.read(name, scope)

    def append(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows to a table without rewriting it, and return them.

        A ``label`` makes the write idempotent: repeating it returns the rows written the first time.
        """
        if self._partitions(name) is not None:
            raise ValueError(
                f"{name} is kept in partitions; add rows with replace_keys() or replace it with write()"
            )
        return self._write(name, df, "append", label)

    def replace_keys(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        removing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows by key, and return them.

        Existing rows whose key is in ``removing`` are deleted. Both inputs are evaluated several times, so stage
        expensive ones. The partition must be derivable from the key.
        """
        key_cols = get_table_definition(name).key
        keys_df = (
            df.select(*key_cols)
            if removing is None
            else df.select(*key_cols).union(removing.select(*key_cols))
        )
        self.rewrite(
            name,
            keys_df,
            lambda stored: replace_rows(
                stored, _select_declared_columns(df, name), keys_df.distinct()
            ),
            label,
        )
        return df

    def merge_keys(self, name: str, df: DataFrame) -> None:
        """Upsert like :meth:`replace_keys`, but leave a table unpartitioned if the batch spans most of it.

        Partitioning would shuffle every existing row, and such batches rewrite most partitions anyway. The unchanged
        rows are copied in their existing order instead.
        """
        table = get_table_definition(name)
        if self._partitions(name) is not None or not _affects_most_rows(
            name, df, self.read(name)
        ):
            self.replace_keys(name, df)
            return
        unchanged_df = sparse_lookup(
            self.read(name), df.select(*table.key), table.key, "left_anti"
        )
        upserts_df = _select_declared_columns(df, name).sortWithinPartitions(
            table.sorted_by or table.key[0]
        )
        with self.publishing(name) as folder:
            upserts_df.unionByName(unchanged_df).write.parquet(
                folder.path, compression=COMPACT_CODEC
            )

    def rewrite(
        self,
        name: str,
        batch_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Apply ``transform`` to the partitions affected by a batch and overwrite them, at most once per ``label``.

        A table that is not partitioned yet, as after :meth:`write`, gets a one-time full rewrite.
        """
        if self._labelled(name, label):
            return
        table = get_table_definition(name)
        partitions = self._partitions(name)
        if partitions is None:
            replaced_folders = []
            existing_df = self.read(name)
        elif affected_ids := _get_affected_partitions(name, batch_df):
            replaced_folders = [
                folder
                for part_id, folder in partitions.items()
                if part_id in affected_ids
            ]
            existing_df = self._scan(name, replaced_folders)
        else:
            return
        output_df = _select_declared_columns(transform(existing_df), name).withColumn(
            _PARTITION_COLUMN, expr(table.partitioned_by)
        )
        output_df = output_df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
            _PARTITION_COLUMN, table.sorted_by or table.key[0]
        )
        with self.publishing(name, "partitions", label) as folder:
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                folder.path, compression=COMPACT_CODEC
            )
            # Spark does not write empty partitions, which would leave their previous version visible to readers.
            for replaced_folder in replaced_folders:
                (folder / replaced_folder.name).create()

    def has_written(self, name: str) -> bool:
        """Return whether any job has written this table, model or export."""
        return bool(self._live_versions(name))

    @contextmanager
    def publishing(
        self, name: str, kind: str = "full", label: str | None = None
    ) -> Iterator[Folder]:
        """Yield a new version folder for a table, model or export, and commit it if the block exits without error."""
        versions = self._versions(name)
        next_version = versions[-1].number + 1 if versions else 1
        folder = (
            self.root
            / name
            / "-".join(filter(None, [f"{next_version:08d}", kind, label]))
        )
        yield folder
        if not (folder / _SUCCESS_MARKER).exists():
            (folder / _SUCCESS_MARKER).write_bytes(b"")

    def published(self, name: str) -> Folder:
        """Return the latest committed version folder of a table, model or export."""
        versions = self._live_versions(name)
        if not versions:
            raise LookupError(
                f"nothing named {name!r} has been written to {self.root.path}"
            )
        return versions[-1].folder

    def superseded(self, name: str) -> list[str]:
        """Return the paths of a table's version folders that later writes have made obsolete."""
        live_versions = self._live_versions(name)
        active_paths = {version.folder.path for version in live_versions}
        if (partitions := self._partitions(name)) is not None:
            active_paths = {
                folder.path.rpartition("/")[0] for folder in partitions.values()
            }
        older_versions = [
            version
            for version in self._versions(name)
            if live_versions and version.number < live_versions[-1].number
        ]
        return [
            version.folder.path
            for version in older_versions
            if version.folder.path not in active_paths
        ]

    def _versions(self, name: str) -> list[_TableVersion]:
        matches = [
            (child, _VERSION_NAME_PATTERN.fullmatch(child.name))
            for child in (self.root / name).children()
        ]
        return [
            _TableVersion(child, int(match[1]), match[2], match[3])
            for child, match in matches
            if match
        ]

    def _live_versions(self, name: str) -> list[_TableVersion]:
        """Return the committed versions starting from the latest full snapshot, oldest first."""
        live_versions: list[_TableVersion] = []
        for version in reversed(self._versions(name)):
            if version.is_complete():
                live_versions.insert(0, version)
                if version.kind == "full":
                    break
        return live_versions

    def _labelled(self, name: str, label: str | None) -> Folder | None:
        matching_versions = (
            [version for version in self._versions(name) if version.label == label]
            if label
            else []
        )
        return next(
            (version.folder for version in matching_versions if version.is_complete()),
            None,
        )

    def _partitions(self, name: str) -> dict[int, Folder] | None:
        """Return the latest folder of each partition, or None if the table is not partitioned."""
        versions = [
            version
            for version in self._live_versions(name)
            if version.kind == "partitions"
        ]
        return (
            dict(item for version in versions for item in version.partitions().items())
            if versions
            else None
        )

    def _current(self, name: str) -> DataFrame:
        versions = self._live_versions(name)
        if not versions:
            return self._initial(name)
        if versions[-1].kind == "partitions":
            return self._scan(name, [*self._partitions(name).values()])
        written_df = self._scan(name, [version.folder for version in versions])
        return (
            written_df
            if versions[0].kind == "full"
            else self._initial(name).unionByName(written_df)
        )

    def _initial(self, name: str) -> DataFrame:
        table = get_table_definition(name)
        if name in self._tables:
            override_df = self._tables[name]
            return _select_declared_columns(override_df, name) if table else override_df
        if self.source and (file := self.source / f"{name}.parquet").exists():
            return self._scan(name, [file])
        if not table:
            raise LookupError(
                f"no table named {name!r}; has the job that writes it been run?"
            )
        return self._scan(name, [])

    def _scan(self, name: str, folders: list[Folder]) -> DataFrame:
        table = get_table_definition(name)
        if not folders:
            return _conform_to_schema(
                self.spark.range(1).filter("false").select(), table
            )
        reader = self.spark.read.schema(table.ddl) if table else self.spark.read
        return reader.parquet(*[folder.path for folder in folders])

    def _write(
        self, name: str, df: DataFrame, kind: str, label: str | None
    ) -> DataFrame:
        if table := get_table_definition(name):
            df = _conform_to_schema(df, table)
            if table.sorted_by:
                df = df.sortWithinPartitions(table.sorted_by)
        if (folder := self._labelled(name, label)) is None:
            with self.publishing(name, kind, label) as folder:
                df.write.parquet(folder.path, compression=COMPACT_CODEC)
        return self.spark.read.schema(df.schema).parquet(folder.path)


Source = str | Store


def open_store(spark: SparkSession, source: Source) -> Store:
    """Return ``source`` if it is already a store, otherwise create a trial store over that folder."""
    return source if isinstance(source, Store) else Store(spark, source)


def _get_affected_partitions(name: str, batch_df: DataFrame) -> set[int]:
    """Collect the IDs of the partitions affected by a batch. The table's partition expression bounds their count."""
    return {
        part_id
        for (part_id,) in batch_df.selectExpr(get_table_definition(name).partitioned_by)
        .distinct()
        .collect()
    }


def _affects_most_rows(name: str, batch_df: DataFrame, stored: DataFrame) -> bool:
    """Return whether more than half of the stored rows are in partitions affected by a batch."""
    is_affected = expr(get_table_definition(name).partitioned_by).isin(
        _get_affected_partitions(name, batch_df)
    )
    return stored.agg(2 * count_if(is_affected) > count("*")).first()[0]


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    return _conform_to_schema(df, get_table_definition(name)).select(
        *get_table_definition(name).columns
    )


def _conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Cast and order columns to match the declared schema. Missing columns are null; extra columns come last."""
    declared_cols = table.columns
    input_cols = df.columns
    cast_exprs = [
        f"CAST({c if c in input_cols else 'NULL'} AS {dtype}) AS {c}"
        for c, dtype in declared_cols.items()
    ]
    return df.selectExpr(
        *cast_exprs, *[c for c in input_cols if c not in declared_cols]
    )
