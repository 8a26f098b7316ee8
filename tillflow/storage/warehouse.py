"""Parquet tables for a streaming job, with atomic multi-table transactions.

Every write is a regular Spark write to a new subdirectory of its table. It appends to the table, or
overwrites it or some of its partitions. A transaction commits by publishing one small commit file
that lists the active subdirectories. Readers use the latest commit, so they never see a partially
written table, or metrics that are inconsistent with the state::

    root/_commits/000000000042.json
    root/state/write=000000000042-9f2c.../id_range=17/part-00000-....parquet

Only one writer at a time is supported, with any number of concurrent readers.
"""

import time
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from copy import deepcopy
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.literal import empty_df
from tillflow.schema import Columns, to_ddl
from tillflow.storage.commits import (
    Commit,
    Part,
    TableDefinition,
    commit_file_name,
    read_latest_commit,
    publish_commit,
)
from tillflow.storage.filesystem import Folder, OwnPath
from tillflow.storage.parquet import create_parquet_writer
from tillflow.storage.scratch import materialize, create_scratch_folder

RETENTION = timedelta(days=1)
WRITE = "write"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableExistsError(Exception):
    """Raised when creating a table that already exists."""


class Snapshot:
    """A consistent view of all tables as of one commit."""

    def __init__(self, warehouse: "Warehouse", commit: Commit) -> None:
        self.version = commit.version
        self.marks = deepcopy(commit.marks)
        self._warehouse = warehouse
        self._parts = dict(commit.parts)
        self._tables = dict(commit.tables)
        for name, declared in warehouse.declared.items():
            self._tables[name] = _evolve_schema(
                name, self._tables.get(name, declared), declared.columns
            )

    def names(self) -> list[str]:
        """List the tables that have been written, including empty ones."""
        return list(self._parts)

    def parts(self, name: str, partitions: Collection | None = None) -> list[Part]:
        """List a table's parts, oldest first, optionally filtered by partition value."""
        parts = self._parts.get(name, [])
        if partitions is None:
            return parts
        column = self._tables[name].partition_by
        partition_dirs = {
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [part for part in parts if part.partition in partition_dirs]

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table or the given partitions. A declared table is empty until first written."""
        return self.read_parts(name, self.parts(name, partitions))

    def read_parts(self, name: str, parts: Sequence[Part]) -> DataFrame:
        """Read the given :meth:`parts` without listing or opening any other files."""
        spark = self._warehouse.spark
        root = self._warehouse.folder
        if name not in self._tables:
            raise LookupError(f"no table {name!r} in {root.path}")
        columns = self._tables[name].columns
        if not parts:
            return empty_df(spark, columns)
        reader = spark.read.schema(to_ddl({**columns, WRITE: "string"}))
        paths = (root / "/".join(part) for part in parts)
        df = reader.option("basePath", root / name).parquet(*paths)
        return df.selectExpr(*(f"`{column}`" for column in columns))


class Transaction(Snapshot):
    """A set of writes that are committed atomically. Reads see the transaction's own writes.

    Different tables may be written from different threads. Each write returns a DataFrame backed by
    the newly written files.
    """

    def __init__(
        self, warehouse: "Warehouse", commit: Commit, cleanup_stack: ExitStack
    ) -> None:
        super().__init__(warehouse, commit)
        self._working_data = cleanup_stack

    def materialized(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to truncate its lineage. The files last until the transaction ends."""
        folder = self._working_data.enter_context(
            create_scratch_folder(self._warehouse.spark, "batch")
        )
        return materialize(df, into=folder)

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table from ``df``. Raise ``TableExistsError`` if it already exists."""
        if name in self._parts:
            raise TableExistsError(f"{self._warehouse.folder / name} already exists")
        return self.append(name, df)

    def append(self, name: str, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Append ``df`` to a table, shuffling by partition column unless ``arranged`` is set."""
        return self._write(name, df, ()) if arranged else self.replace(name, df, ())

    def replace(
        self, name: str, df: DataFrame, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Overwrite the whole table, or only the given ``parts``, with ``df``."""
        if partition_column := self._tables[name].partition_by:
            # Unlike a repartition, a rebalance splits a skewed key across several tasks.
            df = df.hint("rebalance", partition_column)
        return self._write(name, df, self.parts(name) if parts is None else parts)

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to the given partitions (all by default) and overwrite them."""
        parts = self.parts(name, partitions)
        return self._write(name, transform(self.read_parts(name, parts)), parts)

    def as_commit(self, version: int) -> Commit:
        """Build a commit from the transaction's current state."""
        tables = {name: self._tables[name] for name in self._parts}
        return Commit(version, tables, self._parts, self.marks)

    def _write(
        self, name: str, df: DataFrame, replaced_parts: Sequence[Part]
    ) -> DataFrame:
        table = self._tables[name]
        stale_parts = set(replaced_parts)
        folder = self._warehouse.reserve(f"{name}/{WRITE}={self.version + 1:012d}-")
        casts = (
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in table.columns.items()
        )
        create_parquet_writer(df.selectExpr(*casts)).parquet(
            folder.path, partitionBy=table.partition_by
        )
        partition_dirs = (
            self._warehouse.folder.names(folder.name) if table.partition_by else [""]
        )
        new_parts = [Part(folder.name, partition) for partition in partition_dirs]
        self._parts[name] = [
            part for part in self.parts(name) if part not in stale_parts
        ] + new_parts
        return self.read_parts(name, new_parts)


class Warehouse:
    """Manages the tables stored under ``path``.

    A ``declared`` table can be read before its first write. Its schema evolves to include newly
    declared columns, which are null for existing rows.

    Files written by this instance are deleted once they have been unreferenced for ``retention``,
    so readers have that long to finish, regardless of how many commits follow. Files from earlier
    runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared: Mapping[str, TableDefinition] | None = None,
        retention: timedelta = RETENTION,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.declared = dict(declared or {})
        self.retention = retention
        self._last_published: Commit | None = None
        self._unused_since: dict[OwnPath, float | None] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self, read_latest_commit(self.folder))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit any changes if the block exits without an exception."""
        base_commit = self._last_published
        # Prefer the cached commit: listing a day of commits is slower than applying a small batch.
        if not base_commit or self.folder.exists(
            commit_file_name(base_commit.version + 1)
        ):
            base_commit = read_latest_commit(self.folder)
        with ExitStack() as cleanup_stack:
            txn = Transaction(self, base_commit, cleanup_stack)
            yield txn
        if txn.as_commit(base_commit.version) != base_commit:
            new_commit = txn.as_commit(base_commit.version + 1)
            commit_file = publish_commit(self.folder, new_commit)
            self._last_published, self._unused_since[commit_file] = new_commit, None
            self._retire_own_paths({commit_file.name, *new_commit.folders()})

    def reserve(self, prefix: str) -> OwnPath:
        """Allocate a unique directory for the next write and track it for cleanup."""
        folder = self.folder.subfolder(prefix)
        self._unused_since[folder] = None
        return folder

    def _retire_own_paths(self, active_paths: set[str]) -> None:
        now = time.time()
        for path in [
            path for path in self._unused_since if path.name not in active_paths
        ]:
            unused_since = self._unused_since[path] = self._unused_since[path] or now
            if now - unused_since >= self.retention.total_seconds():
                path.remove()
                del self._unused_since[path]


def _evolve_schema(
    name: str, table: TableDefinition, columns: Columns
) -> TableDefinition:
    for column, dtype in columns.items():
        # Compare only the outer type: Parquet resolves struct fields by name, as it does columns.
        if (
            table.columns.get(column, dtype).partition("<")[0]
            != dtype.partition("<")[0]
        ):
            raise ValueError(
                f"{name}.{column} is stored as {table.columns[column]}, not {dtype}"
            )
    return replace(table, columns={**table.columns, **columns})
