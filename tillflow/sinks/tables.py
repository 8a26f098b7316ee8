"""Table sinks readable by external tools: batch job results and tables shared with other jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from tillflow.concurrency import run_concurrently
from tillflow.operators.sieve import KeyFilter
from tillflow.sinks.editions import publish, retire
from tillflow.storage.filesystem import Folder
from tillflow.storage.parquet import create_parquet_writer
from tillflow.storage.scratch import materialize, create_scratch_folder

_STAGING_DIR = "_swaps"
_OBSOLETE_FILES_MANIFEST = "_outdated.json"


class ResultTables:
    """A directory with one plain Parquet table per batch job result."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Stage ``rows``, replace the table once the write completes, and read it back."""
        with self.folder.subfolder("_writing-") as staging:
            create_parquet_writer(rows).parquet(
                f"{staging.path}/{name}", partitionBy=partition_by
            )
            self._swap_in(staging.name, [name])
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.folder / name)
            .select(rows.columns)
        )

    def write_all(self, **tables: DataFrame) -> None:
        """Stage tables concurrently and replace the existing ones only after all writes succeed."""
        with self.folder.subfolder("_writing-") as staging:
            writers = {
                f"{staging.path}/{name}": create_parquet_writer(tables[name])
                for name in tables
            }
            run_concurrently(
                self.spark, *(partial(writers[path].parquet, path) for path in writers)
            )
            self._swap_in(staging.name, list(tables))

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(self.folder / name)

    def _swap_in(self, staging_dir: str, names: list[str]) -> None:
        retire(self.folder, names)
        publish(self.folder, [(f"{staging_dir}/{name}", name) for name in names])


@dataclass(frozen=True)
class MutableTable(ABC):
    """A table that is updated in place. Writes are safe to retry after a partial failure."""

    spark: SparkSession
    path: str

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the rows currently visible to any reader of the path."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""

    @abstractmethod
    def merge(
        self, changes: DataFrame, key: str, is_delete: Callable[[str], Column]
    ) -> None:
        """Apply ``changes`` as upserts or deletes, matching on ``key``.

        ``is_delete`` takes the alias of the change rows and returns the delete condition.
        """


@dataclass(frozen=True)
class NativeMergeTable(MutableTable):
    """A table whose format natively supports ``MERGE``. The format's package must be installed."""

    format: str

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, format=self.format)

    def replace(self, rows: DataFrame) -> None:
        self.spark.sql(
            f"INSERT OVERWRITE {self._name} BY NAME SELECT * FROM {{rows}}", rows=rows
        )

    def merge(
        self, changes: DataFrame, key: str, is_delete: Callable[[str], Column]
    ) -> None:
        flagged_changes = changes.alias("change").withColumn(
            "_deletes", is_delete("change")
        )
        columns = [f"`{name}`" for name in changes.columns]
        self.spark.sql(
            f"""MERGE INTO {self._name} AS held USING {{marked}} AS new
            ON held.`{key}` = new.`{key}`
            WHEN MATCHED AND new._deletes THEN DELETE
            WHEN MATCHED THEN UPDATE SET {", ".join(f"{name} = new.{name}" for name in columns)}
            WHEN NOT MATCHED AND NOT new._deletes THEN INSERT ({", ".join(columns)})
                VALUES ({", ".join(f"new.{name}" for name in columns)})""",
            marked=flagged_changes,
        )

    @property
    def _name(self) -> str:
        escaped_path = self.path.translate({ord(char): char * 2 for char in "`{}"})
        return f"`{self.format}`.`{escaped_path}`"


class ParquetTable(MutableTable):
    """A copy-on-write Parquet table, optionally partitioned. Only affected files are rewritten.

    New files are staged with a manifest of the files they replace, then swapped in. The next write
    completes any interrupted swap. Plain directories are not transactional, so a reader that lists
    the directory during a swap may see duplicate rows.
    """

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def files(self) -> list[str]:
        """Complete any interrupted swap, then list the data files relative to the table root."""
        folder = Folder(self.spark, self.path)
        for name in folder.names(_STAGING_DIR):
            staging_dir = f"{_STAGING_DIR}/{name}"
            if folder.exists(f"{staging_dir}/{_OBSOLETE_FILES_MANIFEST}"):
                for file in folder.files(staging_dir):
                    folder.make(dirname(file))
                    folder.move(f"{staging_dir}/{file}", folder / file)
                retire(
                    folder,
                    json.loads(
                        folder.read_text(f"{staging_dir}/{_OBSOLETE_FILES_MANIFEST}")
                    ),
                )
        return folder.files()

    def swap(
        self,
        obsolete_files: list[str],
        rows: DataFrame,
        partition_by: list[str],
        kept: DataFrame | None = None,
    ) -> None:
        """Replace ``obsolete_files``, a subset of the table's :meth:`files`, with ``rows``.

        ``kept`` holds rows retained from those files. They are already partitioned and ordered, so
        they are copied without rebalancing.
        """
        folder = Folder(self.spark, self.path)
        staging = folder.subfolder(f"{_STAGING_DIR}/")
        rows = rows.hint("rebalance", *partition_by) if partition_by else rows
        rows = rows if kept is None else rows.unionByName(kept)
        create_parquet_writer(rows).partitionBy(*partition_by).parquet(staging.path)
        folder.publish_text(
            f"{staging.name}/{_OBSOLETE_FILES_MANIFEST}", json.dumps(obsolete_files)
        )
        publish(
            folder,
            [(f"{staging.name}/{file}", file) for file in folder.files(staging.name)],
        )
        retire(folder, obsolete_files)
        staging.remove()

    def replace(self, rows: DataFrame) -> None:
        files = self.files()
        self.swap(files, rows, _infer_partition_columns(files))

    def merge(
        self, changes: DataFrame, key: str, is_delete: Callable[[str], Column]
    ) -> None:
        files, table = self.files(), self.read()
        partition_by = _infer_partition_columns(files)
        keys = changes.select(key)
        upserts = changes.alias("change").filter(~is_delete("change"))
        rows = (
            table.limit(0)
            .unionByName(upserts, allowMissingColumns=True)
            .to(table.schema)
        )
        candidates = KeyFilter(keys, keys.count()).candidates(
            table.select(key, "_metadata.file_path")
        )
        with create_scratch_folder(self.spark, "located") as scratch:
            matches = candidates.join(keys.hint("merge"), key, "left_semi")
            key_locations = materialize(matches, into=scratch)
            match_counts = dict(key_locations.groupBy("file_path").count().collect())
            paths = map(unquote, match_counts)
            affected_files = [
                "/".join(path.split("/")[-1 - len(partition_by) :]) for path in paths
            ]
            reader = self.spark.read.schema(table.schema).option("basePath", self.path)
            existing = reader.parquet(
                *(f"{self.path}/{file}" for file in affected_files)
            )
            unchanged = KeyFilter(
                key_locations.select(key), sum(match_counts.values())
            ).without_keys(existing)
            # Cluster files by key range so that later merges rewrite fewer of them.
            self.swap(affected_files, rows.orderBy(key), partition_by, unchanged)


def _infer_partition_columns(files: list[str]) -> list[str]:
    return [
        segment.partition("=")[0]
        for file in files[:1]
        for segment in file.split("/")[:-1]
    ]


def open_mutable_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> MutableTable:
    """Open the table at ``path`` as plain Parquet or a format with native ``MERGE`` support."""
    if table_format == "parquet":
        return ParquetTable(spark, path)
    return NativeMergeTable(spark, path, table_format)
