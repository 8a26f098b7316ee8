"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillflow.storage.filesystem import Folder, OwnPath
from tillflow.storage.parquet import create_parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER_SETTING = "tillflow.scratch.runFolder"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnPath:
    """A new folder under ``spark.checkpoint.dir``. In a ``with`` block it is removed at the end."""
    parent = (
        spark.conf.get(_RUN_FOLDER_SETTING, "")
        or f"{_get_scratch_root(spark)}/tillflow"
    )
    return Folder(spark, parent).subfolder(f"{prefix}-")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories that the session created inside the block.

    DataFrames backed by these directories must be consumed or written elsewhere before then.
    """
    previous_run_path = spark.conf.get(_RUN_FOLDER_SETTING, "")
    with create_scratch_folder(spark, "run") as run_folder:
        spark.conf.set(_RUN_FOLDER_SETTING, run_folder.path)
        try:
            yield
        finally:
            spark.conf.set(_RUN_FOLDER_SETTING, previous_run_path)


def resolve_output_folder(spark: SparkSession, output_path: str | None = None) -> str:
    """Return the path for a job's tables: ``output_path`` if given, or a new scratch directory."""
    return output_path or create_scratch_folder(spark, "output").path


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), into: OwnPath | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the result only if it is actually small.
    """
    path = (into or create_scratch_folder(df.sparkSession, "rows")).path
    create_parquet_writer(df).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
