"""Number or slice globally ordered rows without shuffling them to a single partition."""

from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.storage.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive 1-based row numbers, sorted by ``order_by``, to a DataFrame of any size.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those
    before it. Partitions are materialized first, as a retried shuffle may choose other boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    rows_before = F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("_size"), F.min("_id").alias("_first_id"))
        .select("_slice", (rows_before + 1 - F.col("_first_id")).alias("_shift"))
    )
    row_number = (F.col("_id") + F.col("_shift")).alias(output_column)
    return partitioned.join(offsets, "_slice").select(row_number, *df.columns)


def iter_ordered_slices(
    df: DataFrame, order_by: str, slice_size: int
) -> Iterator[DataFrame]:
    """Yield slices of about ``slice_size`` rows, in ascending, disjoint ranges of ``order_by``."""
    num_slices = ceil(df.count() / slice_size)
    if num_slices <= 1:
        yield df
        return
    partitioned = df.repartitionByRange(num_slices, order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized = materialize(partitioned, partition_by=["_slice"])
    for slice_id in range(num_slices):
        yield materialized.filter(F.col("_slice") == slice_id).drop("_slice")


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, output_column: str
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, numbered from 1."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_column), *df.columns
    )
