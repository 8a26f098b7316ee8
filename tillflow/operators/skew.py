"""Mitigate data skew from hot keys and low parallelism from under-partitioned sources."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.storage.scratch import materialize

# A key with about this many rows counts as hot.
HOT_KEY_ROWS = 200_000
# Expected sample count for a key of that size; a key twice as large is never missed.
_HOT_KEY_SAMPLE_HITS = 100
# Spark sizes tasks by compressed bytes, which can leave a task sorting millions of narrow rows.
ROWS_PER_TASK = 500_000


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys, partitioned by key, and hot keys (``None`` if there are none).

    Per-key operations on regular keys need no further shuffle, so only hot keys incur the cost of
    a skew-aware plan. Hot keys are detected by sampling; every row is in exactly one output.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS)
    sample_counts = rows.select(key).sample(fraction, seed=1).groupBy(key).count()
    hot_keys = materialize(
        sample_counts.filter(F.col("count") >= fraction * HOT_KEY_ROWS).select(key)
    )
    if hot_keys.isEmpty():
        return _repartition_by_key(rows, key, rows.count()), None
    regular_df = _repartition_by_key(
        rows.join(hot_keys, key, "left_anti"), key, rows.count()
    )
    return regular_df, _semi_join(rows, hot_keys, key)


def _repartition_by_key(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by ``key``, scaling the number of partitions with the row count."""
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= 1:
        return rows.repartition(key)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), key
    )


def apply_with_skew_handling(
    rows: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a two-stage ``transform`` that reduces subgroups of each key and then combines them.

    Hot keys are processed separately, so only they incur a shuffle between the two stages.
    """
    regular_df, hot_df = split_hot_keys(rows, key)
    return (
        transform(regular_df)
        if hot_df is None
        else transform(regular_df).unionByName(transform(hot_df))
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column ``keys``, rebalanced across partitions."""
    return _semi_join(rows, materialize(keys), keys.columns[0])


def _semi_join(rows: DataFrame, materialized_keys: DataFrame, key: str) -> DataFrame:
    # Spark broadcasts materialized keys if they are small. Otherwise it splits skewed partitions,
    # but only if no downstream operator relies on the join's partitioning; hence the rebalance.
    return rows.join(materialized_keys, key, "left_semi").hint("rebalance")


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with few partitions across all cores, before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 2 * df.rdd.getNumPartitions() < cores
    return df.repartition(cores, *partition_cols) if is_underpartitioned else df
