"""Partitioning for the streaming jobs' tables, so that a batch reads only affected partitions.

Transaction and event tables are partitioned by id range. Ids mostly increase over time, so a batch
touches only the latest ranges and those with late-arriving changes. Window tables are partitioned
into periods of whole days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_RANGE = "id_range"
PERIOD = "period_no"

IDS_PER_RANGE = 10_000_000
DAYS_PER_PERIOD = 7

# Range numbers wrap around at this value, which bounds the partition count for any id distribution.
_NUM_RANGES = 65_521

# Hashes have a fixed width, so this key limit caps the broadcast at about 100 MB.
BROADCAST_KEYS = 2_000_000


def id_range(column: str, ids_per_range: int) -> Column:
    """Return the range number of an id whose only digits are a numeric suffix, otherwise null."""
    numeric_suffix = (
        f"try_cast(regexp_extract(`{column}`, '^[^0-9]*([0-9]+)$') AS bigint)"
    )
    return F.expr(
        f"CAST({numeric_suffix} DIV {ids_per_range:d} % {_NUM_RANGES} AS int)"
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi-join ``df`` to ``keys``, which has at most ``key_count`` rows.

    Rows are matched by hash, so collisions can cause false positives. Small key sets are broadcast
    to avoid shuffling ``df``; larger ones use a sort-merge join.
    """
    key_hash = F.xxhash64(*keys.columns)
    hashed_keys = keys.select(key_hash.alias("_wanted"))
    if key_count <= BROADCAST_KEYS:
        hashed_keys = F.broadcast(hashed_keys)
    else:
        # Discard the partitioning from ``distinct`` so that Spark can split skewed join keys.
        hashed_keys = hashed_keys.distinct().hint("rebalance").hint("merge")
    return df.join(hashed_keys, key_hash == F.col("_wanted"), "left_semi")
