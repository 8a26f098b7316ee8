"""Shared Parquet writer configuration."""

from pyspark.sql import DataFrame, DataFrameWriter

# Values in these columns rarely repeat, so dictionary encoding only adds overhead.
_HIGH_CARDINALITY_COLUMNS = (
    "event_id",
    "transaction_id",
    "event_ts",
    "arrival_no",
    "arrived_at",
    "position.offset",
)


def create_parquet_writer(
    df: DataFrame, row_group_bytes: int = 16 << 20
) -> DataFrameWriter:
    """Create a writer that uses small row groups for better data skipping and read parallelism."""
    options = {
        f"parquet.enable.dictionary#{name}": False for name in _HIGH_CARDINALITY_COLUMNS
    }
    options["parquet.block.size"] = row_group_bytes
    # Skip the _SUCCESS marker: a commit file or a rename signals that a write is complete.
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = False
    return df.write.options(**options)
