"""Run vectorized code in Spark tasks on size-bounded blocks of rows.

A block holds at most ``BLOCK_BYTES`` plus one row, so task memory is independent of partition size
and texts are never split. Unless the session already limits the Arrow batch size, the limit is set
to a few blocks, since the JVM and Python each hold several copies of a batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.arrays import sizes_to_offsets, run_starts

BLOCK_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting null to an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is below ``limit``."""
    block_starts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*block_starts, len(sizes)]))


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    if column.type in (pa.string(), pa.binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def _iter_blocks(batches: Iterable[Sequence[pa.Array]]) -> Iterator[list[pa.Array]]:
    for columns in batches:
        for row_slice in block_slices(
            sum(map(_estimate_row_bytes, columns)), BLOCK_BYTES
        ):
            yield [column[row_slice] for column in columns]
    # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * BLOCK_BYTES)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_blocks(
    df: DataFrame, func: Callable[..., Sequence], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to the columns of each block and return its output columns as a DataFrame."""
    schema = arrow_schema(schema_ddl)
    _limit_arrow_batch_size(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batch.columns for batch in batches):
            yield to_record_batch(func(*block), schema)

    return df.mapInArrow(process_batches, schema_ddl)


def with_derived_columns(
    df: DataFrame,
    input_columns: Sequence[Column],
    func: Callable[..., Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns defined by ``schema_ddl``, replacing columns of the same names.

    Only ``input_columns`` are sent from the JVM to Python. ``func`` receives one block of them at a
    time and returns one column per schema field, with one value per row.
    """
    schema = arrow_schema(schema_ddl)
    _limit_arrow_batch_size(df.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_blocks(batch.flatten() for batch in batches):
            yield to_record_batch(func(*block), schema).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(
        process_batches, StructType.fromDDL(schema_ddl)
    ).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"_{i}") for i, column in enumerate(input_columns))
    )
    result_column = unique_column_name()
    derived_columns = {name: F.col(result_column)[name] for name in schema.names}
    return (
        df.withColumn(result_column, udf(input_struct))
        .withColumns(derived_columns)
        .drop(result_column)
    )


def unique_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"
