"""Shuffle small fixed-width records efficiently by packing many into each Spark row.

A corpus has about as many n-grams as words, and a Spark row is several times larger than an
n-gram. Each block therefore emits one row per bucket, with all of its records for that bucket
packed into the binary ``parcel`` column. The payload is byte-transposed (all first bytes, then all
second bytes, and so on) so that low-entropy bytes compress well in the shuffle.

A hot key that occurs in most blocks sends its bucket one record per block. Buckets are therefore
read in batches and compacted incrementally, so that task memory scales with the number of distinct
keys in a bucket rather than with corpus size.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    to_flat_bytes,
    from_flat_bytes,
    sizes_to_offsets,
    find_duplicates,
    run_starts,
)
from tillflow.llm.tasks import arrow_schema, to_record_batch

PACKED_BUCKET_FIELDS = "bucket long, parcel binary"

# Approximate upper bound on the input text size per bucket.
BUCKET_BYTES = 4 << 20

# Compact a bucket after this many new records, a few times its expected size without skew.
CROWDED_RECORDS = BUCKET_BYTES // 2

# Buckets are hash-partitioned across tasks, which is balanced only with several buckets per core.
_BUCKETS_PER_CORE = 4

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the number of buckets needed. Runs a job to measure the ``text`` column."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    return max(total_bytes // BUCKET_BYTES + 1, _BUCKETS_PER_CORE * num_cores)


def hash_to_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash non-random 64-bit keys, such as IDs, evenly into buckets."""
    return (keys.view(np.uint64) * _GOLDEN_RATIO >> 32).view(np.int64) % num_buckets


def _iter_byte_indices(
    record_counts: np.ndarray, record_size: int
) -> Iterator[np.ndarray]:
    """For each byte of the record type, yield its index in the packed buffer for every record."""
    offsets = sizes_to_offsets(record_counts)
    stride = np.repeat(record_counts, record_counts)
    indices = np.arange(offsets[-1]) + np.repeat(
        offsets[:-1] * (record_size - 1), record_counts
    )
    for _ in range(record_size):
        yield indices
        indices += stride


def pack(
    bucket_ids: np.ndarray, columns: Sequence, dtype: np.dtype
) -> tuple[np.ndarray, pa.Array]:
    """Pack the records in ``columns`` by bucket and return the ``PACKED_BUCKET_FIELDS`` columns."""
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    records = np.rec.fromarrays([column[order] for column in columns], dtype=dtype)
    starts = np.flatnonzero(run_starts(downcast_ids[order]))
    offsets = np.append(starts, len(order))
    record_bytes = np.frombuffer(records, np.uint8)
    packed = np.empty_like(record_bytes)
    for byte, indices in enumerate(
        _iter_byte_indices(np.diff(offsets), dtype.itemsize)
    ):
        packed[indices] = record_bytes[byte :: dtype.itemsize]
    return bucket_ids[order[starts]], from_flat_bytes(
        packed, offsets * dtype.itemsize, pa.binary()
    )


def unpack(payloads: pa.Array, dtype: np.dtype) -> list[np.ndarray]:
    """Unpack binary payloads into one array per record field."""
    packed, offsets = to_flat_bytes(payloads)
    record_bytes = np.empty_like(packed)
    record_counts = np.diff(offsets) // dtype.itemsize
    for byte, indices in enumerate(_iter_byte_indices(record_counts, dtype.itemsize)):
        record_bytes[byte :: dtype.itemsize] = packed[indices]
    return [
        np.ascontiguousarray(record_bytes.view(dtype)[name]) for name in dtype.names
    ]


def settle_repeats(*columns: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Compact a bucket whose first column is the key and whose last column is a duplicate flag.

    Return the first record per key, to keep buffered, and the duplicates, which are safe to flush.
    """
    is_duplicate, is_first = find_duplicates(columns[0])
    flagged = *columns[:-1], columns[-1] | is_duplicate
    return [column[is_first] for column in flagged], [
        column[~is_first] for column in flagged
    ]


def map_buckets(
    packed_df: DataFrame,
    dtype: np.dtype,
    compute: Callable[..., Sequence],
    output_ddl: str,
    compact: Callable[..., tuple[Sequence, Sequence]] | None = None,
) -> DataFrame:
    """Group by bucket and apply ``compute`` to each bucket's unpacked columns.

    ``compact`` splits the columns of an oversized bucket into records to keep buffered and records,
    if any, to flush to ``compute`` immediately. It is required unless every key has few records.
    """
    schema = arrow_schema(output_ddl)
    compaction_threshold = CROWDED_RECORDS

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, num_new_records = [], 0
        for batch in batches:
            buffered.append(unpack(batch["parcel"], dtype))
            num_new_records += len(buffered[-1][0])
            if compact and num_new_records >= compaction_threshold:
                pending, ready = compact(*map(np.concatenate, zip(*buffered)))
                buffered, num_new_records = [pending], 0
                if ready:
                    yield to_record_batch(compute(*ready), schema)
        buffered = [np.concatenate(chunks) for chunks in zip(*buffered)]
        yield to_record_batch(compute(*buffered), schema)

    return packed_df.groupBy("bucket").applyInArrow(process_bucket, output_ddl)
