"""Replay archived tables as streaming input, to rebuild tables or test a change."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain, groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.time import window_number
from tillflow.operators.literal import nested_literal
from tillflow.sinks.editions import publish
from tillflow.sources.files import escape_file_name
from tillflow.storage.filesystem import Folder
from tillflow.storage.parquet import create_parquet_writer

LINES_PER_CHUNK = 250_000

# Small row groups allow parallel reads even when a batch has only one file.
_ROW_GROUP_BYTES = 4 << 20
_PENDING_DIR = "_pending"


class Deliveries:
    """Delivers records to a watched directory one numbered batch at a time.

    Records are written once, in parallel, to a staging directory that streams ignore. Iterating
    publishes each batch with a single rename, regardless of its file count, and yields its number.
    When used as a context manager, it deletes its copy of the records on exit.
    """

    def __init__(self, records: DataFrame, batch_no: Column, watched_path: str) -> None:
        spark = records.sparkSession
        self._copy = Folder(spark, watched_path).subfolder("replay-")
        self._folder = Folder(spark, self._copy.path)
        writer = create_parquet_writer(
            records.withColumn("delivery", batch_no), _ROW_GROUP_BYTES
        )
        writer.partitionBy("delivery").parquet(self._folder / _PENDING_DIR)
        partition_dirs = self._folder.names(_PENDING_DIR)
        self.numbers = sorted(
            int(name.removeprefix("delivery=")) for name in partition_dirs
        )

    def release(self, batch_no: int) -> None:
        """Publish one staged batch to the watched directory."""
        self._folder.move(
            f"{_PENDING_DIR}/delivery={batch_no}", self._folder / f"delivery-{batch_no}"
        )

    def release_all(self) -> None:
        """Publish all staged batches."""
        for batch_no in self.numbers:
            self.release(batch_no)

    def __iter__(self) -> Iterator[int]:
        for batch_no in self.numbers:
            self.release(batch_no)
            yield batch_no

    def __enter__(self) -> "Deliveries":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._copy.remove()


@dataclass(frozen=True)
class BatchLimits:
    """Caps a replay batch at roughly ``rows`` records and a time range of ``span``."""

    rows: int = 50_000_000
    span: timedelta = timedelta(days=14)


def assign_replay_batch(
    records: DataFrame, time_col: str, limits: BatchLimits = BatchLimits()
) -> Column:
    """Return a batch number column that increases with ``time_col`` and respects ``limits``.

    Batch boundaries are approximate quantiles of ``time_col``. When several boundaries share a
    timestamp, records with that timestamp are distributed by hash across the corresponding batches.
    """
    ts_micros = F.unix_micros(time_col)
    window_no = window_number(time_col, limits.span)
    num_bounds = (records.count() - 1) // limits.rows
    if num_bounds < 1:
        return window_no
    probabilities = nested_literal(
        [(n + 1) / (num_bounds + 1) for n in range(num_bounds)], "array<double>"
    )
    quantiles = F.percentile_approx(
        ts_micros, probabilities, max(10_000, 20 * num_bounds)
    )
    bounds = nested_literal(records.agg(quantiles).first()[0], "array<bigint>")
    steps = F.lit([1 << power for power in reversed(range(num_bounds.bit_length()))])

    def count_bounds_below(value: Column) -> Column:
        def bisect(acc: Column, step: Column) -> Column:
            return F.when(F.get(bounds, acc + step - 1) < value, acc + step).otherwise(
                acc
            )

        return F.aggregate(steps, F.lit(0), bisect)

    first = count_bounds_below(ts_micros)
    last = count_bounds_below(ts_micros + 1)
    return window_no + first + F.pmod(F.xxhash64(*records.columns), last - first + 1)


def restore_files(
    lines: DataFrame, path: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Rebuild files from archived lines, assigning modification times in file name order.

    Names are escaped with :func:`escape_file_name`. To parallelize writes, large files are split
    into chunks with the same name in numbered subdirectories. The file readers restore chunk order.
    """
    list(restore_files_incrementally(lines, path, lines_per_piece))


def restore_files_incrementally(
    lines: DataFrame, path: str, lines_per_piece: int = LINES_PER_CHUNK
) -> Iterator[int]:
    """Restore files like :func:`restore_files`, publishing them lazily in file name order.

    Each iteration publishes consecutive files with the same chunk count and yields that count.
    """
    folder = Folder(lines.sparkSession, path)
    line_offset = F.greatest(F.col("line_no") - 1, F.lit(0))
    chunk_key = F.call_function("div", line_offset, F.lit(lines_per_piece))
    # Parentheses stop Spark from treating a name as null, or its directory as an in-progress copy.
    file_key = F.concat(F.lit("("), "file_name", F.lit(")"))
    with folder.subfolder("_restoring-") as staging:
        (
            lines.withColumns({"file": file_key, "piece": chunk_key})
            .repartition("file", "piece")
            .sortWithinPartitions("file", "piece", "line_no")
            .select("file", "piece", "line_text")
            .write.options(maxRecordsPerFile=0, compression="none")
            .partitionBy("file", "piece")
            .text(staging.path)
        )
        chunks = sorted(_iter_staged_chunks(folder, staging.name))
        split_files = {name for name, chunk_no, _ in chunks if chunk_no}

        def get_target_path(name: str, chunk_no: int) -> str:
            return (
                f"piece-{chunk_no:019d}/" if name in split_files else ""
            ) + escape_file_name(name)

        moves_per_file = [
            [
                (staged_path, get_target_path(name, chunk_no))
                for _, chunk_no, staged_path in file_chunks
            ]
            for name, file_chunks in groupby(chunks, lambda chunk: chunk[0])
        ]
        for chunk_count, group in groupby(moves_per_file, len):
            publish(folder, list(chain.from_iterable(group)))
            yield chunk_count


def _iter_staged_chunks(
    folder: Folder, staging_dir: str
) -> Iterator[tuple[str, int, str]]:
    """Yield the original file name, chunk number and staged path of each chunk Spark wrote."""
    for part_path in folder.files(staging_dir):
        file_dir, chunk_dir, _ = part_path.split("/")
        name = unquote(file_dir.removeprefix("file="))[1:-1]
        yield name, int(chunk_dir.removeprefix("piece=")), f"{staging_dir}/{part_path}"
