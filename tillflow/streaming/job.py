"""Base class for streaming jobs: one transaction per batch, with exactly-once semantics.

Batches numbered by the receiver are applied individually and in order, even when Spark delivers
several in one micro-batch. Processing a backlog therefore produces the same tables as a live feed.

Spark may retry a micro-batch after a failure. To keep writes idempotent, each transaction records
its stream and batch, and batches that are already committed are skipped. Streams are identified by
the id in their checkpoint, so a new source whose batch ids restart at 0 is still processed.

State is stored in tables rather than Spark's state store. No watermark is needed, so late events
are never dropped, and the state can be queried and reused with another source.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import timedelta
from functools import cached_property
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.time import DAY, format_interval, window_number
from tillflow.operators.partitions import (
    DAYS_PER_PERIOD,
    ID_RANGE,
    IDS_PER_RANGE,
    PERIOD,
    id_range,
)
from tillflow.operators.sieve import KeyFilter
from tillflow.schema import EVENT_COLUMNS
from tillflow.sources.base import EventSource
from tillflow.sources.feed import to_source_events
from tillflow.storage.commits import TableDefinition
from tillflow.storage.filesystem import Folder
from tillflow.storage.scratch import materialize, create_scratch_folder
from tillflow.storage.warehouse import RETENTION, Transaction, Warehouse

log = logging.getLogger(__name__)

# Up to this many batches, filtering a stored feed per batch is cheaper than partitioning it first.
FEW_BATCHES = 8

_RECEIVER_CLOCK_KEY = "receiver clock"
_LAYOUT_KEY = "layout"


@dataclass(frozen=True)
class Batch:
    """A non-empty batch of events, with the statistics defined by :meth:`~StreamingJob.figures`."""

    events: DataFrame
    figures: Mapping[str, Any]
    stream_id: str = ""
    batch_id: int = 0

    @property
    def batch_no(self) -> int:
        """The receiver's batch number, falling back to Spark's batch id."""
        receiver_batch_no = self.figures.get("batch_no")
        return self.batch_id if receiver_batch_no is None else receiver_batch_no


@dataclass
class StreamingJob(ABC):
    """Base class for jobs that incrementally update the tables under ``tables_path``.

    Subclasses list the event fields they read in ``columns`` and other source columns in
    ``details``, define their tables in ``declared``, and implement :meth:`apply`. Settings are
    keyword-only dataclass fields. If a lookup key is set in ``lookup_id``, each event gets an
    ``id_range`` column. Id range and period sizes are fixed by the first run on a set of tables.
    """

    spark: SparkSession
    tables_path: str
    _: KW_ONLY
    ids_per_range: int = IDS_PER_RANGE
    days_per_period: int = DAYS_PER_PERIOD
    retention: timedelta = RETENTION

    columns = EVENT_COLUMNS
    details: ClassVar[Sequence[str]] = ()
    lookup_id: ClassVar[str | None] = None
    declared: ClassVar[Mapping[str, TableDefinition]]

    @cached_property
    def tables(self) -> Warehouse:
        """The job's tables."""
        return Warehouse(self.spark, self.tables_path, self.declared, self.retention)

    @cached_property
    def _layout(self) -> dict[str, int]:
        configured_layout = {"ids": self.ids_per_range, "days": self.days_per_period}
        return self.tables.snapshot().marks.get(_LAYOUT_KEY, configured_layout)

    @abstractmethod
    def apply(self, batch: Batch, txn: Transaction) -> None:
        """Apply one batch's changes to the tables."""

    def follow_up(self) -> None:
        """Run any pending post-commit work for the last committed batch."""

    def prepare(self, events: DataFrame) -> DataFrame:
        """Select the columns needed to process a batch, adding ``id_range`` if applicable."""
        return self.in_ranges(
            events.select("batch_no", "arrived_at", *self.details, *self.columns)
        )

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Add the ``id_range`` partition column, derived from ``lookup_id``, if the job has one."""
        if not self.lookup_id:
            return rows
        return rows.withColumn(ID_RANGE, id_range(self.lookup_id, self._layout["ids"]))

    def period_of(self, time: Column | str) -> Column:
        """Return the number of the period containing ``time``, counted from the Unix epoch."""
        return window_number(time, self._layout["days"] * DAY)

    def in_periods(self, rows: DataFrame, time: str) -> DataFrame:
        """Add the ``period_no`` partition column, derived from the column named by ``time``."""
        return rows.withColumn(PERIOD, self.period_of(time))

    def figures(self) -> list[Column]:
        """Return the aggregates to compute before applying a batch. Subclasses may add more."""
        ranges_sql = (
            f"collect_set(struct({ID_RANGE})).{ID_RANGE}"
            if self.lookup_id
            else "array()"
        )
        return [
            F.expr("count(*) AS raw_events"),
            F.expr("max(unix_micros(arrived_at)) AS last_arrival"),
            F.expr(f"{ranges_sql} AS id_ranges"),
        ]

    def look_up(self, txn: Transaction, table: str, batch: Batch) -> DataFrame:
        """Return the rows of ``table`` matching the batch's ids, possibly with false positives.

        Reads only the batch's id range partitions and does not shuffle them.
        """
        key_filter = KeyFilter(
            batch.events.select(self.lookup_id), batch.figures["raw_events"]
        )
        return key_filter.candidates(txn.read(table, batch.figures["id_ranges"]))

    def process(self, events: DataFrame, stream_id: str, batch_id: int) -> None:
        """Apply a micro-batch in ``batch_no`` order, skipping batches already committed."""
        events = self.prepare(events)
        batch_stats = events.groupBy("batch_no").agg(*self.figures()).collect()
        with create_scratch_folder(self.spark, "batches") as scratch:
            if len(batch_stats) > FEW_BATCHES:
                events = materialize(events, ["batch_no"], scratch)
            for stats in sorted(batch_stats, key=lambda row: row["batch_no"] or 0):
                batch_df = events.filter(
                    F.col("batch_no").eqNullSafe(stats["batch_no"])
                )
                self._commit(Batch(batch_df, stats.asDict(), stream_id, batch_id))

    def process_decoded(self, events: DataFrame, stream_id: str, batch_id: int) -> None:
        """Apply a micro-batch as one batch, decoding, counting and materializing it in one pass."""
        observation = Observation()
        with create_scratch_folder(self.spark, "batch") as scratch:
            events = self.prepare(events).observe(observation, *self.figures())
            events = materialize(events, into=scratch)
            if observation.get["raw_events"]:
                self._commit(Batch(events, observation.get, stream_id, batch_id))

    def process_history(self, feed: DataFrame, stream_id: str = "history") -> None:
        """Backfill from a stored feed, skipping batches applied by earlier calls."""
        self.process(to_source_events(feed), stream_id, 0)

    def start(
        self,
        source: EventSource,
        checkpoint_path: str,
        trigger_interval: timedelta | None,
        after_batch: Callable[[int], object] | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint, using ``availableNow`` if ``trigger_interval`` is ``None``.

        ``after_batch`` is called with each batch id after the table commit and before the
        checkpoint commit.
        """
        process = self.process if source.is_numbered else self.process_decoded

        def process_micro_batch(records: DataFrame, batch_id: int) -> None:
            events = source.decode(records, self.columns)
            process(events, _read_stream_id(self.spark, checkpoint_path), batch_id)
            if after_batch:
                after_batch(batch_id)

        writer = source.stream(self.spark, checkpoint_path).writeStream.foreachBatch(
            process_micro_batch
        )
        if trigger_interval is None:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=format_interval(trigger_interval))
        return writer.start(checkpointLocation=checkpoint_path)

    def run(
        self,
        source: EventSource,
        checkpoint_path: str,
        trigger_interval: timedelta | None = None,
        compact_every: int = 0,
    ) -> None:
        """Run until termination, compacting every ``compact_every`` micro-batches if nonzero."""

        def compact_if_due(batch_id: int) -> None:
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact(min_writes=max(compact_every // 2, 2))

        self.start(
            source, checkpoint_path, trigger_interval, compact_if_due
        ).awaitTermination()

    def compact(self, min_writes: int = 2) -> None:
        """Compact each partition with at least ``min_writes`` writes into a single write."""
        with self.tables.transaction() as txn:
            for table in txn.names():
                write_counts = Counter(part.partition for part in txn.parts(table))
                to_compact = {
                    partition
                    for partition in write_counts
                    if write_counts[partition] >= min_writes
                }
                if parts := [
                    part for part in txn.parts(table) if part.partition in to_compact
                ]:
                    compacted_df = self.compacted(table, txn.read_parts(table, parts))
                    txn.replace(table, compacted_df.hint("rebalance"), parts)

    def compacted(self, table: str, rows: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting complete partitions of ``table``."""
        return rows

    def note_layout(self, txn: Transaction) -> None:
        """Record the id range and period sizes so that later runs use the same partitioning."""
        txn.marks[_LAYOUT_KEY] = self._layout

    def _commit(self, batch: Batch) -> None:
        self.follow_up()
        with self.tables.transaction() as txn:
            if _try_mark_batch_applied(txn.marks, batch):
                self.note_layout(txn)
                self.apply(batch, txn)
            else:
                log.info("batch %d was applied before", batch.batch_no)
        self.follow_up()


def _try_mark_batch_applied(marks: dict[str, Any], batch: Batch) -> bool:
    """Mark a batch as applied. Return ``False`` if it was already applied.

    For each stream, ``marks`` stores the latest micro-batch id and the contiguous ranges of batch
    numbers applied from that micro-batch.
    """
    stream_key = f"batches of {batch.stream_id}"
    batch_no = batch.figures.get("batch_no")
    last_batch_id, ranges = marks.get(stream_key, (batch.batch_id, []))
    ranges = ranges if last_batch_id == batch.batch_id else []
    comparable_ranges = [
        bounds for bounds in ranges if (bounds[0] is None) == (batch_no is None)
    ]
    if last_batch_id > batch.batch_id or any(
        lo == batch_no or lo <= batch_no <= hi for lo, hi in comparable_ranges
    ):
        return False
    if comparable_ranges and comparable_ranges[-1][1] + 1 == batch_no:
        comparable_ranges[-1][1] = batch_no
    else:
        ranges.append([batch_no, batch_no])
    marks[stream_key] = [batch.batch_id, ranges]
    return True


def advance_receiver_clock(txn: Transaction, batch: Batch) -> tuple[int | None, int]:
    """Update the latest arrival time and return its old and new values in epoch microseconds."""
    previous_clock = txn.marks.get(_RECEIVER_CLOCK_KEY)
    last_arrival = batch.figures["last_arrival"]
    txn.marks[_RECEIVER_CLOCK_KEY] = (
        last_arrival if previous_clock is None else max(previous_clock, last_arrival)
    )
    return previous_clock, txn.marks[_RECEIVER_CLOCK_KEY]


def get_receiver_clock(marks: Mapping[str, Any]) -> Column:
    """Return the latest arrival time set by :func:`advance_receiver_clock`, or null if unset."""
    return F.timestamp_micros(F.lit(marks.get(_RECEIVER_CLOCK_KEY)).cast("bigint"))


def _read_stream_id(spark: SparkSession, checkpoint_path: str) -> str:
    return json.loads(Folder(spark, checkpoint_path).read_text("metadata"))["id"]
