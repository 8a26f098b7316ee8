"""Jobs that write append-only tables for downstream consumers."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.concurrency import run_concurrently
from tillflow.functions.position import POSITION
from tillflow.functions.time import to_micros, utc_day
from tillflow.operators.closing import window_close_time, live_at_closing
from tillflow.operators.merge import to_signed_sales
from tillflow.operators.metrics import DEFAULT_WINDOW, combine_sales_totals
from tillflow.operators.partitions import ID_RANGE
from tillflow.operators.resolve import first_per_key, get_latest_events
from tillflow.operators.validation import accepted
from tillflow.schema import (
    EVENT_COLUMNS,
    FEED_COLUMNS,
    METRICS_COLUMNS,
    METRICS_FIELDS,
    get_event_columns,
)
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Transaction
from tillflow.streaming.job import Batch, StreamingJob, advance_receiver_clock
from tillflow.streaming.state import ORIGIN_COLUMNS, StateJob

ARCHIVE = "archive"
PASSED_EVENTS = "passed_events"
STATE_CHANGES = "state_changes"
FINAL_METRICS = "final_metrics"
LATE_EVENTS = "late_events"
OPEN_SALES = "open_sales"


class ArchiveJob(StreamingJob):
    """Appends every row of the received feed to ``archive``, partitioned by event date."""

    details = ("arrival_no",)
    declared = {
        ARCHIVE: TableDefinition(
            FEED_COLUMNS | {"event_day": "date"}, partition_by="event_day"
        )
    }

    def apply(self, batch: Batch, txn: Transaction) -> None:
        txn.append(ARCHIVE, batch.events.withColumn("event_day", utc_day("event_ts")))


class RedeliveryFilterJob(StreamingJob):
    """Appends the first row per ``event_id``, and all rows with a null id, to ``passed_events``.

    Events are deduplicated against the output table itself, so duplicates are dropped no matter
    how late they arrive, even after a restart.
    """

    details = ("arrival_no",)
    lookup_id = "event_id"
    declared = {
        PASSED_EVENTS: TableDefinition(FEED_COLUMNS | {ID_RANGE: "int"}, ID_RANGE)
    }

    def apply(self, batch: Batch, txn: Transaction) -> None:
        with_id_df = batch.events.filter(F.isnotnull("event_id"))
        deduplicated_df = first_per_key(
            with_id_df, ["event_id"], ["batch_no", "arrival_no"]
        )
        existing_df = self.look_up(txn, PASSED_EVENTS, batch)
        new_df = deduplicated_df.join(
            existing_df.hint("merge"), "event_id", "left_anti"
        )
        txn.append(
            PASSED_EVENTS, new_df.unionByName(batch.events.filter(F.isnull("event_id")))
        )


class ChangeFeedJob(StateJob):
    """Appends each batch's net changes in live sales to ``state_changes``."""

    followed = tuple(EVENT_COLUMNS)
    derived = {
        STATE_CHANGES: TableDefinition(
            {"batch_no": "bigint", "change_type": "string", **EVENT_COLUMNS}
        )
    }

    def apply(self, batch: Batch, txn: Transaction) -> None:
        changes_df = to_signed_sales(
            self.merge(txn, self.match(txn, batch)), self.followed
        )
        txn.append(
            STATE_CHANGES, changes_df.withColumn("batch_no", F.lit(batch.batch_no))
        )


@dataclass(kw_only=True)
class FinalizedWindowsJob(StateJob):
    """Appends each window to ``final_metrics`` once, with its totals as of its close time.

    A window closes ``grace`` after its end according to the receiver clock (the latest
    ``arrived_at`` seen), so clock skew at a till cannot close it early. Events that arrive after
    their window closed go to ``late_events``. Batches must be ordered by ``arrived_at``; batch
    boundaries do not affect the result. State rows for open windows are also stored in
    ``open_sales``, so closing a window does not require a scan of the state table.
    """

    window: timedelta = DEFAULT_WINDOW
    grace: timedelta = timedelta(minutes=10)

    state_columns = get_event_columns(*METRICS_FIELDS)
    derived = {
        OPEN_SALES: TableDefinition(state_columns | ORIGIN_COLUMNS),
        FINAL_METRICS: TableDefinition(METRICS_COLUMNS),
        LATE_EVENTS: TableDefinition({**EVENT_COLUMNS, **ORIGIN_COLUMNS}),
    }

    def apply(self, batch: Batch, txn: Transaction) -> None:
        previous_clock, current_clock = advance_receiver_clock(txn, batch)
        event_ts = F.col("event_ts")
        was_open = (
            F.lit(True)
            if previous_clock is None
            else event_ts >= self._first_open_window(previous_clock)
        )
        stays_open = event_ts >= self._first_open_window(current_clock)
        closes_now = was_open & ~stays_open

        events = accepted(batch.events)
        open_sales_df = txn.read(OPEN_SALES)
        state_df = txn.materialized(
            self.held_rows(txn, batch).select(*open_sales_df.columns)
        )
        candidates_df = (
            events.select(*open_sales_df.columns).union(open_sales_df).union(state_df)
        )
        finalized_df = live_at_closing(
            candidates_df, self.window, self.grace, POSITION
        ).filter(closes_now)
        is_late = ~was_open | (
            F.col("arrived_at") >= window_close_time(self.window, self.grace)
        )
        still_open_df = get_latest_events(candidates_df, POSITION).filter(stays_open)
        run_concurrently(
            self.spark,
            lambda: self.merge(txn, self.match_with(batch, state_df)),
            lambda: txn.replace(OPEN_SALES, still_open_df),
            lambda: txn.append(
                FINAL_METRICS, combine_sales_totals(finalized_df, self.window)
            ),
            lambda: txn.append(LATE_EVENTS, events.filter(is_late).hint("rebalance")),
        )

    def _first_open_window(self, clock_micros: int) -> Column:
        """Return the start of the earliest window still open at receiver time ``clock_micros``."""
        window_micros = to_micros(self.window)
        return F.timestamp_micros(
            F.lit(
                (clock_micros - to_micros(self.grace)) // window_micros * window_micros
            )
        )
