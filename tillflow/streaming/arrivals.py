"""Event arrival rates and ingestion latency per store."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.events import is_complete
from tillflow.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    shift_time,
)
from tillflow.operators.partitions import PERIOD
from tillflow.schema import get_event_columns
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Transaction
from tillflow.streaming.job import (
    Batch,
    StreamingJob,
    advance_receiver_clock,
    get_receiver_clock,
)

ARRIVAL_RATES = "arrival_rates"

_RATE_COLUMNS = {
    "window_start": "timestamp",
    "store_id": "string",
    "event_count": "bigint",
    "incomplete_count": "bigint",
    "max_delay_seconds": "double",
}


@dataclass(kw_only=True)
class ArrivalRateJob(StreamingJob):
    """Maintains ``arrival_rates``, with one row per store and arrival-time window.

    Out-of-order events are always added to their window, regardless of its age.
    """

    window: timedelta = HOUR

    columns = get_event_columns("store_id")
    declared = {
        ARRIVAL_RATES: TableDefinition(_RATE_COLUMNS | {PERIOD: "bigint"}, PERIOD)
    }

    def figures(self) -> list[Column]:
        periods = F.collect_set(self.period_of(floor_time("arrived_at", self.window)))
        return [*super().figures(), periods.alias("periods")]

    def apply(self, batch: Batch, txn: Transaction) -> None:
        advance_receiver_clock(txn, batch)
        arrivals_df = batch.events.select(
            floor_time("arrived_at", self.window),
            "store_id",
            F.lit(1),
            (~is_complete()).cast("int"),
            seconds_between("event_ts", "arrived_at"),
        )

        def merge_arrivals(existing_df: DataFrame) -> DataFrame:
            grouped = (
                existing_df.select(*_RATE_COLUMNS)
                .union(arrivals_df)
                .groupBy("window_start", "store_id")
            )
            aggs = (
                F.sum("event_count"),
                F.sum("incomplete_count"),
                F.max("max_delay_seconds"),
            )
            return self.in_periods(
                grouped.agg(*aggs).toDF(*_RATE_COLUMNS), "window_start"
            )

        txn.rewrite(ARRIVAL_RATES, merge_arrivals, batch.figures["periods"])

    def completed_windows(self, allowed_lateness: timedelta = MINUTE) -> DataFrame:
        """Return the windows that ended at least ``allowed_lateness`` before the receiver clock."""
        snapshot = self.tables.snapshot()
        is_closed = shift_time(
            "window_start", self.window + allowed_lateness
        ) <= get_receiver_clock(snapshot.marks)
        return snapshot.read(ARRIVAL_RATES).filter(is_closed).drop(PERIOD)
