"""Streaming jobs that track store activity sessions and data freshness."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.events import is_void
from tillflow.functions.time import DAY, floor_time, to_micros, shift_time
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Transaction
from tillflow.streaming.job import Batch, StreamingJob, advance_receiver_clock

SESSIONS = "sessions"
LAST_SEEN = "last_heard"
FRESHNESS = "freshness"


@dataclass(kw_only=True)
class ActivitySessionJob(StreamingJob):
    """Maintains ``sessions``: each store's activity, split by inactivity longer than ``gap``.

    Events in the same tumbling window of length ``gap`` always share a session, so each batch is
    pre-aggregated to one partial session per store and window. Only these and the stored sessions
    are merged, which is a few dozen rows per store per day regardless of event volume.
    """

    gap: timedelta = timedelta(minutes=30)

    columns = {"store_id": "string", "event_ts": "timestamp", "op": "string"}
    declared = {
        SESSIONS: TableDefinition(
            {
                "store_id": "string",
                "session_start": "timestamp",
                "session_end": "timestamp",
                "event_count": "bigint",
                "void_count": "bigint",
            }
        )
    }

    def apply(self, batch: Batch, txn: Transaction) -> None:
        partial_sessions_df = (
            batch.events.dropna(subset=["store_id", "event_ts"])
            .groupBy("store_id", floor_time("event_ts", self.gap).alias("slot"))
            .agg(
                F.min("event_ts").alias("session_start"),
                F.max("event_ts").alias("session_end"),
                F.count("*").alias("event_count"),
                F.count_if(is_void()).alias("void_count"),
            )
            .drop("slot")
        )
        txn.rewrite(
            SESSIONS, lambda df: self._chain(df.unionByName(partial_sessions_df))
        )

    def _chain(self, sessions_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("store_id").orderBy("session_start")
        max_prior_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = F.col("session_start") > shift_time(max_prior_end, self.gap)
        return (
            sessions_df.withColumn("after_pause", exceeds_gap)
            .withColumn("session_no", F.count_if("after_pause").over(window_spec))
            .groupBy("store_id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("event_count").alias("event_count"),
                F.sum("void_count").alias("void_count"),
            )
        )


@dataclass(kw_only=True)
class FreshnessJob(StreamingJob):
    """Appends every listed store's latest arrival time to ``freshness`` after each batch."""

    stores: DataFrame
    patience: timedelta = DAY

    columns = {"store_id": "string"}
    _heard = {
        "store_id": "string",
        "batch_events": "bigint",
        "last_arrived_at": "timestamp",
    }
    declared = {
        LAST_SEEN: TableDefinition(_heard),
        FRESHNESS: TableDefinition(
            {"batch_no": "bigint", **_heard, "is_silent": "boolean"}
        ),
    }

    def apply(self, batch: Batch, txn: Transaction) -> None:
        _, now_micros = advance_receiver_clock(txn, batch)
        arrivals_df = batch.events.select(
            "store_id",
            F.lit(1).alias("batch_events"),
            F.col("arrived_at").alias("last_arrived_at"),
        )
        last_seen_df = (
            txn.read(LAST_SEEN)
            .withColumn("batch_events", F.lit(0))
            .unionByName(arrivals_df)
            .groupBy("store_id")
            .agg(
                F.sum("batch_events").alias("batch_events"),
                F.max("last_arrived_at").alias("last_arrived_at"),
            )
        )
        last_seen_df = txn.replace(LAST_SEEN, last_seen_df)
        is_stale = F.unix_micros("last_arrived_at") < now_micros - to_micros(
            self.patience
        )
        freshness_df = self.stores.join(last_seen_df, "store_id", "left").withColumns(
            {
                "batch_no": F.lit(batch.batch_no),
                "batch_events": F.coalesce("batch_events", F.lit(0)),
                "is_silent": F.coalesce(is_stale, F.lit(True)),
            }
        )
        txn.append(FRESHNESS, freshness_df)
