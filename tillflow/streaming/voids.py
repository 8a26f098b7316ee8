"""Streaming jobs that monitor the event feed for suspicious voids."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.events import is_void
from tillflow.functions.time import HOUR, floor_time, seconds_between, window_number
from tillflow.operators.lookback import min_match_within
from tillflow.operators.partitions import ID_RANGE, PERIOD, prefilter_by_keys
from tillflow.operators.resolve import first_per_key
from tillflow.operators.validation import accepted
from tillflow.schema import INSERT, get_event_columns
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Snapshot, Transaction
from tillflow.streaming.job import Batch, StreamingJob

SALE_TIMES = "sale_times"
VOID_MATCHES = "void_matches"
SIGHTINGS = "sightings"
HOURLY_COUNTS = "hourly_counts"
VOID_ALERTS = "void_alerts"


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate match attempts, keeping the earliest-arriving sale for each void.

    Every attempt appends a row, and additional sales can only improve a void's match.
    """
    return first_per_key(matches, ["arrival_no"], [F.asc_nulls_last("sale_arrival_no")])


def current_void_matches(tables: Snapshot) -> DataFrame:
    """Read the ``void_matches`` table, deduplicated to one row per void."""
    return _select_best_matches(tables.read(VOID_MATCHES)).drop(ID_RANGE)


@dataclass(kw_only=True)
class VoidMatchJob(StreamingJob):
    """Maintain ``void_matches``: each void with the earliest-arriving sale in its lookback window.

    A sale and a void can arrive in either order, any number of batches apart, so all sale
    timestamps are retained. Event time is bucketed into tumbling windows of length ``horizon``.
    Each batch matches its new voids and rematches stored voids only in buckets affected by its
    sales, which avoids reprocessing the full history of a hot transaction key. Both tables are
    partitioned by ID range.
    """

    horizon: timedelta = timedelta(minutes=3)

    columns = get_event_columns("store_id")
    details = ("arrival_no",)
    lookup_id = "transaction_id"
    declared = {
        SALE_TIMES: TableDefinition(
            {
                "transaction_id": "string",
                "event_ts": "timestamp",
                "arrival_no": "bigint",
                ID_RANGE: "int",
            },
            ID_RANGE,
        ),
        VOID_MATCHES: TableDefinition(
            {
                "arrival_no": "bigint",
                "transaction_id": "string",
                "store_id": "string",
                "void_ts": "timestamp",
                "sale_arrival_no": "bigint",
                "delay_seconds": "double",
                ID_RANGE: "int",
            },
            ID_RANGE,
        ),
    }

    def apply(self, batch: Batch, txn: Transaction) -> None:
        events = accepted(batch.events)
        new_sales = events.filter(F.col("op") == INSERT)
        txn.append(SALE_TIMES, new_sales)
        void_cols = ["arrival_no", "transaction_id", "store_id"]
        new_voids = events.filter(is_void()).select(
            *void_cols, F.col("event_ts").alias("probe_ts")
        )
        id_ranges = batch.figures["id_ranges"]
        affected_voids = self._near(
            txn.read(VOID_MATCHES, id_ranges).select(
                *void_cols, F.col("void_ts").alias("probe_ts")
            ),
            "probe_ts",
            self._spans(new_sales, "event_ts", 1),
            2 * batch.figures["raw_events"],
        )
        voids = txn.materialized(affected_voids.distinct().unionByName(new_voids))
        lookback_buckets = self._spans(voids, "probe_ts", -1)
        sale_times = txn.read(SALE_TIMES, id_ranges)
        sales = self._near(sale_times, "event_ts", lookback_buckets, 2 * voids.count())
        txn.append(VOID_MATCHES, self.in_ranges(self._match(voids, sales)))

    def compacted(self, table: str, df: DataFrame) -> DataFrame:
        return _select_best_matches(df) if table == VOID_MATCHES else df

    def _spans(self, events: DataFrame, ts_col: str, offset: int) -> DataFrame:
        """Return (transaction, bucket) keys for each event's bucket and the one at ``offset``."""
        bucket = window_number(ts_col, self.horizon)
        return events.select(
            "transaction_id", F.explode(F.array(bucket, bucket + offset)).alias("span")
        )

    def _near(
        self, df: DataFrame, ts_col: str, buckets: DataFrame, bucket_count: int
    ) -> DataFrame:
        """Prefilter ``df`` by the (transaction, bucket) keys in ``buckets``."""
        bucketed_df = df.withColumn("span", window_number(ts_col, self.horizon))
        return prefilter_by_keys(bucketed_df, buckets, bucket_count).drop("span")

    def _match(self, voids: DataFrame, sales: DataFrame) -> DataFrame:
        candidates = sales.select(
            "transaction_id",
            F.col("event_ts").alias("candidate_ts"),
            F.struct("arrival_no", "event_ts").alias("match"),
        )
        return min_match_within(
            voids, candidates, ["transaction_id"], self.horizon
        ).withColumns(
            {
                "void_ts": F.col("probe_ts"),
                "sale_arrival_no": F.col("match.arrival_no"),
                "delay_seconds": seconds_between("match.event_ts", "probe_ts"),
            }
        )


def read_current_alerts(tables: Snapshot) -> DataFrame:
    """Read the ``void_alerts`` table without its partition column."""
    return tables.read(VOID_ALERTS).drop(PERIOD)


@dataclass(kw_only=True)
class VoidAlertJob(StreamingJob):
    """Maintain ``void_alerts``: the hours in which a store had a high void rate.

    Distinct transactions and voids are counted incrementally: each batch is deduplicated against
    ``sightings`` before being added to the hourly counts. The void rate is then recomputed for each
    affected hour, so an alert is retracted when late-arriving sales push it below the threshold.
    """

    min_voids: int = 3
    min_rate: float = 0.2

    columns = get_event_columns("store_id")
    _hour = {"hour_start": "timestamp", "store_id": "string"}
    _counts = {"active_transactions": "bigint", "voided_transactions": "bigint"}
    lookup_id = "transaction_id"
    declared = {
        SIGHTINGS: TableDefinition(
            {
                "transaction_id": "string",
                **_hour,
                "of_void": "boolean",
                ID_RANGE: "int",
            },
            ID_RANGE,
        ),
        HOURLY_COUNTS: TableDefinition(_hour | _counts | {PERIOD: "bigint"}, PERIOD),
        VOID_ALERTS: TableDefinition(
            {
                "store_id": "string",
                **_hour,
                **_counts,
                "void_rate": "double",
                PERIOD: "bigint",
            },
            PERIOD,
        ),
    }

    def figures(self) -> list[Column]:
        return [
            *super().figures(),
            F.collect_set(self.period_of("event_ts")).alias("periods"),
        ]

    def apply(self, batch: Batch, txn: Transaction) -> None:
        events = accepted(batch.events).filter("store_id IS NOT NULL")
        existing_keys = self.look_up(txn, SIGHTINGS, batch).drop(ID_RANGE)
        batch_keys = events.select(
            "transaction_id",
            floor_time("event_ts", HOUR).alias("hour_start"),
            "store_id",
            F.explode(F.array_distinct(F.array(F.lit(False), is_void()))).alias(
                "of_void"
            ),
        ).distinct()
        new_keys = batch_keys.join(
            existing_keys.hint("merge"), existing_keys.columns, "anti"
        )
        deltas = txn.append(SIGHTINGS, self.in_ranges(new_keys)).selectExpr(
            *self._hour,
            "IF(of_void, 0, 1) AS active_transactions",
            "IF(of_void, 1, 0) AS voided_transactions",
        )
        periods = batch.figures["periods"]
        counts = txn.rewrite(
            HOURLY_COUNTS, lambda existing: self._add_up(existing, deltas), periods
        )
        txn.rewrite(VOID_ALERTS, lambda _: self._alerts(counts), periods)

    def _add_up(self, existing: DataFrame, deltas: DataFrame) -> DataFrame:
        by_store_hour = existing.drop(PERIOD).unionByName(deltas).groupBy(*self._hour)
        sum_exprs = (F.sum(name).alias(name) for name in self._counts)
        return self.in_periods(by_store_hour.agg(*sum_exprs), "hour_start")

    def _alerts(self, counts: DataFrame) -> DataFrame:
        void_count = F.col("voided_transactions")
        rates = counts.withColumn(
            "void_rate", void_count / F.col("active_transactions")
        )
        return rates.filter(
            (void_count >= self.min_voids) & (F.col("void_rate") >= self.min_rate)
        )
