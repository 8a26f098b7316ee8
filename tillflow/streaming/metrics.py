"""Jobs that incrementally maintain sales aggregates, accounting for corrections and voids.

Each job maintains a ledger, adding sales that enter the state and retracting those that leave it.
The aggregates always match a full recompute from the state, without reaggregating earlier batches.
"""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillflow.functions.money import round_to_cents
from tillflow.functions.time import HOUR, floor_time, shift_time
from tillflow.operators.changes import as_insert_changes
from tillflow.operators.ledger import (
    LEDGER_COLUMNS,
    merge_ledgers,
    compute_balances,
    to_ledger_entries,
)
from tillflow.operators.merge import to_signed_sales
from tillflow.operators.metrics import (
    DEFAULT_WINDOW,
    find_mismatched_windows,
    explode_sliding_windows,
)
from tillflow.operators.partitions import PERIOD
from tillflow.operators.resolve import drop_voids
from tillflow.schema import (
    METRICS_COLUMNS,
    METRICS_FIELDS,
    METRICS_KEY,
    TOTALS_COLUMNS,
    get_event_columns,
)
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Snapshot, Transaction
from tillflow.streaming.job import Batch
from tillflow.streaming.state import StateJob, read_current_state

METRICS = "metrics"
STORE_TOTALS = "store_totals"
RUNNING_TOTALS = "running_totals"
CATEGORY_RANKS = "category_ranks"

_METRICS_WINDOW_KEY = "metrics window"
_PERIOD_ROW_COUNTS_KEY = "metrics rows by period"
_LEADERBOARD_COLUMNS = {
    "hour_start": "timestamp",
    "rank_no": "int",
    "category": "string",
    "revenue": "double",
    "transaction_count": "bigint",
}


def current_metrics(tables: Snapshot) -> DataFrame:
    """Read the metrics table without its internal ledger columns."""
    return tables.read(METRICS).select(*METRICS_COLUMNS)


def metrics_rows(tables: Snapshot) -> int:
    """Return the metrics row count from commit metadata, without scanning the table."""
    return sum(tables.marks.get(_PERIOD_ROW_COUNTS_KEY, {}).values())


def get_top_categories(tables: Snapshot, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` categories by revenue for each hour."""
    return (
        tables.read(CATEGORY_RANKS)
        .filter(F.col("rank_no") <= top_n)
        .select(*_LEADERBOARD_COLUMNS)
    )


class IncrementalAggregationJob(StateJob):
    """Applies state changes to the aggregate table named by ``ledger``.

    If the table is partitioned by period, a batch reads and writes only the affected partitions.
    """

    ledger: ClassVar[str]
    followed = METRICS_FIELDS

    @abstractmethod
    def booked(self, ledger_df: DataFrame, sales: DataFrame) -> DataFrame:
        """Return the ledger rows updated with the given signed sales."""

    def periods(self, event_ts_col: str) -> Column:
        """Return an array of the ledger periods affected by a sale at the given event time."""
        return F.array(self.period_of(event_ts_col))

    def whole_state(self, tables: Snapshot) -> DataFrame:
        """Return the latest event for every transaction."""
        return read_current_state(tables)

    def merge(self, txn: Transaction, matched_df: DataFrame) -> DataFrame:
        observation = Observation()
        ts_cols = ("event_ts", "held.event_ts")
        periods = F.flatten(
            F.concat(*(F.collect_set(self.periods(ts_col)) for ts_col in ts_cols))
        )
        updates_df = matched_df.filter(self.merge_mode.applies)
        applied_df = super().merge(
            txn, updates_df.observe(observation, periods.alias("periods"))
        )
        self.book(
            txn, to_signed_sales(applied_df, self.followed), observation.get["periods"]
        )
        return applied_df

    def book(self, txn: Transaction, sales: DataFrame, periods: list[int]) -> None:
        """Apply signed sales to the ledger. The sales must fall within ``periods``."""
        affected_partitions = (
            periods if self.derived[self.ledger].partition_by else None
        )
        txn.rewrite(
            self.ledger,
            lambda ledger_df: self.booked(ledger_df, sales),
            affected_partitions,
        )

    def rebuild(self, txn: Transaction) -> None:
        txn.replace(self.ledger, self.recomputed(txn))

    def recomputed(self, tables: Snapshot) -> DataFrame:
        """Return the ledger recomputed from the full state."""
        sales = as_insert_changes(drop_voids(self.whole_state(tables)))
        return self.booked(tables.read_parts(self.ledger, []), sales)


@dataclass(kw_only=True)
class WindowMetricsJob(IncrementalAggregationJob):
    """Maintains ``metrics``: revenue, units and sales count per store and tumbling window."""

    window: timedelta = DEFAULT_WINDOW

    ledger = METRICS
    derived = {
        METRICS: TableDefinition(
            METRICS_COLUMNS | LEDGER_COLUMNS | {PERIOD: "bigint"}, PERIOD
        )
    }

    @property
    def window_rule(self) -> str:
        """The window definition. Metrics stored under a different definition must be rebuilt."""
        return str(self.window)

    def entries(self, sales: DataFrame) -> DataFrame:
        """Convert signed sales to ledger entries keyed by window and store."""
        return _compute_window_deltas(sales, self.window)

    def periods(self, event_ts_col: str) -> Column:
        return F.array(self.period_of(floor_time(event_ts_col, self.window)))

    def booked(self, ledger_df: DataFrame, sales: DataFrame) -> DataFrame:
        metrics = self.in_periods(
            compute_balances(METRICS_KEY, ledger_df, self.entries(sales)),
            "window_start",
        )
        return metrics.withColumn("window_end", shift_time("window_start", self.window))

    def book(self, txn: Transaction, sales: DataFrame, periods: list[int]) -> None:
        if txn.marks.get(_METRICS_WINDOW_KEY) != self.window_rule:
            self.rebuild(txn)
        elif periods := sorted(set(periods) - {None}):
            observation = Observation()
            count_exprs = [
                F.expr(f"count_if({PERIOD} = {period}) AS `{period}`")
                for period in periods
            ]
            txn.rewrite(
                METRICS,
                lambda ledger_df: self.booked(ledger_df, sales).observe(
                    observation, *count_exprs
                ),
                periods,
            )
            txn.marks[_PERIOD_ROW_COUNTS_KEY] |= observation.get

    def rebuild(self, txn: Transaction) -> None:
        super().rebuild(txn)
        row_counts = txn.read(METRICS).groupBy(F.col(PERIOD).cast("string")).count()
        txn.marks |= {
            _METRICS_WINDOW_KEY: self.window_rule,
            _PERIOD_ROW_COUNTS_KEY: dict(row_counts.collect()),
        }

    def discrepancies(self) -> DataFrame:
        """Return the windows whose stored totals differ from a recompute from the state.

        The result is empty unless the table files were corrupted or modified outside the job.
        """
        tables = self.tables.snapshot()
        return find_mismatched_windows(tables.read(METRICS), self.recomputed(tables))

    def recompute(self) -> int:
        """Rebuild all metrics from the stored state and return the new row count."""
        with self.tables.transaction() as txn:
            self.rebuild(txn)
            return metrics_rows(txn)


@dataclass(kw_only=True)
class RollingSalesJob(WindowMetricsJob):
    """Maintains sliding-window ``metrics`` per store: by default one hour, every five minutes.

    Each batch is pre-aggregated per slide interval, so a sale is aggregated once rather than once
    per overlapping window.
    """

    window: timedelta = HOUR
    slide: timedelta = DEFAULT_WINDOW

    columns = get_event_columns(*METRICS_FIELDS)

    @property
    def window_rule(self) -> str:
        return f"{self.window} every {self.slide}"

    def entries(self, sales: DataFrame) -> DataFrame:
        panes = merge_ledgers(METRICS_KEY, _compute_window_deltas(sales, self.slide))
        return explode_sliding_windows(panes, self.window, self.slide)

    def periods(self, event_ts_col: str) -> Column:
        last_window_start = floor_time(event_ts_col, self.slide)
        first_window_start = shift_time(last_window_start, self.slide - self.window)
        return F.sequence(
            self.period_of(first_window_start), self.period_of(last_window_start)
        )


def _compute_window_deltas(sales: DataFrame, length: timedelta) -> DataFrame:
    windowed_df = sales.withColumn("window_start", floor_time("event_ts", length))
    return to_ledger_entries(windowed_df.filter("event_ts IS NOT NULL"), METRICS_KEY)


class RunningTotalsJob(IncrementalAggregationJob):
    """Appends every store's all-time totals to ``running_totals`` after each batch."""

    columns = get_event_columns(*METRICS_FIELDS)
    ledger = STORE_TOTALS
    derived = {
        STORE_TOTALS: TableDefinition(
            {"store_id": "string"} | TOTALS_COLUMNS | LEDGER_COLUMNS
        ),
        RUNNING_TOTALS: TableDefinition(
            {"batch_no": "bigint", "store_id": "string"} | TOTALS_COLUMNS
        ),
    }

    def booked(self, ledger_df: DataFrame, sales: DataFrame) -> DataFrame:
        return compute_balances(
            ["store_id"], ledger_df, to_ledger_entries(sales, ["store_id"])
        )

    def apply(self, batch: Batch, txn: Transaction) -> None:
        super().apply(batch, txn)
        totals = txn.read(STORE_TOTALS)
        txn.append(RUNNING_TOTALS, totals.withColumn("batch_no", F.lit(batch.batch_no)))


@dataclass(kw_only=True)
class CategoryLeaderboardJob(IncrementalAggregationJob):
    """Maintains ``category_ranks``: product categories ranked by hourly revenue across all stores.

    All categories are ranked, so the next one is available when a void drops one from the top N.
    The state stores the category each sale was counted under, so ``products`` can safely change.
    """

    products: DataFrame

    columns = get_event_columns("product_id", "quantity", "unit_price")
    state_columns = get_event_columns("quantity", "unit_price") | {"category": "string"}
    followed = ("op", "event_ts", "quantity", "unit_price", "category")
    ledger = CATEGORY_RANKS
    derived = {
        CATEGORY_RANKS: TableDefinition(
            _LEADERBOARD_COLUMNS | LEDGER_COLUMNS | {PERIOD: "bigint"}, PERIOD
        )
    }

    def prepare(self, events: DataFrame) -> DataFrame:
        categories = self.products.select("product_id", "category")
        return super().prepare(events).join(categories, "product_id", "left")

    def booked(self, ledger_df: DataFrame, sales: DataFrame) -> DataFrame:
        key_cols = "hour_start", "category"
        hourly_df = sales.withColumn("hour_start", floor_time("event_ts", HOUR)).dropna(
            subset=key_cols
        )
        return self.in_periods(
            _rank(
                compute_balances(
                    key_cols, ledger_df, to_ledger_entries(hourly_df, key_cols)
                )
            ),
            "hour_start",
        )


def _rank(hourly_df: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("revenue"), "category"
    )
    rounded_df = hourly_df.withColumn(
        "revenue", round_to_cents(F.zeroifnull("total_revenue"))
    )
    return rounded_df.withColumn("rank_no", F.row_number().over(rank_window))
