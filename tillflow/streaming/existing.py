"""Take over another job's state and metrics tables and update them in place.

Both external tables keep their paths and schemas, so downstream consumers are unaffected. Data that
does not fit those schemas is stored in the job's internal tables: the voids and source positions of
applied events, and the ledger that the metrics are derived from.

Each batch is first committed to the internal tables and marked as unpublished. Publishing is
idempotent, so a job that fails partway through completes that step on restart.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.concurrency import run_concurrently
from tillflow.functions.events import is_void
from tillflow.operators.resolve import first_per_key
from tillflow.operators.sieve import KeyFilter
from tillflow.schema import EVENT_COLUMNS
from tillflow.sinks.tables import MutableTable
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Snapshot, Transaction
from tillflow.streaming.job import Batch
from tillflow.streaming.metrics import WindowMetricsJob, current_metrics
from tillflow.streaming.state import STATE, validate_initial_state, read_current_state

TABLE_TOTALS = "table_totals"

_UNPUBLISHED_BATCH_KEY = "unpublished batch"
_TOTALS_COLUMNS = {
    "batch_no": "bigint",
    "state_rows": "bigint",
    "state_units": "bigint",
    "metrics_rows": "bigint",
    "metrics_sales": "bigint",
    "metrics_units": "bigint",
    "metrics_revenue": "double",
}


@dataclass(kw_only=True)
class ExistingTablesJob(WindowMetricsJob):
    """Maintains the active ``sales`` and their ``metrics`` in external tables read by other tools.

    The first batch recomputes all metrics, which corrects any pre-existing errors. After each
    batch, a row of control totals read from both tables is appended to ``table_totals``.
    """

    sales: MutableTable
    metrics: MutableTable

    derived = {
        **WindowMetricsJob.derived,
        TABLE_TOTALS: TableDefinition(_TOTALS_COLUMNS),
    }

    def held_rows(self, txn: Transaction, batch: Batch) -> DataFrame:
        key_filter = KeyFilter(
            batch.events.select("transaction_id"), batch.figures["raw_events"]
        )
        state_df = txn.read(STATE, batch.figures["id_ranges"])
        candidates_df = key_filter.candidates(
            state_df.unionByName(self.sales.read(), allowMissingColumns=True)
        )
        return first_per_key(
            candidates_df, ["transaction_id"], [F.desc_nulls_last("version")]
        )

    def match(self, txn: Transaction, batch: Batch) -> DataFrame:
        matched_df = super().match(txn, batch)
        if STATE in txn.names():
            return matched_df
        # The first batch migrates existing voids out of the sales table, unless it supersedes them.
        updates_df = matched_df.filter(self.merge_mode.applies)
        voids_df = self.in_ranges(
            self.sales.read().filter(is_void()).select(*EVENT_COLUMNS)
        )
        remaining_voids_df = voids_df.join(updates_df, "transaction_id", "left_anti")
        return updates_df.unionByName(remaining_voids_df, allowMissingColumns=True)

    def whole_state(self, snapshot: Snapshot) -> DataFrame:
        state_df = read_current_state(snapshot).select(*EVENT_COLUMNS)
        unchanged_df = self.sales.read().join(state_df, "transaction_id", "left_anti")
        return state_df.union(unchanged_df.select(*EVENT_COLUMNS))

    def apply(self, batch: Batch, txn: Transaction) -> None:
        is_first_batch = STATE not in txn.names()
        if is_first_batch:
            validate_initial_state(self.sales.read())
        super().apply(batch, txn)
        txn.marks[_UNPUBLISHED_BATCH_KEY] = {
            "batch_no": batch.batch_no,
            "version": txn.version + 1,
            "id_ranges": None if is_first_batch else batch.figures["id_ranges"],
        }

    def follow_up(self) -> None:
        with self.tables.transaction() as txn:
            if not (batch := txn.marks.pop(_UNPUBLISHED_BATCH_KEY, None)):
                return
            updates_df = txn.read(STATE, batch["id_ranges"]).filter(
                f"version = {batch['version']}"
            )
            run_concurrently(
                self.spark,
                lambda: self.sales.merge(
                    updates_df.select(*EVENT_COLUMNS), "transaction_id", is_void
                ),
                lambda: self.metrics.replace(current_metrics(txn)),
            )
            totals_df = self._totals().withColumn("batch_no", F.lit(batch["batch_no"]))
            txn.append(TABLE_TOTALS, totals_df)

    def _totals(self) -> DataFrame:
        sales_df = self.sales.read().selectExpr(
            "1 AS state_rows", "quantity AS state_units"
        )
        metrics_df = self.metrics.read().selectExpr(
            "1 AS metrics_rows",
            "transaction_count AS metrics_sales",
            "total_units AS metrics_units",
            "total_revenue AS metrics_revenue",
        )
        union_df = sales_df.unionByName(metrics_df, allowMissingColumns=True)
        return union_df.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in union_df.columns)
        )
