"""The sales job, which builds current state and store metrics from a stream of till events.

Each batch updates four tables in one transaction:

``state``
    The latest event per transaction. Voids are kept as tombstones and excluded from live sales.
``metrics``
    Revenue, units and sales count per store and window, always equal to a recompute from the state.
``quarantine``
    Rejected events, with the rejection reason and the raw payload.
``progress``
    One record of counts per batch.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.concurrency import run_concurrently
from tillflow.functions.events import is_complete, is_live, is_void
from tillflow.functions.position import POSITION
from tillflow.operators.literal import single_row_df
from tillflow.operators.merge import HIGHEST_SEQUENCE_WINS
from tillflow.operators.validation import (
    beyond_repair,
    get_rejected_events,
    repair_events,
    clear_accepted_payloads,
)
from tillflow.profiles import Profile
from tillflow.schema import EVENT_COLUMNS, Columns
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Transaction
from tillflow.streaming.job import Batch
from tillflow.streaming.metrics import WindowMetricsJob, metrics_rows
from tillflow.streaming.state import ORIGIN_COLUMNS

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
PROGRESS = "progress"

_QUARANTINE_COLUMNS = {
    "batch_no": "bigint",
    "missing_fields": "string",
    "payload": "binary",
}
_PROGRESS_COLUMNS = {
    "stream_id": "string",
    "batch_id": "bigint",
    "batch_no": "bigint",
    "raw_events": "bigint",
    "skipped_rows": "bigint",
    "upserted": "bigint",
    "voided": "bigint",
    "metrics_rows": "bigint",
}


@dataclass(kw_only=True)
class SalesJob(WindowMetricsJob):
    """Maintains the state and metrics tables, quarantines invalid events, and logs progress.

    To ingest a new payload field, add it to ``columns`` and restart: the state schema gains the
    column and nothing is reprocessed.
    """

    columns: Columns = field(default_factory=EVENT_COLUMNS.copy)

    details = (POSITION, "payload")

    @classmethod
    def for_profile(cls, spark: SparkSession, profile: Profile) -> "SalesJob":
        """Create a job with the profile's tables, window, merge mode and schema."""
        return cls(
            spark,
            profile.tables_path,
            columns=profile.columns,
            **profile.job_settings()
        )

    @property
    def derived(self) -> Mapping[str, TableDefinition]:
        return {
            **WindowMetricsJob.derived,
            QUARANTINE: TableDefinition(
                {**self.columns, **ORIGIN_COLUMNS, **_QUARANTINE_COLUMNS}
            ),
            PROGRESS: TableDefinition(_PROGRESS_COLUMNS),
        }

    def prepare(self, events: DataFrame) -> DataFrame:
        return clear_accepted_payloads(super().prepare(events))

    def figures(self) -> list[Column]:
        return [*super().figures(), F.count_if(~is_complete()).alias("skipped_rows")]

    def apply(self, batch: Batch, txn: Transaction) -> None:
        def merge_events() -> dict[str, int]:
            # Count all requested upserts and voids, even those older than the stored state.
            observation = Observation()
            count_exprs = F.count_if(is_live()).alias("upserted"), F.count_if(
                is_void()
            ).alias("voided")
            self.merge(txn, self.match(txn, batch).observe(observation, *count_exprs))
            return observation.get

        def quarantine_rejected_events() -> None:
            if batch.figures["skipped_rows"]:
                txn.append(QUARANTINE, get_rejected_events(batch.events))

        counts, _ = run_concurrently(
            self.spark, merge_events, quarantine_rejected_events
        )
        progress_record = {
            "stream_id": batch.stream_id,
            "batch_id": batch.batch_id,
            "batch_no": batch.batch_no,
            "raw_events": batch.figures["raw_events"],
            "skipped_rows": batch.figures["skipped_rows"],
            **counts,
            "metrics_rows": metrics_rows(txn),
        }
        txn.append(
            PROGRESS, single_row_df(self.spark, progress_record, _PROGRESS_COLUMNS)
        )
        log.info(
            "batch %(batch_no)d: %(raw_events)d events, %(skipped_rows)d skipped, "
            "%(upserted)d upserted, %(voided)d voided; %(metrics_rows)d metrics rows",
            progress_record,
        )

    def load_history(self, txn: Transaction, events: DataFrame) -> None:
        super().load_history(txn, events)
        txn.append(QUARANTINE, get_rejected_events(events).hint("rebalance"))

    def replay_quarantine(self) -> DataFrame:
        """Move repairable events out of quarantine and merge them into the state.

        Returns the applied events, each with its previous state in the ``held`` column.
        These events are old, so they never overwrite a newer row, regardless of the merge mode.
        """
        only_if_newer = replace(self.merge_mode, applies=HIGHEST_SEQUENCE_WINS.applies)
        replay_job = replace(self, merge_mode=only_if_newer)
        with self.tables.transaction() as txn:
            events = self.prepare(repair_events(txn.read(QUARANTINE)))
            batch = Batch(events, events.agg(*self.figures()).first().asDict())
            txn.rewrite(QUARANTINE, beyond_repair)
            return replay_job.merge(txn, replay_job.match(txn, batch))


def run_sales_job(spark: SparkSession, profile: Profile, drain: bool = False) -> None:
    """Run at the profile's trigger interval until stopped or, with ``drain``, until caught up."""
    trigger_interval = None if drain else profile.trigger_interval
    job = SalesJob.for_profile(spark, profile)
    job.run(
        profile.source, profile.checkpoint_path, trigger_interval, profile.compact_every
    )
