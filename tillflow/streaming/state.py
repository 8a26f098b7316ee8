"""The merge-on-read state table and the base class for jobs that derive tables from it.

Each batch appends the events it applies, along with the commit ``version`` and a ``held`` struct
with the fields the job needs from the superseded row. A transaction's current row is its latest
version. Batches therefore write only changed rows, and compaction removes superseded versions.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.events import is_void
from tillflow.functions.position import POSITION, POSITION_TYPE
from tillflow.operators.merge import (
    HIGHEST_SEQUENCE_WINS,
    MergeMode,
    join_events_to_state,
)
from tillflow.operators.partitions import ID_RANGE
from tillflow.operators.resolve import first_per_key, get_latest_events, drop_voids
from tillflow.operators.sieve import KeyFilter
from tillflow.operators.validation import accepted
from tillflow.schema import EVENT_COLUMNS, Columns, to_ddl
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Snapshot, Transaction
from tillflow.streaming.job import Batch, StreamingJob

log = logging.getLogger(__name__)

STATE = "state"

# Up to this many id ranges, writing one file per range per task is cheaper than another shuffle.
FEW_RANGES = 32

# Stored with each state row: source position to break ties, and arrival time to expire tombstones.
ORIGIN_COLUMNS = {POSITION: POSITION_TYPE, "arrived_at": "timestamp"}


def _get_latest_versions(state_df: DataFrame) -> DataFrame:
    return first_per_key(state_df, ["transaction_id"], [F.desc("version")])


def _read_current_rows(tables: Snapshot) -> DataFrame:
    """Read the latest row per transaction, shuffling only updated transactions (usually few)."""
    parts = tables.parts(STATE)
    state_df = tables.read(STATE)
    if len({part.partition for part in parts}) == len(parts):
        return state_df
    updated_ids = state_df.filter("held IS NOT NULL").select("transaction_id")
    key_filter = KeyFilter(updated_ids, updated_ids.count())
    return key_filter.others(state_df).unionByName(
        _get_latest_versions(key_filter.candidates(state_df))
    )


def read_current_state(tables: Snapshot) -> DataFrame:
    """Read each transaction's latest event, including tombstones and the ``ORIGIN_COLUMNS``."""
    return _read_current_rows(tables).drop("version", "held", ID_RANGE)


def current_sales(tables: Snapshot) -> DataFrame:
    """Read the live sales from the state table, without tombstones or internal columns."""
    return drop_voids(read_current_state(tables)).drop(*ORIGIN_COLUMNS)


def validate_initial_state(sales: DataFrame) -> None:
    """Raise ``ValueError`` on missing event columns or a null or duplicate ``transaction_id``."""
    missing_cols = [name for name in EVENT_COLUMNS if name not in sales.columns]
    if missing_cols:
        raise ValueError(f"the table lacks {', '.join(missing_cols)}")
    rows_per_id = sales.groupBy("transaction_id").count()
    violation = rows_per_id.filter("count > 1 OR transaction_id IS NULL").first()
    if violation:
        raise ValueError(
            f"{violation['count']} rows have the transaction_id {violation.transaction_id!r}"
        )


@dataclass(kw_only=True)
class StateJob(StreamingJob):
    """Merges each batch into the ``state`` table, which is partitioned by transaction id range.

    Subclasses define additional tables in ``derived``, list the fields they need from superseded
    rows in ``followed``, and extend :meth:`merge` and :meth:`rebuild`.
    """

    merge_mode: MergeMode = HIGHEST_SEQUENCE_WINS

    details = (POSITION,)
    lookup_id = "transaction_id"
    derived: ClassVar[Mapping[str, TableDefinition]] = {}
    followed: ClassVar[Sequence[str]] = ()

    @property
    def state_columns(self) -> Columns:
        """The event columns stored in the state table. Defaults to all that the job reads."""
        return self.columns

    @property
    def held_fields(self) -> list[str]:
        """The fields a batch reads from an existing state row, in addition to its id."""
        return list(dict.fromkeys(["op_seq", POSITION, *self.followed]))

    @property
    def declared(self) -> Mapping[str, TableDefinition]:
        event_cols = {**self.state_columns, **ORIGIN_COLUMNS}
        previous_row_ddl = to_ddl({name: event_cols[name] for name in self.held_fields})
        internal_cols = {
            "version": "bigint",
            "held": f"struct<{previous_row_ddl}>",
            ID_RANGE: "int",
        }
        return {
            STATE: TableDefinition(event_cols | internal_cols, ID_RANGE),
            **self.derived,
        }

    def apply(self, batch: Batch, txn: Transaction) -> None:
        self.merge(txn, self.match(txn, batch))

    def held_rows(self, txn: Transaction, batch: Batch) -> DataFrame:
        """Look up the current state rows for the batch's transactions."""
        return _get_latest_versions(self.look_up(txn, STATE, batch))

    def match(self, txn: Transaction, batch: Batch) -> DataFrame:
        """Join each transaction's latest accepted event to its current state row."""
        return self.match_with(batch, self.held_rows(txn, batch))

    def match_with(self, batch: Batch, state_df: DataFrame) -> DataFrame:
        """Join the batch to ``state_df``. No shuffle follows, so the result can be observed."""
        matched_df = join_events_to_state(
            accepted(batch.events), state_df, self.held_fields
        )
        needs_rebalance = len(batch.figures["id_ranges"]) > FEW_RANGES
        return matched_df.hint("rebalance", ID_RANGE) if needs_rebalance else matched_df

    def merge(self, txn: Transaction, matched_df: DataFrame) -> DataFrame:
        """Append the events that satisfy the merge condition to the state, and return them."""
        updates_df = matched_df.filter(self.merge_mode.applies)
        return txn.append(STATE, _to_state_rows(txn, updates_df), arranged=True)

    def rebuild(self, txn: Transaction) -> None:
        """Rebuild the derived tables from the full state."""

    def bootstrap(self, events: DataFrame) -> None:
        """Build the tables from the full event history in one pass. Fails if state exists."""
        with self.tables.transaction() as txn:
            self.load_history(txn, self.prepare(events))

    def load_history(self, txn: Transaction, events: DataFrame) -> None:
        """Write the initial tables for :meth:`bootstrap`."""
        self._create(
            txn, self._remembered(get_latest_events(accepted(events), POSITION))
        )

    def adopt(self, sales: DataFrame) -> None:
        """Initialize from an existing table with one row per transaction. Fails if state exists.

        Imported rows have no source position, so they win ties against later events. For a table
        of unknown origin, call :func:`validate_initial_state` first.
        """
        with self.tables.transaction() as txn:
            self._create(txn, self.in_ranges(sales))

    def compacted(self, table: str, rows: DataFrame) -> DataFrame:
        if table != STATE:
            return rows
        return self._remembered(_get_latest_versions(rows)).withColumn(
            "held", F.lit(None)
        )

    def drop_tombstones(self, arrived_before: Column) -> int:
        """Rewrite the state without tombstones older than ``arrived_before``; return their count.

        A stale event can then resurrect those sales, so retain tombstones for longer than the
        maximum event lateness. Live sales, and therefore all derived tables, are unaffected.
        """
        is_expired = (is_void() & (F.col("arrived_at") < arrived_before)).eqNullSafe(
            True
        )
        with self.tables.transaction() as txn:
            state_df = _read_current_rows(txn).withColumn("held", F.lit(None))
            dropped_count = state_df.filter(is_expired).count()
            txn.replace(STATE, state_df.filter(~is_expired))
        log.info("dropped %d expired tombstones", dropped_count)
        return dropped_count

    def _remembered(self, rows: DataFrame) -> DataFrame:
        return rows if self.merge_mode.keeps_voids else drop_voids(rows)

    def _create(self, txn: Transaction, rows: DataFrame) -> None:
        self.note_layout(txn)
        txn.create(STATE, _to_state_rows(txn, rows))
        self.rebuild(txn)


def _to_state_rows(txn: Transaction, rows: DataFrame) -> DataFrame:
    """Tag rows with the next commit version and fill missing state columns with nulls."""
    versioned_df = rows.withColumn("version", F.lit(txn.version + 1))
    return versioned_df.unionByName(txn.read_parts(STATE, []), allowMissingColumns=True)
