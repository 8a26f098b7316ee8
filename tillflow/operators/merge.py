"""Merge a batch of events into a state table, in the two steps of a SQL ``MERGE``.

:func:`join_events_to_state` joins the batch to the stored rows, and a :class:`MergeMode` decides
which events to apply. Merging the same batch twice in a row is idempotent for live sales.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.events import is_live
from tillflow.functions.position import POSITION
from tillflow.operators.changes import SIGN, explode_update_changes
from tillflow.operators.resolve import get_latest_events


@dataclass(frozen=True)
class MergeMode:
    """A merge policy. ``applies`` is a SQL predicate over an event and its stored row, ``held``.

    State compaction drops voids unless ``keeps_voids`` is set.
    """

    applies: str
    keeps_voids: bool


# Keeps each transaction's latest event across batches. Voids remain as tombstones, so a stale event
# cannot restore a voided sale. The result is independent of batch order, boundaries and replays.
HIGHEST_SEQUENCE_WINS = MergeMode(
    applies=f"""held.op_seq IS NULL
        OR op_seq > held.op_seq
        OR op_seq = held.op_seq AND {POSITION} < held.{POSITION}""",
    keeps_voids=True,
)

# Assumes batches arrive in order, so a stale event in a later batch overwrites or restores a sale.
LAST_BATCH_WINS = MergeMode(applies="true", keeps_voids=False)

MERGE_MODES = {
    "highest_sequence_wins": HIGHEST_SEQUENCE_WINS,
    "last_batch_wins": LAST_BATCH_WINS,
}


def join_events_to_state(
    events: DataFrame, state: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Left-join each transaction's latest event to its stored ``fields``, as the struct ``held``."""
    existing = state.select("transaction_id", F.struct(*fields).alias("held"))
    # Deduplication partitions and sorts the batch by transaction, which a sort-merge join reuses.
    return get_latest_events(events, POSITION).join(
        existing.hint("merge"), "transaction_id", "left"
    )


def to_signed_sales(applied_events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Convert applied events to a changelog of live sales, with ``sign`` and ``change_type``."""
    row_images = applied_events.withColumn("event", F.struct(*fields)).select(
        (is_live() & is_live("held")).alias("is_update"),
        explode_update_changes("held", "event", fields),
    )
    change_type = f"""CASE WHEN is_update THEN IF({SIGN} > 0, 'update_after', 'update_before')
        ELSE IF({SIGN} > 0, 'insert', 'delete') END AS change_type"""
    return row_images.filter(is_live()).selectExpr(SIGN, change_type, *fields)
