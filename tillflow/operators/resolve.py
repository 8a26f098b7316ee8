"""Reduce a change feed to the latest state of each key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.events import first_event, is_void, latest_event, precedence
from tillflow.operators.skew import apply_with_skew_handling
from tillflow.operators.validation import accepted


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, ranked from 1 in ``rank_no``.

    Spark applies the limit on both sides of the shuffle, so a hot key shuffles only ``limit`` rows
    from each input task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Handles skew like :func:`top_per_key`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def get_current_records(
    versions: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
    deleted: Column,
) -> DataFrame:
    """Return the latest version of each key in a versioned table, unless it is ``deleted``.

    Deletes are filtered after deduplication; filtering them first would restore older versions.
    A null ``deleted`` condition is treated as false.
    """
    return first_per_key(versions, keys, newest_first).filter(~deleted.eqNullSafe(True))


def get_latest_events(
    events: DataFrame, tie_break: str = "arrival_no", per: Sequence[str] = ()
) -> DataFrame:
    """Return the event with the highest ``op_seq`` for each transaction, including voids.

    A null ``op_seq`` ranks lowest. Ties go to the lowest ``tie_break``, nulls first, so rows
    migrated from an older table take precedence. ``per`` lists additional columns to
    partition by.
    """
    order_by = [F.desc_nulls_last("op_seq"), F.asc_nulls_first(tie_break)]
    return first_per_key(events, ["transaction_id", *per], order_by)


def drop_voids(state: DataFrame) -> DataFrame:
    """Filter voids out of resolved events, leaving the live sales."""
    return state.filter(~is_void())


def get_live_sales(events: DataFrame, tie_break: str = "arrival_no") -> DataFrame:
    """Return one row per live sale after applying all corrections and voids in a raw feed."""
    return drop_voids(get_latest_events(accepted(events), tie_break))


def get_first_and_latest_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the ``first`` and ``latest`` event per transaction in a raw feed."""
    return (
        accepted(events)
        .groupBy("transaction_id")
        .agg(
            first_event(*columns).alias("first"), latest_event(*columns).alias("latest")
        )
    )


def get_as_of_and_latest_events(
    events: DataFrame, as_of: datetime, past: Sequence[str], present: Sequence[str]
) -> DataFrame:
    """Return each transaction's as-of and latest event in a raw feed, as structs of given columns.

    ``past`` is the latest event that arrived before ``as_of``, if any; ``present`` is the latest
    overall.
    """
    as_of_event = latest_event(*past, among=F.col("arrived_at") < as_of)
    return (
        accepted(events)
        .groupBy("transaction_id")
        .agg(as_of_event.alias("past"), latest_event(*present).alias("present"))
    )


def changes_by_batch(
    events: DataFrame, columns: Sequence[str], tie_break: str
) -> DataFrame:
    """Return the latest change per batch and transaction, with the state before that batch.

    Batches are not replayed: the prior state is the highest-precedence change of earlier batches.
    Ties between batches go to the lowest ``tie_break`` (``arrival_no`` or ``batch_no``). Rows with
    a null ``batch_no`` form the initial state. Besides ``columns``, the result has the prior state
    in the struct ``held`` (null for a new transaction) and ``applies`` (false for a stale change).
    """
    earlier_batches = (
        Window.partitionBy("transaction_id")
        .orderBy(F.asc_nulls_first("batch_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = precedence(tie_break)
    ranked_change = F.struct(F.isnull("op_seq"), rank.alias("rank"), "op_seq", *columns)

    def add_prior_state(df: DataFrame) -> DataFrame:
        changes = get_latest_events(df, per=["batch_no"])
        return changes.withColumn("held", F.min(ranked_change).over(earlier_batches))

    projected = events.select(
        "transaction_id", "batch_no", "arrival_no", "op_seq", *columns
    )
    applies = F.isnull("held.op_seq") | (rank < F.col("held.rank"))
    return apply_with_skew_handling(
        projected, "transaction_id", add_prior_state
    ).withColumn("applies", applies)
