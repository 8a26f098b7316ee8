"""Reconstruct the state of each window as of its close time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.events import is_void, precedence
from tillflow.functions.time import floor_time, shift_time, window_number
from tillflow.operators.resolve import get_latest_events


def window_close_time(length: timedelta, grace: timedelta) -> Column:
    """Return the arrival time at which the window containing ``event_ts`` closes."""
    return shift_time(floor_time("event_ts", length), length + grace)


def live_at_closing(
    events: DataFrame,
    length: timedelta,
    grace: timedelta,
    tie_break: str = "arrival_no",
) -> DataFrame:
    """Return the accepted events that were live sales when their window closed.

    An event qualifies if it arrived before the close and no superseding event did. A transaction
    can count in several windows if a correction moved it after the first had closed.

    Only a transaction's highest-precedence event between consecutive close times matters, so events
    are deduplicated to that first. This bounds a hot key's rows by the time range of ``events``.
    """
    arrival_bucket = window_number(shift_time("arrived_at", -grace), length)
    bucketed = events.withColumn("_slot", arrival_bucket)
    candidates = get_latest_events(bucketed, tie_break, per=["_slot"])
    superseding_window = (
        Window.partitionBy("transaction_id")
        .orderBy(precedence(tie_break))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    close_time = window_close_time(length, grace)
    is_current_at_close = F.isnull("_superseded_at") | (
        F.col("_superseded_at") >= close_time
    )
    return (
        candidates.withColumn(
            "_superseded_at", F.min("arrived_at").over(superseding_window)
        )
        .filter((F.col("arrived_at") < close_time) & is_current_at_close & ~is_void())
        .select(*events.columns)
    )
