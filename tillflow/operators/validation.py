"""Validate events so that those missing a key, sequence or timestamp never reach the state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.events import is_complete, missing_fields
from tillflow.schema import INSERT


def accepted(events: DataFrame) -> DataFrame:
    """Return the events that have all required fields."""
    return events.filter(is_complete())


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the incomplete events, with the rejection reason in ``missing_fields``."""
    return events.filter(~is_complete()).withColumn("missing_fields", missing_fields())


def clear_accepted_payloads(events: DataFrame) -> DataFrame:
    """Null out the large raw ``payload`` of accepted events; only quarantined events need it."""
    return events.withColumn("payload", F.when(~is_complete(), F.col("payload")))


def repair_events(events: DataFrame) -> DataFrame:
    """Default a null ``event_ts`` to the arrival time, and an insert's null ``op_seq`` to 1."""
    return events.withColumns(
        {
            "event_ts": F.coalesce("event_ts", "arrived_at"),
            "op_seq": F.coalesce("op_seq", F.when(F.col("op") == INSERT, 1)),
        }
    )


def beyond_repair(events: DataFrame) -> DataFrame:
    """Return the events that :func:`repair_events` cannot complete, with their original values."""
    repaired = repair_events(events.withColumn("received", F.struct(*events.columns)))
    return repaired.filter(~is_complete()).select("received.*")
