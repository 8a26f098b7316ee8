"""Column expressions for classifying change events and ordering them within a transaction.

Ops are matched exactly: only ``DELETE`` voids a sale, and any other op leaves it live.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schema import DELETE, PAYMENT_TYPES, REQUIRED_FIELDS


def _op_column_name(event: str | None) -> str:
    return f"{event}.op" if event else "op"


def is_void(event: str | None = None) -> Column:
    """Return whether the row, or its ``event`` struct, voids its transaction."""
    return F.expr(f"{_op_column_name(event)} = '{DELETE}'")


def is_live(event: str | None = None) -> Column:
    """Return whether the row, or its ``event`` struct, is a live sale; false for a null event."""
    return F.expr(f"coalesce({_op_column_name(event)} != '{DELETE}', false)")


def is_complete() -> Column:
    """Return whether the fields required to key, order and timestamp the row are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def missing_fields() -> Column:
    """Return the comma-separated names of the required fields that are null."""
    return F.concat_ws(",", *(F.when(F.isnull(name), name) for name in REQUIRED_FIELDS))


def precedence(tiebreaker: str = "arrival_no") -> Column:
    """Return a sort key with the latest event first: highest ``op_seq``, then earliest arrival."""
    return F.expr(f"struct(~op_seq AS reversed_seq, {tiebreaker})")


def latest_event(*columns: Column | str, among: Column | None = None) -> Column:
    """Aggregate each group to its latest event, considering only rows matching ``among`` if given.

    Returns a struct with ``arrival_no`` and ``columns``. These structs sort latest first.
    """
    event = F.struct(
        F.bitwise_not("op_seq").alias("reversed_seq"), "arrival_no", *columns
    )
    return F.min(event if among is None else F.when(among, event))


def first_event(*columns: Column | str) -> Column:
    """Aggregate each group to its first event struct: lowest ``op_seq``, then earliest arrival."""
    return F.min(F.struct("op_seq", "arrival_no", *columns))


def payment_group() -> Column:
    """Trim and lowercase the payment type; ``unknown`` if missing, ``other`` if unrecognized."""
    normalized = F.translate(F.trim("payment_type"), ascii_uppercase, ascii_lowercase)
    return (
        F.when(normalized.isin(*PAYMENT_TYPES), normalized)
        .when(normalized != "", "other")
        .otherwise("unknown")
    )
