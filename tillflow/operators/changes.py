"""Represent the changelog of a keyed table as signed rows.

A row with ``sign`` 1 is an insert, a row with ``sign`` -1 is a retraction, and an update is one of
each. Derived tables can be maintained incrementally from these rows without rescanning the source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGN = "sign"


def as_insert_changes(df: DataFrame) -> DataFrame:
    """Mark every row of ``df`` as an insert."""
    return df.withColumn(SIGN, F.lit(1))


def explode_update_changes(before: str, after: str, fields: Sequence[str]) -> Column:
    """Generate two rows of ``fields``: retract the struct ``before`` and insert ``after``."""
    rows = (
        F.struct(F.lit(sign).alias(SIGN), *(f"{struct}.{name}" for name in fields))
        for sign, struct in ((-1, before), (1, after))
    )
    return F.inline(F.array(*rows))
