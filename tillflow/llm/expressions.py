"""Column expression helpers for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once.

    Catalyst does not eliminate common subexpressions in higher-order functions like ``transform``.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def interleave(segments: Column, values: Column) -> Column:
    """Rejoin a split text, appending the corresponding element of ``values`` to each segment."""
    pairs = F.zip_with(
        segments, values, lambda segment, value: F.concat_ws("", segment, value)
    )
    return F.array_join(pairs, "")
