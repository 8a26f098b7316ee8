"""Annotate each transaction version with a value from its previous, next or first version.

A version is the first-seen event for a transaction and ``op_seq``. Regular transactions need only
one shuffle and a window function. A hot transaction would put all its rows into one task, so its
versions are split into chunks by ``op_seq``: the window runs within each chunk, and only one
summary row per chunk is used across chunk boundaries.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.resolve import first_per_key
from tillflow.operators.skew import split_hot_keys
from tillflow.operators.validation import accepted

# A 32-bit sequence yields at most 65,536 chunks of at most 65,536 versions.
CHUNK_BITS = 16


class Neighbour(NamedTuple):
    """A version lookup: window function ``look``, and ``edge`` for a chunk's boundary value."""

    look: Callable[[Column], Column]
    edge: Callable[[Column, str], Column]
    prefers_own_chunk: bool


PREVIOUS = Neighbour(F.lag, F.max_by, prefers_own_chunk=True)
NEXT = Neighbour(F.lead, F.min_by, prefers_own_chunk=True)
FIRST = Neighbour(F.first, F.min_by, prefers_own_chunk=False)


def get_versions_with_neighbour(
    feed: DataFrame, neighbour: Neighbour, value: Column, output_col: str
) -> DataFrame:
    """Return the versions in a raw feed, with the ``neighbour``'s non-null ``value``, if any."""
    regular_df, hot_df = split_hot_keys(accepted(feed), "transaction_id")
    sequence_window = Window.partitionBy("transaction_id").orderBy("op_seq")
    versions = _deduplicate_versions(regular_df).withColumn(
        output_col, neighbour.look(value).over(sequence_window)
    )
    if hot_df is None:
        return versions
    return versions.unionByName(
        _with_neighbour_across_chunks(
            _deduplicate_versions(hot_df), neighbour, value, output_col
        )
    )


def _deduplicate_versions(events: DataFrame) -> DataFrame:
    return first_per_key(events, ["transaction_id", "op_seq"], ["arrival_no"])


def _with_neighbour_across_chunks(
    versions: DataFrame, neighbour: Neighbour, value: Column, output_col: str
) -> DataFrame:
    chunk_keys = ["transaction_id", "_chunk"]
    chunked = versions.withColumn("_chunk", F.shiftright("op_seq", CHUNK_BITS))
    cross_chunk_window = Window.partitionBy("transaction_id").orderBy("_chunk")
    cross_chunk_values = (
        chunked.groupBy(*chunk_keys)
        .agg(neighbour.edge(value, "op_seq").alias("_edge"))
        .select(
            *chunk_keys,
            neighbour.look(F.col("_edge")).over(cross_chunk_window).alias("_across")
        )
    )
    in_chunk_value = neighbour.look(value).over(
        Window.partitionBy(*chunk_keys).orderBy("op_seq")
    )
    coalesce_order = (
        ["_inside", "_across"]
        if neighbour.prefers_own_chunk
        else ["_across", "_inside"]
    )
    return (
        chunked.withColumn("_inside", in_chunk_value)
        .join(cross_chunk_values, chunk_keys, "left")
        .select(*versions.columns, F.coalesce(*coalesce_order).alias(output_col))
    )
