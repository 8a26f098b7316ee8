"""Resolve the root of each node in a parent-child hierarchy."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.storage.scratch import materialize


def resolve_roots(edges: DataFrame, key: str) -> DataFrame:
    """Add ``root_id`` and ``depth`` to edges from ``key`` to ``parent_id``.

    Uses pointer jumping: each iteration points every unresolved row at its ancestor's ancestor, so
    the number of joins is logarithmic in the depth. Only the updated rows are materialized again.

    Raises ``ValueError`` if the edges form a cycle.
    """
    initial_columns = {
        "root_id": F.col("parent_id"),
        "depth": F.lit(1).cast("bigint"),
        "_done": F.lit(False),
    }
    unresolved = materialize(
        edges.select(key, "parent_id").withColumns(initial_columns)
    )
    resolved = [unresolved.limit(0)]
    for _ in range(unresolved.count().bit_length() + 2):
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved).drop("_done")
        ancestors = reduce(DataFrame.unionByName, resolved, unresolved).select(
            F.col(key).alias("root_id"),
            F.struct("root_id", "depth", "_done").alias("_above"),
        )
        updated = materialize(
            unresolved.join(ancestors, "root_id", "left").select(
                key,
                "parent_id",
                F.coalesce("_above.root_id", "root_id").alias("root_id"),
                (F.col("depth") + F.coalesce("_above.depth", F.lit(0))).alias("depth"),
                F.coalesce("_above._done", F.lit(True)).alias("_done"),
            )
        )
        resolved.append(updated.filter("_done"))
        unresolved = updated.filter(~F.col("_done"))
    raise ValueError("the parent links form a cycle")
