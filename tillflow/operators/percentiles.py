"""Compute exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import join_null_safe
from tillflow.storage.scratch import materialize

# The sketch's relative rank error is at most 1/accuracy; the bracket margin is twice that.
_SKETCH_ACCURACY = 5_000
_BRACKET_MARGIN = 2 / _SKETCH_ACCURACY


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method.

    ``value_column`` must hold finite, non-null numbers. ``percentiles`` maps output column names to
    integer percentages, and ``extra_aggs`` lists additional aggregates to compute per group.

    ``df`` is scanned twice. A quantile sketch first brackets each percentile. Values below a
    bracket are then only counted, and just the distinct values inside it, at most about 0.1% of
    the group, are sorted. No group is ever fully sorted or held in memory.
    """
    quantiles = [
        min(1.0, max(0.0, percent / 100 + sign * _BRACKET_MARGIN))
        for percent in percentiles.values()
        for sign in (-1, 1)
    ]
    group_stats = materialize(
        df.groupBy(*keys).agg(
            F.count("*").alias("_size"),
            F.percentile_approx(value_column, quantiles, _SKETCH_ACCURACY).alias(
                "_bounds"
            ),
            *extra_aggs,
        )
    )
    brackets = [
        F.struct(
            F.lit(name).alias("_name"),
            F.call_function("div", F.col("_size") * percent + 99, F.lit(100)).alias(
                "_rank"
            ),
            F.col("_bounds")[2 * index].alias("_low"),
            F.col("_bounds")[2 * index + 1].alias("_high"),
        )
        for index, (name, percent) in enumerate(percentiles.items())
    ]
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_name").orderBy("_value")
    )
    percentile_values = (
        join_null_safe(
            df, group_stats.select(*keys, F.inline(F.array(*brackets))), keys
        )
        .filter(F.col(value_column) <= F.col("_high"))
        .groupBy(
            *keys, "_name", "_rank", F.greatest(value_column, "_low").alias("_value")
        )
        .agg(F.count("*").alias("_rows"))
        .withColumn("_reached", cumulative_count >= F.col("_rank"))
        .filter("_reached")
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_name") == n, F.col("_value"))).alias(n)
                for n in percentiles
            )
        )
    )
    return join_null_safe(group_stats.drop("_size", "_bounds"), percentile_values, keys)
