"""Aggregate revenue, units and transaction counts per store and window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import amount, round_to_cents
from tillflow.functions.time import floor_time, to_micros, shift_time
from tillflow.schema import METRICS_COLUMNS, METRICS_KEY, TOTALS_COLUMNS

DEFAULT_WINDOW = timedelta(minutes=5)


def sales_totals() -> list[Column]:
    """Return the sales aggregates. Sums ignore nulls and are null if there are no values."""
    return [
        F.sum(amount()).alias("total_revenue"),
        F.sum("quantity").alias("total_units"),
        F.count("*").alias("transaction_count"),
    ]


def combined_totals() -> list[Column]:
    """Return aggregates that roll up :func:`sales_totals` from a finer grain."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMNS]


def combine_sales_totals(
    sales: DataFrame, length: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate live sales per store and tumbling window, skipping rows with null ``event_ts``."""
    return (
        sales.filter("event_ts IS NOT NULL")
        .withColumn("window_start", floor_time("event_ts", length))
        .groupBy(*METRICS_KEY)
        .agg(*sales_totals())
        .withColumn("window_end", shift_time("window_start", length))
        .select(*METRICS_COLUMNS)
    )


def with_rounded_revenue(metrics: DataFrame) -> DataFrame:
    """Round ``total_revenue`` to whole cents."""
    return metrics.withColumn("total_revenue", round_to_cents("total_revenue"))


def find_mismatched_windows(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return store windows missing from either table or whose totals differ by a cent or a unit."""

    def nest_totals(metrics: DataFrame, alias: str) -> DataFrame:
        return metrics.select(*METRICS_KEY, F.struct(*TOTALS_COLUMNS).alias(alias))

    def is_equal(column: str) -> Column:
        return F.equal_null(f"stored.{column}", f"recomputed.{column}")

    revenue_diff = F.abs(
        F.col("stored.total_revenue") - F.col("recomputed.total_revenue")
    )
    revenue_matches = is_equal("total_revenue") | (revenue_diff < 0.005).eqNullSafe(
        True
    )
    return (
        nest_totals(stored, "stored")
        .unionByName(nest_totals(recomputed, "recomputed"), allowMissingColumns=True)
        .groupBy(*METRICS_KEY)
        .agg(F.max("stored").alias("stored"), F.max("recomputed").alias("recomputed"))
        .filter(
            ~(revenue_matches & is_equal("total_units") & is_equal("transaction_count"))
        )
    )


def explode_sliding_windows(
    panes: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Explode each tumbling window of length ``slide`` into the sliding windows that cover it."""
    if length < slide or length % slide:
        raise ValueError(f"a window of {length} is no multiple of its slide of {slide}")
    latest_start = F.unix_micros("window_start")
    step = to_micros(slide)
    starts = F.sequence(
        latest_start - to_micros(length - slide),
        latest_start,
        F.lit(step).cast("bigint"),
    )
    return panes.withColumn("window_start", F.explode(starts)).withColumn(
        "window_start", F.timestamp_micros("window_start")
    )
