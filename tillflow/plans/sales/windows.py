"""Windowed sales metrics computed over the full feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.money import round_to_cents
from tillflow.functions.time import DAY, HOUR, MINUTE, floor_time, to_micros, utc_day
from tillflow.operators.metrics import (
    DEFAULT_WINDOW,
    combined_totals,
    combine_sales_totals,
    with_rounded_revenue,
)
from tillflow.operators.resolve import get_live_sales
from tillflow.schema import TOTALS_COLUMNS
from tillflow.sources.tables import read_feed


def windowed_store_sales(
    spark: SparkSession, data_dir: str, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Return revenue, units and sale counts per store and window, net of corrections and voids."""
    return with_rounded_revenue(
        combine_sales_totals(get_live_sales(read_feed(spark, data_dir)), window)
    )


def roll_up_grains(sales: DataFrame, grains: Sequence[timedelta]) -> DataFrame:
    """Roll up totals from the finest grain to each grain, per store and across all stores."""
    finest_grain = min(grains)
    if any(grain % finest_grain or grain % MINUTE for grain in grains):
        raise ValueError(
            "every grain must be whole minutes and a multiple of the finest"
        )
    window_structs = (
        F.struct(
            F.lit(grain // MINUTE).alias("window_minutes"),
            floor_time("window_start", grain).alias("window_start"),
        )
        for grain in grains
    )
    window_cols = ["window_minutes", "window_start"]
    return (
        combine_sales_totals(sales, finest_grain)
        .select(F.inline(F.array(*window_structs)), "store_id", *TOTALS_COLUMNS)
        .groupingSets(
            [[*window_cols, "store_id"], window_cols], *window_cols, "store_id"
        )
        .agg((F.grouping("store_id") == 1).alias("all_stores"), *combined_totals())
        .select(*window_cols, "all_stores", "store_id", *TOTALS_COLUMNS)
    )


def multi_grain_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics at 5-minute, hourly and daily grain, per store and across all stores."""
    return roll_up_grains(
        get_live_sales(read_feed(spark, data_dir)), [DEFAULT_WINDOW, HOUR, DAY]
    )


def running_day_totals(
    sales: DataFrame, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Compute running totals for every window from a store's first to last sale of each UTC day.

    Gaps are filled by exploding each non-empty window into itself and the empty windows before the
    next one, which avoids joining a calendar table.
    """
    by_store_day = Window.partitionBy("store_id", utc_day("window_start")).orderBy(
        "window_start"
    )
    start = F.unix_micros("window_start")
    step = F.lit(to_micros(window)).cast("bigint")
    fill_end = F.coalesce(F.lead(start).over(by_store_day) - step, start)
    revenue = F.zeroifnull("total_revenue")
    non_empty_windows = combine_sales_totals(sales, window).select(
        "store_id",
        F.sequence(start, fill_end, step).alias("starts"),
        "transaction_count",
        round_to_cents(revenue).alias("revenue"),
        F.sum("transaction_count").over(by_store_day).alias("running_count"),
        round_to_cents(F.sum(revenue).over(by_store_day)).alias("running_revenue"),
    )
    has_sales = F.col("steps") == 0
    return non_empty_windows.select(
        "*", F.posexplode("starts").alias("steps", "start")
    ).select(
        "store_id",
        F.timestamp_micros("start").alias("window_start"),
        F.when(has_sales, F.col("transaction_count"))
        .otherwise(0)
        .alias("transaction_count"),
        F.when(has_sales, F.col("revenue")).otherwise(0.0).alias("revenue"),
        "running_count",
        "running_revenue",
    )


def intraday_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled 5-minute series per store, with running totals for the day."""
    return running_day_totals(get_live_sales(read_feed(spark, data_dir)))
